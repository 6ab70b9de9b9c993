"""Similar sets within groups that are too large to expand into pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members compared with as many others in one task, about.
BLOCK = 1_000
#: Columns of the membership matrix that are in memory at a time.
COLUMNS = 4_096


def common_elements(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """How many elements each set on the left has in common with each set on the right."""
    sides = []
    for sets in (left, right):
        owner = np.repeat(np.arange(len(sets)), np.diff(sets.offsets.to_numpy()))
        sides.append((sets.flatten().to_numpy(zero_copy_only=False), owner))
    shared = np.intersect1d(sides[0][0], sides[1][0])
    counts = np.zeros((len(left), len(right)), np.float32)
    for i in range(0, len(shared), COLUMNS):
        columns = shared[i : i + COLUMNS]
        member = []
        for (values, owner), rows in zip(sides, counts.shape):
            at = np.minimum(np.searchsorted(columns, values), len(columns) - 1)
            found = columns[at] == values
            member.append(np.zeros((rows, len(columns)), np.float32))
            member[-1][owner[found], at[found]] = 1
        counts += member[0] @ member[1].T
    return counts.astype(np.int64)


def links_in_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``u``, ``v`` between different components of a group, at least one per linked member and component.

    ``members`` has ``bucket``, ``id``, ``component``, the bucket's ``main``
    component and its number of ``members``; ``sets`` has ``id`` and
    ``shingles``.  A group is cut into blocks, and members outside the main
    component are compared with every block of their group.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    rows = members.withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = rows.join(sets.select("id", "shingles"), "id")
    left = rows.where("component <> main").select("bucket", F.col("own").alias("i"), F.col("other").alias("j"), "id", "component", "shingles")
    names = {"bucket": "v_bucket", "other": "v_i", "own": "v_j", "id": "v", "component": "v_component", "shingles": "v_shingles"}
    right = rows.select(*[F.col(old).alias(new) for old, new in names.items()])

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        us, vs = [], []
        if len(a) and len(b):
            a, b = a.combine_chunks(), b.combine_chunks()
            sets_a, sets_b = (pa.concat_arrays(c.chunks) for c in (a["shingles"], b["v_shingles"]))
            common = common_elements(sets_a, sets_b)
            union = np.diff(sets_a.offsets)[:, None] + np.diff(sets_b.offsets)[None, :] - common
            linked = 100 * common >= percent * union
            ids_a, ids_b = a["id"].to_numpy(), b["v"].to_numpy()
            groups_a, groups_b = a["component"].to_numpy(), b["v_component"].to_numpy()
            linked &= groups_a[:, None] != groups_b[None, :]
            for u in np.flatnonzero(linked.any(axis=1)):
                partners = np.flatnonzero(linked[u])
                one_each = partners[np.unique(groups_b[partners], return_index=True)[1]]
                us += [int(ids_a[u])] * len(one_each)
                vs += ids_b[one_each].tolist()
        return pa.table({"u": pa.array(us, pa.int64()), "v": pa.array(vs, pa.int64())})

    return left.groupBy("bucket", "i", "j").cogroup(right.groupBy("v_bucket", "v_i", "v_j")).applyInArrow(compare, "u long, v long")
