"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

Each document keeps one register per hash bucket: the leading zeros of the
bucket's smallest hash and ten bits after them.  Documents that agree in all
registers of a band are candidates.  Their similarity is estimated from equal
registers, less the chance collisions of such short registers, and pairs that
may reach the threshold are compared on their full sets.

Only connectivity matters, so large groups are not expanded into pairs.  The
members of a bucket are first compared with one leader each; groups that hold
together become one component.  What is left between different components of a
bucket is then compared completely: pair by pair in small buckets, in blocks of
whole sets in large ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.llm.components import components
from plantline.llm.dense_groups import links_in_blocks
from plantline.llm.shingles import shingle_sets
from plantline.llm.storage import cut, stored
from plantline.llm.stretches import release_memory

REGISTERS, MANTISSA_BITS, PER_BAND = 128, 10, 4
BANDS = REGISTERS // PER_BAND
#: Two different minima share a register with this chance.
COLLISION = 2.0**-MANTISSA_BITS / 3
#: Pairs are dropped before the full comparison if the estimate is this many deviations too low.
DEVIATIONS = 6
#: Leader rounds go on while more pairs than this, per document, are open and each round settles at least half.
OPEN_PAIRS = 2
#: Larger buckets are compared in blocks instead of pair by pair.
PAIRED = 32
#: Up to this many candidate ids (about 50 bytes each) are broadcast; beyond it Spark shuffles.
BROADCAST_IDS = 1_000_000

# An empty bucket takes the register of the first filled one in a fixed order of its own.
_ORDER = np.argsort(np.random.Generator(np.random.PCG64(7)).random((REGISTERS, REGISTERS)), axis=1)
_ORDER = np.array([[i, *row[row != i]] for i, row in enumerate(_ORDER)])
_SHIFT = np.uint64(64 - REGISTERS.bit_length() + 1)
_EDGES = np.arange(REGISTERS, dtype=np.uint64) << _SHIFT


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The 16-bit registers of a sorted, non-empty set of 64-bit hashes."""
    at = np.searchsorted(shingles, _EDGES)
    filled = np.concatenate((at[1:], [len(shingles)])) > at
    if not filled.all():
        at = at[_ORDER[np.arange(REGISTERS), filled[_ORDER].argmax(axis=1)]]
    fraction, exponent = np.frexp((shingles[at] & ((np.uint64(1) << _SHIFT) - np.uint64(1))).astype(np.float64) + 1)
    zeros = int(_SHIFT) + 1 - exponent
    return (zeros << MANTISSA_BITS | ((fraction * 2 - 1) * 2**MANTISSA_BITS).astype(np.int64)).astype("<u2")


def profiles(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, the digest of the shingle set and its sketch; both null for an empty set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                sketches.append(sketch(shingles).tobytes() if len(shingles) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", "sketch"])
        release_memory()

    return docs.mapInArrow(profile, "doc_id long, n_shingles long, digest binary, sketch binary")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """``id`` and its whole set of shingle hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch.column(1), width)]
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            values = np.concatenate(found) if found else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, values)], names=["id", "shingles"])
        release_memory()

    return docs.mapInArrow(sets, "id long, shingles array<long>")


def _equal_registers(a: Column, b: Column) -> Column:
    same = [(F.substring(a, 2 * i + 1, 2) == F.substring(b, 2 * i + 1, 2)).cast("int") for i in range(REGISTERS)]
    return sum(same[1:], same[0])


def _may_reach(a: Column, b: Column, smaller: Column, percent: int) -> Column:
    """Whether the similarity estimated from two sketches lies near the threshold or above it."""
    t = percent / 100
    estimate = (_equal_registers(a, b) / REGISTERS - COLLISION) / (1 - COLLISION)
    return estimate >= t - DEVIATIONS * F.sqrt(t * (1 - t) * (1 / REGISTERS + 1 / smaller))


def confirmed(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``u``, ``v`` whose full sets have at least ``percent`` % of their union in common."""

    def side(table: DataFrame, key: str) -> DataFrame:
        return table.select(F.col("id").alias(key), *[F.col(c).alias(f"{key}_{c}") for c in table.columns if c != "id"])

    similar = _may_reach(F.col("u_sketch"), F.col("v_sketch"), F.least("u_n_shingles", "v_n_shingles"), percent)
    possible = pairs.join(side(sketches, "u"), "u").join(side(sketches, "v"), "v").where(similar).select("u", "v")
    common = F.size(F.array_intersect("u_shingles", "v_shingles"))
    union = F.size("u_shingles") + F.size("v_shingles") - F.col("common")
    both = possible.join(side(sets, "u"), "u").join(side(sets, "v"), "v").withColumn("common", common)
    return both.where(100 * F.col("common") >= percent * union).select("u", "v")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that share most of their word shingles.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored.
    Words are runs of non-white-space with A-Z lower-cased.  A document's set
    holds its distinct runs of ``width`` words, or all words as one run if there
    are fewer.  Documents are linked if their sets have at least ``percent`` %
    of the union in common.  A text that is null, empty or without words has an
    empty set and is linked with nothing.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept`` (whether that is the document
    itself).  A pair at 80 % similarity is missed with a chance below 1e-6.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    every = stored(profiles(texts, width), "shingle-profiles")

    # Equal sets share their links, so one document stands for each.
    classes = every.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("sketch").alias("sketch")
    )
    classes = cut(classes)
    sketches = classes.select("id", "n_shingles", "sketch")
    bands = [F.xxhash64(F.lit(b), F.substring("sketch", 2 * PER_BAND * b + 1, 2 * PER_BAND)) for b in range(BANDS)]
    banded = sketches.select("id", F.explode(F.array(*bands)).alias("bucket"))
    shared = banded.groupBy("bucket").count().where("count > 1").select("bucket")
    members = cut(banded.join(shared, "bucket").select("bucket", "id", F.col("id").alias("component")))

    candidates = members.select(F.col("id").alias("doc_id")).distinct()
    if candidates.count() <= BROADCAST_IDS:
        candidates = F.broadcast(candidates)
    sets = stored(full_sets(texts.join(candidates, "doc_id", "left_semi"), width), "shingle-sets")
    members = cut(with_common_shingles(members, sets, percent))

    joined = None
    total, open_before, turn = classes.count(), None, 0
    while True:
        sizes = members.groupBy("bucket", "component").count()
        per_bucket = sizes.groupBy("bucket").agg(
            F.max_by("component", F.struct("count", "component")).alias("main"),
            F.sum("count").alias("members"),
            ((F.pow(F.sum("count"), F.lit(2)) - F.sum(F.pow("count", F.lit(2)))) / 2).alias("open"),
        )
        per_bucket = cut(per_bucket.where("open > 0"))
        open_pairs = per_bucket.agg(F.sum("open")).first()[0] or 0
        if open_pairs == 0:
            break
        members = members.drop("main", "members").join(per_bucket.drop("open"), "bucket")
        last = turn > 0 and (open_pairs <= OPEN_PAIRS * total or open_pairs > open_before / 2)
        pairs = _cross_pairs(members.where(F.col("members") <= PAIRED), percent) if last else _leader_pairs(members, percent, turn)
        found = confirmed(cut(pairs), sketches, sets, percent)
        if last:
            found = found.unionByName(links_in_blocks(members.where(F.col("members") > PAIRED), sets, percent))
        # What is connected already enters as one link per document.
        joined = components(found if joined is None else found.unionByName(joined.toDF("u", "v")))
        if last:
            break
        members = cut(
            members.drop("component").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
        )
        open_before, turn = open_pairs, turn + 1

    found = classes.select("digest", "id")
    if joined is not None:
        found = found.join(joined, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    else:
        found = found.withColumnRenamed("id", "component")
    component = F.coalesce("component", "doc_id")
    return every.select("doc_id", "n_shingles", "digest").join(found, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def with_common_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add ``size`` and ``common``, how many shingles of a member any other candidate has.

    Two sets share at most the smaller ``common``, which rules out most pairs of
    a template's heavily edited copies.  Members that this leaves without any
    possible partner are dropped.
    """
    spread = sets.select("id", F.explode("shingles").alias("shingle"))
    alone = spread.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1").groupBy("id").agg(F.count("*").alias("alone"))
    counted = sets.select("id", F.size("shingles").cast("long").alias("size")).join(alone, "id", "left")
    possible = counted.select("id", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("common")).where(100 * F.col("common") >= percent * F.col("size"))
    return members.join(possible, "id")


def _may_link(u: Column, v: Column, percent: int) -> Column:
    """Whether two members could still share enough; both are structs with ``size`` and ``common``."""
    most = F.least(u["common"], v["common"])
    return 100 * most >= percent * (u["size"] + v["size"] - most)


def _ordered_pair(u: Column, v: Column) -> list[Column]:
    return [F.greatest(u["id"], v["id"]).alias("u"), F.least(u["id"], v["id"]).alias("v")]


def _leader_pairs(members: DataFrame, percent: int, turn: int) -> DataFrame:
    """Each member with its bucket's leader of this turn, if they are not connected yet.

    The first leader is the member with the smallest share of shingles of its
    own, the nearest to what the copies were made from.
    """
    rows = members.select("bucket", F.struct("id", "component", "size", "common").alias("m"))
    own = F.lit(0.0) if turn else 1 - F.col("m.common") / F.col("m.size")
    leaders = rows.groupBy("bucket").agg(F.min(F.struct(own.alias("own"), F.xxhash64("m.id", F.lit(turn)).alias("h"), "m")).alias("first"))
    m, leader = F.col("m"), F.col("first.m")
    pairs = rows.join(leaders, "bucket").where((m["component"] != leader["component"]) & _may_link(m, leader, percent))
    return pairs.select(*_ordered_pair(m, leader)).distinct()


def _cross_pairs(members: DataFrame, percent: int) -> DataFrame:
    """All pairs of a bucket that lie in different components, starting from those outside its main one."""
    member = F.struct("id", "component", "size", "common")
    left = members.where("component <> main").select("bucket", member.alias("a"))
    right = members.select("bucket", member.alias("b"), "main")
    a, b = F.col("a"), F.col("b")
    once = (b["component"] == F.col("main")) | (a["id"] < b["id"])
    apart = (a["component"] != b["component"]) & once & _may_link(a, b, percent)
    return left.join(right, "bucket").where(apart).select(*_ordered_pair(a, b)).distinct()
