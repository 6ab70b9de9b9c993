"""Exact k nearest neighbours of every point, without comparing all pairs.

A kd-tree over all coordinates, placed by a sample, deals the points to cells.
Every point first searches its own cell.  The distance of its k-th neighbour
there bounds how far it has to look, so it then visits just the cells whose box
is nearer than that; mostly none.  Within a cell a smaller tree does the same
again, so the points that one point is compared with don't grow with the table.

Points that coincide are one point with several ids, and none is compared with
its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.session import shared_dir

#: Points of a cell, about, and of a leaf within it, at most.
CELL_ROWS, LEAF_ROWS = 5_000, 64
#: Relative margin on distance bounds, against rounding.
MARGIN = 1e-9
#: Sampled points per cell that place the cells.
SAMPLE_PER_CELL = 20

PLACED = "point long, f array<double>, ids array<long>, cell int"
ASKED = "point long, f array<double>, bound double, cell int"
FOUND = "point long, nb_id long, d2 double"


class Tree:
    """A kd-tree that halves the widest coordinate until a leaf has at most ``largest`` of the given points."""

    def __init__(self, points: np.ndarray, largest: int):
        self.leaves = 0
        self.root = self._split(points, largest)

    def _split(self, points: np.ndarray, largest: int):
        spread = np.ptp(points, axis=0) if len(points) > largest else np.zeros(1)
        axis = int(spread.argmax())
        if spread[axis] <= 0:
            self.leaves += 1
            return self.leaves - 1
        values = points[:, axis]
        cut = np.median(values)
        if cut <= values.min():  # more than half of the points share the least value
            cut = values[values > cut].min()
        left = values < cut
        return axis, cut, self._split(points[left], largest), self._split(points[~left], largest)

    def home(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        leaf = np.zeros(len(points), np.int64)
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                leaf[rows] = node
            elif len(rows):
                axis, cut, below, above = node
                left = points[rows, axis] < cut
                todo += [(below, rows[left]), (above, rows[~left])]
        return leaf

    def within(self, points: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point and a leaf whose box is at most the squared distance ``bound`` away."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        todo = [(self.root, np.arange(len(points)), np.zeros_like(points))]
        while todo:
            node, rows, gaps = todo.pop()
            if isinstance(node, int):
                found.append((rows, np.full(len(rows), node)))
                continue
            axis, cut, below, above = node
            for child, gap in ((below, points[rows, axis] - cut), (above, cut - points[rows, axis])):
                wider = gaps.copy()
                wider[:, axis] = np.maximum(gaps[:, axis], gap)
                near = (wider**2).sum(axis=1) <= bound[rows] * (1 + MARGIN)
                if near.any():
                    todo.append((child, rows[near], wider[near]))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def nearest_rows(points: np.ndarray, queries: np.ndarray, bound: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Each query's ``count`` nearest points with their squared distances, ties to the smaller row; and the pairs compared.

    Points farther away than ``bound`` may be left out.  Missing neighbours are at infinity.
    """
    tree = Tree(points, LEAF_ROWS)
    leaf_of = tree.home(points)
    members = np.split(np.argsort(leaf_of, kind="stable"), np.cumsum(np.bincount(leaf_of, minlength=tree.leaves))[:-1])
    best, rows_of = np.full((len(queries), count), np.inf), np.full((len(queries), count), len(points))
    compared = 0

    def look(who: np.ndarray, leaves: np.ndarray) -> None:
        nonlocal compared
        order = np.argsort(leaves, kind="stable")
        starts = np.flatnonzero(np.diff(leaves[order], prepend=-1))
        for group in np.split(order, starts[1:]):
            if len(group) == 0:
                continue
            asking, rows = who[group], members[leaves[group[0]]]
            d2 = np.zeros((len(asking), len(rows)))
            for axis in range(points.shape[1]):
                d2 += (queries[asking, axis][:, None] - points[rows, axis]) ** 2
            compared += d2.size
            distances = np.concatenate((best[asking], d2), axis=1)
            known = np.concatenate((rows_of[asking], np.broadcast_to(rows, d2.shape)), axis=1)
            top = np.lexsort((known, distances), axis=1)[:, :count]
            best[asking], rows_of[asking] = np.take_along_axis(distances, top, 1), np.take_along_axis(known, top, 1)

    own = tree.home(queries)
    look(np.arange(len(queries)), own)
    who, leaves = tree.within(queries, np.minimum(bound, best[:, -1]))
    other = leaves != own[who]
    look(who[other], leaves[other])
    return rows_of, best, compared


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def nearest_neighbours(points: DataFrame, k: int, id_col: str = "id", features: str = "features") -> DataFrame:
    """For every point, its ``k`` nearest other points by Euclidean distance.

    ``points`` holds a unique ``id_col`` and a fixed-length ``array<double>``
    of coordinates.  Returns ``(id, nb_rank, nb_id, distance)`` with ranks
    1..min(k, n - 1); distance ties are broken by the smaller neighbour id.
    """
    shared_dir(points.sparkSession)
    pts = points.select(F.col(id_col).cast("long").alias("id"), F.col(features).cast("array<double>").alias("f"))
    # Of coinciding points, only the k + 1 smallest ids can be a neighbour.
    nth = F.row_number().over(Window.partitionBy("f").orderBy("id"))
    classes = pts.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("f").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    classes = classes.select(F.col("ids")[0].alias("point"), "f", "ids").checkpoint()
    total = classes.count()
    cells = max(1, total // CELL_ROWS)
    drawn = F.pmod(F.xxhash64("point"), F.lit(1 << 30)) < min(1.0, cells * SAMPLE_PER_CELL / max(1, total)) * (1 << 30)
    sample = _matrix(classes.where(drawn).select("f").toArrow()["f"]) if cells > 1 else np.zeros((0, 1))
    tree = Tree(sample, max(1, len(sample) // cells))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", pa.array(tree.home(_matrix(batch["f"])), pa.int32()))

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The other cells that a point still has to visit."""
        for batch in batches:
            who, cell = tree.within(_matrix(batch["f"]), batch["bound"].to_numpy())
            other = cell != batch["cell"].to_numpy()[who]
            rows = batch.take(pa.array(who[other]))
            yield rows.set_column(rows.schema.get_field_index("cell"), "cell", pa.array(cell[other], pa.int32()))

    def search(stored: pa.Table, asked: pa.Table) -> pa.Table:
        """The best ids of one cell for each asking point; its own class is among them."""
        out = {"point": [], "nb_id": [], "d2": []}
        if len(stored) and len(asked):
            stored = stored.sort_by("point")
            ids = stored["ids"].to_pylist()
            found, distances, _ = nearest_rows(_matrix(stored["f"]), _matrix(asked["f"]), asked["bound"].to_numpy(), k + 1)
            for point, rows, d2 in zip(asked["point"].to_pylist(), found.tolist(), distances.tolist()):
                near = sorted((d, i) for row, d in zip(rows, d2) if row < len(ids) for i in ids[row])[: k + 1]
                out["point"] += [point] * len(near)
                out["nb_id"] += [i for _, i in near]
                out["d2"] += [d for d, _ in near]
        return pa.table(out, schema=pa.schema([("point", pa.int64()), ("nb_id", pa.int64()), ("d2", pa.float64())]))

    def visit(asked: DataFrame) -> DataFrame:
        stored = placed.toDF(*placed.columns)
        return stored.groupBy("cell").cogroup(asked.groupBy("cell")).applyInArrow(search, FOUND)

    placed = classes.mapInArrow(place, PLACED).checkpoint()
    at_home = placed.select("point", "f", F.lit(float("inf")).alias("bound"), "cell")
    near = visit(at_home).checkpoint()
    if cells > 1:
        bounds = near.groupBy("point").agg(F.when(F.count("*") > k, F.max("d2")).otherwise(float("inf")).alias("bound"))
        near = near.unionByName(visit(at_home.drop("bound").join(bounds, "point").select("point", "f", "bound", "cell").mapInArrow(further, ASKED)))

    best = F.row_number().over(Window.partitionBy("point").orderBy("d2", "nb_id"))
    lists = near.withColumn("nth", best).where(F.col("nth") <= k + 1).groupBy("point").agg(F.array_sort(F.collect_list(F.struct("d2", "nb_id"))).alias("near"))
    per_class = classes.join(lists, "point").select("f", "near")
    others = F.slice(F.filter("near", lambda x: x["nb_id"] != F.col("id")), 1, k)
    return pts.join(per_class, "f").select("id", F.posexplode(others).alias("pos", "nb")).select(
        "id", (F.col("pos") + 1).alias("nb_rank"), F.col("nb.nb_id").alias("nb_id"), F.sqrt("nb.d2").alias("distance")
    )
