"""Nearest vectors by inner product, found through a few stable random projections.

Vectors get one more coordinate that makes all norms equal, so the largest inner
product is the smallest distance.  A Gaussian projection to a few dimensions
stretches each squared distance by a chi-square factor.  The projected points
are indexed by a kd-tree whose upper levels split the table into cells.  A query
reads cells and leaves in order of projected distance, verifies the vectors in
them, and stops when a closer vector would have shown up by then with the wanted
probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm.storage import cut

#: Dimensions of the projection; even, for the closed form of the chi-square distribution.
PROJECTED = 8
#: A neighbour is found with at least this probability.
CERTAINTY = 0.98
#: Vectors per cell, about, and per leaf within a cell, at most.
CELL_ROWS, LEAF_ROWS = 10_000, 200
#: Query vectors searched together in one cell, about.
QUERY_BLOCK = 20_000
#: Projected points sampled to place the cells.
SAMPLE_ROWS = 20_000

FOUND = "query_class long, vec_id long, score double"


def chi_square_limit(certainty: float, dimensions: int) -> float:
    """The value that a chi-square variable stays below with probability ``certainty``."""

    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < certainty else (low, middle)
    return high


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equal lengths as a float64 matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


class Projection:
    """Norm-completed vectors projected to ``PROJECTED`` dimensions; queries have no completing coordinate."""

    def __init__(self, dimensions: int, norm2: float):
        self.axes = np.random.Generator(np.random.PCG64(11)).standard_normal((dimensions + 1, PROJECTED))
        self.norm2 = norm2

    def points(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.norm2 - (vectors**2).sum(axis=1)))
        return vectors @ self.axes[:-1] + rest[:, None] * self.axes[-1]

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.axes[:-1]


def split_boxes(points: np.ndarray, largest: int) -> tuple[list[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
    """kd-tree leaves of at most ``largest`` points: their rows, and boxes that tile the space."""
    space = np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf)
    todo, leaves, boxes = [(np.arange(len(points)), space)], [], []
    while todo:
        rows, (low, high) = todo.pop()
        if len(rows) > largest:
            spread = points[rows].max(axis=0) - points[rows].min(axis=0)
            axis = int(spread.argmax())
            middle = np.median(points[rows, axis])
            left = points[rows, axis] < middle
            if left.any():
                lower, upper = high.copy(), low.copy()
                lower[axis] = upper[axis] = middle
                todo += [(rows[left], (low, lower)), (rows[~left], (upper, high))]
                continue
        leaves.append(rows)
        boxes.append((low, high))
    return leaves, boxes


def box_distances(queries: np.ndarray, boxes: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Squared distance of each query to each box."""
    out = np.empty((len(queries), len(boxes)))
    for i, (low, high) in enumerate(boxes):
        out[:, i] = (np.maximum(0, np.maximum(low - queries, queries - high)) ** 2).sum(axis=1)
    return out


def search_cell(vectors: np.ndarray, queries: np.ndarray, bound: np.ndarray, k: int, projection: Projection) -> tuple[np.ndarray, np.ndarray]:
    """Rows and inner products of each query's ``k`` best vectors; -1 where nothing beats ``bound`` or there are fewer."""
    limit = chi_square_limit(CERTAINTY, PROJECTED)
    leaves, _ = split_boxes(points := projection.points(vectors), LEAF_ROWS)
    tight = [(points[rows].min(axis=0), points[rows].max(axis=0)) for rows in leaves]
    distance = box_distances(projection.queries(queries), tight)
    order = np.argsort(distance, axis=1)
    best = np.full((len(queries), k), -np.inf)
    rows_of = np.full((len(queries), k), -1)
    norms = (queries**2).sum(axis=1) + projection.norm2
    active = np.arange(len(queries))
    for turn in range(len(leaves)):
        leaf = order[active, turn]
        kth = np.maximum(best[active, -1], bound[active])
        go_on = distance[active, leaf] <= limit * np.maximum(0, norms[active] - 2 * kth)
        active, leaf = active[go_on], leaf[go_on]
        for number in np.unique(leaf):
            who = active[leaf == number]
            rows = leaves[number]
            scores = np.concatenate((best[who], queries[who] @ vectors[rows].T), axis=1)
            known = np.concatenate((rows_of[who], np.broadcast_to(rows, (len(who), len(rows)))), axis=1)
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            best[who], rows_of[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(known, top, 1)
    return rows_of, best


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    ``vectors`` needs a unique ``vec_id`` and ``embedding``, an array of numbers
    of one length; other columns are ignored.  ``is_query`` picks the query
    rows; a row is never its own neighbour.  Null or zero vectors and those with
    a null or non-finite component take no part.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller ``vec_id``.  With fewer
    than ``k`` other rows all are returned.  Each neighbour is found with a
    probability of at least ``CERTAINTY``.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query"))
    rows = rows.where(usable(F.col("embedding")))
    # Equal vectors are searched once.  One more than k of their ids can appear in a result.
    first_ids = (
        rows.withColumn("nth", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id")))
        .where(F.col("nth") <= k + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    )
    asked = rows.where("is_query").select("embedding").distinct().withColumn("asked", F.lit(True))
    classes = cut(first_ids.join(asked, "embedding", "left").withColumn("class", F.col("ids")[0]))
    norm2, dimensions, total, n_queries = classes.agg(
        F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)), F.max(F.size("embedding")), F.count("*"), F.count("asked")
    ).first()
    projection = Projection(dimensions or 1, norm2 or 0.0)

    drawn = F.pmod(F.xxhash64("class"), F.lit(1 << 30)) < min(1.0, SAMPLE_ROWS / max(1, total)) * (1 << 30)
    sample = matrix(classes.where(drawn).select("embedding").toArrow()["embedding"])
    points = projection.points(sample) if len(sample) else np.zeros((0, PROJECTED))
    cells = split_boxes(points, max(1, len(points) * CELL_ROWS // max(CELL_ROWS, total)))[1]
    blocks = max(1, -(-n_queries // QUERY_BLOCK))
    limit = chi_square_limit(CERTAINTY, PROJECTED)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = box_distances(projection.points(matrix(batch["embedding"])), cells).argmin(axis=1) if len(batch) else []
            yield batch.append_column("cell", pa.array(cell, pa.int32()))

    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = box_distances(projection.queries(matrix(batch["embedding"])), cells).argmin(axis=1) if len(batch) else []
            yield batch.append_column("cell", pa.array(cell, pa.int32()))

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The other cells that a query still has to read."""
        for batch in batches:
            if len(batch) == 0:
                continue
            queries, bound = matrix(batch["embedding"]), batch["bound"].to_numpy(zero_copy_only=False)
            reach = limit * np.maximum(0, (queries**2).sum(axis=1) + projection.norm2 - 2 * bound)
            near = box_distances(projection.queries(queries), cells) <= reach[:, None]
            near[np.arange(len(batch)), batch["cell"].to_numpy()] = False
            who, cell = np.nonzero(near)
            yield batch.take(pa.array(who)).set_column(batch.schema.get_field_index("cell"), "cell", pa.array(cell, pa.int32()))

    def search(stored: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_class": [], "vec_id": [], "score": []}
        if len(stored) and len(asked):
            table, queries = matrix(stored["embedding"]), matrix(asked["embedding"])
            found, _ = search_cell(table, queries, asked["bound"].to_numpy(), k + 1, projection)
            ids = stored["ids"].to_pylist()
            for query, vector, rows in zip(asked["query_class"].to_pylist(), queries, found):
                rows = rows[rows >= 0]
                scores = (table[rows] * vector).sum(axis=1)
                best = sorted((-score, i) for row, score in zip(rows, scores.tolist()) for i in ids[row])[: k + 1]
                out["query_class"] += [query] * len(best)
                out["vec_id"] += [i for _, i in best]
                out["score"] += [-score for score, _ in best]
        return pa.table(out, schema=pa.schema([("query_class", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    def visit(queries: DataFrame) -> DataFrame:
        spread = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        dealt = queries.withColumn("block", F.pmod(F.xxhash64("query_class"), F.lit(blocks)).cast("int"))
        return spread.groupBy("cell", "block").cogroup(dealt.groupBy("cell", "block")).applyInArrow(search, FOUND)

    placed = cut(classes.select("embedding", "ids").mapInArrow(place, "embedding array<double>, ids array<long>, cell int"))
    queries = classes.where("asked").select(F.col("class").alias("query_class"), "embedding", F.lit(float("-inf")).alias("bound"))
    columns = "query_class long, embedding array<double>, bound double, cell int"
    at_home = cut(queries.mapInArrow(home, columns))
    near = cut(visit(at_home))
    bounds = near.groupBy("query_class").agg(F.when(F.count("*") > k, F.min("score")).otherwise(float("-inf")).alias("bound"))
    open_queries = at_home.drop("bound").join(bounds, "query_class", "left").select(
        "query_class", "embedding", F.coalesce("bound", F.lit(float("-inf"))).alias("bound"), "cell"
    )
    everything = near.unionByName(visit(open_queries.mapInArrow(further, columns)))

    best_first = Window.partitionBy("query_class").orderBy(F.desc("score"), "vec_id")
    per_class = everything.withColumn("nth", F.row_number().over(best_first)).where(F.col("nth") <= k + 1)
    asking = rows.where("is_query").join(classes.select("embedding", F.col("class").alias("query_class")), "embedding")
    pairs = asking.select(F.col("vec_id").alias("query_id"), "query_class").join(per_class, "query_class").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
