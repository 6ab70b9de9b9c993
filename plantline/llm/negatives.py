"""Hard negatives for contrastive training: near rows with another label.

Vectors become integers, so every score is exact.  Anchors and candidates are
cut into blocks, and each pair of blocks is one matrix product, by Strassen's
recursion.  A block pair keeps only each anchor's best few rows; such short
lists merge in any order.  A first round finds the positives among the rows of
the anchor's own label.  Their scores set the window in which a second round
looks for negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm.nearest import matrix
from plantline.llm.storage import cut

#: Rows of an anchor block and of a candidate block, about.
ANCHOR_BLOCK, CANDIDATE_BLOCK = 16_384, 8_192
#: Anchors multiplied at a time; bounds the score matrix of a task.
ANCHOR_TILE = 512
#: Matrices with a side of at most this length are multiplied directly.
DIRECT_SIDE = 32

LEAST = np.iinfo(np.int64).min


def direct_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The int64 product; through floating point where that holds every partial sum exactly."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices from seven products of their quarters, recursively.

    Odd sides are padded with zeros.  Sums that leave the int64 range wrap
    around and back, so the result is exact whenever it fits itself.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= DIRECT_SIDE:
        return direct_product(a, b)
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((a.shape[0], b.shape[1]), np.int64)
    out[:i, :l] = p1 + p4 - p5 + p7
    out[:i, l:] = p3 + p5
    out[i:, :l] = p2 + p4
    out[i:, l:] = p1 - p2 + p3 + p6
    return out[:m, :n]


def best_columns(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of each row's ``n`` highest allowed scores; the first column wins ties."""
    left = np.where(allowed, scores, LEAST)
    every = np.arange(len(left))
    rows, columns = [], []
    for _ in range(min(n, left.shape[1])):
        best = left.argmax(axis=1)
        found = left[every, best] > LEAST
        rows.append(every[found])
        columns.append(best[found])
        left[every, best] = LEAST
    return np.concatenate(rows or [every[:0]]), np.concatenate(columns or [every[:0]])


def in_blocks(anchors: DataFrame, candidates: DataFrame, by: list[str], sizes: tuple[int, int], search, schema: str) -> DataFrame:
    """Run ``search`` on every pair of an anchor block and a candidate block that agree in ``by``.

    ``sizes`` are the numbers of anchor and candidate blocks.
    """

    def dealt(rows: DataFrame, mine: str, blocks: int, other: str, copies: int) -> DataFrame:
        # New column ids keep the two sides of the cogroup apart.
        own = rows.toDF(*rows.columns).withColumn(mine, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        return own.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    left = dealt(anchors, "anchor_block", sizes[0], "candidate_block", sizes[1])
    right = dealt(candidates, "candidate_block", sizes[1], "anchor_block", sizes[0])
    pair = [*by, "anchor_block", "candidate_block"]
    return left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(search, schema)


def tiles(anchors: pa.Table, candidates: pa.Table):
    """Slices of the anchors with their scores against the candidates, which are sorted by ``vec_id``."""
    table = matrix(candidates["vector"]).astype(np.int64).T.copy()
    for start in range(0, len(anchors), ANCHOR_TILE):
        some = anchors.slice(start, ANCHOR_TILE)
        yield some, strassen(matrix(some["vector"]).astype(np.int64), table)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """For each anchor and each of its nearest positives, the nearest rows of other labels in a window below it.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``, an array of
    numbers; other columns are ignored.  Each component x counts as
    floor(``scale`` x), and a score is the inner product of these integers.
    ``is_anchor`` picks the anchors.  Positives are the ``positives`` other rows
    of the anchor's label with the highest scores.  Negatives have another label
    and a score between ``window`` percent of the positive's.

    Rows with a null label or vector, or with a null or non-finite component,
    take no part; zero vectors do.  Shorter vectors are filled with zeros.  Of
    rows that share a ``vec_id`` one counts, the least by label and vector.  A
    table whose scores could leave the 64-bit range is refused.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; ties go to the smaller id.  The
    work is anchors times rows, in blocks of bounded size.
    """
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "label", embedding.alias("embedding"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
    )
    one = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("r"))
    scaled = F.transform("r.embedding", lambda x: F.floor(x * float(scale)))
    rows = cut(one.select("vec_id", "r.label", "r.is_anchor", "r.embedding", scaled.alias("vector")))
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + (F.abs(x) * float(scale) + 1) * (F.abs(x) * float(scale) + 1))
    total, asked, width, largest = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector")), F.max(square)).first()
    if (largest or 0.0) * max(100, *window) >= 2.0**63:
        raise ValueError("scores of these vectors do not fit 64-bit integers; use a smaller scale")
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width or 0) - F.size("vector"))
    rows = rows.select("vec_id", "label", "is_anchor", F.concat("vector", zeros).alias("vector"))
    anchors = rows.where("is_anchor").drop("is_anchor")
    candidates = rows.drop("is_anchor")
    blocks = max(1, -(-asked // ANCHOR_BLOCK)), max(1, -(-total // CANDIDATE_BLOCK))

    near_schema = pa.schema([(name, pa.int64()) for name in ("anchor_id", "vec_id", "score")])
    below_schema = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "vec_id", "score")])

    def nearest_of_label(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        ids, out = candidates["vec_id"].to_numpy(), [near_schema.empty_table()]
        for some, scores in tiles(anchors, candidates) if len(anchors) and len(candidates) else []:
            own = some["vec_id"].to_numpy()
            at, column = best_columns(scores, own[:, None] != ids, positives)
            out.append(pa.table([own[at], ids[column], scores[at, column]], schema=near_schema))
        return pa.concat_tables(out)

    def in_window(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        ids, labels, out = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy(), [below_schema.empty_table()]
        for some, scores in tiles(anchors, candidates) if len(anchors) and len(candidates) else []:
            own, other = some["vec_id"].to_numpy(), some["label"].to_numpy()[:, None] != labels
            theirs = some["positives"].to_pylist()
            for nth in range(positives):
                have = np.array([i for i, p in enumerate(theirs) if len(p) > nth], np.int64)
                if len(have) == 0:
                    break
                positive = np.array([theirs[i][nth]["vec_id"] for i in have])
                score = np.array([theirs[i][nth]["score"] for i in have])[:, None]
                hundredfold = 100 * scores[have]
                allowed = other[have] & (hundredfold >= window[0] * score) & (hundredfold <= window[1] * score)
                at, column = best_columns(scores[have], allowed, negatives)
                out.append(pa.table([own[have][at], positive[at], ids[column], scores[have[at], column]], schema=below_schema))
        return pa.concat_tables(out)

    def top(lists: DataFrame, keys: list[str], n: int) -> DataFrame:
        best_first = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return lists.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)

    near = in_blocks(anchors, candidates, ["label"], blocks, nearest_of_label, "anchor_id long, vec_id long, score long")
    chosen = top(near, ["anchor_id"], positives).groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    chosen = cut(chosen)
    with_positives = anchors.join(chosen.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    below = in_blocks(with_positives, candidates, [], blocks, in_window, "anchor_id long, positive_id long, vec_id long, score long")
    scores = chosen.select("anchor_id", F.explode("positives").alias("p")).select("anchor_id", F.col("p.vec_id").alias("positive_id"), F.col("p.score").alias("positive_score"))
    return top(below, ["anchor_id", "positive_id"], negatives).join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
