"""Shards of near-equal row counts cut from a Hilbert curve over document metadata.

Documents that agree in several metadata dimensions lie close together on the
curve, so each shard covers a small box of every dimension and readers that
filter on any of them can skip whole files.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.llm.numbering import number_in_group
from plantline.operators.stats import running_totals


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """Position of a grid point on the Hilbert curve (Skilling's transform)."""
    x, top = list(point), 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            if x[i] & q:
                x[0] ^= q - 1
            else:
                swap = (x[0] ^ x[i]) & (q - 1)
                x[0] ^= swap
                x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = 0, top
    while q > 1:
        if x[-1] & q:
            flip ^= q - 1
        q >>= 1
    index = 0
    for bit in reversed(range(bits)):
        for value in x:
            index = index << 1 | ((value ^ flip) >> bit & 1)
    return index


def curve_table(spark: SparkSession, dimensions: int, bits: int) -> DataFrame:
    """``cell`` (grid coordinates as one number) and ``h`` (its place on the curve)."""
    rows = []
    for point in product(range(1 << bits), repeat=dimensions):
        cell = sum(v << bits * i for i, v in enumerate(point))
        rows.append((cell, hilbert_index(point, bits)))
    return spark.createDataFrame(rows, "cell int, h int")


def _cuts(values: DataFrame, parts: int) -> list:
    """At most ``parts - 1`` distinct cut points that split the non-null values of the one column evenly."""
    counts = values.toDF("value").where(F.col("value").isNotNull()).groupBy("value").count()
    placed = running_totals(counts, [F.col("value")], ["count"])
    total = placed.agg(F.max("cum_count")).first()[0] or 0
    # Sorted from 0, a value takes the places from cum_count - count up to, not including, cum_count.
    places = F.array(*[F.lit(total * i // parts) for i in range(1, parts)])
    cut = F.exists(places, lambda at: (at >= F.col("cum_count") - F.col("count")) & (at < F.col("cum_count")))
    return sorted(r[0] for r in placed.where(cut).select("value").collect())


def assign_shards(docs: DataFrame, shards: int, dimensions: dict[str, Column], bits: int = 4) -> DataFrame:
    """Give every row of ``docs`` a shard; shard row counts differ by one at most.

    ``dimensions`` maps names to expressions over ``docs``, numbers or short
    strings.  Each is quantised to ``2**bits`` steps at the exact quantiles of
    all rows; a null lies in the first step.  Rows follow the curve, then
    ``doc_id``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8; a null text
    has none), ``text_crc32`` (unsigned, 0 for a null or empty text), ``shard``
    and ``slot``, the gapless position in the shard from 0.  With fewer rows
    than shards the shards hold one row or none.  Repeated rows get a slot each.
    """
    spark = docs.sparkSession
    total = docs.count()
    names = list(dimensions)
    measured = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        *[expr.alias(f"dim{i}") for i, expr in enumerate(dimensions.values())],
    )

    cell = F.lit(0)
    for i in range(len(names)):
        steps = [(F.col(f"dim{i}") >= F.lit(v)).cast("int") for v in _cuts(measured.select(f"dim{i}"), 1 << bits)]
        step = F.coalesce(sum(steps, F.lit(0)), F.lit(0))
        cell = cell + F.shiftleft(step, bits * i)

    placed = measured.select("doc_id", "size", "text_crc32", cell.cast("int").alias("cell")).join(
        F.broadcast(curve_table(spark, len(names), bits)), "cell"
    )
    before = F.sum("count").over(Window.orderBy("h")) - F.col("count")
    starts = placed.groupBy("h").count().select("h", before.alias("cell_start"))
    place = F.col("cell_start") + F.col("nth")
    # Shard s holds the places from ceil(s * total / shards) on.
    shard = F.expr(f"(place * {shards}) div {max(1, total)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        number_in_group(placed, total, "h", ["doc_id"])
        .join(F.broadcast(starts), "h")
        .withColumn("place", place)
        .withColumn("shard", shard)
        .select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).cast("long").alias("slot"))
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents as one folder per shard, each in slot order.

    ``path`` must not exist yet.  ``doc_id`` has to be unique.
    """
    (
        docs.join(assignment.select("doc_id", "shard", "slot"), "doc_id")
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
