"""Exact quantiles and running totals that scale with the number of rows and with common values.

Values are counted first, so a value that fills a third of the table is one
row.  Running totals over the counts then place the two order statistics
around ``(n - 1) p`` of each group.  The totals are taken within range
partitions and shifted by the sums of the partitions before, so no task holds a
whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.session import shared_dir


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probabilities: list[float]) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group (NULL values ignored).

    Returns one row per group with a column ``q_<i>`` per probability, the
    value at position ``(n - 1) p`` of the group's sorted values.
    """
    spark = df.sparkSession
    shared_dir(spark)
    # As fields of a struct, NULL groups equal each other.
    counts = (
        df.select(F.struct(F.lit(0).alias("_0"), *groups).alias("_g"), F.col(value).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy("_g", "_v")
        .agg(F.count("*").alias("_n"))
    )
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(n, "_g", "_v").withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_g", "_part").agg(F.sum("_n").alias("_sum"))
    earlier = F.sum("_sum").over(Window.partitionBy("_g").orderBy("_part")) - F.col("_sum")
    offsets = totals.select("_g", "_part", earlier.alias("_before"), F.sum("_sum").over(Window.partitionBy("_g")).alias("_rows"))
    within = F.sum("_n").over(Window.partitionBy("_g", "_part").orderBy("_v"))
    # Sorted from 0, a value takes the places from _from up to, not including, _to.
    placed = ranged.withColumn("_to", within).join(offsets, ["_g", "_part"]).withColumn("_to", F.col("_to") + F.col("_before"))

    def at(place: F.Column) -> F.Column:
        return F.max(F.when((place >= F.col("_to") - F.col("_n")) & (place < F.col("_to")), F.col("_v")))

    found = []
    for i, p in enumerate(probabilities):
        place = (F.col("_rows") - 1) * F.lit(float(p))
        found += [at(F.floor(place)).alias(f"_low{i}"), at(F.ceil(place)).alias(f"_high{i}"), F.max(place - F.floor(place)).alias(f"_share{i}")]
    quantiles = [
        (F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * F.col(f"_share{i}")).alias(f"q_{i}") for i in range(len(probabilities))
    ]
    return placed.groupBy("_g").agg(*found).select(*[F.col("_g")[g].alias(g) for g in groups], *quantiles)


def exact_percentiles(df: DataFrame, cols: list[str], probabilities: list[float]) -> dict[str, list[float | None]]:
    """Quantiles of each column's non-NULL values; NULLs for a column without values."""
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in cols])).alias("c"))
    rows = exact_quantiles(stacked.select("c.*"), ["name"], "value", probabilities).collect()
    found = {r["name"]: [r[f"q_{i}"] for i in range(len(probabilities))] for r in rows}
    return {c: found.get(c, [None] * len(probabilities)) for c in cols}


def running_totals(df: DataFrame, order: list[Column], cols: list[str]) -> DataFrame:
    """Add ``cum_<c>``: totals of ``cols`` over the rows up to and including each row in the given order.

    The order should be unique.  Rows are range-partitioned and checkpointed,
    each partition sums its own, and the totals of the partitions before it, one
    row per partition, are broadcast back.
    """
    shared_dir(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = local.select("*", *[F.sum(c).over(within).alias(f"_cum_{c}") for c in cols])
    totals = local.groupBy("_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in cols])
    return summed.join(F.broadcast(offsets), "_part").select(
        *df.columns, *[(F.col(f"_cum_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in cols]
    )
