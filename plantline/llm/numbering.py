"""Gapless numbers within groups, without a window that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm.storage import cut

#: Rows that one window partition numbers, about.
ROWS_PER_WINDOW = 50_000


def number_in_group(rows: DataFrame, total: int, group: str, keys: list[str]) -> DataFrame:
    """Add ``nth``, the number from 0 of each row within its ``group``.

    ``total`` is the row count of ``rows``.  Each group is dealt by the hash of
    ``keys`` to parts that are numbered separately and shifted by the counts of
    the parts before them, so a group may hold most of the rows.
    """
    parts = max(1, -(-total // ROWS_PER_WINDOW))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(parts)))
    counts = dealt.groupBy(group, "_part").count()
    before = F.sum("count").over(Window.partitionBy(group).orderBy("_part")) - F.col("count")
    starts = counts.select(group, "_part", before.alias("_start"))
    nth = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*keys)) - 1
    return dealt.withColumn("nth", nth).join(starts, [group, "_part"]).withColumn("nth", F.col("nth") + F.col("_start")).drop("_part", "_start")


def number_in_order(rows: DataFrame, group: str, keys: list[str]) -> DataFrame:
    """Add ``nth``, each row's number from 0 in the order of ``keys`` within its ``group``, and ``of``, the group's row count.

    Rows are split by ranges of ``group`` and ``keys``, numbered within each
    range and shifted by the counts of the ranges before, so a group may hold
    most of the rows.  ``rows`` should be cheap to read twice: the range bounds
    come from a sample.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut(rows.repartitionByRange(parts, group, *keys).withColumn("_range", F.spark_partition_id()))
    counts = ranged.groupBy(group, "_range").count()
    whole = Window.partitionBy(group)
    before = F.sum("count").over(whole.orderBy("_range")) - F.col("count")
    starts = counts.select(group, "_range", before.alias("_start"), F.sum("count").over(whole).alias("of"))
    nth = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*keys)) - 1
    return ranged.withColumn("nth", nth).join(starts, [group, "_range"]).withColumn("nth", F.col("nth") + F.col("_start")).drop("_range", "_start")
