"""Substring search over many records through an index of three-letter pieces.

A record can only contain a text if it has all of the text's pieces, so a search
reads the lists of those few pieces, keeps the records that are on all of them,
and leaves the caller to check just these.  Records are stored in numbered
blocks; blocks without a candidate are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.operators.warehouse import surrogate_keys

PIECE = 3
#: Records of one stored block.
BLOCK_ROWS = 100_000


def in_blocks(records: DataFrame, order_by: list[str]) -> DataFrame:
    """Add ``record_no``, numbered from 1 in the given order, and its ``block``."""
    numbered = surrogate_keys(records, order_by, "record_no")
    return numbered.withColumn("block", F.expr(f"record_no div {BLOCK_ROWS}").cast("int"))


def pieces(text: Column) -> Column:
    """The distinct pieces of a text in lower case."""
    starts = F.when(F.length(text) >= PIECE, F.sequence(F.lit(1), F.length(text) - PIECE + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(F.lower(text), i, F.lit(PIECE))))


def piece_lists(records: DataFrame, fields: list[str]) -> DataFrame:
    """``piece``, ``block`` and ``record_no`` for every piece in one of the ``fields``; records that share a piece lie together."""
    # A line feed keeps the fields apart; pieces across it are never looked up.
    every = F.concat_ws("\n", *fields)
    lists = records.select("block", "record_no", F.explode(pieces(every)).alias("piece"))
    return lists.repartitionByRange("piece", "record_no").sortWithinPartitions("piece", "record_no")


def likely_records(records: DataFrame, lists: DataFrame, needle: str) -> DataFrame:
    """The records whose indexed fields may contain ``needle`` (in lower case); all of them if it is shorter than a piece.

    One number per block with a candidate reaches the driver.
    """
    wanted = sorted({needle[i : i + PIECE] for i in range(len(needle) - PIECE + 1)})
    if not wanted or "\n" in needle:
        return records
    on_all = lists.where(F.col("piece").isin(wanted)).groupBy("block", "record_no").count().where(F.col("count") == len(wanted))
    blocks = [r.block for r in on_all.select("block").distinct().collect()]
    return records.where(F.col("block").isin(blocks) if blocks else F.lit(False)).join(on_all, ["block", "record_no"], "left_semi")
