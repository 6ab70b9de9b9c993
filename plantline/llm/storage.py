"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.session import fresh_dir, shared_dir

#: Up to this many document ids (about 50 bytes each in memory) are broadcast; beyond it Spark shuffles.
BROADCAST_IDS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    The returned frame no longer depends on the work that made it, so a lost
    executor costs a read and not a recomputation.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of a narrow table; Spark's cleaner can remove it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The documents with (``left_semi``) or without (``left_anti``) a row in ``ids``; texts are only shuffled for many ids.

    ``ids`` is read twice and should be stored.
    """
    ids = ids.select("doc_id")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)
