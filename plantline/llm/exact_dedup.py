"""Exact duplicates: group texts by a 128-bit digest, then confirm equality on the bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.llm.storage import cut

#: Up to this many repeated digests (about 60 bytes each in memory) are broadcast; beyond it Spark shuffles.
BROADCAST_DIGESTS = 1_000_000


def md5_bytes(text: Column) -> Column:
    """The 16 bytes of the text's MD5 digest."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, keep: str = "largest", digest=md5_bytes) -> DataFrame:
    """One row per document with the document that stands for its text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty, so null and empty texts form one group.  ``keep``
    names which ``doc_id`` of a group stays: ``largest`` or ``smallest``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  An empty table gives an empty result.

    Texts with a digest of their own are settled from the digests alone.  Only
    texts whose digest repeats are shuffled, and they are grouped by their
    bytes, so two texts that share a digest never merge.
    """
    pick = {"largest": F.max, "smallest": F.min}[keep]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", digest(F.col("text")))

    repeated = cut(rows.groupBy("digest").count().where("count > 1").select("digest"))
    if repeated.count() <= BROADCAST_DIGESTS:
        repeated = F.broadcast(repeated)
    groups = (
        rows.join(repeated, "digest", "left_semi")
        .groupBy("digest", "text")
        .agg(F.count("*").alias("group_size"), pick("doc_id").alias("keep_id"))
        .select("digest", F.sha2("text", 256).alias("text_sha256"), "group_size", "keep_id")
    )
    marks = rows.select("doc_id", "digest", F.sha2("text", 256).alias("text_sha256"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return marks.join(groups, ["digest", "text_sha256"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"),
        "text_sha256",
    )
