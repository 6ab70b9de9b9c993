"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame; its result is
written and read again as the documents of the next one.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.language import fit_languages, in_known_languages
from plantline.llm.line_dedup import find_repeats, without_runs
from plantline.llm.near_dedup import near_duplicates
from plantline.llm.packing import pack_documents
from plantline.llm.storage import by_id, stored
from plantline.sources.tables import read_table

#: A document stays if at least this share of its letters is in learned languages.
LEAST_KNOWN = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and texts that no learned language accounts for.

    If no document is labelled, there is nothing to learn, and all texts with
    letters stay.  Null and empty texts go.  Repeated rows and extra columns stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return in_known_languages(docs, model, LEAST_KNOWN)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete passages that an earlier document has; documents with nothing else go.

    Only documents that change are moved.  Of those, rows that share a
    ``doc_id`` become one.  Null and empty texts and extra columns stay.
    """
    runs = find_repeats(docs)
    changed = stored(without_runs(docs, runs).select("doc_id", "text"), "changed-texts").where("trim(text) <> ''").dropDuplicates(["doc_id"])
    about = by_id(docs.drop("text", "n_chars"), runs, "left_semi").dropDuplicates(["doc_id"])
    shorter = about.join(changed, "doc_id").withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return by_id(docs, runs, "left_anti").unionByName(shorter)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Null and empty texts are no copies and stay, as do rows that share the
    ``doc_id`` of a kept document, and extra columns.
    """
    dropped = stored(near_duplicates(docs).where("not kept").select("doc_id"), "near-copies")
    return by_id(docs, dropped, "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every token of the remaining documents in a training sequence.

    A null text counts as empty: its only token is the one that ends a document.
    """
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_passages),
    ("near copies", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``; an empty table gives no sequences."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"stage-{name.replace(' ', '-')}")
    return docs
