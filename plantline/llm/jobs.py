"""Corpus jobs over the tables of one folder; each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.exact_dedup import exact_duplicates
from plantline.llm.language import fit_languages, identify_languages
from plantline.llm.line_dedup import remove_repeated_lines
from plantline.llm.mixing import mix_sources
from plantline.llm.near_dedup import near_duplicates
from plantline.llm.nearest import nearest_vectors
from plantline.llm.packing import pack_documents
from plantline.llm.sentencepieces import decode, encode
from plantline.llm.sharding import assign_shards
from plantline.llm.token_counts import count_tokens
from plantline.llm.url_rules import judge_urls
from plantline.sources.tables import read_table

#: Number of training shards the corpus is written to.
SHARDS = 24

#: Tokens that the short context window holds.
SHORT_CONTEXT = 512

#: URL rules of the crawl, by host and path prefix.
CRAWL_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]

#: Weights of the sources at the start and at the end of training, taken in turn; their means are 5, 2 and 1.
CURRICULUM = [(6, 4), (2, 2), (0, 2)]


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in a training shard by language, source and size."""
    docs = read_table(spark, root, "documents")
    dimensions = {"lang": F.col("lang"), "source": F.col("source"), "bytes": F.octet_length("text")}
    return assign_shards(docs, SHARDS, dimensions).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Mark the documents whose text another document repeats exactly."""
    return exact_duplicates(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page by the crawl's URL rules."""
    rules = spark.createDataFrame(CRAWL_RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, root, "pages"), rules)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the short context window."""
    counted = count_tokens(read_table(spark, root, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SHORT_CONTEXT)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_documents(read_table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), width=4)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document, learning from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Delete passages that earlier documents already have from every document."""
    return remove_repeated_lines(read_table(spark, root, "documents"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and the checksum of the text they decode to."""
    decoded = decode(encode(read_table(spark, root, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.crc32("text").alias("decoded_crc32"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the training mix reads, in training order."""
    return mix_sources(read_table(spark, root, "documents"), CURRICULUM)
