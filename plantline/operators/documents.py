"""Assembling page texts into documents and exporting them.

A document's pages are gathered into one row, so the largest unit handled
by one task is one document, never a whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_SEPARATOR = "\n\n"
FORMATS = ("txt", "md", "json", "html", "word-html")

# HTML special characters and their entities, replaced in this order.
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")]


def assemble_documents(pages: DataFrame) -> DataFrame:
    """Join each document's non-empty pages in page order with a blank line.

    ``pages`` has ``doc_id, page_no, source, text``.  Pages that are NULL or
    only white space are dropped; ties in page number are ordered by text.
    ``source`` is the value of the document's first page (empty or not).
    """
    blank = F.col("text").isNull() | F.col("text").rlike(r"^\s*$")
    agg = pages.groupBy("doc_id").agg(
        F.min(F.struct("page_no", "source")).alias("_first"),
        F.array_sort(F.collect_list(F.when(~blank, F.struct("page_no", "text")))).alias("_pages"),
    )
    return agg.filter(F.size("_pages") > 0).select(
        "doc_id",
        F.col("_first.source").alias("source"),
        F.size("_pages").cast("int").alias("pages"),
        F.array_join(F.transform("_pages", lambda p: p["text"]), PAGE_SEPARATOR).alias("text"),
    )


def escape_html(c: Column) -> Column:
    for ch, entity in HTML_ESCAPES:
        c = F.replace(c, F.lit(ch), F.lit(entity))
    return c


def render(docs: DataFrame, fmt: str, as_of: str | None = None) -> DataFrame:
    """One rendered string per document in ``txt``, ``md``, ``json``, ``html`` or ``word-html``.

    json is ``{source, timestamp, payload}`` with the given timestamp; the two
    HTML forms escape special characters, and word-html turns line breaks
    into ``<br>``.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    text = F.col("text")
    if fmt in ("txt", "md"):
        content = text
    elif fmt == "json":
        content = F.to_json(F.struct(F.col("source"), F.lit(as_of).alias("timestamp"), text.alias("payload")))
    elif fmt == "html":
        content = F.concat(
            F.lit("<!DOCTYPE html><html><head><meta charset=\"utf-8\"></head><body><pre>"),
            escape_html(text),
            F.lit("</pre></body></html>"),
        )
    else:
        body = F.regexp_replace(escape_html(text), r"\r?\n", "<br>")
        content = F.concat(F.lit("<html><head><meta charset=\"utf-8\"></head><body>"), body, F.lit("</body></html>"))
    return docs.select("doc_id", F.lit(fmt).alias("format"), content.alias("content"))


def export_documents(docs: DataFrame, path: str, fmt: str, as_of: str | None = None) -> None:
    """Write every document in ``fmt`` as a text file of its own, in the folder ``<path>/doc_id=<id>``.

    Meant for a selection of documents; :func:`export_table` writes whole
    collections.  ``path`` must not exist yet.
    """
    render(docs, fmt, as_of).select("doc_id", "content").write.partitionBy("doc_id").text(path)


def export_table(docs: DataFrame, path: str, formats: tuple[str, ...] = FORMATS, as_of: str | None = None) -> DataFrame:
    """Write every document in each of ``formats``, many to a Parquet file, and read them back.

    One row per document and format with the rendered ``content``; readers that
    want one format read only its folder.  ``path`` must not exist yet.
    """
    rendered = [render(docs, fmt, as_of) for fmt in formats]
    reduce(DataFrame.unionByName, rendered).write.partitionBy("format").parquet(path)
    return docs.sparkSession.read.parquet(path)
