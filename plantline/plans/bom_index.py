"""Jobs of the bill-of-materials index over workbook scans.

Each job takes a ``SparkSession`` and the folder holding ``workbook_files``
and ``sheet_cells`` and returns a ``DataFrame``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators import bom as B
from plantline.operators import text_index as X
from plantline.session import code_mark, fresh_dir, input_mark, stored_once
from plantline.sources import sinks
from plantline.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

INDEX_PARTS = ("records", "classes", "headers", "scanned", "header_texts")

DEFAULT_SEARCH = "bracket"
DEFAULT_LOOKUP = "VT-"
DEFAULT_CODES = "A8-2792, VT-084841;QF-905\tA8-2792"


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "workbook_files"), read_table(spark, root, "sheet_cells")


def current_index(spark: SparkSession, root: str) -> B.BomIndex:
    """The index of the latest scan, stored once for each state of the tables and read by every search."""
    files, cells = _tables(spark, root)

    def build(folder: str) -> None:
        index = B.build_index(B.latest_scan(files), cells)
        for part in INDEX_PARTS:
            getattr(index, part).write.parquet(f"{folder}/{part}")

    folder = stored_once(spark, "bom-index", _state(spark, root), build)
    return B.BomIndex(*[spark.read.parquet(f"{folder}/{part}") for part in INDEX_PARTS])


def _state(spark: SparkSession, root: str) -> list[str]:
    mark = input_mark(spark, table_path(root, "workbook_files"), table_path(root, "sheet_cells"))
    return [root, mark, code_mark(B, X)]


def search_index(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Records in blocks, the lists of records by piece, and the header texts with the blocks of their sheet; stored once."""

    def build(folder: str) -> None:
        index = current_index(spark, root)
        X.in_blocks(index.records, ["file_path", "sheet_name", "row_no"]).write.partitionBy("block").parquet(f"{folder}/records")
        records = spark.read.parquet(f"{folder}/records")
        X.piece_lists(records, B.LOOKUP_FIELDS).write.parquet(f"{folder}/pieces")
        blocks = records.select(*B.SHEET_KEYS, "block").distinct()
        index.header_texts.join(blocks, B.SHEET_KEYS).write.parquet(f"{folder}/texts")

    folder = stored_once(spark, "bom-search", _state(spark, root), build)
    records, pieces, texts = (spark.read.parquet(f"{folder}/{part}") for part in ("records", "pieces", "texts"))
    return records, pieces, texts


def scan_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks of the latest scan with sheet and cell counts and read errors."""
    files, cells = _tables(spark, root)
    return B.scan_workbooks(B.latest_scan(files), cells)


def detect_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header row and field columns of every sheet of the latest scan."""
    return current_index(spark, root).headers.select("file_path", "sheet_name", "header_row", "col_no", "field")


def extract_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed BOM records under each detected header."""
    return current_index(spark, root).records.select(*B.RECORD_COLUMNS)


def classify_files(spark: SparkSession, root: str) -> DataFrame:
    """Class of every workbook of the latest scan."""
    return current_index(spark, root).classes.select("file_path", "file_class", "line_sheets", "header_sheets")


def skip_unrelated(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks kept for BOM indexing and why."""
    files, cells = _tables(spark, root)
    index = current_index(spark, root)
    return B.skip_unrelated(index.scanned, B.version_cells(B.latest_scan(files), cells), index.headers)


def write_index(index: B.BomIndex, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write records and class rows as a new index version; return fresh reads."""
    records = sinks.write_parquet(index.records, f"{out_dir}/records")
    classes = sinks.write_parquet(index.classes, f"{out_dir}/classes")
    sinks.write_parquet(index.header_texts, f"{out_dir}/header_texts")
    return records, classes


def bom_index_build(spark: SparkSession, root: str) -> DataFrame:
    """Index the latest scan: store records and classes, export the records as CSV."""
    records = current_index(spark, root).records.drop("modified_at")
    sinks.write_csv(records, f"{fresh_dir(spark, 'bom-index')}/export_csv")
    return records


def store_cells(files: DataFrame, cells: DataFrame, path: str) -> DataFrame:
    """Store cells in one folder per scan, that of the scan which first saw their workbook version.

    A decoder that only reads new and changed files appends to this layout by
    itself: what it decodes for a scan is that scan's folder.
    """
    identities = files.groupBy("file_path", "size_bytes", "modified_at").agg(F.min("scan_no").alias("first_scan"))
    first_seen = identities.select("file_path", "modified_at", "first_scan").distinct()
    cells.join(first_seen, ["file_path", "modified_at"]).write.partitionBy("first_scan").parquet(path)
    return cells.sparkSession.read.parquet(path)


def refresh_index(old_records: DataFrame, old_classes: DataFrame, old_texts: DataFrame, old_manifest: DataFrame, new_manifest: DataFrame, cells: DataFrame) -> tuple[B.BomIndex, dict]:
    """Reuse the index of unchanged files and index only new or changed ones.

    A file's identity is path, size and modification time.  Unchanged files
    keep their records and class; paths missing from the new manifest
    disappear.  ``cells`` should hold the cells of new and changed files only;
    others are left out.
    """
    ident = ["file_path", "size_bytes", "modified_at"]
    old_ids = old_manifest.select(*ident).distinct()
    new_ids = new_manifest.select(*ident, "read_error")
    kept = new_ids.join(old_ids, ident, "left_semi")
    todo = new_manifest.join(old_ids, ident, "left_anti")
    fresh = B.build_index(todo, cells)
    kept_versions = kept.select("file_path", "modified_at")
    records = old_records.join(kept_versions, ["file_path", "modified_at"], "left_semi").unionByName(fresh.records)
    classes = old_classes.join(kept_versions, ["file_path", "modified_at"], "left_semi").unionByName(fresh.classes)
    texts = old_texts.join(kept_versions, ["file_path", "modified_at"], "left_semi").unionByName(fresh.header_texts)
    old_paths = old_manifest.filter(B.is_workbook(F.col("file_path"))).select("file_path").distinct()
    new_paths = new_manifest.filter(B.is_workbook(F.col("file_path"))).select("file_path").distinct()
    todo_books = todo.filter(B.is_workbook(F.col("file_path"))).select("file_path").distinct()
    counts = {
        "kept": kept.filter(B.is_workbook(F.col("file_path"))).select("file_path").distinct().count(),
        "replaced": todo_books.join(old_paths, "file_path", "left_semi").count(),
        "added": todo_books.join(old_paths, "file_path", "left_anti").count(),
        "removed": old_paths.join(new_paths, "file_path", "left_anti").count(),
    }
    return B.BomIndex(records, classes, fresh.headers, fresh.scanned, texts), counts


def bom_index_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Index scan 1, then refresh it for scan 2 as a new index version."""
    files, cells = _tables(spark, root)
    first = files.filter(F.col("scan_no") == 1)
    second = files.filter(F.col("scan_no") == 2)
    base = fresh_dir(spark, "bom-index")
    cells = store_cells(files, cells, f"{base}/cells")
    old_records, old_classes = write_index(B.build_index(first, cells.where("first_scan = 1")), f"{base}/v1")
    old_texts = spark.read.parquet(f"{base}/v1/header_texts")
    index, counts = refresh_index(old_records, old_classes, old_texts, first, second, cells.where("first_scan = 2"))
    log.info("index refresh: %s", counts)
    records, _ = write_index(index, f"{base}/v2")
    return records.drop("modified_at")


def bom_where_used(spark: SparkSession, root: str, items: list[str] | None = None) -> DataFrame:
    """Where each item number is used, with its quantities; all items by default."""
    return B.where_used(current_index(spark, root).records, items)


def bom_item_master(spark: SparkSession, root: str) -> DataFrame:
    """One entry per item number with the names and units in use; conflicting ones are marked."""
    return B.item_master(current_index(spark, root).records)


def bom_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Items added, removed or changed in quantity in each workbook since the scan before the latest."""
    files, cells = _tables(spark, root)
    latest = B.latest_scan(files)
    earlier = files.join(F.broadcast(latest.select("scan_no").distinct().withColumnRenamed("scan_no", "_last")), F.col("scan_no") < F.col("_last"))
    before = B.latest_scan(earlier.drop("_last"))
    unread = latest.unionByName(before).filter(F.col("read_error").isNotNull()).select("file_path").distinct()
    old, new = (B.build_index(scan, cells).records.join(unread, "file_path", "left_anti") for scan in (before, latest))
    return B.changed_items(old, new)


def bom_search(spark: SparkSession, root: str, q: str = DEFAULT_SEARCH) -> DataFrame:
    """Free-text search over the current index; only records that may match are read."""
    records, pieces, texts = search_index(spark, root)
    likely = X.likely_records(records, pieces, q.strip().lower())
    return B.search(records, texts, q, likely).select("file_path", "sheet_name", "row_no", "item_number", "bom_number", "product_name")


def quick_lookup(spark: SparkSession, root: str, value: str = DEFAULT_LOOKUP, mode: str = "contains") -> DataFrame:
    """A value anywhere in the records, or exactly by item or BOM number; only records that may match are read."""
    records, pieces, _ = search_index(spark, root)
    likely = X.likely_records(records, pieces, value.strip().lower())
    return B.quick_lookup(likely, value, mode).select("file_path", "sheet_name", "row_no", "item_number", "bom_number")


def batch_find(spark: SparkSession, root: str, text: str = DEFAULT_CODES) -> DataFrame:
    """A pasted list of codes looked up at once, misses reported."""
    return B.batch_find(current_index(spark, root).records, text)


def filter_records(spark: SparkSession, root: str, classes=None, fractional: bool = False, parse_error: bool = False, item_number=None, bom_number=None) -> DataFrame:
    """Records passing the given filters (all records when none is given)."""
    records = current_index(spark, root).records
    kept = B.filter_records(records, classes, fractional, parse_error, item_number, bom_number)
    return kept.select("file_path", "sheet_name", "row_no", "quantity_raw", "quantity", "file_class")
