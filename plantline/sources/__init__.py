"""Readers and writers."""

from plantline.sources.tables import (
    RAW_READING_COLUMNS,
    RAW_READINGS_SCHEMA,
    conform,
    import_readings_csv,
    read_csv,
    read_readings,
    read_table,
    require_columns,
    table_path,
)

__all__ = [
    "RAW_READING_COLUMNS",
    "RAW_READINGS_SCHEMA",
    "conform",
    "import_readings_csv",
    "read_csv",
    "read_readings",
    "read_table",
    "require_columns",
    "table_path",
]
