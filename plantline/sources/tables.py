"""Table readers.

Every reader returns a lazy ``DataFrame``; column selection and filters added
later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of raw machine readings: the 14 source columns, in order.
RAW_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quality_type", T.StringType()),
        T.StructField("air_temp_k", T.DoubleType()),
        T.StructField("process_temp_k", T.DoubleType()),
        T.StructField("rotational_speed_rpm", T.LongType()),
        T.StructField("torque_nm", T.DoubleType()),
        T.StructField("tool_wear_min", T.LongType()),
        T.StructField("machine_failure", T.LongType()),
        T.StructField("failure_twf", T.LongType()),
        T.StructField("failure_hdf", T.LongType()),
        T.StructField("failure_pwf", T.LongType()),
        T.StructField("failure_osf", T.LongType()),
        T.StructField("failure_rnf", T.LongType()),
    ]
)
RAW_READING_COLUMNS = [f.name for f in RAW_READINGS_SCHEMA.fields]

# Raw CSV headers of the original readings file and their snake_case names.
READING_HEADER_NAMES = {
    "UDI": "record_id",
    "Product ID": "product_id",
    "Type": "quality_type",
    "Air temperature [K]": "air_temp_k",
    "Process temperature [K]": "process_temp_k",
    "Rotational speed [rpm]": "rotational_speed_rpm",
    "Torque [Nm]": "torque_nm",
    "Tool wear [min]": "tool_wear_min",
    "Machine failure": "machine_failure",
    "TWF": "failure_twf",
    "HDF": "failure_hdf",
    "PWF": "failure_pwf",
    "OSF": "failure_osf",
    "RNF": "failure_rnf",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read one Parquet table of a table folder, optionally only some columns."""
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_stored_table(spark: SparkSession, database: str, table: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read a catalog table by its name, optionally only some columns."""
    df = spark.table(f"`{database}`.`{table}`")
    return df if columns is None else df.select(*columns)


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select ``names`` from ``df``; fail when one is missing.

    A column is found under its exact name or, failing that, under a name
    equal to it ignoring case.  The result carries the requested names.
    """
    by_lower = {c.lower(): c for c in df.columns}
    picked = []
    missing = []
    for name in names:
        if name in df.columns:
            picked.append(F.col(f"`{name}`"))
        elif name.lower() in by_lower:
            picked.append(F.col(f"`{by_lower[name.lower()]}`").alias(name))
        else:
            missing.append(name)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.select(*picked)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Require the schema's columns, cast them to its types and turn NaN into NULL."""
    df = require_columns(df, [f.name for f in schema.fields])
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_readings(spark: SparkSession, root: str, table: str = "machine_readings") -> DataFrame:
    """Raw machine readings with the declared 14-column schema.

    Fails when a required column is missing.  Floating NaN becomes NULL so
    that comparisons such as ``air_temp_k > 0`` treat it as missing.
    """
    return conform(read_table(spark, root, table), RAW_READINGS_SCHEMA)


def _fitting(name: str, field: T.StructField) -> F.Column:
    """The text column ``name`` in the field's type; a value that doesn't fit stops the read."""
    value = F.col(f"`{name}`")
    message = F.concat(F.lit(f"{field.name} can't hold the value "), value)
    return F.coalesce(value.try_cast(field.dataType), F.when(value.isNotNull(), F.raise_error(message).cast(field.dataType))).alias(field.name)


def import_readings_csv(spark: SparkSession, deliveries: list[str], path: str) -> DataFrame:
    """Store delivered CSV readings as Parquet at ``path``, all or none, and read them back.

    Each delivery is a comma-separated file, or a folder of such files with one
    header.  Columns are found by their header, whatever its case and order,
    under the names of ``READING_HEADER_NAMES`` or their own; others are ignored.
    An empty field is a null, a quoted empty one an empty text, and text is kept
    verbatim.  A missing column or a value that doesn't fit its type raises an
    error, and nothing is stored.
    """
    known = {header.lower(): name for header, name in READING_HEADER_NAMES.items()}
    parts = []
    for delivery in deliveries:
        raw = read_csv(spark, delivery, as_text=True)
        found = {known.get(c.strip().lower(), c.strip().lower()): c for c in raw.columns}
        missing = [name for name in RAW_READING_COLUMNS if name not in found]
        if missing:
            raise ValueError(f"{delivery} lacks the columns {', '.join(missing)}")
        parts.append(raw.select(*[_fitting(found[f.name], f) for f in RAW_READINGS_SCHEMA.fields]))
    reduce(DataFrame.unionByName, parts).write.parquet(path)
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, as_text: bool = False) -> DataFrame:
    """A header CSV with types from ``schema``, all text if ``as_text``, or else inferred; white space in values is kept."""
    reader = spark.read.option("header", True).option("escape", '"')
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if schema is not None:
        return reader.schema(schema).csv(path)
    if as_text:
        # A null marker that no text uses; with the usual one, quoted empty fields would be nulls too.
        return reader.option("nullValue", "\x00").csv(path)
    return reader.option("inferSchema", True).csv(path)
