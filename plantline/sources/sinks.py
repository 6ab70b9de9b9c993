"""Writers: CSV extracts, Parquet tables and catalog tables.

Large outputs are written in parallel by every task.  Only report-sized
results (a handful of aggregated rows) are written as a single file.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Versions of each table that a load keeps, of those written by this run.
KEPT_VERSIONS = 2

#: Version folders that this run wrote, by table location, oldest first.
_written_versions: dict[str, list[str]] = defaultdict(list)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Header CSV written in parallel; padding inside values is kept."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_field(c: F.Column, data_type: T.DataType) -> F.Column:
    """One CSV field: text quoted with doubled inner quotes, numbers bare."""
    if isinstance(data_type, T.StringType):
        return F.when(c.isNull(), F.lit("")).otherwise(F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')))
    return F.coalesce(c.cast("string"), F.lit(""))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write Parquet and return a fresh read of it (a lineage cut)."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def create_database(spark: SparkSession, name: str, location: str, comment: str | None = None) -> None:
    """Create a catalog database at ``location`` if it does not exist."""
    ddl = f"CREATE DATABASE IF NOT EXISTS `{name}`"
    if comment:
        ddl += " COMMENT '" + comment.replace("'", "''") + "'"
    ddl += f" LOCATION '{location}'"
    spark.sql(ddl)


def replace_table(df: DataFrame, database: str, table: str, location: str, comment: str | None = None) -> DataFrame:
    """Store ``df`` as a new version of a Parquet catalog table, then switch the table to it.

    Each version has a folder of its own below ``location``, so results that
    still read the version before stay valid, and a load that fails part-way
    leaves the table as it was.  Older versions of the same run are removed;
    those of other runs are left to their owner.  Returns a read of the new
    version.
    """
    spark = df.sparkSession
    full = f"`{database}`.`{table}`"
    version = f"{location}/version-{uuid.uuid4().hex[:12]}"
    stored = write_parquet(df, version, "errorifexists")
    if spark.catalog.tableExists(f"{database}.{table}") and spark.table(f"{database}.{table}").schema == stored.schema:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{version}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {full}")  # an external table: its files stay
        spark.catalog.createTable(f"{database}.{table}", path=version, source="parquet")
    if comment:
        spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ('comment' = '" + comment.replace("'", "''") + "')")
    spark.catalog.refreshTable(f"{database}.{table}")
    written = _written_versions[location]
    written.append(version)
    while len(written) > KEPT_VERSIONS:
        oldest = spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
        oldest.getFileSystem(spark._jsc.hadoopConfiguration()).delete(oldest, True)
    return stored


def append_table(df: DataFrame, database: str, table: str, location: str, columns: dict[str, str] | None = None) -> None:
    """Append rows to a catalog table, which is created on the first call.

    ``columns`` maps names of ``df`` to names of the table; others keep theirs.
    Columns are matched by name and stored rows are never touched.
    """
    spark = df.sparkSession
    rows = df.withColumnsRenamed(columns or {})
    if not spark.catalog.tableExists(f"{database}.{table}"):
        replace_table(spark.createDataFrame([], rows.schema), database, table, location)
    stored = spark.table(f"{database}.{table}").columns
    if set(stored) != set(rows.columns):
        raise ValueError(f"columns {sorted(rows.columns)} do not match those of {database}.{table}: {sorted(stored)}")
    rows.select(*stored).write.insertInto(f"{database}.{table}")
