"""Tables that keep their earlier loads: list the stored versions, read one, retire one.

Each load has a folder of its own.  A version exists once its row is in the list
of loads, which is written last, so a load that breaks off leaves none behind.
Numbers count the loads from 1 and are never used again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOADS = "version int, rows long, loaded_at timestamp_ntz, folder string"

#: Folders of the versions that this run stored, by location and number.
_stored_here: dict[tuple[str, int], str] = {}


def _files(spark: SparkSession, path: str):
    """Hadoop's path and the file system that holds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows stored at ``path``, none if nothing was stored yet."""
    where, files = _files(spark, path)
    return spark.read.schema(schema).parquet(path) if files.exists(where) else spark.createDataFrame([], schema)


def _listed(spark: SparkSession, location: str) -> DataFrame:
    retired = _read(spark, f"{location}/retired", "version int")
    return _read(spark, f"{location}/loads", LOADS).join(retired, "version", "left_anti")


def newest(spark: SparkSession, location: str) -> tuple[int, dt.datetime | None]:
    """Number and load time of the current version; 0 and None before the first load."""
    last = _listed(spark, location).agg(F.max(F.struct("version", "loaded_at")).alias("v")).first().v
    return (last.version, last.loaded_at) if last else (0, None)


def add_version(rows: DataFrame, location: str, loaded_at: dt.datetime) -> int:
    """Store ``rows`` as the new current version and return its number; earlier versions stay."""
    spark = rows.sparkSession
    version = newest(spark, location)[0] + 1
    folder = f"{location}/version-{version}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(folder)
    _stored_here[location, version] = folder
    entry = (version, spark.read.parquet(folder).count(), loaded_at, folder)
    spark.createDataFrame([entry], LOADS).coalesce(1).write.mode("append").parquet(f"{location}/loads")
    return version


def read_version(spark: SparkSession, location: str, version: int | None = None) -> DataFrame:
    """The rows of a listed version, by default the current one."""
    wanted = newest(spark, location)[0] if version is None else version
    found = _listed(spark, location).where(F.col("version") == wanted).first()
    if found is None:
        raise ValueError(f"{location} has no version {wanted}")
    return spark.read.parquet(found.folder)


def version_history(spark: SparkSession, location: str) -> DataFrame:
    """``version``, ``rows``, ``loaded_at`` and ``is_current`` of every listed version."""
    current = F.col("version") == F.lit(newest(spark, location)[0])
    return _listed(spark, location).select("version", "rows", "loaded_at", current.alias("is_current"))


def retire_version(spark: SparkSession, location: str, version: int) -> str | None:
    """Take an earlier version off the list and free its storage; the current one is refused.

    Only folders that this run stored are removed.  That of another run's
    version is returned instead, for its owner to remove.
    """
    found = _listed(spark, location).where(F.col("version") == version).first()
    if found is None:
        raise ValueError(f"{location} has no version {version}")
    if version == newest(spark, location)[0]:
        raise ValueError(f"version {version} of {location} is the current one and can't be retired")
    spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("append").parquet(f"{location}/retired")
    own = _stored_here.pop((location, version), None)
    if own is None:
        return found.folder
    where, files = _files(spark, own)
    files.delete(where, True)
    return None
