"""Session helpers: local sessions for tests and scripts, shared work folders.

Jobs that materialise intermediate tables (to cut lineage or to publish a
table) write below the shared folder the cluster names in
``spark.checkpoint.dir``.  Nothing here falls back to a machine-local folder:
if the setting is missing the caller has to provide one.
"""

from __future__ import annotations

import hashlib
import inspect
import uuid
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

LOCAL_DEFAULTS = {
    "spark.driver.memory": "8g",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app_name: str = "plantline", cores: str = "*", checkpoint_dir: str | None = None) -> SparkSession:
    """A ``local[cores]`` session with settings sized for a single machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in LOCAL_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not shared_dir_or_none(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def shared_dir_or_none(spark: SparkSession) -> str | None:
    """The shared folder configured for checkpoints, or ``None``."""
    try:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    active = spark.sparkContext.getCheckpointDir()
    return active.rstrip("/") if active else None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when unset."""
    base = shared_dir_or_none(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/plantline/{name}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, name: str, *identity: str) -> str:
    """A folder below the shared folder that is the same for the same identity.

    Re-running a job with the same identity (for example the same input
    folder) writes to the same place, so the rerun replaces its tables.
    """
    digest = hashlib.sha1("\x1f".join(identity).encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/plantline/{name}-{digest}"


def input_mark(spark: SparkSession, *paths: str) -> str:
    """A short mark of the files below ``paths``: it changes when a file comes, goes or is written anew.

    Only names, sizes and times are read, by Spark's own file listing.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    n, total = files.agg(F.count("*"), F.sum(mark)).first()
    return f"{n}-{total}"


def code_mark(*modules: ModuleType) -> str:
    """A short mark of the modules' source, for results that must not outlive the logic that made them."""
    return hashlib.sha1("".join(inspect.getsource(m) for m in modules).encode("utf-8")).hexdigest()[:12]


def stored_once(spark: SparkSession, name: str, identity: list[str], build: Callable[[str], None]) -> str:
    """The folder of a result that is built only if no earlier run left it.

    ``build`` fills a new folder, which is then renamed to a name derived from
    ``identity``, which should name the input and the logic.  A build that
    fails is never taken for a result, and of two runs at once the first to
    finish provides it.
    """
    final = spark._jvm.org.apache.hadoop.fs.Path(stable_dir(spark, name, *identity))
    files = final.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(final):
        fresh = fresh_dir(spark, name)
        build(fresh)
        if files.exists(final) or not files.rename(spark._jvm.org.apache.hadoop.fs.Path(fresh), final):
            return fresh
    return final.toString()
