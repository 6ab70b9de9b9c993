"""Incremental warehouse loads: each delivery of readings adds to what is stored.

A delivery may repeat rows of earlier ones, as a growing export does.  Stored
rows and keys never change, so reports that quote a key stay right, and a
delivery that is sent again, or whose load broke off, can simply be loaded once
more.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plantline.operators import clean as C
from plantline.operators import warehouse as W
from plantline.session import shared_dir
from plantline.sources import sinks
from plantline.sources.tables import read_stored_table
from plantline.streaming.ingest import first_failed_rule

log = logging.getLogger(__name__)

FACT = "fact_machine_operations"

#: Names of staged columns in the stored fact, where they differ.
FACT_NAMES = {"record_id": "source_record_id"}

DELIVERY_SCHEMA = "load_no int, loaded_at timestamp_ntz, new_readings long, loaded long, dropped long"


def _not_yet_stored(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Readings whose id the fact lacks; only the stretch of the fact that the delivery spans is read."""
    low, high = staging.agg(F.min("record_id"), F.max("record_id")).first()
    known = fact.where(F.col("source_record_id").between(F.lit(low), F.lit(high))).select(F.col("source_record_id").alias("record_id"))
    return staging.join(known, "record_id", "left_anti")


def load_delivery(spark: SparkSession, readings: DataFrame, database: str, location: str) -> dict:
    """Add the valid readings of a delivery that the warehouse ``database`` lacks.

    The first delivery creates the tables below ``location``.  New products are
    keyed after the highest stored key, in text order, and new fact rows after
    the highest ``operation_sk``, by ``record_id``; each fact row keeps the number
    of its delivery in ``load_no``.  Readings of an unknown quality type get no
    product key; they are dropped, and tried again if they are delivered again.
    Repeated readings count once.

    Returns the delivery's row of the table ``deliveries``: its number, the new
    readings, and how many of them were loaded and dropped.
    """
    shared_dir(spark)
    sinks.create_database(spark, database, location, "Star schema of machine operations, loaded by delivery")

    def stored(table: str) -> DataFrame | None:
        return read_stored_table(spark, database, table) if spark.catalog.tableExists(f"{database}.{table}") else None

    fixed = {"dim_date": W.dim_date, "dim_failure_type": W.dim_failure_type, "dim_machine_condition": W.dim_machine_condition}
    for table, rows in fixed.items():
        if stored(table) is None:
            sinks.replace_table(rows(spark), database, table, f"{location}/{table}")

    valid = readings.where(first_failed_rule().isNull()).dropDuplicates(["record_id"])
    staging = C.to_staging(C.derive_reading_columns(valid))
    fact = stored(FACT)
    # Fixed here, so that appending to the fact doesn't change what is new.
    new = (staging if fact is None else _not_yet_stored(staging, fact)).checkpoint()

    sinks.append_table(W.dim_product(new, stored("dim_product")), database, "dim_product", f"{location}/dim_product")
    keyed = W.lookup_keys(new, *[stored(t) for t in ("dim_product", "dim_failure_type", "dim_machine_condition")])
    kept, _ = W.drop_orphans(W.assign_business_dates(keyed, stored("dim_date")))

    deliveries = stored("deliveries")
    load_no = 1 + ((deliveries.agg(F.max("load_no")).first()[0] or 0) if deliveries is not None else 0)
    highest = 0 if fact is None else fact.agg(F.max("operation_sk")).first()[0] or 0
    numbered = W.surrogate_keys(W.fact_values(kept), ["record_id"], "operation_sk", after=highest)
    written = Observation()
    rows = numbered.withColumn("load_no", F.lit(load_no)).observe(written, F.count("*").alias("rows"))
    sinks.append_table(rows, database, FACT, f"{location}/{FACT}", FACT_NAMES)

    total, loaded = new.count(), written.get["rows"]
    entry = (load_no, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), total, loaded, total - loaded)
    log.info("delivery %d: %d new readings, %d loaded, %d dropped for an unresolved key", load_no, *entry[2:])
    row = spark.createDataFrame([entry], DELIVERY_SCHEMA)
    sinks.append_table(row, database, "deliveries", f"{location}/deliveries")
    return row.first().asDict()
