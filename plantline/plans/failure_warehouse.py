"""Jobs of the failure-analytics warehouse: staging, star schema and reports.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``<root>/<table>.parquet``) and returns a ``DataFrame``.

Cleaned readings and the star schema made from them are stored once for each
state of the input files and of the code that makes them; every report reads
the stored fact.  Jobs that publish tables copy them from there to the catalog,
below one folder in the shared folder named by ``spark.checkpoint.dir``, so a
rerun replaces its tables.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantline.functions import hashing
from plantline.functions import readings as R
from plantline.operators import clean as C
from plantline.operators import reports as O
from plantline.operators import stats
from plantline.operators import warehouse as W
from plantline.session import code_mark, fresh_dir, input_mark, shared_dir, stored_once
from plantline.sources import sinks, tables, versions
from plantline.sources.tables import read_readings, table_path

log = logging.getLogger(__name__)

STAGING_DB = "staging"
WAREHOUSE_DB = "dw"

TABLE_COMMENTS = {
    "dim_date": "Days of the reporting year",
    "dim_product": "Products with their quality grade",
    "dim_failure_type": "Failure modes by code",
    "dim_machine_condition": "Tool wear bands and what to do in each",
    "fact_machine_operations": "One row per machine operation that resolved all its keys",
}


def warehouse_dir(spark: SparkSession) -> str:
    """The folder of the published staging and warehouse tables."""
    return f"{shared_dir(spark)}/plantline/warehouse"


def readings_state(spark: SparkSession, root: str) -> list[str]:
    """What cleaned readings depend on: the input files and the code of the cleaning."""
    return [root, input_mark(spark, table_path(root, "machine_readings")), code_mark(C, R, stats, tables)]


def distinct_readings(spark: SparkSession, root: str) -> tuple[DataFrame, dict]:
    """The readings without exact repeats, and the counts of that step; stored once for each state of the readings."""

    def build(folder: str) -> None:
        counts = C.write_distinct(read_readings(spark, root), f"{folder}/rows")
        spark.createDataFrame([counts], ", ".join(f"{name} long" for name in counts)).write.parquet(f"{folder}/counts")

    folder = stored_once(spark, "distinct-readings", readings_state(spark, root), build)
    return spark.read.parquet(f"{folder}/rows"), spark.read.parquet(f"{folder}/counts").first().asDict()


def _cleaned(spark: SparkSession, root: str) -> str:
    """The folder of the fully cleaned rows and of their audit, stored once for each state of the readings.

    Columns that follow from a row's other columns are not stored, but derived when the rows are read.
    """

    def build(folder: str) -> None:
        deduped, counts = distinct_readings(spark, root)
        result = C.clean_readings(deduped)
        result.cleaned.withColumn("load_timestamp", F.localtimestamp()).write.parquet(f"{folder}/rows")
        spark.createDataFrame(result.audit(counts), C.AUDIT_SCHEMA).coalesce(1).write.parquet(f"{folder}/audit")

    return stored_once(spark, "cleaned", readings_state(spark, root), build)


def staged(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows of the full cleaning."""
    cleaned = spark.read.parquet(f"{_cleaned(spark, root)}/rows")
    return C.to_staging(C.derive_reading_columns(cleaned), F.col("load_timestamp"))


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed per cleaning stage, values filled, medians and fences, as counted while staging was written."""
    return spark.read.parquet(f"{_cleaned(spark, root)}/audit")


def stored_star(spark: SparkSession, root: str) -> W.Star:
    """The star schema of the readings, stored once for each state of them."""

    def build(folder: str) -> None:
        star = W.build_star(staged(spark, root))
        for name, df in star.tables().items():
            df.write.parquet(f"{folder}/{name}")
        star.rejected.write.parquet(f"{folder}/rejected_rows")

    folder = stored_once(spark, "star", [*readings_state(spark, root), code_mark(W, hashing)], build)
    names = ["fact_machine_operations", "dim_product", "dim_failure_type", "dim_machine_condition", "dim_date", "rejected_rows"]
    return W.Star(*[spark.read.parquet(f"{folder}/{name}") for name in names])


def publish_staging(spark: SparkSession, root: str) -> DataFrame:
    """Replace the staging table with the cleaned readings and write them as header CSV; returns the table's rows.

    All rows carry one ``load_timestamp``, the time of this load.
    """
    out = warehouse_dir(spark)
    rows = staged(spark, root).withColumn("load_timestamp", F.localtimestamp().cast("timestamp_ntz"))
    sinks.create_database(spark, STAGING_DB, f"{out}/staging")
    stored = sinks.replace_table(rows, STAGING_DB, "machine_data", f"{out}/staging/machine_data")
    sinks.write_csv(stored.drop("load_timestamp"), f"{out}/cleaned_csv")
    return stored


def load_staging_version(spark: SparkSession, readings: DataFrame, location: str) -> int:
    """Clean ``readings`` in full and keep them as a new version of the staging table at ``location``.

    Returns the version's number.  Its rows share one ``load_timestamp``, which
    is never before that of the version before.  List and retire versions with
    ``plantline.sources.versions``.
    """
    work = fresh_dir(spark, "staging-load")
    C.write_distinct(readings, f"{work}/distinct")
    cleaned = C.clean_readings(spark.read.parquet(f"{work}/distinct")).cleaned
    now, last = spark.sql("SELECT localtimestamp()").first()[0], versions.newest(spark, location)[1]
    loaded_at = now if last is None else max(now, last)
    rows = C.to_staging(C.derive_reading_columns(cleaned), F.lit(loaded_at.isoformat()))
    return versions.add_version(rows, location, loaded_at)


def append_light_staging(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Append rows of the statistics-free path to the staging table; returns those rows."""
    rows = C.prepare_readings_light(raw, F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()))
    sinks.create_database(spark, STAGING_DB, f"{out_dir}/staging")
    sinks.append_table(rows, STAGING_DB, "machine_data", f"{out_dir}/staging/machine_data")
    return rows


def publish_warehouse(spark: SparkSession, root: str) -> W.Star:
    """Create the warehouse and replace its five tables; returns them as stored.

    Dimensions are written before the fact.  Rows whose keys do not all
    resolve are written to ``rejected_rows`` and counted.
    """
    star, out = stored_star(spark, root), f"{warehouse_dir(spark)}/dw"
    sinks.create_database(spark, WAREHOUSE_DB, out, "Star schema of machine operations")
    stored = {
        name: sinks.replace_table(df, WAREHOUSE_DB, name, f"{out}/{name}", TABLE_COMMENTS[name]) for name, df in star.tables().items()
    }
    rejected = sinks.replace_table(star.rejected, WAREHOUSE_DB, "rejected_rows", f"{out}/rejected_rows")
    log.info("warehouse load: %d rows dropped for an unresolved key", rejected.count())
    return W.Star(
        stored["fact_machine_operations"],
        stored["dim_product"],
        stored["dim_failure_type"],
        stored["dim_machine_condition"],
        stored["dim_date"],
        rejected,
    )


# ---------------------------------------------------------------- jobs


def readings_to_staging(spark: SparkSession, root: str) -> DataFrame:
    """Read raw readings with the declared schema, clean fully and replace staging."""
    return publish_staging(spark, root)


def readings_light_staging(spark: SparkSession, root: str) -> DataFrame:
    """The statistics-free path: keep positive rpm, derive columns, append to staging.

    Returns the rows appended by this run.
    """
    return append_light_staging(spark, read_readings(spark, root), warehouse_dir(spark))


def build_star_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the star schema of the staged readings; returns the fact."""
    return publish_warehouse(spark, root).fact


def failure_etl_run(spark: SparkSession, root: str) -> DataFrame:
    """Whole run: staging, warehouse, the four summary reports, load summary.

    The summary reports are small and are logged; the returned row is the
    load summary of the fact just written.
    """
    publish_staging(spark, root)
    star = publish_warehouse(spark, root)
    for name, report in summary_reports(star).items():
        log.info("%s:\n%s", name, "\n".join(str(r) for r in report.collect()))
    return W.load_summary(star.fact).select(
        F.col("rows").alias("rows_loaded"), F.col("failures").alias("failure_rows"), "failure_pct"
    )


def summary_reports(star: W.Star) -> dict[str, DataFrame]:
    return {
        "failure_rate_by_type": O.failure_rate_by_type(star.fact, star.failure_types),
        "quality_summary": O.quality_summary(star.fact, star.products),
        "condition_summary": O.condition_summary(star.fact, star.conditions),
        "first_months": O.first_months(star.fact, star.calendar),
    }


def warehouse_reports(star: W.Star) -> dict[str, DataFrame]:
    """The four dashboard reports, each in its published order."""
    return {
        "failure_rate_by_quality": O.failure_rate_by_quality(star.fact, star.products),
        "monthly_failure_trend": O.monthly_failure_trend(star.fact, star.calendar),
        "failure_distribution": O.failure_distribution(star.fact, star.failure_types),
        "failure_rate_by_condition": O.failure_rate_by_condition(star.fact, star.conditions),
    }


REPORT_SCHEMAS = {
    "failure_rate_by_quality": "product_quality string, total_operations bigint, total_failures bigint, failure_rate_pct double, avg_torque_nm double, avg_tool_wear_min double",
    "monthly_failure_trend": "year smallint, month smallint, month_name string, operations bigint, failures bigint, failure_rate_pct double",
    "failure_distribution": "failure_type string, category string, severity smallint, occurrences bigint, pct_of_all double, avg_tool_wear_min double, avg_torque_nm double",
    "failure_rate_by_condition": "condition string, risk_level string, operations bigint, failures bigint, failure_rate_pct double, recommended_action string",
}


def export_reports(star: W.Star, out_dir: str) -> DataFrame:
    """Write the four reports as header CSV files; one row per file.

    Each file is one small report, written by one task with its published
    header; text is quoted and padded month names keep their spaces.
    """
    spark = star.fact.sparkSession
    rows = []
    for name, report in warehouse_reports(star).items():
        numbered = report.withColumn("_order", F.monotonically_increasing_id())
        data = numbered.collect()
        frame = spark.createDataFrame([tuple(r[:-1]) + (i,) for i, r in enumerate(data)], report.schema.add("_order", T.LongType()))
        _write_sorted_report(frame, f"{out_dir}/{name}.csv", O.REPORT_HEADERS[name])
        rows.append((name, ",".join(O.REPORT_HEADERS[name]), len(data)))
    return spark.createDataFrame(rows, "report string, header string, row_count bigint")


def _write_sorted_report(frame: DataFrame, path: str, headers: list[str]) -> None:
    body = frame.drop("_order")
    fields = [sinks.csv_field(F.col(f"`{f.name}`"), f.dataType) for f in body.schema.fields]
    lines = frame.select(F.col("_order"), F.concat_ws(",", *fields).alias("value"))
    head = frame.sparkSession.createDataFrame([(-1, ",".join(headers))], "_order long, value string")
    head.unionByName(lines).repartition(1).sortWithinPartitions("_order").select("value").write.mode("overwrite").text(path)


def read_exported_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read an exported report CSV back with its snake_case schema."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(REPORT_SCHEMAS[name])
        .csv(f"{out_dir}/{name}.csv")
    )


# ------------------------------------------------- warehouse step jobs


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension from the staged readings."""
    return W.dim_product(staged(spark, root))


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense keys 1.. over the distinct raw product ids in byte order."""
    ids = read_readings(spark, root).select(F.col("product_id").alias("natural_key")).filter(F.col("natural_key").isNotNull()).distinct()
    return W.surrogate_keys(ids, ["natural_key"], "sk")


def assign_business_dates(spark: SparkSession, root: str) -> DataFrame:
    """A seeded weekday of 2023 per staged reading."""
    calendar = W.dim_date(spark)
    return W.assign_business_dates(staged(spark, root).select("record_id"), calendar, "record_id", 42).select("record_id", "date_fk")


def lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """Product, failure-type and condition keys of each staged reading, NULL on a miss."""
    staging = staged(spark, root)
    products = W.dim_product(staging)
    keyed = W.lookup_keys(staging, products, W.dim_failure_type(spark), W.dim_machine_condition(spark))
    return keyed.select("record_id", "product_fk", "failure_type_fk", "condition_fk")


def drop_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Staged readings rejected for a missing key, with the names of those keys."""
    staging = staged(spark, root)
    products = W.dim_product(staging)
    keyed = W.lookup_keys(staging, products, W.dim_failure_type(spark), W.dim_machine_condition(spark))
    dated = W.assign_business_dates(keyed, W.dim_date(spark), "record_id", 42)
    _, rejected = W.drop_orphans(dated)
    return rejected.select("record_id", "missing_keys")


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, failures and failure percentage of the loaded fact."""
    return W.load_summary(stored_star(spark, root).fact)


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """The fact with its dimension attributes, one row per fact row."""
    s = stored_star(spark, root)
    return W.star_join(s.fact, s.products, s.failure_types, s.conditions, s.calendar)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations of staging and the star schema, per table and rule."""
    from plantline.operators.constraints import check_constraints as check

    s = stored_star(spark, root)
    return check(staged(spark, root), s.fact, s.products, s.failure_types, s.conditions, s.calendar)


# ------------------------------------------------------------ reports


def failure_rate_by_quality(spark: SparkSession, root: str) -> DataFrame:
    """Failure rate, mean torque and wear per product quality."""
    s = stored_star(spark, root)
    return O.failure_rate_by_quality(s.fact, s.products)


def monthly_failure_trend(spark: SparkSession, root: str) -> DataFrame:
    """Operations, failures and rate per month of the drawn dates."""
    s = stored_star(spark, root)
    return O.monthly_failure_trend(s.fact, s.calendar)


def failure_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and share of each failure type."""
    s = stored_star(spark, root)
    return O.failure_distribution(s.fact, s.failure_types)


def failure_rate_by_condition(spark: SparkSession, root: str) -> DataFrame:
    """Failure rate per tool condition band with the recommended action."""
    s = stored_star(spark, root)
    return O.failure_rate_by_condition(s.fact, s.conditions)


def failure_rate_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Labelled failures and rate per failure type name and category."""
    s = stored_star(spark, root)
    return O.failure_rate_by_type(s.fact, s.failure_types)


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Operations, failures and rate per quality type."""
    s = stored_star(spark, root)
    return O.quality_summary(s.fact, s.products)


def condition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Operations, failures and rate per condition band."""
    s = stored_star(spark, root)
    return O.condition_summary(s.fact, s.conditions)


def first_months(spark: SparkSession, root: str) -> DataFrame:
    """Operations and failures of the earliest six months present."""
    s = stored_star(spark, root)
    return O.first_months(s.fact, s.calendar, 6)


def failure_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures from the unfiltered failure distribution."""
    s = stored_star(spark, root)
    return O.failure_kpis(O.failure_distribution(s.fact, s.failure_types))


def slice_report(spark: SparkSession, root: str, chosen: list[str] | None = None, exclude: str | None = "No Failure") -> DataFrame:
    """The failure distribution restricted to chosen types, No Failure excluded.

    With no explicit choice every type present is chosen, as the dashboard
    does on first load.
    """
    s = stored_star(spark, root)
    dist = O.failure_distribution(s.fact, s.failure_types).select("failure_type", "occurrences", "pct_of_all")
    if chosen is None:
        chosen = [r[0] for r in dist.select("failure_type").collect()]
    return O.slice_report(dist, "failure_type", chosen, exclude)


def olap_extracts_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the four warehouse reports as CSV files; one row per file."""
    return export_reports(stored_star(spark, root), f"{warehouse_dir(spark)}/olap")


def dashboard_view(
    spark: SparkSession,
    root: str,
    qualities: list[str] | None = None,
    months: list[int] | None = None,
    types: list[str] | None = None,
    conditions: list[str] | None = None,
) -> DataFrame:
    """The dashboard's panels from the exported reports; ``None`` chooses all."""
    from plantline.operators.dashboard import dashboard_view as view

    out = fresh_dir(spark, "dashboard")
    export_reports(stored_star(spark, root), out)
    reports = {name: read_exported_report(spark, out, name) for name in REPORT_SCHEMAS}
    return view(reports, qualities, months, types, conditions)


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over the raw readings that states the quality report: the
# cleaning chain, then every cleaned row with a known grade (the fact rows that
# resolve a product key), grouped by grade.

def _quality_report_sql() -> str:
    from plantline.plans.readings import CLEANING_STAGES_CTE

    return CLEANING_STAGES_CTE + """
, staged AS (
    SELECT quality_type, machine_failure, torque_nm, CAST(round(tool_wear_min) AS INTEGER) AS tool_wear_min
    FROM cleaned WHERE quality_type IN ('L', 'M', 'H')
)
SELECT CASE quality_type WHEN 'L' THEN 'Low Quality' WHEN 'M' THEN 'Medium Quality' ELSE 'High Quality' END AS product_quality,
       CAST(count(*) AS BIGINT) AS total_operations,
       CAST(sum(machine_failure) AS BIGINT) AS total_failures,
       ((20000 * sum(machine_failure) + count(*)) // (2 * count(*))) / 100.0 AS failure_rate_pct,
       round(avg(torque_nm), 2) AS avg_torque_nm,
       round(avg(tool_wear_min), 1) AS avg_tool_wear_min
FROM staged GROUP BY quality_type
"""


FAILURE_RATE_BY_QUALITY_SQL = _quality_report_sql()
