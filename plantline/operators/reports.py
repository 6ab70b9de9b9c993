"""Failure-rate reports over the star schema and the dashboard's headline figures.

Every report aggregates the fact by the foreign key it needs *before* joining
the dimension.  The fact is then never shuffled: map-side partial
aggregation reduces it to one row per key per task, and only those partial
rows cross the network.  A product key holding a large share of the rows is
harmless for the same reason.  The joins that follow touch at most one row
per dimension member.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantline.functions.readings import NO_FAILURE_NAME
from plantline.functions.rounding import pct_of_counts

# Headers of the exported report files, in column order.
REPORT_HEADERS = {
    "failure_rate_by_quality": [
        "Product Quality",
        "Total Operations",
        "Total Failures",
        "Failure Rate (%)",
        "Avg Torque (Nm)",
        "Avg Tool Wear (min)",
    ],
    "monthly_failure_trend": ["Year", "Month", "Month Name", "Operations", "Failures", "Failure Rate (%)"],
    "failure_distribution": [
        "Failure Type",
        "Category",
        "Severity",
        "Occurrences",
        "% of All Records",
        "Avg Tool Wear (min)",
        "Avg Torque (Nm)",
    ],
    "failure_rate_by_condition": [
        "Condition",
        "Risk Level",
        "Operations",
        "Failures",
        "Failure Rate (%)",
        "Recommended Action",
    ],
}


def _partials(fact: DataFrame, key: str) -> DataFrame:
    """Per-key sums from which counts, failures and means are rebuilt."""
    return fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("_ops"),
        F.sum(F.col("machine_failure").cast("long")).alias("_fail"),
        F.sum("torque_nm").alias("_torque_sum"),
        F.count("torque_nm").alias("_torque_n"),
        F.sum(F.col("tool_wear_min").cast("double")).alias("_wear_sum"),
        F.count("tool_wear_min").alias("_wear_n"),
    )


def _rollup(partials: DataFrame, by: list[str]) -> DataFrame:
    out = partials.groupBy(*by).agg(
        F.sum("_ops").alias("operations"),
        F.coalesce(F.sum("_fail"), F.lit(0)).cast("long").alias("failures"),
        (F.sum("_torque_sum") / F.sum("_torque_n")).alias("_avg_torque"),
        (F.sum("_wear_sum") / F.sum("_wear_n")).alias("_avg_wear"),
    )
    return out.withColumn("failure_rate_pct", pct_of_counts("failures", "operations"))


def failure_rate(fact: DataFrame, dim: DataFrame, fk: str, sk: str, by: list[str], broadcast: bool = True) -> DataFrame:
    """Operations, failures, rate and raw means per dimension attributes ``by``.

    The fact is aggregated per ``fk`` first and then joined (inner) to the
    dimension's ``sk``; members without facts have no row.
    """
    parts = _partials(fact, fk)
    d = dim.select(F.col(sk).alias(fk), *by)
    d = F.broadcast(d) if broadcast else d
    return _rollup(parts.join(d, fk), by)


def failure_rate_by_quality(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per quality label: operations, failures, rate, mean torque (2 dp), mean wear (1 dp)."""
    r = failure_rate(fact, products, "product_fk", "product_sk", ["quality_label", "quality_tier"], broadcast=False)
    return r.orderBy("quality_tier").select(
        F.col("quality_label").alias("product_quality"),
        F.col("operations").alias("total_operations"),
        F.col("failures").alias("total_failures"),
        "failure_rate_pct",
        F.round("_avg_torque", 2).alias("avg_torque_nm"),
        F.round("_avg_wear", 1).alias("avg_tool_wear_min"),
    )


def monthly_failure_trend(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar month present: padded name, operations, failures, rate; in time order."""
    r = failure_rate(fact, calendar, "date_fk", "date_sk", ["year", "month", "month_name"])
    return r.orderBy("year", "month").select("year", "month", "month_name", "operations", "failures", "failure_rate_pct")


def failure_distribution(fact: DataFrame, failure_types: DataFrame) -> DataFrame:
    """Per failure type present: occurrences, share of all rows, mean wear and torque.

    Ordered by occurrences descending, ties by failure code.  The share's
    denominator is a window over the (at most six) aggregated rows.
    """
    r = failure_rate(
        fact,
        failure_types,
        "failure_type_fk",
        "failure_type_sk",
        ["failure_code", "failure_name", "failure_category", "severity_level"],
    )
    total = F.sum("operations").over(Window.partitionBy())
    shared = r.withColumn("pct_of_all", pct_of_counts(F.col("operations"), total))
    return shared.orderBy(F.desc("operations"), "failure_code").select(
        F.col("failure_name").alias("failure_type"),
        F.col("failure_category").alias("category"),
        F.col("severity_level").alias("severity"),
        F.col("operations").alias("occurrences"),
        "pct_of_all",
        F.round("_avg_wear", 1).alias("avg_tool_wear_min"),
        F.round("_avg_torque", 2).alias("avg_torque_nm"),
    )


def failure_rate_by_condition(fact: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per tool condition present: risk label, operations, failures, rate, action."""
    r = failure_rate(
        fact,
        conditions,
        "condition_fk",
        "condition_sk",
        ["condition_label", "risk_level", "risk_label", "action_required"],
    )
    return r.orderBy("risk_level").select(
        F.col("condition_label").alias("condition"),
        F.col("risk_label").alias("risk_level"),
        "operations",
        "failures",
        "failure_rate_pct",
        F.col("action_required").alias("recommended_action"),
    )


def failure_rate_by_type(fact: DataFrame, failure_types: DataFrame) -> DataFrame:
    """Per failure name and category: operations, labelled failures, rate; most failures first."""
    r = failure_rate(fact, failure_types, "failure_type_fk", "failure_type_sk", ["failure_name", "failure_category"])
    return r.orderBy(F.desc("failures"), "failure_name").select(
        "failure_name", "failure_category", "operations", "failures", "failure_rate_pct"
    )


def quality_summary(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per quality type and label: operations, failures, rate; by tier."""
    r = failure_rate(fact, products, "product_fk", "product_sk", ["quality_type", "quality_label", "quality_tier"], broadcast=False)
    return r.orderBy("quality_tier").select("quality_type", "quality_label", "operations", "failures", "failure_rate_pct")


def condition_summary(fact: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per condition band: operations, failures, rate; by risk level."""
    r = failure_rate(fact, conditions, "condition_fk", "condition_sk", ["condition_label", "risk_label", "risk_level"])
    return r.orderBy("risk_level").select(
        "condition_label", "risk_label", "operations", "failures", "failure_rate_pct"
    )


def first_months(fact: DataFrame, calendar: DataFrame, n: int = 6) -> DataFrame:
    """The earliest ``n`` months present (not the busiest): operations and failures."""
    return (
        monthly_failure_trend(fact, calendar)
        .orderBy("year", "month")
        .limit(n)
        .select("year", "month", "month_name", "operations", "failures")
    )


def failure_kpis(distribution: DataFrame) -> DataFrame:
    """Total rows, rows typed as a failure, their rate and the top failure type.

    Works on the unfiltered distribution report.  The top type is the
    largest non-No-Failure count, ties by name; with no failures it is NULL
    and the rate is 0.
    """
    failed = F.col("failure_type") != F.lit(NO_FAILURE_NAME)
    agg = distribution.agg(
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.sum(F.when(failed, F.col("occurrences"))), F.lit(0)).cast("long").alias("typed_failures"),
        F.min(F.when(failed & (F.col("occurrences") > 0), F.struct((-F.col("occurrences")).alias("neg"), F.col("failure_type").alias("name")))).alias("_top"),
    )
    return agg.select(
        "total_records",
        "typed_failures",
        F.coalesce(pct_of_counts("typed_failures", "total_records"), F.lit(0.0)).alias("typed_failure_rate"),
        F.col("_top.name").alias("top_type"),
        (-F.col("_top.neg")).cast("long").alias("top_count"),
    )


def slice_report(report: DataFrame, column: str, chosen: Iterable[str] | None, exclude: str | None = NO_FAILURE_NAME) -> DataFrame:
    """Keep report rows whose ``column`` is chosen and not excluded.

    Matching is exact; an empty choice keeps nothing.  Values, shares
    included, are copied unchanged and the report's order is kept.
    """
    chosen = list(chosen or [])
    if not chosen:
        return report.filter(F.lit(False))
    cond = F.col(column).isin(*chosen)
    if exclude is not None:
        cond = cond & (F.col(column) != F.lit(exclude))
    return report.filter(cond)
