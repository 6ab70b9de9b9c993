"""The dashboard's data: filtered report slices and headline figures.

Works on the four exported reports, which hold a handful of rows each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.functions.readings import NO_FAILURE_NAME
from plantline.operators.reports import failure_kpis, slice_report


def _panel(df: DataFrame, panel: str, item: F.Column, count: str, value: str) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"),
        item.alias("item"),
        F.col(count).cast("long").alias("count"),
        F.col(value).cast("double").alias("value"),
    )


def _choose(df: DataFrame, column: str, chosen: list | None) -> DataFrame:
    """All rows for ``None``, none for an empty list, else exact matches."""
    if chosen is None:
        return df
    return slice_report(df, column, chosen, None)


def dashboard_view(
    reports: dict[str, DataFrame],
    qualities: list[str] | None = None,
    months: list[int] | None = None,
    types: list[str] | None = None,
    conditions: list[str] | None = None,
) -> DataFrame:
    """One row per shown item of the quality, month, type and condition panels,
    plus a ``kpi`` row with the top failure type.

    ``None`` chooses every value; an empty list shows nothing.  Month names
    are trimmed; type shares are not recomputed; headline figures ignore the
    choices.
    """
    quality = reports["failure_rate_by_quality"]
    monthly = reports["monthly_failure_trend"].withColumn("month_name", F.trim("month_name"))
    dist = reports["failure_distribution"]
    cond = reports["failure_rate_by_condition"]

    q = _choose(quality, "product_quality", qualities)
    m = _choose(monthly, "month", months)
    t = _choose(dist, "failure_type", types).filter(F.col("failure_type") != F.lit(NO_FAILURE_NAME))
    c = _choose(cond, "condition", conditions)
    kpi = failure_kpis(dist)
    panels = [
        _panel(q, "quality", F.col("product_quality"), "total_operations", "failure_rate_pct"),
        _panel(m, "month", F.col("month_name"), "operations", "failure_rate_pct"),
        _panel(t, "type", F.col("failure_type"), "occurrences", "pct_of_all"),
        _panel(c, "condition", F.col("condition"), "operations", "failure_rate_pct"),
    ]
    rows = reduce(DataFrame.unionByName, panels)
    kpi_row = kpi.select(
        F.lit("kpi").alias("panel"),
        F.col("top_type").alias("item"),
        F.col("top_count").alias("count"),
        F.col("typed_failure_rate").cast("double").alias("value"),
    )
    return rows.unionByName(kpi_row)
