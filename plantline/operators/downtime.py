"""Line efficiency and the downtime Pareto over batch and downtime facts.

Two facts (batches and their downtime records) share the product, operator
and date attributes of a batch.  Filters on those attributes select batches
first and reach downtime through a semi-join on ``batch_id``; each fact is
aggregated on its own before anything is combined, so downtime rows are
never multiplied by batch rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.functions.rounding import safe_divide
from plantline.operators.stats import running_totals

UNCATEGORIZED = "Uncategorized"


def fill_text(c: Column | str, default: str = UNCATEGORIZED) -> Column:
    """NULL or empty text becomes ``default``; text of spaces is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(c)


def fill_number(c: Column | str, default: float = 0.0) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("double"), F.lit(float(default)))


def batch_defaults(batches: DataFrame) -> DataFrame:
    """Batches with Uncategorized product and operator and 0 for missing minutes."""
    return batches.withColumns(
        {
            "product": fill_text("product"),
            "operator": fill_text("operator"),
            "batch_minutes": fill_number("batch_minutes"),
        }
    )


def downtime_defaults(downtime: DataFrame) -> DataFrame:
    """Downtime with Uncategorized factor and 0 for missing minutes."""
    return downtime.withColumns({"factor": fill_text("factor"), "downtime_minutes": fill_number("downtime_minutes")})


def fill_defaults(batches: DataFrame, downtime: DataFrame) -> DataFrame:
    """Both facts with defaults applied, tagged by source, one row per input row."""
    b = batch_defaults(batches).select(
        F.lit("batch_runs").alias("source"),
        "batch_id",
        F.col("product").alias("label"),
        "operator",
        F.col("batch_minutes").alias("minutes"),
    )
    d = downtime_defaults(downtime).select(
        F.lit("downtime_events").alias("source"),
        "batch_id",
        F.col("factor").alias("label"),
        F.lit(None).cast("string").alias("operator"),
        F.col("downtime_minutes").alias("minutes"),
    )
    return b.unionByName(d)


def select_batches(batches: DataFrame, dates: list | None = None, operators: list | None = None, products: list | None = None) -> DataFrame:
    """Apply slicers to (defaulted) batches; ``None`` means no restriction."""
    if dates is not None:
        batches = batches.filter(F.col("run_date").isin(*[F.lit(d).cast("date") for d in dates]) if dates else F.lit(False))
    if operators is not None:
        batches = batches.filter(F.col("operator").isin(*operators) if operators else F.lit(False))
    if products is not None:
        batches = batches.filter(F.col("product").isin(*products) if products else F.lit(False))
    return batches


def batch_times(batches: DataFrame, products: DataFrame) -> DataFrame:
    """Each batch with its actual minutes and its product's standard minutes.

    The standard time is counted once per batch; unknown products and NULL
    standards give 0.
    """
    std = products.select("product", F.col("standard_minutes").cast("double").alias("_std"))
    return batches.join(std, "product", "left").withColumn("standard_minutes", F.coalesce(F.col("_std"), F.lit(0.0))).drop("_std")


def efficiency_report(timed: DataFrame) -> DataFrame:
    """Standard over actual minutes as a ratio of sums: overall and per date,
    operator and product.

    Every batch is expanded into its four (dimension, member) pairs and one
    grouped aggregate computes them all in a single pass.
    """
    pairs = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("member")),
        F.struct(F.lit("date").alias("dimension"), F.date_format("run_date", "yyyy-MM-dd").alias("member")),
        F.struct(F.lit("operator").alias("dimension"), F.col("operator").alias("member")),
        F.struct(F.lit("product").alias("dimension"), F.col("product").alias("member")),
    )
    long = timed.select(F.explode(pairs).alias("p"), "batch_minutes", "standard_minutes").select("p.*", "batch_minutes", "standard_minutes")
    agg = long.groupBy("dimension", "member").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("batch_minutes").alias("actual_minutes"),
        F.sum("standard_minutes").alias("standard_minutes"),
    )
    return agg.withColumn(
        "efficiency",
        F.when(F.col("actual_minutes") == 0, F.lit(0.0)).otherwise(safe_divide(F.col("standard_minutes"), F.col("actual_minutes"), 0.0)),
    )


def line_efficiency(batches: DataFrame, products: DataFrame, dates=None, operators=None, products_chosen=None) -> DataFrame:
    """Defaults, slicers, standard times, then the efficiency report."""
    chosen = select_batches(batch_defaults(batches), dates, operators, products_chosen)
    return efficiency_report(batch_times(chosen, products))


def factor_totals(downtime: DataFrame) -> DataFrame:
    """Total downtime minutes per factor (defaults applied)."""
    return downtime_defaults(downtime).groupBy("factor").agg(F.sum("downtime_minutes").alias("total_minutes"))


def pareto(totals: DataFrame, cutoff: float = 0.80) -> DataFrame:
    """Rank, running total, running share and the vital few of per-factor totals.

    Ranked by total descending, ties by factor text ascending.  Factors are free
    text, so there may be many; no task holds all of them.  A zero overall
    total gives NULL shares and no vital factors.
    """
    order = [F.desc("total_minutes"), F.asc("factor")]
    summed = running_totals(totals.select("factor", "total_minutes", F.lit(1).alias("one")), order, ["total_minutes", "one"])
    grand = summed.agg(F.max_by("cum_total_minutes", "cum_one")).first()[0]
    out = summed.select("factor", F.col("cum_one").cast("int").alias("rank"), "total_minutes", F.col("cum_total_minutes").alias("cumulative_minutes"))
    share = F.col("cumulative_minutes") / F.lit(grand) if grand else F.lit(None).cast("double")
    return out.select(
        "factor",
        "rank",
        "total_minutes",
        "cumulative_minutes",
        share.alias("cumulative_share"),
        F.coalesce(share <= F.lit(cutoff), F.lit(False)).alias("vital_few"),
    )


def downtime_pareto(
    downtime: DataFrame,
    batches: DataFrame,
    dates: list | None = None,
    operators: list | None = None,
    products: list | None = None,
    factors: list | None = None,
    cutoff: float = 0.80,
) -> DataFrame:
    """The downtime Pareto with batch slicers and an optional factor list.

    With any slicer, downtime rows are kept only when their batch is among
    the selected batches (a semi-join); without one every row counts,
    including rows that refer to no batch.
    """
    if dates is not None or operators is not None or products is not None:
        kept = select_batches(batch_defaults(batches), dates, operators, products).select("batch_id")
        downtime = downtime.join(kept, "batch_id", "left_semi")
    totals = factor_totals(downtime)
    if factors is not None:
        totals = totals.filter(F.col("factor").isin(*factors) if factors else F.lit(False))
    return pareto(totals, cutoff)
