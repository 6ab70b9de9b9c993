"""Profiling of raw and staged readings.

All statistics are single aggregates over the whole table (one pass, partial
aggregation on every task) followed by an ``unpivot`` of the one-row result,
so nothing but the final numbers reaches one task.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantline.functions.rounding import pct_of_counts, round_half_up
from plantline.operators.stats import exact_percentiles


def overview(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, name, Spark type and the table's row count."""
    spark = df.sparkSession
    rows = df.count()
    meta = [(i + 1, f.name, f.dataType.simpleString(), rows) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(meta, "position int, column_name string, data_type string, rows bigint")


def _is_missing(field: T.StructField) -> F.Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts as missing) plus a ``__total__`` row."""
    fields = df.schema.fields
    one = df.agg(*[F.count_if(_is_missing(f)).alias(f.name) for f in fields])
    long = one.unpivot([], [f.name for f in fields], "column_name", "nulls")
    total = long.agg(F.lit("__total__").alias("column_name"), F.sum("nulls").cast("long").alias("nulls"))
    return long.select("column_name", F.col("nulls").cast("long")).unionByName(total)


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, distinct rows (NULLs equal) and rows that repeat an earlier row."""
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicates"))


def describe(df: DataFrame, cols: list[str], digits: int = 2) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column, rounded.

    Quartiles are exact (linear interpolation at ``(n - 1) p``).
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    one = df.agg(*aggs)
    quartiles = exact_percentiles(df, cols, [0.25, 0.5, 0.75])
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.col(f"{c}__min").alias("min"),
            *[F.lit(q).cast("double").alias(name) for q, name in zip(quartiles[c], ("p25", "p50", "p75"))],
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    long = one.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    stats = ["mean", "std", "min", "p25", "p50", "p75", "max"]
    return long.select(
        "column_name",
        F.col("count").cast("long"),
        *[round_half_up(F.col(s), digits).alias(s) for s in stats],
    )


def value_counts(df: DataFrame, column: str, group: str | None = None, digits: int = 2) -> DataFrame:
    """Counts and percentages of ``column`` values within each group; NULLs excluded.

    The group totals are summed from the counts and joined back.
    """
    g = F.col(group).cast("string") if group else F.lit(None).cast("string")
    counted = (
        df.filter(F.col(column).isNotNull())
        .groupBy(g.alias("group"), F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    totals = counted.groupBy(F.col("group").alias("_group")).agg(F.sum("count").alias("_total"))
    shares = counted.join(totals, F.col("group").eqNullSafe(F.col("_group")))
    return shares.select("group", "value", "count", pct_of_counts("count", "_total", digits).alias("percent"))


def _pearson(x: F.Column, y: F.Column) -> F.Column:
    """Pearson r over rows where both are non-NULL; NULL for a constant side or < 2 rows."""
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def correlation_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long-form Pearson matrix: one row per ordered pair, from one aggregate."""
    pairs = list(itertools.combinations_with_replacement(range(len(cols)), 2))
    one = df.agg(*[_pearson(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"r{i}_{j}") for i, j in pairs])
    structs = []
    for i, j in pairs:
        r = F.col(f"r{i}_{j}")
        if i == j:
            r = F.when(r.isNotNull(), F.lit(1.0))
        structs.append(F.struct(F.lit(cols[i]).alias("left"), F.lit(cols[j]).alias("right"), r.alias("correlation")))
        if i != j:
            structs.append(F.struct(F.lit(cols[j]).alias("left"), F.lit(cols[i]).alias("right"), r.alias("correlation")))
    return one.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def target_correlation(df: DataFrame, features: list[str], target: str, digits: int = 4) -> DataFrame:
    """Pearson r of each feature with the target, strongest first (NULLs last)."""
    from pyspark.sql.window import Window

    one = df.agg(*[_pearson(F.col(f).cast("double"), F.col(target).cast("double")).alias(f) for f in features])
    long = one.unpivot([], features, "feature", "correlation").select(
        "feature", round_half_up(F.col("correlation"), digits).alias("correlation")
    )
    order = Window.orderBy(F.desc_nulls_last("correlation"), "feature")
    return long.withColumn("rank", F.row_number().over(order).cast("int"))


def class_histograms(df: DataFrame, features: list[str], label: str, bins: int = 40) -> DataFrame:
    """Equal-width bins per (feature, class) over that class's own min and max.

    Bin ``i`` covers ``[lo_i, hi_i)``; the last bin is closed; a constant
    feature gives one bin.  Bounds come from one aggregate per class and are
    joined back (one row per feature and class).
    """
    long = df.select(
        F.col(label).cast("smallint").alias(label),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])).alias("s"),
    ).select(label, "s.feature", "s.x").filter(F.col("x").isNotNull())
    bounds = long.groupBy("feature", label).agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw_bin = F.floor(F.try_divide(F.col("x") - F.col("_lo"), width)).cast("int") + F.lit(1)
    binned = long.join(F.broadcast(bounds), ["feature", label]).withColumn(
        "bin", F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    )
    counted = binned.groupBy("feature", label, "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("count"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return counted.select(
        "feature",
        label,
        F.col("bin").cast("int"),
        F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("_hi") == F.col("_lo"), F.col("_hi")).otherwise(
            F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * w)
        ).alias("upper"),
        "count",
    )


def approx_quantiles(df: DataFrame, cols: list[str], probabilities: list[float], relative_error: float = 0.0005) -> DataFrame:
    """Quantiles from Spark's mergeable quantile summaries, within a rank error.

    ``percentile_approx`` keeps a bounded sketch per task regardless of row
    count; accuracy ``1 / relative_error`` bounds the rank error by
    ``relative_error * n``.
    """
    accuracy = int(round(1.0 / relative_error))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    one = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in cols])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("probability"), F.col(c)[i].alias("value"))
        for c in cols
        for i, p in enumerate(probabilities)
    ]
    return one.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def approx_distinct(df: DataFrame, column: str, group: str, rsd: float = 0.01, all_label: str = "__all__") -> DataFrame:
    """HyperLogLog++ distinct counts of ``column`` per group and overall.

    The sketch has a fixed size per group (set by ``rsd``), so a group holding
    a large share of the rows costs no more memory than a small one.
    """
    per_group = df.groupBy(F.col(group).cast("string").alias("type")).agg(F.approx_count_distinct(column, rsd).alias("products"))
    overall = df.agg(F.lit(all_label).alias("type"), F.approx_count_distinct(column, rsd).alias("products"))
    return per_group.unionByName(overall).select("type", F.col("products").cast("long"))
