"""Cleaning and derivation of machine readings.

The full cleaning runs four stages in order: exact de-duplication, median
imputation, physical validity and sequential interquartile fences.  Medians
and fences are single numbers per column; they enter the plan as literals, so
the row filters that use them stay inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantline.functions import readings as R
from plantline.sources.tables import RAW_READING_COLUMNS

MEASURES = ["air_temp_k", "process_temp_k", "rotational_speed_rpm", "torque_nm", "tool_wear_min"]
IQR_COLUMNS = ["rotational_speed_rpm", "torque_nm"]

# Default validity rules: column, comparison and bound.
VALIDITY_RULES = [
    ("air_temp_k", ">", 0.0),
    ("process_temp_k", ">", 0.0),
    ("rotational_speed_rpm", ">", 0.0),
    ("torque_nm", ">=", 0.0),
    ("tool_wear_min", ">=", 0.0),
]

STAGING_COLUMNS = RAW_READING_COLUMNS + [
    "air_temp_c",
    "process_temp_c",
    "temp_differential_c",
    "power_w",
    "type_encoded",
    "failure_type",
    "load_timestamp",
]


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns; NULLs compare equal.

    Few rows repeat, so rows are dealt out before any are compared: removing
    repeats within each input slice first would hold nearly the whole slice in
    memory for nothing.  Floating-point columns take no part in the dealing,
    because equal values such as 0.0 and -0.0 can have different hashes.
    """
    dealt_by = [f.name for f in df.schema.fields if not isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return (df.repartition(*dealt_by) if dealt_by else df).dropDuplicates()


def column_medians(df: DataFrame, cols: list[str] = MEASURES) -> dict[str, float | None]:
    """Exact median of each column's non-NULL values (mean of the middle two)."""
    from plantline.operators.stats import exact_percentiles

    return {c: q[0] for c, q in exact_percentiles(df, cols, [0.5]).items()}


def impute_median(df: DataFrame, cols: list[str] = MEASURES, medians: dict | None = None) -> DataFrame:
    """Replace NULLs in ``cols`` by the column median; the columns become double."""
    medians = column_medians(df, cols) if medians is None else medians
    return df.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c)).cast("double")) for c in cols}
    )


def _rule(column: str, op: str, bound: float) -> Column:
    c = F.col(column)
    return {">": c > bound, ">=": c >= bound, "<": c < bound, "<=": c <= bound}[op]


def validity_condition(rules=VALIDITY_RULES) -> Column:
    """True when every rule holds; a NULL operand makes the row invalid."""
    cond = None
    for column, op, bound in rules:
        r = F.coalesce(_rule(column, op, bound), F.lit(False))
        cond = r if cond is None else cond & r
    return cond


def filter_valid(df: DataFrame, rules=VALIDITY_RULES) -> DataFrame:
    """Keep physically valid rows: positive temperatures and speed, non-negative torque and wear."""
    return df.filter(validity_condition(rules))


def iqr_fences(df: DataFrame, column: str, factor: float = 3.0) -> tuple[float | None, float | None]:
    """``(Q1 - f*IQR, Q3 + f*IQR)`` with linearly interpolated quartiles."""
    from plantline.operators.stats import exact_percentiles

    q1, q3 = exact_percentiles(df, [column], [0.25, 0.75])[column]
    if q1 is None:
        return None, None
    iqr = q3 - q1
    return q1 - factor * iqr, q3 + factor * iqr


def remove_iqr_outliers(df: DataFrame, cols: list[str] = IQR_COLUMNS, factor: float = 3.0) -> tuple[DataFrame, dict]:
    """Drop rows outside the interquartile fences of each column in turn.

    Each column's fences are computed on the rows that survived the previous
    columns.  Ends are included.  Returns the kept rows and the fences used.
    """
    fences = {}
    for column in cols:
        lo, hi = iqr_fences(df, column, factor)
        fences[column] = (lo, hi)
        if lo is not None:
            df = df.filter(F.col(column).between(F.lit(lo), F.lit(hi)))
    return df, fences


@dataclass
class Cleaning:
    """Cleaned rows, and what each stage did, counted while its rows pass by."""

    cleaned: DataFrame
    medians: dict
    fences: dict
    entering: dict  # rows that reached each fence
    leaving: Observation

    def audit(self, counts: dict) -> list[tuple]:
        """``(stage, column_name, rows, value, lower, upper)`` of every stage, once ``cleaned`` has been written.

        ``counts`` are those of :func:`write_distinct`.
        """
        # Spark drops the counting from a plan that turns out to be empty; a column without values has no fences.
        empty = self.fences[IQR_COLUMNS[0]][0] is None
        kept = [0 if empty else counted.get["rows"] for counted in (*(self.entering[c] for c in IQR_COLUMNS), self.leaving)]
        rows = [("dedupe", "*", counts["raw"] - counts["rows"], None, None, None)]
        rows += [("impute", c, counts[c], self.medians[c], None, None) for c in MEASURES]
        rows.append(("valid", "*", counts["rows"] - kept[0], None, None, None))
        rows += [("iqr", c, before - after, None, *self.fences[c]) for c, before, after in zip(IQR_COLUMNS, kept, kept[1:])]
        return [*rows, ("final", "*", kept[-1], None, None, None)]


AUDIT_SCHEMA = "stage string, column_name string, rows bigint, value double, lower double, upper double"


def write_distinct(raw: DataFrame, path: str) -> dict:
    """Write the distinct rows; returns the number of ``raw`` rows, of distinct ``rows`` and of missing values per measurement."""
    if raw.isEmpty():
        raw.write.parquet(path)
        return dict.fromkeys(["raw", "rows", *MEASURES], 0)
    before, after = Observation(), Observation()
    missing = [F.count_if(F.col(c).isNull()).alias(c) for c in MEASURES]
    distinct = drop_duplicates(raw.observe(before, F.count("*").alias("rows")))
    distinct.observe(after, F.count("*").alias("rows"), *missing).write.parquet(path)
    return {"raw": before.get["rows"], **after.get}


def clean_readings(deduped: DataFrame, factor: float = 3.0) -> Cleaning:
    """Impute, validate and fence distinct readings; ``deduped`` is read for every statistic and should be stored."""
    medians = column_medians(deduped, MEASURES)
    kept = filter_valid(impute_median(deduped, MEASURES, medians))
    fences, entering = {}, {}
    for column in IQR_COLUMNS:
        entering[column] = Observation()
        lo, hi = fences[column] = iqr_fences(kept.observe(entering[column], F.count("*").alias("rows")), column, factor)
        if lo is not None:
            kept = kept.filter(F.col(column).between(F.lit(lo), F.lit(hi)))
    leaving = Observation()
    return Cleaning(kept.observe(leaving, F.count("*").alias("rows")), medians, fences, entering, leaving)


def derive_reading_columns(df: DataFrame) -> DataFrame:
    """Add Celsius temperatures, their differential, power, type code and failure type.

    NULL inputs give NULL derived values.
    """
    return df.withColumns(
        {
            "air_temp_c": R.kelvin_to_celsius("air_temp_k"),
            "process_temp_c": R.kelvin_to_celsius("process_temp_k"),
        }
    ).withColumns(
        {
            "temp_differential_c": R.temp_differential("process_temp_c", "air_temp_c"),
            "power_w": R.power_watts("torque_nm", "rotational_speed_rpm"),
            "type_encoded": R.type_code("quality_type"),
            "failure_type": R.failure_label(),
        }
    )


def to_staging(df: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Project derived readings onto the staging layout.

    rpm and wear are rounded half away from zero to integers, flags become
    smallint and every row gets the same ``load_timestamp``.
    """
    load_time = F.localtimestamp() if load_time is None else load_time
    flags = ["machine_failure"] + R.FAILURE_FLAGS
    return df.select(
        F.col("record_id").cast("long"),
        F.col("product_id"),
        F.col("quality_type"),
        F.col("air_temp_k").cast("double"),
        F.col("process_temp_k").cast("double"),
        F.round(F.col("rotational_speed_rpm").cast("double")).cast("int").alias("rotational_speed_rpm"),
        F.col("torque_nm").cast("double"),
        F.round(F.col("tool_wear_min").cast("double")).cast("int").alias("tool_wear_min"),
        *[F.col(c).cast("smallint").alias(c) for c in flags],
        "air_temp_c",
        "process_temp_c",
        "temp_differential_c",
        "power_w",
        "type_encoded",
        "failure_type",
        load_time.cast("timestamp_ntz").alias("load_timestamp"),
    )


def prepare_readings_light(raw: DataFrame, load_time: Column | None = None) -> DataFrame:
    """The statistics-free path: keep rows with rpm above 0 and derive columns.

    No de-duplication, imputation or outlier removal; repeated rows stay.
    """
    return to_staging(derive_reading_columns(raw.filter(F.col("rotational_speed_rpm") > 0)), load_time)
