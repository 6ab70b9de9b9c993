"""Jobs over raw machine readings: profiling, the single cleaning steps and
per-reading derived columns.

Each job takes a ``SparkSession`` and the folder holding the input tables and
returns a ``DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantline.functions import readings as R
from plantline.operators import clean as C
from plantline.operators import profile as P
from plantline.plans.failure_warehouse import distinct_readings, staged
from plantline.sources.tables import read_readings, read_table

CORRELATION_COLUMNS = [
    "air_temp_k",
    "process_temp_k",
    "rotational_speed_rpm",
    "torque_nm",
    "tool_wear_min",
    "temp_differential_c",
    "power_w",
    "machine_failure",
]
TARGET_FEATURES = [
    "air_temp_c",
    "process_temp_c",
    "temp_differential_c",
    "rotational_speed_rpm",
    "torque_nm",
    "tool_wear_min",
    "power_w",
]
HISTOGRAM_FEATURES = ["air_temp_k", "process_temp_k", "rotational_speed_rpm", "torque_nm", "tool_wear_min", "power_w"]
QUANTILE_PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.99]


# ------------------------------------------------------------ profiling


def reading_overview(spark: SparkSession, root: str) -> DataFrame:
    """Position, name and Spark type of every raw column, with the row count."""
    return P.overview(read_table(spark, root, "machine_readings"))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (NULL or NaN) per raw column and in total."""
    return P.null_counts(read_table(spark, root, "machine_readings"))


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of the raw readings."""
    return P.duplicate_count(read_readings(spark, root))


def describe_readings(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the five measurements."""
    return P.describe(read_readings(spark, root), C.MEASURES)


def value_counts(spark: SparkSession, root: str, column: str = "quality_type", group: str | None = None) -> DataFrame:
    """Counts and percentages of a categorical column after de-duplication."""
    return P.value_counts(distinct_readings(spark, root)[0], column, group)


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of the engineered features with the failure label, strongest first."""
    return P.target_correlation(staged(spark, root), TARGET_FEATURES, "machine_failure")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """8 x 8 Pearson matrix of the model inputs and the label, long form."""
    return P.correlation_pairs(staged(spark, root), CORRELATION_COLUMNS)


def class_histograms(spark: SparkSession, root: str, bins: int = 40) -> DataFrame:
    """Equal-width histograms of six features for failed and healthy operations."""
    return P.class_histograms(staged(spark, root), HISTOGRAM_FEATURES, "machine_failure", bins)


def approx_reading_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quantiles of the five measurements (rank error within 0.1%)."""
    return P.approx_quantiles(read_readings(spark, root), C.MEASURES, QUANTILE_PROBABILITIES, relative_error=0.0005)


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct product ids, per quality type and overall."""
    return P.approx_distinct(read_readings(spark, root), "product_id", "quality_type", rsd=0.01)


# --------------------------------------------------------- cleaning steps


def drop_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings without exact repeated rows."""
    return distinct_readings(spark, root)[0]


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated readings with NULL measurements replaced by column medians."""
    return C.impute_median(distinct_readings(spark, root)[0]).select("record_id", *C.MEASURES)


def filter_valid(spark: SparkSession, root: str) -> DataFrame:
    """Imputed readings that are physically valid."""
    imputed = C.impute_median(distinct_readings(spark, root)[0])
    return C.filter_valid(imputed).select("record_id", *C.MEASURES)


def remove_iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings inside the rpm fences, then inside the torque fences."""
    valid = C.filter_valid(C.impute_median(distinct_readings(spark, root)[0]))
    kept, _ = C.remove_iqr_outliers(valid, C.IQR_COLUMNS, 3.0)
    return kept.select("record_id", "rotational_speed_rpm", "torque_nm")


# ------------------------------------------------------ derived columns


def reading_features(spark: SparkSession, root: str) -> DataFrame:
    """Celsius temperatures, differential, power and type code per raw reading."""
    derived = C.derive_reading_columns(read_readings(spark, root))
    return derived.select("record_id", "air_temp_c", "process_temp_c", "temp_differential_c", "power_w", "type_encoded")


def failure_label(spark: SparkSession, root: str) -> DataFrame:
    """Failure mode name per raw reading by flag priority."""
    return read_readings(spark, root).select("record_id", R.failure_label().alias("failure_type"))


def failure_code(spark: SparkSession, root: str) -> DataFrame:
    """Failure code per raw reading by flag priority, NF without a flag."""
    return read_readings(spark, root).select("record_id", R.failure_code().alias("failure_code"))


def wear_band(spark: SparkSession, root: str) -> DataFrame:
    """Tool condition code and risk level per raw reading."""
    return read_readings(spark, root).select(
        "record_id",
        R.wear_band("tool_wear_min").alias("condition_code"),
        R.wear_risk_level("tool_wear_min").alias("risk_level"),
    )



# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that state what the jobs above return; the tests compare them.

MISSING_VALUES_PER_COLUMN_SQL = """
WITH per_column AS (
    SELECT 'record_id' AS column_name, count(*) FILTER (WHERE record_id IS NULL) AS nulls FROM machine_readings
    UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM machine_readings
    UNION ALL SELECT 'quality_type', count(*) FILTER (WHERE quality_type IS NULL) FROM machine_readings
    UNION ALL SELECT 'air_temp_k', count(*) FILTER (WHERE air_temp_k IS NULL OR isnan(air_temp_k)) FROM machine_readings
    UNION ALL SELECT 'process_temp_k', count(*) FILTER (WHERE process_temp_k IS NULL OR isnan(process_temp_k)) FROM machine_readings
    UNION ALL SELECT 'rotational_speed_rpm', count(*) FILTER (WHERE rotational_speed_rpm IS NULL) FROM machine_readings
    UNION ALL SELECT 'torque_nm', count(*) FILTER (WHERE torque_nm IS NULL OR isnan(torque_nm)) FROM machine_readings
    UNION ALL SELECT 'tool_wear_min', count(*) FILTER (WHERE tool_wear_min IS NULL) FROM machine_readings
    UNION ALL SELECT 'machine_failure', count(*) FILTER (WHERE machine_failure IS NULL) FROM machine_readings
    UNION ALL SELECT 'failure_twf', count(*) FILTER (WHERE failure_twf IS NULL) FROM machine_readings
    UNION ALL SELECT 'failure_hdf', count(*) FILTER (WHERE failure_hdf IS NULL) FROM machine_readings
    UNION ALL SELECT 'failure_pwf', count(*) FILTER (WHERE failure_pwf IS NULL) FROM machine_readings
    UNION ALL SELECT 'failure_osf', count(*) FILTER (WHERE failure_osf IS NULL) FROM machine_readings
    UNION ALL SELECT 'failure_rnf', count(*) FILTER (WHERE failure_rnf IS NULL) FROM machine_readings
)
SELECT column_name, CAST(nulls AS BIGINT) AS nulls FROM per_column
UNION ALL
SELECT '__total__', CAST(sum(nulls) AS BIGINT) FROM per_column
"""

REPEATED_ROWS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM machine_readings)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_readings)) AS BIGINT) AS duplicates
FROM machine_readings
"""

ENGINEERING_COLUMNS_SQL = """
SELECT record_id,
       air_temp_k - 273.15 AS air_temp_c,
       process_temp_k - 273.15 AS process_temp_c,
       (process_temp_k - 273.15) - (air_temp_k - 273.15) AS temp_differential_c,
       torque_nm * (2.0 * pi() * rotational_speed_rpm / 60.0) AS power_w,
       CAST(CASE quality_type WHEN 'L' THEN 0 WHEN 'M' THEN 1 WHEN 'H' THEN 2 END AS SMALLINT) AS type_encoded
FROM machine_readings
"""

FAILURE_NAME_BY_FLAG_PRIORITY_SQL = """
SELECT record_id,
       CASE WHEN failure_twf = 1 THEN 'Tool Wear Failure'
            WHEN failure_hdf = 1 THEN 'Heat Dissipation Failure'
            WHEN failure_pwf = 1 THEN 'Power Failure'
            WHEN failure_osf = 1 THEN 'Overstrain Failure'
            WHEN failure_rnf = 1 THEN 'Random Failure'
            ELSE 'No Failure' END AS failure_type
FROM machine_readings
"""

FAILURE_CODE_BY_FLAG_PRIORITY_SQL = """
SELECT record_id,
       CASE WHEN failure_twf = 1 THEN 'TWF' WHEN failure_hdf = 1 THEN 'HDF' WHEN failure_pwf = 1 THEN 'PWF'
            WHEN failure_osf = 1 THEN 'OSF' WHEN failure_rnf = 1 THEN 'RNF' ELSE 'NF' END AS failure_code
FROM machine_readings
"""

TOOL_WEAR_BAND_SQL = """
SELECT record_id,
       CASE WHEN tool_wear_min IS NULL THEN NULL WHEN tool_wear_min <= 100 THEN 'NEW_TOOL'
            WHEN tool_wear_min <= 200 THEN 'MID_TOOL' WHEN tool_wear_min <= 240 THEN 'OLD_TOOL' ELSE 'WORN_TOOL' END AS condition_code,
       CAST(CASE WHEN tool_wear_min IS NULL THEN NULL WHEN tool_wear_min <= 100 THEN 1
            WHEN tool_wear_min <= 200 THEN 2 WHEN tool_wear_min <= 240 THEN 3 ELSE 4 END AS SMALLINT) AS risk_level
FROM machine_readings
"""

# The cleaning chain, stage by stage: distinct rows, medians of the distinct
# rows filled in, physically valid rows, then IQR fences (factor 3) on rpm and
# then on torque among the rows that passed rpm.
CLEANING_STAGES_CTE = """
WITH distinct_rows AS (
    SELECT DISTINCT * FROM machine_readings
), medians AS (
    SELECT median(CAST(air_temp_k AS DOUBLE)) AS air, median(CAST(process_temp_k AS DOUBLE)) AS process,
           median(CAST(rotational_speed_rpm AS DOUBLE)) AS rpm, median(CAST(torque_nm AS DOUBLE)) AS torque,
           median(CAST(tool_wear_min AS DOUBLE)) AS wear
    FROM distinct_rows
), imputed AS (
    SELECT d.record_id, d.product_id, d.quality_type,
           coalesce(CAST(d.air_temp_k AS DOUBLE), m.air) AS air_temp_k,
           coalesce(CAST(d.process_temp_k AS DOUBLE), m.process) AS process_temp_k,
           coalesce(CAST(d.rotational_speed_rpm AS DOUBLE), m.rpm) AS rotational_speed_rpm,
           coalesce(CAST(d.torque_nm AS DOUBLE), m.torque) AS torque_nm,
           coalesce(CAST(d.tool_wear_min AS DOUBLE), m.wear) AS tool_wear_min,
           d.machine_failure, d.failure_twf, d.failure_hdf, d.failure_pwf, d.failure_osf, d.failure_rnf
    FROM distinct_rows d CROSS JOIN medians m
), valid AS (
    SELECT * FROM imputed
    WHERE air_temp_k > 0 AND process_temp_k > 0 AND rotational_speed_rpm > 0 AND torque_nm >= 0 AND tool_wear_min >= 0
), rpm_fences AS (
    SELECT quantile_cont(rotational_speed_rpm, 0.25) AS q1, quantile_cont(rotational_speed_rpm, 0.75) AS q3 FROM valid
), rpm_kept AS (
    SELECT v.* FROM valid v CROSS JOIN rpm_fences f
    WHERE v.rotational_speed_rpm BETWEEN f.q1 - 3.0 * (f.q3 - f.q1) AND f.q3 + 3.0 * (f.q3 - f.q1)
), torque_fences AS (
    SELECT quantile_cont(torque_nm, 0.25) AS q1, quantile_cont(torque_nm, 0.75) AS q3 FROM rpm_kept
), cleaned AS (
    SELECT r.* FROM rpm_kept r CROSS JOIN torque_fences f
    WHERE r.torque_nm BETWEEN f.q1 - 3.0 * (f.q3 - f.q1) AND f.q3 + 3.0 * (f.q3 - f.q1)
)
"""

DISTINCT_READINGS_SQL = "SELECT DISTINCT * FROM machine_readings"

MEDIAN_IMPUTED_SQL = CLEANING_STAGES_CTE + """
SELECT record_id, air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min FROM imputed
"""

PHYSICALLY_VALID_SQL = CLEANING_STAGES_CTE + """
SELECT record_id, air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min FROM valid
"""

WITHIN_IQR_FENCES_SQL = CLEANING_STAGES_CTE + """
SELECT record_id, rotational_speed_rpm, torque_nm FROM cleaned
"""
