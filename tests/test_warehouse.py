"""Star schema, reports and table writes on readings with values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plantline.operators import clean
from plantline.operators.clean import derive_reading_columns, prepare_readings_light, to_staging
from plantline.operators.constraints import check_constraints
from plantline.plans import failure_warehouse as jobs
from plantline.sources import sinks
from plantline.sources.tables import RAW_READINGS_SCHEMA


def reading(rid, quality="L", wear=10, torque=40.0, failed=0, twf=0, hdf=0, product=None, rpm=1500):
    return (rid, product or f"{quality}{rid:05d}", quality, 300.0, 310.0, rpm, torque, wear, failed, twf, hdf, 0, 0, 0)


ROWS = [
    reading(4, "H", wear=210, torque=50.0, failed=1, twf=1),
    reading(1),
    reading(2, wear=20, torque=60.0, failed=1, hdf=1),
    reading(3, "M", wear=150),
    reading(5, product="L00001", wear=100),
    reading(6, "X"),  # no such grade: its product key does not resolve
]


@pytest.fixture(scope="module")
def staging(spark):
    return to_staging(derive_reading_columns(spark.createDataFrame(ROWS, RAW_READINGS_SCHEMA))).cache()


def test_cleaning_is_counted_while_rows_are_written(spark, tmp_path):
    torque = [*range(30, 50), 5000.0]
    rows = [reading(i, torque=float(t)) for i, t in enumerate(torque)]
    rows += [rows[0], rows[0], reading(50, torque=None), reading(51, wear=-1), reading(52, rpm=99_999)]
    counts = clean.write_distinct(spark.createDataFrame(rows, RAW_READINGS_SCHEMA), str(tmp_path / "distinct"))
    assert (counts["raw"], counts["rows"], counts["torque_nm"], counts["air_temp_k"]) == (26, 24, 1, 0)
    result = clean.clean_readings(spark.read.parquet(str(tmp_path / "distinct")))
    result.cleaned.write.parquet(str(tmp_path / "cleaned"))
    audit = {(stage, column): (n, value) for stage, column, n, value, *_ in result.audit(counts)}
    assert {k: n for k, (n, _) in audit.items() if n} == {
        ("dedupe", "*"): 2, ("impute", "torque_nm"): 1, ("valid", "*"): 1, ("iqr", "rotational_speed_rpm"): 1, ("iqr", "torque_nm"): 1, ("final", "*"): 21,
    }
    assert audit["impute", "torque_nm"] == (1, 40.0) and spark.read.parquet(str(tmp_path / "cleaned")).count() == 21
    nothing = clean.write_distinct(spark.createDataFrame([], RAW_READINGS_SCHEMA), str(tmp_path / "none"))
    result = clean.clean_readings(spark.read.parquet(str(tmp_path / "none")))
    result.cleaned.write.parquet(str(tmp_path / "cleaned-none"))
    assert {row[2] for row in result.audit(nothing)} == {0}


def test_repeats_are_compared_after_rows_are_dealt_out(spark):
    rows = spark.createDataFrame([(1, 0.0), (1, -0.0), (1, None), (1, None), (2, 0.0)], "id long, x double")
    distinct = clean.drop_duplicates(rows)
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
    assert distinct.count() == 3


def test_replaced_table_keeps_earlier_results(spark, tmp_path):
    sinks.create_database(spark, "writes", str(tmp_path))
    first = sinks.replace_table(spark.range(3), "writes", "t", str(tmp_path / "t"))
    second = sinks.replace_table(spark.range(5), "writes", "t", str(tmp_path / "t"))
    assert (first.count(), second.count(), spark.table("writes.t").count()) == (3, 5, 5)
    sinks.replace_table(spark.range(2).withColumn("x", F.lit("a")), "writes", "t", str(tmp_path / "t"))
    assert spark.table("writes.t").columns == ["id", "x"] and second.count() == 5


def test_append_maps_columns_and_keeps_rows(spark, tmp_path):
    sinks.create_database(spark, "appends", str(tmp_path))
    rows = spark.createDataFrame([(1, "a")], "id int, name string")
    sinks.append_table(rows, "appends", "t", str(tmp_path / "t"))
    sinks.append_table(rows.selectExpr("'b' as label", "2 as id"), "appends", "t", str(tmp_path / "t"), {"label": "name"})
    assert sorted(map(tuple, spark.table("appends.t").collect())) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError):
        sinks.append_table(rows.select("id"), "appends", "t", str(tmp_path / "t"))


def test_light_staging_twice_doubles_the_rows(spark, tmp_path):
    raw = spark.createDataFrame([*ROWS, reading(7, rpm=0), reading(8, rpm=None)], RAW_READINGS_SCHEMA)
    spark.sql("DROP TABLE IF EXISTS staging.machine_data")
    for times in (1, 2):
        assert jobs.append_light_staging(spark, raw, str(tmp_path)).count() == 6
        assert spark.table("staging.machine_data").count() == 6 * times
    assert prepare_readings_light(raw).select("load_timestamp").distinct().count() == 1
    spark.sql("DROP TABLE staging.machine_data")
    spark.sql("DROP DATABASE staging")
