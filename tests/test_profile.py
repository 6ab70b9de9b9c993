"""Profiles of a small table with NULLs, repeats and a constant column."""

from __future__ import annotations

import pytest

from plantline.operators import profile

ROWS = [(1, "a", 1.0, 5.0), (1, "a", 1.0, 5.0), (2, "b", 2.0, 5.0), (3, None, None, 5.0), (4, "a", 10.0, 5.0), (5, "c", 3.0, 5.0)]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, "id long, kind string, x double, fixed double").cache()


def test_shape_and_missing_values(table):
    assert tuple(profile.duplicate_count(table).first()) == (6, 5, 1)
    missing = [tuple(r) for r in profile.null_counts(table).collect()]
    assert ("kind", 1) in missing and ("x", 1) in missing and ("__total__", 2) in missing


def test_describe(table):
    row = profile.describe(table, ["x", "fixed"]).where("column_name = 'x'").first()
    assert (row["count"], row["mean"], row["min"], row.p25, row.p50, row.p75, row["max"]) == (5, 3.4, 1.0, 1.0, 2.0, 3.0, 10.0)


def test_value_counts(table):
    found = {r.value: (r["count"], r.percent) for r in profile.value_counts(table, "kind").collect()}
    assert found == {"a": (3, 60.0), "b": (1, 20.0), "c": (1, 20.0)}
    grouped = {(r.group, r.value): r.percent for r in profile.value_counts(table, "kind", "x").collect()}
    assert grouped["1.0", "a"] == 100.0


def test_correlation(table):
    pairs = {tuple(r)[:2]: tuple(r)[2] for r in profile.correlation_pairs(table, ["x", "fixed"]).collect()}
    assert pairs["x", "x"] == pytest.approx(1.0) and pairs["x", "fixed"] is None
