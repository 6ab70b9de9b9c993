"""Shift of model inputs with distances worked out by hand."""

from __future__ import annotations

import pytest

from plantline.operators.drift import feature_drift

SCHEMA = "record_id long, features array<double>"


def drift(spark, rows, **options):
    found = feature_drift(spark.createDataFrame(rows, SCHEMA), ["a", "b"], **options).collect()
    return {r.feature: tuple(r)[1:] for r in found}


def test_distance_between_earlier_and_later_rows(spark):
    rows = [(1, [1.0, 5.0]), (5, [2.0, 5.0]), (7, [2.0, 5.0]), (8, [2.0000000001, 5.0]), (2**60, [4.0, 5.0])]
    # Up to record 7: 1, 2, 2; later: 2, 4.  At 2, all earlier and half the later rows are reached.
    assert drift(spark, rows) == {"a": pytest.approx((5 / 3, 3.0, 0.5)), "b": (5.0, 5.0, 0.0)}
    assert drift(spark, rows[:4])["a"] == pytest.approx((1.5, 2.0, 0.5))
    assert drift(spark, rows, boundary=1)["a"] == pytest.approx((1.0, 2.5, 1.0))


def test_an_empty_side_has_no_distance(spark):
    assert drift(spark, [(1, [1.0, 5.0])]) == {"a": (1.0, None, None), "b": (5.0, None, None)}
    assert drift(spark, []) == {"a": (None, None, None), "b": (None, None, None)}
