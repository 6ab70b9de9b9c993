"""Exact quantiles agree with NumPy, also for groups, common values and NULLs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from plantline.operators import stats


def test_exact_percentiles(spark):
    rng = random.Random(7)
    values = [rng.choice([1.0, 2.0, 3.0, 10.0]) for _ in range(37)] + [rng.gauss(0, 5) for _ in range(200)] + [4.0] * 120
    rows = [(v, None, float(i % 2)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "x double, empty double, two double").repartition(5)
    got = stats.exact_percentiles(df, ["x", "empty", "two"], [0.25, 0.5, 0.75])
    assert got["x"] == pytest.approx(list(np.percentile(values, [25, 50, 75])))
    assert got["empty"] == [None, None, None]
    assert got["two"] == pytest.approx(list(np.percentile([float(i % 2) for i in range(len(values))], [25, 50, 75])))


def test_quantiles_per_group(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), (None, 5.0), (None, 7.0), ("b", None)]
    found = stats.exact_quantiles(spark.createDataFrame(rows, "g string, x double"), ["g"], "x", [0.25, 0.9]).collect()
    assert {r.g: (r.q_0, pytest.approx(r.q_1)) for r in found} == {"a": (1.75, 7.9), None: (5.5, 6.8)}
