"""Rebalanced lines against every possible cut, and station forecasts against known distributions."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from plantline.operators import line_planning as L

TASKS = "scenario string, line string, name string, station int, optimistic double, most_likely double, pessimistic double"


def least_bottleneck(work, groups):
    """The smallest largest sum over every way to cut the list into ``groups`` parts."""
    options = itertools.combinations(range(1, len(work)), groups - 1)
    return min(max(sum(work[i:j]) for i, j in zip((0, *cut), (*cut, len(work)))) for cut in options)


def test_split_equals_every_cut():
    rng = random.Random(4)
    for _ in range(300):
        work = [rng.choice([0.0, 0.1, 1.0, rng.uniform(0, 9), 50.0]) for _ in range(rng.randint(1, 9))]
        groups = rng.randint(1, len(work))
        part = L.split_evenly(np.array(work), groups)
        assert sorted(set(part)) == list(range(groups)) and list(part) == sorted(part)
        found = max(sum(w for w, p in zip(work, part) if p == g) for g in range(groups))
        assert found == pytest.approx(least_bottleneck(work, groups), rel=1e-9)


def test_forecast_equals_exact_distributions(spark):
    rows = [
        ("s", "one", "a", 1, 10.0, 20.0, 50.0),
        ("s", "two", "a", 1, 0.0, 0.0, 30.0),
        ("s", "two", "b", 1, 25.0, 25.0, 25.0),
        ("s", "fixed", "a", 1, 30.0, 30.0, 30.0),
        ("s", "fixed", "b", 1, 30.0, 30.0, 30.0),
    ]
    got = {r.line: r for r in L.station_forecast(spark.createDataFrame(rows, TASKS), 40.0).collect()}
    # Above its peak, a triangular time exceeds t with probability (b - t)^2 / ((b - a)(b - c)).
    assert got["one"].mean_seconds == pytest.approx(80 / 3) and got["one"].takt_probability == pytest.approx(1 - 100 / 1200, abs=1e-3)
    assert got["one"].p90_seconds == pytest.approx(50 - 120**0.5, rel=1e-3)
    assert got["two"].takt_probability == pytest.approx(1 - (15 / 30) ** 2, abs=1e-3)
    assert got["two"].p90_seconds == pytest.approx(55 - 30 * 0.1**0.5, rel=1e-3) and got["two"].std_seconds == pytest.approx((900 / 18) ** 0.5)
    assert tuple(got["fixed"])[3:] == (60.0, 0.0, 60.0, 0.0)


def test_forecast_of_many_tasks_equals_simulation():
    rng = np.random.default_rng(6)
    low = rng.uniform(1, 20, 12)
    high = low + rng.choice([0.0, 0.01, 3.0, 40.0], 12)
    peak = low + (high - low) * rng.uniform(0, 1, 12)
    times, within = L.sum_of_triangles(low, peak, high)
    drawn = sum(rng.triangular(a, c, b, 400_000) if b > a else np.full(400_000, a) for a, c, b in zip(low, peak, high))
    for t in np.quantile(drawn, [0.01, 0.1, 0.5, 0.9, 0.99]):
        assert np.interp(t, times, within) == pytest.approx((drawn <= t).mean(), abs=0.004)
    assert (np.diff(within) >= -1e-12).all()
