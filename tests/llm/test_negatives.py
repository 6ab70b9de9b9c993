"""Hard negatives and Strassen products against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantline.llm import negatives


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 7, 3), (70, 65, 67), (129, 64, 200), (33, 128, 40)])
@pytest.mark.parametrize("largest", [3, 2**24, 2**31])
def test_strassen_equals_plain_product(shape, largest, monkeypatch):
    monkeypatch.setattr(negatives, "DIRECT_SIDE", 4)
    rng = np.random.default_rng(3)
    m, k, n = shape
    a, b = rng.integers(-largest, largest, (m, k)), rng.integers(-largest, largest, (k, n))
    exact = a.astype(object) @ b.astype(object)
    wrapped = np.array([[(x + 2**63) % 2**64 - 2**63 for x in row] for row in exact], dtype=np.int64)
    assert (negatives.strassen(a, b) == wrapped).all()


def brute_force(rows, is_anchor):
    """Every negative of every anchor, by looking at all pairs."""
    vectors = {
        i: (label, [math.floor(256 * x) for x in v])
        for i, label, v in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    found = []
    for anchor, (label, v) in vectors.items():
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(map(lambda x, y: x * y, v, w)), i) for i, (_, w) in vectors.items() if i != anchor)
        for p, positive in [(-s, i) for s, i in scores if vectors[i][0] == label][:5]:
            fits = [(-s, i) for s, i in scores if vectors[i][0] != label and 50 * p <= -100 * s <= 95 * p][:3]
            found += [(anchor, positive, rank, i, p, s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(found)


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 15)
    monkeypatch.setattr(negatives, "CANDIDATE_BLOCK", 70)
    monkeypatch.setattr(negatives, "ANCHOR_TILE", 4)
    rng = np.random.default_rng(8)
    rows = [(i, int(rng.integers(0, 3)) if i % 3 else 0, np.round(rng.normal(0.3, 0.5, 6), 1).tolist()) for i in range(300)]
    rows += [(i, i % 2, rows[0][2]) for i in range(300, 360)]  # a common vector: many ties
    rows += [(400, None, [1.0] * 6), (405, 1, None), (410, 1, [None] + [1.0] * 5), (415, 1, [math.nan] * 6), (420, 2, [math.inf] * 6), (425, 1, [0.0] * 6)]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], "vec_id long, label int, embedding array<double>, score int, vector string")
    got = negatives.hard_negatives(table.unionByName(table.limit(20)), F.col("vec_id") % 5 == 0).collect()
    want = brute_force(rows, lambda i: i % 5 == 0)
    assert len(want) > 300 and sorted(map(tuple, got)) == want


def test_few_rows_and_too_large_components(spark):
    schema = "vec_id long, label int, embedding array<double>"
    assert negatives.hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0
    pair = spark.createDataFrame([(0, 1, [1.0]), (1, 1, [1.0, 5.0]), (2, 2, [0.7])], schema)
    assert [tuple(r) for r in negatives.hard_negatives(pair, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 256 * 256, 256 * 179)]
    with pytest.raises(ValueError, match="64-bit"):
        negatives.hard_negatives(spark.createDataFrame([(0, 1, [1e9])], schema), F.col("vec_id") == 0)
