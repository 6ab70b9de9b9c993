"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantline.llm import nearest


def brute_force(vectors, query, k):
    scores = sorted((-float(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query)
    return [i for _, i in scores[:k]]


@pytest.mark.parametrize("cell_rows", [10_000, 150])
def test_recall_with_repeats_and_unusable_rows(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(nearest, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(12, 16))
    vectors = {i: centres[i % 12] * rng.uniform(0.5, 2) + rng.normal(0, 0.3, 16) for i in range(600)}
    vectors |= {i: vectors[0] for i in range(600, 640)}  # a common vector
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [None] + [1.0] * 15), (1060, [float("nan")] + [1.0] * 15), (1080, [float("inf")] * 16)]
    rows = [(i, v.tolist(), 1) for i, v in vectors.items()] + [(i, v, 1) for i, v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, query_id int")
    found = {}
    for r in nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r
        assert np.isclose(r.score, np.dot(vectors[r.query_id], vectors[r.vec_id]))
    queries = [i for i in vectors if i % 20 == 0]
    assert sorted(found) == queries and all(sorted(f) == list(range(1, 11)) for f in found.values())
    hits = sum(len({r.vec_id for r in found[q].values()} & set(brute_force(vectors, q, 10))) for q in queries)
    assert hits >= 0.95 * 10 * len(queries)
    # The copies of a query tie, and the smallest ids win.
    copies = [i for i in sorted(vectors) if np.array_equal(vectors[i], vectors[0]) and i != 620][:10]
    if np.dot(vectors[0], vectors[0]) >= max(np.dot(vectors[0], v) for v in vectors.values()):
        assert [found[620][n].vec_id for n in range(1, 11)] == copies


def test_few_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], schema)
    rows = nearest.nearest_vectors(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in rows] == [(1, 1, 0.5), (2, 2, 0.5)]
    assert nearest.nearest_vectors(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0


def test_chi_square_limit():
    assert nearest.chi_square_limit(0.95, 8) == pytest.approx(15.507, abs=1e-3)
