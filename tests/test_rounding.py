"""Percentages of counts round halves up and stay exact for large tables."""

from __future__ import annotations

from plantline.functions.rounding import pct_of_counts, ratio_of_counts


def test_percentages_and_ratios(spark):
    # failures, rows, percentage (2 digits), ratio (4 digits)
    cases = [
        (150, 3_000_001, 0.0, 0.0),
        (1, 800, 0.13, 0.0013),
        (1, 3, 33.33, 0.3333),
        (2, 3, 66.67, 0.6667),
        (7, 7, 100.0, 1.0),
        (9_000_000_000_000, 10_000_000_000_001, 90.0, 0.9),
        (0, 0, None, None),
        (1, None, None, None),
    ]
    df = spark.createDataFrame([c[:2] for c in cases], "n long, d long")
    rows = df.select(pct_of_counts("n", "d").alias("pct"), ratio_of_counts("n", "d").alias("ratio")).collect()
    assert [tuple(r) for r in rows] == [c[2:] for c in cases]
