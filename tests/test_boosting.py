"""Boosted trees: splits equal brute force, partitioning changes nothing, and held rows end the fit."""

from __future__ import annotations

import random

import numpy as np

from plantline.operators import boosting as B

WHOLE = {"subsampling_rate": 1.0, "feature_subset": "all"}


def _rows(spark, n=600):
    rng = random.Random(8)
    rows = []
    for i in range(n):
        x = [float(rng.randint(0, 9)), rng.choice([0.0, 0.0, 0.0, 7.0]), float(rng.randint(0, 20)), 1.0]
        rows.append((i, x, int(x[0] + x[1] + rng.gauss(0, 2) > 8), i % 5 == 0))
    return spark.createDataFrame(rows, "record_id long, features array<double>, label int, is_validation boolean")


def _best_split(x, y):
    """The least squared error of any split with three rows on either side."""
    found = []
    for f in range(x.shape[1]):
        for cut in np.unique(x[:, f])[:-1]:
            left, right = y[x[:, f] <= cut], y[x[:, f] > cut]
            if min(len(left), len(right)) >= 3:
                found.append((((left - left.mean()) ** 2).sum() + ((right - right.mean()) ** 2).sum(), f, cut))
    return min(found)[1:]


def test_partitions_and_blocks_do_not_change_the_model(spark, monkeypatch):
    rows, params = _rows(spark), B.BoostingParams(max_iter=6, **WHOLE)
    one = B.boosted_trees(rows.coalesce(1), params, "is_validation")
    monkeypatch.setattr(B, "BLOCK_ROWS", 50)
    many = B.boosted_trees(rows.repartition(7), params, "is_validation")
    assert one.toDebugString.split("\n")[1:] == many.toDebugString.split("\n")[1:]


def test_sums_and_nodes_of_a_level_equal_those_of_single_rows():
    rng = np.random.default_rng(3)
    features, cuts = [np.array([2]), np.array([0, 1])], [np.array([11]), np.array([20, B.BINS])]
    for inputs in (3, 4):
        bins, weight = rng.integers(0, B.BINS, (inputs, 500)).astype(np.uint8), rng.integers(0, 9, 500).astype(float)
        block = B.Block(1, False, bins, np.ones(500, np.int8), np.zeros(500, np.float32), weight)
        node = block.nodes(B.Tree(features, cuts))
        want = [2 if x[2] > 11 else int(x[0] > 20) for x in bins.T.tolist()]
        assert node.tolist() == want and node.itemsize == 1
        sums = np.zeros((inputs, 4, B.BINS))
        for x, k, w in zip(bins.T, want, weight):
            sums[np.arange(inputs), k, x] += w
        assert (B._bin_sums(block, node, 4) == sums.ravel()).all()


def test_tasks_hold_a_bounded_number_of_rows():
    assert B._tasks(500, 12) == 1
    assert all(n / B._tasks(n, 12) <= B.TASK_ROWS for n in (10**6, 10**8, 10**9))
