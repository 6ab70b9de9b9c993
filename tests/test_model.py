"""Failure-model building blocks on small inputs built here, checked against brute force."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from plantline.operators import model as M
from plantline.operators import neighbours
from plantline.operators.neighbours import nearest_neighbours
from plantline.plans import failure_model as P


def _points(n: int, seed: int) -> list[tuple[int, list[float]]]:
    rng = random.Random(seed)
    pts = []
    for i in range(n):
        # A dense blob, a far outlier group and exact repeats.
        if i % 10 == 0:
            pts.append((i, [1000.0 + rng.random(), 5.0, rng.random(), 0.0]))
        elif i % 17 == 0:
            pts.append((i, list(pts[0][1])))
        else:
            pts.append((i, [rng.gauss(0, 3), rng.gauss(0, 50), rng.gauss(0, 1), rng.random()]))
    return pts


def _brute(pts, k):
    out = {}
    for i, a in pts:
        d = sorted((sum((x - y) ** 2 for x, y in zip(a, b)), j) for j, b in pts if j != i)
        out[i] = d[:k]
    return out


@pytest.mark.parametrize("n,k", [(2, 5), (7, 3), (300, 5)])
def test_nearest_neighbours_exact(spark, n, k):
    pts = _points(n, n)
    df = spark.createDataFrame(pts, "id long, features array<double>")
    got = nearest_neighbours(df, k).collect()
    want = _brute(pts, k)
    by_id: dict[int, list] = {}
    for r in got:
        by_id.setdefault(r["id"], []).append(r)
    assert set(by_id) == {i for i, _ in pts}
    for i, rows in by_id.items():
        rows.sort(key=lambda r: r["nb_rank"])
        assert [r["nb_rank"] for r in rows] == list(range(1, min(k, n - 1) + 1))
        # Distances must equal the brute-force k smallest (ties may pick other ids).
        assert [round(r["distance"] ** 2, 6) for r in rows] == [round(d, 6) for d, _ in want[i]]


def test_neighbours_in_many_cells_with_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 40)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 6)
    rng = random.Random(5)
    pts = [(i * 7 % 1009, [float(rng.randint(0, 6)), rng.choice([0.0, 0.0, 0.0, 9.0]), rng.randint(0, 20) / 2]) for i in range(500)]
    got = {(r["id"], r["nb_rank"]): r["nb_id"] for r in nearest_neighbours(spark.createDataFrame(pts, "id long, features array<double>"), 4).collect()}
    assert got == {(i, rank): j for i, near in _brute(pts, 4).items() for rank, (_, j) in enumerate(near, 1)}


def test_compared_pairs_do_not_grow_with_the_table():
    rng = np.random.default_rng(2)
    per_point = []
    for n in (3_000, 24_000):
        # Three free measurements and five derived from them.
        few = rng.normal(size=(n, 3))
        points = np.concatenate((few, few * few[:, [1, 2, 0]], few[:, :2] - few[:, 1:]), axis=1)
        *_, compared = neighbours.nearest_rows(points, points, np.full(n, np.inf), 6)
        per_point.append(compared / n)
    assert per_point[1] < 1.5 * per_point[0] and per_point[1] < 0.05 * 24_000


def test_nearest_neighbours_identical_points(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(6)], "id long, features array<double>")
    rows = nearest_neighbours(df, 3).collect()
    assert len(rows) == 18
    assert all(r["distance"] == 0.0 and r["nb_id"] != r["id"] for r in rows)
    assert len({(r["id"], r["nb_id"]) for r in rows}) == 18


def _labelled(spark, n_neg=200, n_pos=23):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1), rng.gauss(5, 2)], 0) for i in range(n_neg)]
    rows += [(n_neg + i, [rng.gauss(2, 1), rng.gauss(9, 2)], 1) for i in range(n_pos)]
    return spark.createDataFrame(rows, "record_id long, features array<double>, label int")


def test_stratified_split_counts(spark):
    df = _labelled(spark)
    split = M.stratified_split(df, 0.2, 42)
    counts = {(r["label"], r["set"]): r["count"] for r in split.groupBy("label", "set").count().collect()}
    assert counts[(0, "test")] == 40 and counts[(0, "train")] == 160
    assert counts[(1, "test")] == round(0.2 * 23) and counts[(1, "train")] == 23 - round(0.2 * 23)
    again = M.stratified_split(df.repartition(3), 0.2, 42)
    assert sorted(split.collect()) == sorted(again.collect())


def test_split_leaves_rows_in_place_and_divides_repeated_keys(spark, tmp_path):
    _labelled(spark).write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    assert M.stratified_split(stored).inputFiles() == stored.inputFiles()
    for keys in ([7] * 10, [None] * 10, [1, 1, 1, 2, 2, 2, 3, 3, None, None]):
        rows = spark.createDataFrame([(k, [float(i)], 0) for i, k in enumerate(keys)], "record_id long, features array<double>, label int")
        split = M.stratified_split(rows, 0.3).collect()
        assert sorted(r.set for r in split) == ["test"] * 3 + ["train"] * 7
        assert {r.features[0] for r in split} == set(range(10))


def test_stratified_folds_balanced(spark):
    folds = M.stratified_folds(_labelled(spark), 5, 42)
    for label in (0, 1):
        sizes = [r["count"] for r in folds.filter(F.col("label") == label).groupBy("fold").count().collect()]
        assert max(sizes) - min(sizes) <= 1 and len(sizes) == 5


def test_smote_laws(spark):
    train = _labelled(spark)
    out = M.smote(train, 5, 42)
    counts = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts[0] == counts[1] == 200
    minority = [r["features"] for r in train.filter("label = 1").collect()]
    made = out.filter("synthetic").collect()
    assert len(made) == 200 - 23
    assert all(r["record_id"] is None and r["label"] == 1 for r in made)
    for r in made:
        z = np.array(r["features"])
        on_segment = False
        for a, b in itertools.permutations(minority, 2):
            a, b = np.array(a), np.array(b)
            d = b - a
            t = float(np.dot(z - a, d) / np.dot(d, d)) if np.dot(d, d) else 0.0
            if -1e-9 <= t <= 1 + 1e-9 and np.allclose(a + t * d, z, atol=1e-9):
                on_segment = True
                break
        assert on_segment


def test_smote_joins_before_it_multiplies_rows(spark):
    made = M.smote(_labelled(spark), 5, 42).filter("synthetic")
    plan = made._jdf.queryExecution().optimizedPlan().toString()
    # The plan is printed from its end to its start.
    assert plan.index("Generate explode(sequence(") < plan.index("Join")


def test_fitting_rows_are_chosen_without_joining_rows(spark):
    split = spark.range(200).select(
        F.col("id").alias("record_id"), F.array(F.col("id").cast("double")).alias("features"), (F.col("id") % 4 == 0).cast("int").alias("label"), F.lit("train").alias("set")
    )
    made = spark.range(0, 196, 4).select(
        F.lit(None).cast("long").alias("record_id"), F.array(-F.col("id") - 1.0).alias("features"), F.lit(1).alias("label"), F.lit("train").alias("set"), F.array("id", F.col("id") + 4).alias("made_from")
    )
    both = split.withColumn("made_from", F.lit(None).cast("array<long>")).unionByName(made)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        fitting = P.fitting_rows(P.PreparedSets("", split, made, both))
        assert "SortMergeJoin" not in fitting._jdf.queryExecution().executedPlan().toString()
        rows = [(r.features[0], r.label, r.is_validation) for r in fitting.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    held = {x for x, _, is_held in rows if is_held}
    assert [sum(is_held and label == y for _, label, is_held in rows) for y in (0, 1)] == [15, 5]
    assert {x for x, _, _ in rows if x >= 0} == set(range(200))
    assert sorted(-x - 1 for x, _, _ in rows if x < 0) == [x for x in range(0, 196, 4) if not held & {x, x + 4}]


def test_scaler_population_std(spark):
    df = spark.createDataFrame([(1, [1.0] * 8, 0), (2, [3.0] * 7 + [1.0], 1)], "record_id long, features array<double>, label int")
    scaled = M.standardize(M.fit_scaler(df), df).orderBy("record_id").collect()
    assert scaled[0]["features"][:7] == [-1.0] * 7 and scaled[1]["features"][:7] == [1.0] * 7
    # A constant column divides by 1.
    assert scaled[0]["features"][7] == 0.0


def _scored(spark, labels, probs):
    rows = [(i, lab, p, int(p >= 0.5)) for i, (lab, p) in enumerate(zip(labels, probs))]
    return spark.createDataFrame(rows, "record_id long, label int, probability double, prediction int")
