"""Staging versions: listed by load, retired one at a time, the current one never."""

from __future__ import annotations

import datetime as dt

import pytest

from plantline.plans.failure_warehouse import load_staging_version
from plantline.sources import versions as V
from plantline.sources.tables import RAW_READINGS_SCHEMA


def test_versions_are_listed_and_retired(spark, tmp_path):
    location = str(tmp_path / "staging")
    assert V.version_history(spark, location).count() == 0
    rows = [(i, f"L{i}", "L", 300.0, 310.0, 1500 + i, 40.0 + i, 10, 0, 0, 0, 0, 0, 0) for i in range(6)]
    spoilt = (9, "L9", "L", -1.0, 310.0, 1500, 40.0, 10, 0, 0, 0, 0, 0, 0)
    for load in (rows[:3] + rows[:1], [], rows + [spoilt]):
        load_staging_version(spark, spark.createDataFrame(load, RAW_READINGS_SCHEMA), location)

    history = {r.version: r for r in V.version_history(spark, location).collect()}
    assert {v: (r["rows"], r.is_current) for v, r in history.items()} == {1: (3, False), 2: (0, False), 3: (6, True)}
    assert history[1].loaded_at <= history[2].loaded_at <= history[3].loaded_at
    stamps = [r[0] for r in V.read_version(spark, location).select("load_timestamp").distinct().collect()]
    assert stamps == [history[3].loaded_at]

    assert V.retire_version(spark, location, 1) is None
    assert not list((tmp_path / "staging").glob("version-1-*")) and list((tmp_path / "staging").glob("version-3-*"))
    for refused in (3, 1, 7):
        with pytest.raises(ValueError):
            V.retire_version(spark, location, refused)
    assert {r.version: r for r in V.version_history(spark, location).collect()} == {v: history[v] for v in (2, 3)}
    assert load_staging_version(spark, spark.createDataFrame(rows, RAW_READINGS_SCHEMA), location) == 4


def test_folders_of_other_runs_are_left_to_their_owner(spark, tmp_path, monkeypatch):
    location, now = str(tmp_path), dt.datetime(2023, 5, 2)
    for n in (1, 2):
        V.add_version(spark.range(n), location, now)
    monkeypatch.setattr(V, "_stored_here", {})
    left = V.retire_version(spark, location, 1)
    assert spark.read.parquet(left).count() == 1
    assert [r.version for r in V.version_history(spark, location).collect()] == [2]
