"""The failure model is trained once per input and scores every standardised row."""

from __future__ import annotations

from plantline.operators import model as M
from plantline.plans import failure_model as jobs
from plantline.plans.failure_warehouse import staged


def test_saved_model_is_reused(spark, sf001, monkeypatch):
    params = M.BoostingParams(max_iter=2)
    run = jobs.run_failure_model(spark, sf001, params)
    first = {(r.record_id, r.probability) for r in M.score(run.model, run.test_scaled).collect()}

    def no_training(*_):
        raise AssertionError("trained again")

    monkeypatch.setattr(M, "train_failure_model", no_training)
    again = jobs.run_failure_model(spark, sf001, params)
    assert {(r.record_id, r.probability) for r in M.score(again.model, again.test_scaled).collect()} == first

    monkeypatch.setattr(jobs, "run_failure_model", lambda *_: again)
    rows = jobs.score(spark, sf001).count()
    assert rows == jobs.standardize(spark, sf001).count() == sum(r["count"] for r in jobs.confusion_matrix(spark, sf001).collect())
    classes = {r.label: r["count"] for r in again.sets.oversampled.groupBy("label").count().collect()}
    assert classes[0] == classes[1]


def test_validation_rows_leave_no_trace_in_the_fit(spark, sf001):
    sets = jobs.prepared_sets(spark, sf001)
    fit = jobs.fitting_rows(sets).groupBy("is_validation").count().collect()
    counts = {r.is_validation: r["count"] for r in fit}
    held = M.stratified_split(sets.train, jobs.VALIDATION_FRACTION, jobs.SEED + 1).where("set = 'test'").count()
    assert counts[True] == held
    assert counts[False] < sets.oversampled.count() - held  # synthetic rows made from them are gone too


def test_cleaned_readings_are_stored_without_derived_columns(spark, sf001):
    rows = staged(spark, sf001)
    assert "power_w" in rows.columns and "power_w" not in spark.read.parquet(*rows.inputFiles()).columns


def test_split_reads_cleaned_rows_where_they_are(spark, sf001):
    assert set(staged(spark, sf001).inputFiles()) <= set(jobs.stratified_split(spark, sf001).inputFiles())
