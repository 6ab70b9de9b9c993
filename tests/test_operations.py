"""Line, time-study, fleet, decision and document reports with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from plantline.operators import documents, downtime, fleet, timestudy

DAY = dt.date(2023, 5, 2)
NOON = dt.datetime(2023, 5, 2, 12)


def at(seconds):
    return NOON + dt.timedelta(seconds=seconds)


def test_pareto_and_efficiency(spark):
    stops = spark.createDataFrame([(1, "jam", 60.0), (1, "jam", 20.0), (2, "", 15.0), (2, "setup", None), (3, "power", 5.0)], "batch_id long, factor string, downtime_minutes double")
    rows = downtime.pareto(downtime.factor_totals(stops)).collect()
    totals = {r[0]: r for r in rows}
    assert set(totals) == {"jam", "Uncategorized", "setup", "power"}
    assert 80.0 in tuple(totals["jam"]) and 0.8 in [pytest.approx(v) for v in tuple(totals["jam"]) if isinstance(v, float)]
    batches = spark.createDataFrame([(1, DAY, "P", "ann", 50.0), (2, DAY, "P", "bob", 30.0), (3, DAY, "none", "bob", 10.0)], "batch_id long, run_date date, product string, operator string, batch_minutes double")
    products = spark.createDataFrame([("P", 20.0)], "product string, standard_minutes double")
    rows = {(r.dimension, r.member): (r.batches, r.efficiency) for r in downtime.line_efficiency(batches, products).collect()}
    assert rows["all", "all"] == (3, pytest.approx(40 / 90)) and rows["product", "P"] == (2, 0.5)
    assert rows["operator", "bob"] == (2, 0.5) and rows["date", "2023-05-02"][0] == 3


def test_yamazumi_and_takt(spark):
    tasks = spark.createDataFrame(
        [("s", "L", 1, "a", "VAA", 30.0), ("s", "L", 1, "b", None, 20.0), ("s", "L", 2, "c", "Semi-VA", 70.0)],
        "scenario string, line string, station int, name string, type string, most_likely double",
    )
    rows = {r.station: r for r in timestudy.yamazumi(tasks).collect()}
    assert (rows[1].vaa, rows[1].nva, rows[1].idle, rows[1].overload, rows[1].is_bottleneck) == (30.0, 20.0, 10.0, 0.0, False)
    assert (rows[2].semi_va, rows[2].overload, rows[2].is_bottleneck) == (70.0, 10.0, True)
    assert rows[1].line_efficiency == pytest.approx(120 / 140)
    cycles = spark.createDataFrame([("s", "L", float(v)) for v in (50, 60, 61, 100)], "scenario string, line string, cycle_seconds double")
    assert timestudy.takt_attainment(cycles).first().attainment == 0.5
    profile = timestudy.cycle_time_profile(cycles).first()
    assert (profile.cycles, profile["min"], profile["max"], profile.p90) == (4, 50.0, 100.0, pytest.approx(88.3))
    both = tasks.unionByName(tasks.selectExpr("'t' as scenario", "line", "station", "name", "type", "most_likely / 2 as most_likely"))
    change = {r.name: (r.change, r.relative) for r in timestudy.compare_scenarios(both, "s", "t").collect()}
    assert change == {"a": (-15.0, -0.5), "b": (-10.0, -0.5), "c": (-35.0, -0.5)}


def test_station_flow(spark):
    visits = [(1, "L", 1, 1, at(0), at(10), at(40)), (1, "L", 1, 1, at(0), at(10), at(40)), (2, "L", 2, 1, at(20), at(40), at(100)), (3, "L", 3, 1, at(50), None, None)]
    df = spark.createDataFrame(visits, "visit_id long, line string, unit long, station int, arrived timestamp, started timestamp, finished timestamp")
    row = timestudy.station_flow(df).first()
    assert (row.visits, row.utilization, row.avg_wait_seconds, row.throughput_per_hour) == (3, pytest.approx(0.9), 15.0, pytest.approx(72.0))


def test_units_through_a_line(spark):
    visits = [
        (1, "L", 1, 1, at(0), at(0), at(30)),  # unit 1: 0 to 100 with 70 seconds of work
        (2, "L", 1, 2, at(40), at(60), at(100)),
        (3, "L", 2, 1, at(50), at(40), at(150)),  # unit 2: started before it arrived, no work time
        (4, "L", 3, 1, at(100), at(100), at(120)),  # unit 3: enters as unit 1 leaves
        (5, "L", 4, 1, at(60), at(60), None),  # never finished
        (6, "L", 5, 1, at(70), at(70), at(70)),  # leaves as it enters
    ]
    schema = "visit_id long, line string, unit long, station int, arrived timestamp, started timestamp, finished timestamp"
    (row,) = timestudy.line_flow(spark.createDataFrame(visits + visits[:3], schema)).collect()
    assert (row.line, row.day, row.units, row.peak_wip) == ("L", DAY, 3, 2)
    assert row.lead_seconds == pytest.approx(220 / 3) and row.p90_lead_seconds == pytest.approx(100.0)
    assert row.flow_efficiency == pytest.approx(90 / 220)
    assert timestudy.line_flow(spark.createDataFrame([], schema)).count() == 0


def test_fleet(spark):
    samples = spark.createDataFrame([(DAY, "A", at(0), 2), (DAY, "A", at(1), 4), (DAY, "B", at(0), None), (DAY, "B", at(1), 1)], "run date, stop string, ts timestamp, queue_length int")
    assert 2.0 in tuple(fleet.average_queue(samples).first())
    moves = [(DAY, 1, at(0), 60.0, True, 10, 0), (DAY, 1, at(60), 20.0, False, 4, 6), (DAY, 2, at(0), 80.0, True, 0, 0)]
    intervals = spark.createDataFrame(moves, "run date, vehicle long, started_at timestamp, seconds double, moving boolean, load int, alighted int")
    assert pytest.approx(0.875) in tuple(fleet.fleet_utilization(intervals).first())[1:]
    assert 6 in tuple(fleet.delivered_per_run(intervals).first())


def test_documents_are_written_as_themselves(spark, tmp_path):
    pages = [(1, 2, "scan", "second <b>\nline"), (1, 1, "mail", "first"), (1, 3, "scan", "  "), (2, 1, "scan", None)]
    docs = documents.assemble_documents(spark.createDataFrame(pages, "doc_id long, page_no int, source string, text string"))
    text = "first\n\nsecond <b>\nline"
    assert [tuple(r) for r in docs.collect()] == [(1, "mail", 2, text)]

    def written(fmt):
        documents.export_documents(docs, str(tmp_path / fmt), fmt, "2023-12-31T00:00:00")
        return spark.read.text(str(tmp_path / fmt), wholetext=True).first().value.removesuffix("\n")

    assert written("txt") == written("md") == text
    assert json.loads(written("json")) == {"source": "mail", "timestamp": "2023-12-31T00:00:00", "payload": text}
    assert "second &lt;b&gt;\nline" in written("html") and "second &lt;b&gt;<br>line" in written("word-html")


def test_many_documents_share_a_file(spark, tmp_path):
    docs = spark.range(300).selectExpr("id as doc_id", "'mail' as source", "1 as pages", "concat('text ', id) as text").coalesce(2)
    found = documents.export_table(docs, str(tmp_path / "all"), ("txt", "json"), "2023-12-31T00:00:00")
    assert len(list((tmp_path / "all").rglob("*.parquet"))) == 4 and found.count() == 600
    assert found.where("doc_id = 7 and format = 'txt'").first().content == "text 7"
    assert json.loads(found.where("doc_id = 299 and format = 'json'").first().content)["payload"] == "text 299"
