"""Streaming jobs: exactly-once ingest across restarts and windows equal to batch results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from plantline.operators.clean import derive_reading_columns
from plantline.sources.tables import RAW_READINGS_SCHEMA
from plantline.streaming import windows as W


def _reading(rid, air=300.0, proc=310.0, rpm=1500, torque=40.0, wear=10, label=0, twf=0, hdf=0):
    return (rid, f"L{rid:05d}", "L", air, proc, rpm, torque, wear, label, twf, hdf, 0, 0, 0)


def _write(spark, rows, folder):
    spark.createDataFrame(rows, RAW_READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_window_stream_resumes_and_equals_batch(spark, tmp_path):
    base = dt.datetime(2023, 3, 1, 8, 0, 0)
    rows = []
    for i in range(120):
        ts = base + dt.timedelta(minutes=7 * i)
        rows.append(("S1" if i % 3 else "S2", ts, None if i % 5 == 0 else i % 4))
    rows.append(rows[3])  # an exact repeat counts once
    late = ("S1", base + dt.timedelta(minutes=2), 9)  # a late sample, inside the delay
    schema = "stop string, ts timestamp_ntz, queue_length int"
    source = str(tmp_path / "samples")
    spark.createDataFrame(rows[:25], schema).coalesce(1).write.parquet(source)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = spark.readStream.schema(schema).parquet(source)
        q = W.start_window_report(stream, W.stop_queue_windows, out, ck)
        q.awaitTermination()
        return q

    run()
    spark.createDataFrame(rows[25:] + [late], schema).coalesce(1).write.mode("append").parquet(source)
    q = run()
    finished = W.finish_windows(spark, out, spark.read.parquet(source), W.stop_queue_windows, W.final_watermark(q))
    batch = W.stop_queue_windows(spark.read.parquet(source))
    cols = ["stop", "window_start", "samples", "avg_queue"]
    assert sorted(finished.select(cols).collect()) == sorted(batch.select(cols).collect())
    # Windows the watermark passed were written by the stream exactly once.
    emitted = spark.read.parquet(out)
    assert emitted.count() == emitted.select("stop", "window_start").distinct().count() > 0
    s1_first = batch.filter((F.col("stop") == "S1") & (F.col("window_start") == base)).first()
    assert s1_first["samples"] == 3  # minutes 7 and 14 plus the late sample at minute 2
