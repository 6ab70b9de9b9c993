"""Event-time windowed reports over streams that may arrive late.

Each report is one function of a DataFrame, so the same code runs on a
stream (with its watermark) and on a batch read of the same rows.  On a
stream:

* the watermark trails the largest event time seen by the allowed delay;
* exact repeats are dropped with the event time inside the de-duplication
  key, so their state is evicted once the watermark passes;
* windows are written in append mode, each once, when the watermark passes
  its end; the file sink's commit log makes the output exactly-once and the
  checkpoint lets a stopped query resume.

When a scheduled run ends, windows that the watermark has not yet passed are
still open.  ``finish_windows`` adds them, computed from the same rows in
batch, so a report over a finished input is complete; the stream itself
emits them later, once newer events move the watermark.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantline.functions.rounding import seconds_between

STATION_FLOW_DELAY = "3 days"
STOP_QUEUE_DELAY = "6 hours"


def _distinct_events(df: DataFrame, column: str, delay: str) -> DataFrame:
    """Rows with ``_event`` (the event time as a zoned timestamp, watermarked on a stream), repeats dropped.

    Watermarks need zoned timestamps; the sessions run in UTC, so the cast
    keeps the wall-clock value.  ``_event`` is part of the de-duplication
    key, which lets the watermark evict the de-duplication state.
    """
    rows = df.withColumn("_event", F.col(column).cast("timestamp"))
    if df.isStreaming:
        rows = rows.withWatermark("_event", delay)
    return rows.dropDuplicates([*df.columns, "_event"])


def _bounds(window: str = "window") -> list:
    return [
        F.col(f"{window}.start").cast("timestamp_ntz").alias("window_start"),
        F.col(f"{window}.end").cast("timestamp_ntz").alias("window_end"),
    ]


def station_flow_windows(visits: DataFrame, delay: str = STATION_FLOW_DELAY) -> DataFrame:
    """Per (line, station, hour of ``finished``): finished units and mean service seconds."""
    rows = _distinct_events(visits.filter(F.col("finished").isNotNull()), "finished", delay)
    return rows.groupBy("line", "station", F.window("_event", "1 hour")).agg(
        F.count(F.lit(1)).alias("units"),
        F.avg(seconds_between("started", "finished")).alias("avg_service_seconds"),
    ).select("line", "station", *_bounds(), "units", "avg_service_seconds")


def stop_queue_windows(samples: DataFrame, delay: str = STOP_QUEUE_DELAY) -> DataFrame:
    """Per (stop, 15-minute window of ``ts``): samples and mean non-null queue length."""
    rows = _distinct_events(samples, "ts", delay)
    return rows.groupBy("stop", F.window("_event", "15 minutes")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("queue_length").alias("avg_queue"),
    ).select("stop", *_bounds(), "samples", "avg_queue")


def start_window_report(
    stream: DataFrame,
    report: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Write ``report(stream)`` in append mode to a Parquet folder."""
    writer = report(stream).writeStream.format("parquet").outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def final_watermark(query: StreamingQuery) -> datetime | None:
    """The event-time watermark of the query's last micro-batch (UTC wall clock), if any."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return None
    return datetime.fromisoformat(mark.replace("Z", "+00:00")).replace(tzinfo=None)


def finish_windows(spark: SparkSession, emitted_path: str, rows: DataFrame, report: Callable[[DataFrame], DataFrame], watermark: datetime | None) -> DataFrame:
    """Emitted windows plus the still-open ones (end after the watermark) computed in batch from ``rows``."""
    open_windows = report(rows)
    emitted = spark.read.schema(open_windows.schema).parquet(emitted_path)
    if watermark is not None:
        open_windows = open_windows.filter(F.col("window_end") > F.lit(watermark).cast("timestamp_ntz"))
    return emitted.unionByName(open_windows)
