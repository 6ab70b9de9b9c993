"""Transit service metrics from stop queue samples and vehicle intervals.

A run is a service day.  Every metric is a grouped aggregate per run (and per
stop or vehicle below it); a busy stop is combined on every task before the
shuffle by partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.functions.rounding import seconds_between


def average_queue(samples: DataFrame) -> DataFrame:
    """Per run: stops sampled and the mean over stops of each stop's mean queue.

    Exact repeated samples count once; a stop whose samples are all NULL
    counts as 0.
    """
    per_stop = samples.dropDuplicates().groupBy("run", "stop").agg(F.coalesce(F.avg("queue_length"), F.lit(0.0)).alias("_q"))
    return per_stop.groupBy("run").agg(F.count(F.lit(1)).alias("stops"), F.avg("_q").alias("avg_queue"))


def average_load(intervals: DataFrame) -> DataFrame:
    """Per run: passenger-seconds over vehicles x elapsed time.

    A NULL load counts 0 passengers but its time still counts.  Elapsed is
    from the first interval start to the latest interval end.
    """
    end = F.col("started_at") + F.make_dt_interval(secs=F.col("seconds"))
    agg = intervals.groupBy("run").agg(
        F.countDistinct("vehicle").alias("vehicles"),
        F.sum(F.coalesce(F.col("load"), F.lit(0)).cast("double") * F.col("seconds")).alias("passenger_seconds"),
        F.min("started_at").alias("_first"),
        F.max(end).alias("_last"),
    )
    elapsed = seconds_between("_first", "_last")
    return agg.select(
        "run",
        "vehicles",
        "passenger_seconds",
        F.when(elapsed != 0, F.col("passenger_seconds") / (F.col("vehicles") * elapsed)).alias("avg_load"),
    )


def fleet_utilization(intervals: DataFrame) -> DataFrame:
    """Per run: the mean over vehicles of moving / (moving + idle) time.

    Intervals with unknown state are ignored; vehicles without time are left
    out.  A mean of ratios, not a ratio of sums.
    """
    per_vehicle = (
        intervals.filter(F.col("moving").isNotNull())
        .groupBy("run", "vehicle")
        .agg(
            F.sum(F.when(F.col("moving"), F.col("seconds")).otherwise(0.0)).alias("_moving"),
            F.sum("seconds").alias("_total"),
        )
        .filter(F.col("_total") != 0)
    )
    return per_vehicle.groupBy("run").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.avg(F.col("_moving") / F.col("_total")).alias("utilization"),
    )


def delivered_per_run(intervals: DataFrame) -> DataFrame:
    """Passengers who left a vehicle, per run."""
    return intervals.groupBy("run").agg(F.sum("alighted").cast("double").alias("delivered"))


def service_summary(samples: DataFrame, intervals: DataFrame) -> DataFrame:
    """Unweighted means over runs of queue, load, utilisation and deliveries.

    runs counts distinct runs of either table, vehicles distinct vehicles.
    A run missing from a table is left out of that table's means.
    """
    metrics = [
        samples.select("run").unionByName(intervals.select("run")).agg(F.lit("runs").alias("m"), F.countDistinct("run").cast("double").alias("v")),
        intervals.agg(F.lit("vehicles").alias("m"), F.countDistinct("vehicle").cast("double").alias("v")),
        average_queue(samples).agg(F.lit("avg_queue").alias("m"), F.avg("avg_queue").alias("v")),
        average_load(intervals).agg(F.lit("avg_load").alias("m"), F.avg("avg_load").alias("v")),
        fleet_utilization(intervals).agg(F.lit("utilization").alias("m"), F.avg("utilization").alias("v")),
        delivered_per_run(intervals).agg(F.lit("delivered_per_run").alias("m"), F.avg("delivered").alias("v")),
    ]
    # Six one-row aggregates stacked and folded into one row.
    stacked = reduce(DataFrame.unionByName, metrics)
    pick = {name: F.max(F.when(F.col("m") == name, F.col("v"))) for name in ["runs", "vehicles", "avg_queue", "avg_load", "utilization", "delivered_per_run"]}
    return stacked.agg(
        pick["runs"].cast("long").alias("runs"),
        pick["vehicles"].cast("long").alias("vehicles"),
        pick["avg_queue"].alias("avg_queue"),
        pick["avg_load"].alias("avg_load"),
        pick["utilization"].alias("utilization"),
        pick["delivered_per_run"].alias("delivered_per_run"),
    )
