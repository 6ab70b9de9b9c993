"""Time study and line balance from recorded stopwatch readings and station visits.

Readings are de-duplicated on ``reading_id`` and invalid readings are
skipped before anything is computed.  Per-task and per-line figures are
grouped aggregates with map-side partial aggregation, so a line holding a
large share of the readings is combined on every task before the shuffle.
Modes (most frequent type and station) are two-level aggregates rather than
windows over a task's readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.functions.rounding import safe_divide, seconds_between
from plantline.operators.stats import exact_quantiles, running_totals
from plantline.session import shared_dir

TASK_TYPES = ["VAA", "Semi-VA", "NVA"]
DEFAULT_TYPE = "VAA"
DEFAULT_STATION = 1
DEFAULT_TASK_NAME = "Task"


def unique_readings(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id``: its earliest recorded copy."""
    cols = [c for c in readings.columns if c != "reading_id"]
    first = readings.groupBy("reading_id").agg(F.min_by(F.struct(*cols), F.col("recorded_at")).alias("r"))
    return first.select("reading_id", "r.*")


def valid_readings(readings: DataFrame) -> DataFrame:
    """Unique readings with positive seconds and items."""
    return unique_readings(readings).filter((F.col("seconds") > 0) & (F.col("items") > 0))


def _mode(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Most frequent non-NULL ``value`` per key, ties to the smallest value."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    return counts.groupBy(*keys).agg(F.min(F.struct((-F.col("_c")).alias("_neg"), F.col(value).alias("_v"))).alias("_m")).select(
        *keys, F.col("_m._v").alias(name)
    )


def task_estimates(readings: DataFrame) -> DataFrame:
    """Per (scenario, line, task): optimistic, most likely and pessimistic unit time.

    Unit time is seconds per item; min, mean and max become the three
    estimates.  Type and station are the task's most frequent values, with
    VAA and station 1 when none is recorded.  A NULL task name becomes Task.
    """
    keys = ["scenario", "line", "name"]
    valid = valid_readings(readings).withColumn("name", F.coalesce(F.col("task"), F.lit(DEFAULT_TASK_NAME)))
    unit = F.col("seconds") / F.col("items").cast("double")
    stats = valid.groupBy(*keys).agg(
        F.min(unit).alias("optimistic"),
        F.avg(unit).alias("most_likely"),
        F.max(unit).alias("pessimistic"),
        F.count(F.lit(1)).alias("readings"),
    )
    types = _mode(valid, keys, "task_type", "type")
    stations = _mode(valid, keys, "station", "station")
    return (
        stats.join(types, keys, "left")
        .join(stations, keys, "left")
        .select(
            *keys,
            F.coalesce(F.col("type"), F.lit(DEFAULT_TYPE)).alias("type"),
            F.coalesce(F.col("station"), F.lit(DEFAULT_STATION)).cast("int").alias("station"),
            "optimistic",
            "most_likely",
            "pessimistic",
            "readings",
        )
    )


def task_report(tasks: DataFrame) -> DataFrame:
    """The exported task list: name, type, station and mean, with defaults for gaps."""
    return tasks.select(
        F.coalesce(F.col("name"), F.lit(DEFAULT_TASK_NAME)).alias("name"),
        F.coalesce(F.col("type"), F.lit(DEFAULT_TYPE)).alias("type"),
        F.coalesce(F.col("station"), F.lit(DEFAULT_STATION)).cast("int").alias("station"),
        F.coalesce(F.col("most_likely"), F.lit(0.0)).alias("mean"),
    )


def yamazumi(tasks: DataFrame, takt: float = 60.0) -> DataFrame:
    """Per station: work split into VAA, Semi-VA and NVA, idle and overload against takt.

    Types other than VAA and Semi-VA count as NVA.  Line figures (bottleneck
    and balance efficiency) come from a second aggregate over the stations
    and are joined back.
    """
    keys = ["scenario", "line", "station"]
    t = F.col("type")
    per_station = tasks.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(t == "VAA", F.col("most_likely"))), F.lit(0.0)).alias("vaa"),
        F.coalesce(F.sum(F.when(t == "Semi-VA", F.col("most_likely"))), F.lit(0.0)).alias("semi_va"),
        F.coalesce(F.sum(F.when(~t.isin("VAA", "Semi-VA") | t.isNull(), F.col("most_likely"))), F.lit(0.0)).alias("nva"),
    )
    per_station = per_station.withColumn("work", F.col("vaa") + F.col("semi_va") + F.col("nva")).withColumns(
        {
            "idle": F.greatest(F.lit(float(takt)) - F.col("work"), F.lit(0.0)),
            "overload": F.greatest(F.col("work") - F.lit(float(takt)), F.lit(0.0)),
        }
    )
    line = per_station.groupBy("scenario", "line").agg(
        F.sum("work").alias("_total"),
        F.count(F.lit(1)).alias("_stations"),
        F.max("work").alias("_max"),
        F.min(F.struct((-F.col("work")).alias("_neg"), F.col("station").alias("_s"))).alias("_b"),
    )
    return per_station.join(line, ["scenario", "line"]).select(
        *keys,
        "vaa",
        "semi_va",
        "nva",
        "work",
        "idle",
        "overload",
        (F.col("station") == F.col("_b._s")).alias("is_bottleneck"),
        safe_divide(F.col("_total"), F.col("_stations") * F.col("_max")).alias("line_efficiency"),
    )


def cycle_times(readings: DataFrame) -> DataFrame:
    """Cycle time of each (scenario, line, cycle): the sum of its valid readings' seconds."""
    valid = unique_readings(readings).filter(F.col("seconds") > 0)
    return valid.groupBy("scenario", "line", "cycle").agg(F.sum("seconds").alias("cycle_seconds"))


def cycle_time_profile(cycles: DataFrame) -> DataFrame:
    """Per (scenario, line): cycles, mean, min, max, sample std and exact P90."""
    keys = ["scenario", "line"]
    stats = cycles.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cycles"),
        F.avg("cycle_seconds").alias("mean"),
        F.min("cycle_seconds").alias("min"),
        F.max("cycle_seconds").alias("max"),
        F.stddev_samp("cycle_seconds").alias("std"),
    )
    p90 = exact_quantiles(cycles, keys, "cycle_seconds", [0.9]).withColumnRenamed("q_0", "p90")
    return stats.join(p90, keys, "left").select(*keys, "cycles", "mean", "min", "max", "std", "p90")


def takt_attainment(cycles: DataFrame, takt: float = 60.0) -> DataFrame:
    """Per (scenario, line): cycles, cycles within takt (equal counts) and their share."""
    agg = cycles.groupBy("scenario", "line").agg(
        F.count(F.lit(1)).alias("cycles"),
        F.count_if(F.col("cycle_seconds") <= F.lit(float(takt))).alias("within"),
    )
    return agg.withColumn("attainment", safe_divide(F.col("within"), F.col("cycles")))


def daily_capacity(balance: DataFrame, readings: DataFrame, shift_seconds: float = 28800.0, target: int = 400) -> DataFrame:
    """Capacity per shift from the bottleneck, and the share of days meeting the target.

    Daily output is the number of distinct cycles with a valid reading per
    calendar date of ``recorded_at``.
    """
    keys = ["scenario", "line"]
    bottleneck = balance.groupBy(*keys).agg(F.max("work").alias("bottleneck_seconds"))
    capacity = bottleneck.withColumn(
        "capacity", F.when(F.col("bottleneck_seconds") > 0, F.floor(F.lit(float(shift_seconds)) / F.col("bottleneck_seconds"))).cast("long")
    )
    daily = (
        valid_readings(readings)
        .groupBy(*keys, F.to_date("recorded_at").alias("day"))
        .agg(F.countDistinct("cycle").alias("output"))
    )
    days = daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("days"), F.count_if(F.col("output") >= F.lit(target)).alias("days_met"))
    return capacity.join(days, keys, "left").select(
        *keys,
        "bottleneck_seconds",
        "capacity",
        F.coalesce(F.col("days"), F.lit(0)).cast("long").alias("days"),
        F.coalesce(F.col("days_met"), F.lit(0)).cast("long").alias("days_met"),
        safe_divide(F.col("days_met"), F.col("days")).alias("probability"),
    )


def station_flow(visits: DataFrame) -> DataFrame:
    """Per (line, station): utilisation, mean queue wait and hourly throughput.

    Exact repeated visits count once.  span = latest finish - earliest
    arrival; busy = sum of service times of rows with both times and
    finished >= started; wait is averaged over rows started not before
    arrival.  A zero span gives NULL ratios.
    """
    v = visits.dropDuplicates()
    service = seconds_between("started", "finished")
    wait = seconds_between("arrived", "started")
    agg = v.groupBy("line", "station").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("arrived").alias("_first"),
        F.max("finished").alias("_last"),
        F.sum(F.when(F.col("started").isNotNull() & F.col("finished").isNotNull() & (F.col("finished") >= F.col("started")), service)).alias("_busy"),
        F.avg(F.when(F.col("started").isNotNull() & (F.col("started") >= F.col("arrived")), wait)).alias("avg_wait_seconds"),
        F.count("finished").alias("_done"),
    )
    span = seconds_between("_first", "_last")
    ok = span > 0
    return agg.select(
        "line",
        "station",
        "visits",
        F.when(ok, F.coalesce(F.col("_busy"), F.lit(0.0)) / span).alias("utilization"),
        "avg_wait_seconds",
        F.when(ok, F.col("_done") / (span / F.lit(3600.0))).alias("throughput_per_hour"),
    )


def unit_passages(visits: DataFrame) -> DataFrame:
    """When each unit entered and left its line, and its seconds of lead and work time.

    Exact repeated visits count once.  Units with an unfinished visit, or that
    don't leave later than they enter, are left out.  A visit whose times are out
    of order adds no work time.
    """
    ordered = (F.col("arrived") <= F.col("started")) & (F.col("started") <= F.col("finished"))
    # Spread by unit first: the rows to compare and the visits of a unit then lie in one partition.
    units = visits.repartition("line", "unit").dropDuplicates().groupBy("line", "unit").agg(
        F.min("arrived").alias("entered"),
        F.max("finished").alias("left"),
        F.count_if(F.col("finished").isNull()).alias("_open"),
        F.coalesce(F.sum(F.when(ordered, seconds_between("started", "finished"))), F.lit(0.0)).alias("work_seconds"),
    )
    done = units.where((F.col("_open") == 0) & (F.col("left") > F.col("entered")))
    return done.select("line", "unit", "entered", "left", seconds_between("entered", "left").alias("lead_seconds"), "work_seconds")


def line_flow(visits: DataFrame) -> DataFrame:
    """Lead time, flow efficiency and peak work in progress per line and day on which units enter.

    ``flow_efficiency`` is work time over lead time.  ``peak_wip`` is the most
    units of the day on the line at once; a unit no longer counts at the moment
    it leaves.  The order in which visits were logged doesn't matter.
    """
    shared_dir(visits.sparkSession)
    keys = ["line", "day"]
    units = unit_passages(visits).withColumn("day", F.to_date("entered")).checkpoint()
    days = units.groupBy(*keys).agg(
        F.count("*").alias("units"),
        F.avg("lead_seconds").alias("lead_seconds"),
        (F.sum("work_seconds") / F.sum("lead_seconds")).alias("flow_efficiency"),
    )
    p90 = exact_quantiles(units, keys, "lead_seconds", [0.9]).withColumnRenamed("q_0", "p90_lead_seconds")
    moves = F.explode(F.array(F.struct(F.col("entered").alias("at"), F.lit(1).alias("change")), F.struct(F.col("left").alias("at"), F.lit(-1).alias("change"))))
    changes = units.select(*keys, moves.alias("m")).groupBy(*keys, F.col("m.at").alias("at")).agg(F.sum("m.change").alias("change"))
    # All units of a day leave again, so each day's running total starts from 0.
    wip = running_totals(changes, [F.col(c) for c in (*keys, "at")], ["change"]).groupBy(*keys).agg(F.max("cum_change").alias("peak_wip"))
    return days.join(p90, keys).join(wip, keys).select(*keys, "units", "lead_seconds", "p90_lead_seconds", "flow_efficiency", "peak_wip")


def compare_scenarios(tasks: DataFrame, before: str = "before", after: str = "after") -> DataFrame:
    """Before and after most-likely task times side by side, with change and relative change."""
    b = tasks.filter(F.col("scenario") == before).select("line", "name", F.col("most_likely").alias("before"))
    a = tasks.filter(F.col("scenario") == after).select("line", "name", F.col("most_likely").alias("after"))
    both = b.join(a, ["line", "name"], "full")
    change = F.col("after") - F.col("before")
    return both.select(
        "line",
        "name",
        "before",
        "after",
        change.alias("change"),
        F.when(F.col("before") != 0, change / F.col("before")).alias("relative"),
    )
