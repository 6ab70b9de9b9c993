"""Jobs over production, time-study, transit and decision tables.

Each job takes a ``SparkSession`` and the folder holding the input tables and
returns a ``DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantline.operators import decisions as A
from plantline.operators import downtime as D
from plantline.operators import fleet as R
from plantline.operators import line_planning as L
from plantline.operators import timestudy as T
from plantline.session import fresh_dir
from plantline.sources import sinks
from plantline.sources.tables import read_table

# ---------------------------------------------------- efficiency and downtime


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Batch and downtime rows with Uncategorized text and zero minutes for gaps."""
    return D.fill_defaults(read_table(spark, root, "batch_runs"), read_table(spark, root, "downtime_events"))


def line_efficiency_report(spark: SparkSession, root: str, dates=None, operators=None, products=None) -> DataFrame:
    """Standard over actual batch time, overall and by date, operator and product."""
    return D.line_efficiency(read_table(spark, root, "batch_runs"), read_table(spark, root, "line_products"), dates, operators, products)


def downtime_pareto_report(spark: SparkSession, root: str, dates=None, operators=None, products=None, factors=None) -> DataFrame:
    """Downtime minutes per factor with running total, share and the vital few."""
    return D.downtime_pareto(
        read_table(spark, root, "downtime_events"), read_table(spark, root, "batch_runs"), dates, operators, products, factors
    )


# ----------------------------------------------------------- time study


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "time_readings")


def time_study_task_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-task time estimates; also exports the task list as CSV."""
    tasks = T.task_estimates(_readings(spark, root))
    out = fresh_dir(spark, "task-report")
    stored = sinks.write_parquet(tasks, f"{out}/tasks")
    sinks.write_csv(T.task_report(stored), f"{out}/task_list_csv")
    return stored


def line_balance_study(spark: SparkSession, root: str, takt: float = 60.0) -> DataFrame:
    """Yamazumi stacks per station with the bottleneck and balance efficiency."""
    return T.yamazumi(T.task_estimates(_readings(spark, root)), takt)


def line_rebalance(spark: SparkSession, root: str) -> DataFrame:
    """Each task's station now and in the arrangement with the lowest bottleneck that keeps the task order."""
    return L.rebalance_lines(T.task_estimates(_readings(spark, root)))


def station_takt_forecast(spark: SparkSession, root: str, takt: float = 60.0) -> DataFrame:
    """Mean, spread and P90 of each station's time, and its chance of staying within takt."""
    return L.station_forecast(T.task_estimates(_readings(spark, root)), takt)


def daily_capacity(spark: SparkSession, root: str, shift_seconds: float = 28800.0, target: int = 400) -> DataFrame:
    """Capacity per shift from the bottleneck and the share of days meeting the target."""
    readings = _readings(spark, root)
    balance = T.yamazumi(T.task_estimates(readings), 60.0)
    return T.daily_capacity(balance, readings, shift_seconds, target)


def cycle_time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean, spread and exact P90 of cycle times per scenario and line."""
    return T.cycle_time_profile(T.cycle_times(_readings(spark, root)))


def takt_attainment(spark: SparkSession, root: str, takt: float = 60.0) -> DataFrame:
    """Share of cycles finished within takt per scenario and line."""
    return T.takt_attainment(T.cycle_times(_readings(spark, root)), takt)


def station_flow(spark: SparkSession, root: str) -> DataFrame:
    """Utilisation, queue wait and throughput per line station."""
    return T.station_flow(read_table(spark, root, "station_visits"))


def line_flow_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily lead time, flow efficiency and peak work in progress of each line, from its units' passages."""
    return T.line_flow(read_table(spark, root, "station_visits"))


def compare_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Before and after task times side by side."""
    return T.compare_scenarios(T.task_estimates(_readings(spark, root)))


# --------------------------------------------------------------- transit


def average_queue(spark: SparkSession, root: str) -> DataFrame:
    """Mean over stops of the mean sampled queue, per run."""
    return R.average_queue(read_table(spark, root, "stop_samples"))


def average_load(spark: SparkSession, root: str) -> DataFrame:
    """Time-weighted average vehicle load per run."""
    return R.average_load(read_table(spark, root, "bus_intervals"))


def fleet_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-vehicle moving share per run."""
    return R.fleet_utilization(read_table(spark, root, "bus_intervals"))


def fleet_service_report(spark: SparkSession, root: str) -> DataFrame:
    """Service summary over all runs."""
    return R.service_summary(read_table(spark, root, "stop_samples"), read_table(spark, root, "bus_intervals"))


# ------------------------------------------------------------- decisions


def weighted_scores(spark: SparkSession, root: str) -> DataFrame:
    """Weighted score of every alternative of every decision."""
    return A.weighted_scores(read_table(spark, root, "decision_priorities"))


def rank_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """Winner and runner-up of every decision."""
    return A.rank_alternatives(A.weighted_scores(read_table(spark, root, "decision_priorities")))


def score_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The winner's three largest contributions plus Other."""
    priorities = read_table(spark, root, "decision_priorities")
    winners = A.rank_alternatives(A.weighted_scores(priorities))
    return A.score_drivers(A.contributions(priorities), winners, 3)


def decision_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """The range of each criterion's weight in which the decision's winner stays, and who wins beyond it."""
    return A.weight_sensitivity(read_table(spark, root, "decision_priorities"))


def pairwise_priorities(spark: SparkSession, root: str) -> DataFrame:
    """Criterion weights from pairwise judgements (row geometric means)."""
    return A.pairwise_priorities(read_table(spark, root, "decision_judgements"))


def pairwise_eigen_priorities(spark: SparkSession, root: str) -> DataFrame:
    """Principal-eigenvector weights and consistency of complete judgement matrices."""
    return A.eigen_priorities(read_table(spark, root, "decision_judgements"))


def supplier_decision_ahp(spark: SparkSession, root: str) -> DataFrame:
    """Scores from derived weights, winner and runner-up with their top driver."""
    priorities = read_table(spark, root, "decision_priorities")
    weights = A.pairwise_priorities(read_table(spark, root, "decision_judgements"))
    contrib = A.contributions(priorities, weights)
    scores = contrib.groupBy("decision_id", "alternative").agg({"contribution": "sum"}).withColumnRenamed("sum(contribution)", "score")
    ranked = A.rank_alternatives(scores)
    return ranked.join(A.top_driver(contrib), ["decision_id", "alternative"], "left").select(
        "decision_id", "rank", "alternative", "score", "top_driver"
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that state what the jobs above return; the tests compare them.

DOWNTIME_PARETO_SQL = """
WITH events AS (
    SELECT CASE WHEN factor IS NULL OR factor = '' THEN 'Uncategorized' ELSE factor END AS factor,
           coalesce(downtime_minutes, 0.0) AS minutes
    FROM downtime_events
), totals AS (
    SELECT factor, sum(minutes) AS total_minutes FROM events GROUP BY factor
), ranked AS (
    SELECT factor,
           CAST(row_number() OVER (ORDER BY total_minutes DESC, factor) AS INTEGER) AS rank,
           total_minutes,
           sum(total_minutes) OVER (ORDER BY total_minutes DESC, factor ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_minutes,
           sum(total_minutes) OVER () AS overall
    FROM totals
)
SELECT factor, rank, total_minutes, cumulative_minutes,
       CASE WHEN overall = 0 THEN NULL ELSE cumulative_minutes / overall END AS cumulative_share,
       coalesce(overall <> 0 AND cumulative_minutes / overall <= 0.80, false) AS vital_few
FROM ranked
"""

QUEUE_PER_RUN_SQL = """
WITH per_stop AS (
    SELECT run, stop, coalesce(avg(queue_length), 0.0) AS q
    FROM (SELECT DISTINCT * FROM stop_samples) GROUP BY run, stop
)
SELECT run, CAST(count(*) AS BIGINT) AS stops, avg(q) AS avg_queue FROM per_stop GROUP BY run
"""

TIME_WEIGHTED_LOAD_SQL = """
WITH per_run AS (
    SELECT run,
           count(DISTINCT vehicle) AS vehicles,
           sum(CAST(coalesce(load, 0) AS DOUBLE) * seconds) AS passenger_seconds,
           (max(epoch_us(started_at) + seconds * 1e6) - min(epoch_us(started_at))) / 1e6 AS elapsed
    FROM bus_intervals GROUP BY run
)
SELECT run, CAST(vehicles AS BIGINT) AS vehicles, passenger_seconds,
       CASE WHEN elapsed <> 0 THEN passenger_seconds / (vehicles * elapsed) END AS avg_load
FROM per_run
"""

MOVING_SHARE_PER_RUN_SQL = """
WITH per_vehicle AS (
    SELECT run, vehicle, sum(CASE WHEN moving THEN seconds ELSE 0.0 END) AS moving_seconds, sum(seconds) AS total_seconds
    FROM bus_intervals WHERE moving IS NOT NULL GROUP BY run, vehicle
)
SELECT run, CAST(count(*) AS BIGINT) AS vehicles, avg(moving_seconds / total_seconds) AS utilization
FROM per_vehicle WHERE total_seconds <> 0 GROUP BY run
"""

ALTERNATIVE_SCORES_SQL = """
SELECT decision_id, alternative, sum(coalesce(weight, 0.0) * coalesce(priority, 0.0)) AS score
FROM (SELECT DISTINCT * FROM decision_priorities) GROUP BY decision_id, alternative
"""

CYCLES_WITHIN_TAKT_SQL = """
WITH cycles AS (
    SELECT scenario, line, cycle, sum(seconds) AS cycle_seconds
    FROM (SELECT DISTINCT * FROM time_readings) WHERE seconds > 0 GROUP BY scenario, line, cycle
)
SELECT scenario, line, CAST(count(*) AS BIGINT) AS cycles,
       CAST(count(*) FILTER (WHERE cycle_seconds <= 60) AS BIGINT) AS within,
       count(*) FILTER (WHERE cycle_seconds <= 60) / count(*) AS attainment
FROM cycles GROUP BY scenario, line
"""

UNITS_THROUGH_LINES_SQL = """
WITH visits AS (
    SELECT DISTINCT * FROM station_visits
), passages AS (
    SELECT line, unit, min(arrived) AS entered, max(finished) AS gone,
           sum(CASE WHEN arrived <= started AND started <= finished THEN epoch_us(finished) - epoch_us(started) ELSE 0 END) / 1e6 AS work
    FROM visits GROUP BY line, unit HAVING count(*) = count(finished) AND max(finished) > min(arrived)
), units AS (
    SELECT *, CAST(entered AS DATE) AS day, (epoch_us(gone) - epoch_us(entered)) / 1e6 AS lead FROM passages
), on_line AS (
    SELECT a.line, a.day, a.unit, count(*) AS wip
    FROM units a JOIN units b ON a.line = b.line AND a.day = b.day AND b.entered <= a.entered AND a.entered < b.gone
    GROUP BY a.line, a.day, a.unit
)
SELECT line, day, count(*) AS units, avg(lead) AS lead_seconds, quantile_cont(lead, 0.9) AS p90_lead_seconds,
       sum(work) / sum(lead) AS flow_efficiency, max(wip) AS peak_wip
FROM units JOIN on_line USING (line, day, unit) GROUP BY line, day
"""
