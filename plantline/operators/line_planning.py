"""Planning of assembly lines from the time estimates of their tasks.

Both jobs work on ``task_estimates``, one row per task, so the recorded readings
are aggregated before any line or station is looked at as a whole.  A line is
rebalanced, and a station forecast, by a small NumPy routine inside one grouped
or vectorised call.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Steps of the grid on which a station's time is laid out, from its least to its greatest value.
GRID = 4096

REBALANCED = (
    "scenario string, line string, name string, seconds double, station int, new_station int, "
    "bottleneck_before double, bottleneck_after double"
)

SPREAD = T.StructType([T.StructField("p90_seconds", T.DoubleType()), T.StructField("takt_probability", T.DoubleType())])


def split_evenly(work: np.ndarray, groups: int) -> np.ndarray:
    """The group from 0 of each item when an ordered list is cut so that the largest group sum is least.

    Every group gets an item; ``groups`` must not exceed their number.  Whether
    a limit can be kept shows by filling one group after the other, so the
    least limit is found by bisection down to neighbouring numbers.
    """
    ends = np.concatenate(([0.0], np.cumsum(work)))
    n = len(work)

    def cuts(limit: float) -> list[int] | None:
        start, found = 0, []
        for group in range(groups):
            reach = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
            start_of_next = min(max(reach, start), n - (groups - 1 - group))
            if start_of_next == start:
                return None
            found.append(start_of_next)
            start = start_of_next
        return found if start == n else None

    low, high = 0.0, float(ends[-1]) * (1 + 1e-12) + 1e-300
    best = cuts(high)
    while (middle := (low + high) / 2) not in (low, high):
        if (found := cuts(middle)) is None:
            low = middle
        else:
            best, high = found, middle
    return np.searchsorted(best, np.arange(n), side="right")


def _rebalanced(tasks: pd.DataFrame) -> pd.DataFrame:
    """One line's tasks with their new stations."""
    order = sorted(range(len(tasks)), key=lambda i: (tasks["station"].iat[i], tasks["name"].iat[i].encode("utf-8")))
    tasks = tasks.iloc[order].reset_index(drop=True)
    stations = np.unique(tasks["station"])
    new = stations[split_evenly(tasks["seconds"].to_numpy(), len(stations))]
    before = tasks.groupby("station")["seconds"].sum().max()
    after = tasks.groupby(new)["seconds"].sum().max()
    if after >= before:  # nothing to gain, so nobody has to move
        new, after = tasks["station"], before
    return tasks.assign(new_station=new, bottleneck_before=before, bottleneck_after=after)


def rebalance_lines(tasks: DataFrame) -> DataFrame:
    """Spread each line's tasks over its stations so that the busiest station has as little work as possible.

    Tasks keep their order (by present station, then name), and every station
    keeps at least one.  A task's work is its ``most_likely`` time.  A line that
    can't get better keeps its arrangement.  Returns one row per task with both
    stations and the line's bottleneck before and after.
    """
    rows = tasks.select("scenario", "line", "name", F.col("most_likely").alias("seconds"), "station")
    return rows.groupBy("scenario", "line").applyInPandas(_rebalanced, REBALANCED)


def mean_excess(x: np.ndarray, low: float, peak: float, high: float) -> np.ndarray:
    """The mean of max(0, x - T) for a triangular time T."""
    mean = (low + peak + high) / 3
    with np.errstate(divide="ignore", invalid="ignore"):
        rising = (x - low) ** 3 / (3 * (high - low) * (peak - low))
        falling = x - mean + (high - x) ** 3 / (3 * (high - low) * (high - peak))
    return np.select([x <= low, x < peak, x < high], [0.0, rising, falling], x - mean)


def sum_of_triangles(low: np.ndarray, peak: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Times and the probabilities of staying within them, for a sum of independent triangular times.

    Each task's distribution is laid out on one grid so that its mean stays
    exact; a product of Fourier transforms adds the tasks up.
    """
    least, width = low.sum(), (high - low).sum()
    if width <= 0:
        return np.array([least]), np.array([1.0])
    step = width / GRID
    grid = np.arange(-1, GRID + 2) * step
    cells = 2 * GRID
    total = np.ones(cells // 2 + 1, dtype=complex)
    for a, c, b in zip(low, peak, high):
        if b > a:
            total *= np.fft.rfft(np.diff(mean_excess(grid, 0.0, c - a, b - a), n=2) / step, cells)
    mass = np.fft.irfft(total, cells)[: GRID + 1]
    # A grid point stands for the half steps on both of its sides.
    return least + (np.arange(GRID + 1) + 0.5) * step, np.clip(np.cumsum(mass), 0.0, 1.0)


@F.pandas_udf(SPREAD)
def _quantile_and_chance(low: pd.Series, peak: pd.Series, high: pd.Series, takt: pd.Series) -> pd.DataFrame:
    out = []
    for a, c, b, limit in zip(low, peak, high, takt):
        times, within = sum_of_triangles(a, c, b)
        if len(times) == 1:
            out.append((times[0], float(limit >= times[0])))
        else:
            out.append((np.interp(0.9, within, times), np.interp(limit, times, within, left=0.0, right=1.0)))
    return pd.DataFrame(out, columns=["p90_seconds", "takt_probability"])


def station_forecast(tasks: DataFrame, takt: float = 60.0) -> DataFrame:
    """How long each station takes, as a sum of its tasks' triangular times.

    A task's time lies between ``optimistic`` and ``pessimistic`` with its peak
    at ``most_likely``; tasks are independent.  Returns the mean and standard
    deviation of the sum, the time it stays within in nine of ten cycles, and
    the probability that it is at most ``takt`` seconds.
    """
    a, c, b = (F.col(x) for x in ("optimistic", "most_likely", "pessimistic"))
    variance = ((b - a) * (b - a) + (c - a) * (c - a) - (b - a) * (c - a)) / 18
    stations = tasks.groupBy("scenario", "line", "station").agg(
        F.sum((a + c + b) / 3).alias("mean_seconds"),
        F.sqrt(F.sum(variance)).alias("std_seconds"),
        F.sort_array(F.collect_list(F.struct("optimistic", "most_likely", "pessimistic"))).alias("_tasks"),
    )
    spread = _quantile_and_chance("_tasks.optimistic", "_tasks.most_likely", "_tasks.pessimistic", F.lit(float(takt)))
    return stations.withColumn("_spread", spread).select("scenario", "line", "station", "mean_seconds", "std_seconds", "_spread.*")
