"""Rounding and safe arithmetic as column expressions.

Reports round halves away from zero.  Percentages of two counts are rounded
in integer arithmetic so that no binary floating error can move a value across
a half: ``round(100 * num / den, d)`` is ``floor((2 * num * 10^(d+2) + den) /
(2 * den)) / 10^d`` for non-negative counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_of_counts(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """``round(100 * num / den, digits)`` with halves up; NULL when ``den`` is 0 or NULL."""
    return _rounded_quotient(num, den, 10 ** (digits + 2), 10**digits)


def ratio_of_counts(num: Column | str, den: Column | str, digits: int = 4) -> Column:
    """``round(num / den, digits)`` with halves up; NULL when ``den`` is 0 or NULL."""
    return _rounded_quotient(num, den, 10**digits, 10**digits)


def _rounded_quotient(num: Column | str, den: Column | str, scale: int, unit: int) -> Column:
    """``floor(num * scale / den + 1/2) / unit`` in whole-number division."""
    n, d = (F.col(c) if isinstance(c, str) else c for c in (num, den))
    n, d = n.cast("decimal(20,0)"), F.nullif(d.cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    steps = F.call_function("div", n * F.lit(2 * scale).cast("decimal(12,0)") + d, d * F.lit(2).cast("decimal(1,0)"))
    return F.when(d > 0, (steps / F.lit(unit)).cast("double"))


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round a double half away from zero on its shortest decimal form."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, digits)


def safe_divide(num: Column, den: Column, zero: float | None = None) -> Column:
    """``num / den`` as double; ``zero`` (default NULL) when ``den`` is 0 or NULL."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    if zero is None:
        return q
    return F.coalesce(q, F.lit(float(zero)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds (double) for timestamps with or without zone."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(1e6)
