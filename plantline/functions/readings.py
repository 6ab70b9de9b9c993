"""Column expressions for machine readings: units, power, codes and bands."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15

# Failure modes in priority order: code, flag column, display name.
FAILURE_MODES = [
    ("TWF", "failure_twf", "Tool Wear Failure"),
    ("HDF", "failure_hdf", "Heat Dissipation Failure"),
    ("PWF", "failure_pwf", "Power Failure"),
    ("OSF", "failure_osf", "Overstrain Failure"),
    ("RNF", "failure_rnf", "Random Failure"),
]
NO_FAILURE_CODE = "NF"
NO_FAILURE_NAME = "No Failure"
FAILURE_FLAGS = [flag for _, flag, _ in FAILURE_MODES]

# Quality grade letter -> (type code, quality label, quality tier).
QUALITY_GRADES = {
    "L": (0, "Low Quality", 1),
    "M": (1, "Medium Quality", 2),
    "H": (2, "High Quality", 3),
}

# Tool wear bands: upper bound in minutes (inclusive), condition code, risk level.
WEAR_BANDS = [
    (100, "NEW_TOOL", 1),
    (200, "MID_TOOL", 2),
    (240, "OLD_TOOL", 3),
    (None, "WORN_TOOL", 4),
]


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kelvin_to_celsius(c: Column | str) -> Column:
    """Temperature in degrees Celsius from kelvin."""
    return col(c) - F.lit(KELVIN_OFFSET)


def temp_differential(process_c: Column | str, air_c: Column | str) -> Column:
    """Process minus air temperature."""
    return col(process_c) - col(air_c)


def power_watts(torque: Column | str, rpm: Column | str) -> Column:
    """Mechanical power ``torque * (2 * pi * rpm / 60)`` in watts."""
    return col(torque) * (F.lit(2.0) * F.pi() * col(rpm) / F.lit(60.0))


def map_values(c: Column | str, mapping: Mapping, default=None) -> Column:
    """Look a value up in a fixed mapping; unmapped values give ``default``.

    Matching is exact: case and padding count.
    """
    expr = None
    for key, value in mapping.items():
        cond = col(c) == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def type_code(quality_type: Column | str) -> Column:
    """L, M, H to 0, 1, 2 as smallint; anything else NULL."""
    return map_values(quality_type, {k: v[0] for k, v in QUALITY_GRADES.items()}).cast("smallint")


def quality_label(quality_type: Column | str) -> Column:
    return map_values(quality_type, {k: v[1] for k, v in QUALITY_GRADES.items()})


def quality_tier(quality_type: Column | str) -> Column:
    return map_values(quality_type, {k: v[2] for k, v in QUALITY_GRADES.items()}).cast("smallint")


def _first_flag(values: list) -> Column:
    expr = None
    for (_, flag, _), value in zip(FAILURE_MODES, values[:-1]):
        cond = F.col(flag) == F.lit(1)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(values[-1]))


def failure_label() -> Column:
    """Name of the first failure flag set, in priority order, else No Failure.

    The machine_failure label is ignored and NULL flags count as not set.
    """
    return _first_flag([name for _, _, name in FAILURE_MODES] + [NO_FAILURE_NAME])


def failure_code() -> Column:
    """Code of the first failure flag set, in priority order, else NF."""
    return _first_flag([code for code, _, _ in FAILURE_MODES] + [NO_FAILURE_CODE])


def wear_band(wear: Column | str) -> Column:
    """Condition code of a tool wear value; NULL wear gives NULL."""
    w = col(wear)
    expr = None
    for upper, code, _ in WEAR_BANDS:
        if upper is None:
            expr = expr.when(w.isNotNull(), F.lit(code))
        else:
            cond = w <= F.lit(upper)
            expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def wear_risk_level(wear: Column | str) -> Column:
    """Risk level 1-4 of a tool wear value; NULL wear gives NULL."""
    return map_values(wear_band(wear), {code: level for _, code, level in WEAR_BANDS}).cast("smallint")
