"""Unit inference for readings that arrive without a unit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substring of the lower-cased sensor type and the unit it implies, tried in
# this order; the first match wins.
TYPE_UNIT_RULES: tuple[tuple[str, str], ...] = (
    ("bruit", "dB"),
    ("temp", "°C"),
    ("co2", "ppm"),
)


def unit_from_type(sensor_type: Column) -> Column:
    """Unit implied by a sensor type, NULL when no rule matches."""
    lowered = F.lower(sensor_type)
    expr = None
    for needle, unit in TYPE_UNIT_RULES:
        cond = lowered.contains(needle)
        expr = F.when(cond, F.lit(unit)) if expr is None else expr.when(cond, F.lit(unit))
    return expr


def impute_unit(stored_unit: Column, sensor_type: Column) -> Column:
    """The stored unit when present (even empty or foreign), else the inferred one.

    Values are never converted: a stored ``mg/m3`` stays as it is.
    """
    return F.coalesce(stored_unit, unit_from_type(sensor_type))
