"""Threshold bands used by the pollution and ridership reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean CO2 (ppm) above which a sensor is rated high, then medium; otherwise low.
POLLUTION_HIGH_PPM = 800.0
POLLUTION_MEDIUM_PPM = 450.0
POLLUTION_LABELS = ("Élevé", "Moyen", "Faible")

# Mean daily ridership above which a line is rated high, then medium; otherwise low.
RIDERSHIP_HIGH = 2000.0
RIDERSHIP_MEDIUM = 1000.0
RIDERSHIP_LABELS = ("Haute Fréquentation", "Moyenne Fréquentation", "Basse Fréquentation")


def band(
    value: Column, high: float, medium: float, labels: tuple[str, str, str]
) -> Column:
    """First matching threshold wins; equality falls in the lower band and NULL in the lowest."""
    return (
        F.when(value > F.lit(high), F.lit(labels[0]))
        .when(value > F.lit(medium), F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )


def pollution_level(
    mean_co2: Column, high: float = POLLUTION_HIGH_PPM, medium: float = POLLUTION_MEDIUM_PPM
) -> Column:
    return band(mean_co2, high, medium, POLLUTION_LABELS)


def ridership_class(
    ridership: Column, high: float = RIDERSHIP_HIGH, medium: float = RIDERSHIP_MEDIUM
) -> Column:
    return band(ridership, high, medium, RIDERSHIP_LABELS)


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double, NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))
