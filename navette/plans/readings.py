"""Reading analytics over the flat readings table.

Per-sensor daily means, approximate quartiles per sensor type and the
numeric profile of the table. All are partial aggregates: a sensor or a
type that carries a large share of the readings is combined map-side, so no
task ever holds one group's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navette.functions.timeparse import day_text, parse_local_time, to_day
from navette.operators.profile import profile
from navette.sources.tables import SourceTables

# Relative rank accuracy of the quartile sketch: the rank error is at most
# nb / QUANTILE_ACCURACY, well inside 1% of nb.
QUANTILE_ACCURACY = 10_000


def sensor_daily_means(t: SourceTables) -> DataFrame:
    """(id_capteur, jour, nb_mesures, moyenne): readings with a parseable time, per sensor and day."""
    readings = t.mesure.select(
        "id_capteur", parse_local_time(F.col("horodatage")).alias("ts"), "valeur"
    ).where(F.col("id_capteur").isNotNull() & F.col("ts").isNotNull())
    # Grouped on the date itself and formatted after the aggregate, so the
    # shuffle hashes and carries a 4-byte date rather than its text.
    return (
        readings.groupBy("id_capteur", to_day(F.col("ts")).alias("jour"))
        .agg(F.count("valeur").alias("nb_mesures"), F.avg("valeur").alias("moyenne"))
        .select("id_capteur", day_text(F.col("jour")).alias("jour"), "nb_mesures", "moyenne")
    )


def reading_quantiles_approx(t: SourceTables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(type_capteur, nb, q25, q50, q75) per sensor type as stored (NULL is one group).

    Readings are joined to every sensor row with their id, as an inner join
    would. The quartiles come from a mergeable quantile sketch, so the
    aggregate is partial per task and the exact count stays exact.
    """
    sensors = t.capteur.where(F.col("id_capteur").isNotNull()).select("id_capteur", "type_capteur")
    values = t.mesure.where(F.col("id_capteur").isNotNull()).select("id_capteur", "valeur")
    return (
        values.join(sensors, "id_capteur")
        .groupBy("type_capteur")
        .agg(
            F.count("valeur").alias("nb"),
            F.percentile_approx("valeur", [0.25, 0.5, 0.75], accuracy).alias("q"),
        )
        .select(
            "type_capteur",
            "nb",
            F.get(F.col("q"), 0).alias("q25"),
            F.get(F.col("q"), 1).alias("q50"),
            F.get(F.col("q"), 2).alias("q75"),
        )
    )


def profile_readings(t: SourceTables) -> DataFrame:
    """Profile of the numeric columns of the readings table (id_mesure, id_capteur, valeur)."""
    return profile(t.mesure, ["id_mesure", "id_capteur", "valeur"])
