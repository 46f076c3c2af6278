"""Reports read from the stored line summaries, and checks of those summaries.

A line document carries two precomputed summaries: ``stats_trafic`` (sum,
non-null count and mean of its trip delays) and ``co2_moyen_ligne`` (mean of
the CO2 readings at its stops). Reports that need only these read one small
struct per line and never touch the nested trips or the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navette.operators.nesting import non_null_sum_count

# Relative tolerance when a stored mean is compared with a recomputed one.
SUMMARY_RTOL = 1e-9


def summary_rollup(lignes: DataFrame) -> DataFrame:
    """Per line: mean delay from ``stats_trafic`` and the stored CO2 mean.

    (id_ligne, nom_ligne, moyenne_retard, co2_moyen_ligne); the delay mean is
    NULL without stats or when no delay was counted.
    """
    total = F.col("stats_trafic.total_retard")
    count = F.col("stats_trafic.nb_trajets")
    return lignes.select(
        "id_ligne",
        "nom_ligne",
        F.when(count > 0, total / count.cast("double")).alias("moyenne_retard"),
        "co2_moyen_ligne",
    )


def network_delay(lignes: DataFrame) -> DataFrame:
    """One row: network-wide delay merged from the per-line stored partials.

    (total_retard, nb_trajets, moyenne_retard). Merging stored sums and counts
    gives the exact mean of all counted delays without reading any trip.
    """
    agg = lignes.agg(
        F.coalesce(F.sum("stats_trafic.total_retard"), F.lit(0.0)).alias("total_retard"),
        F.coalesce(F.sum("stats_trafic.nb_trajets"), F.lit(0)).cast("bigint").alias("nb_trajets"),
    )
    return agg.select(
        "total_retard",
        "nb_trajets",
        F.when(F.col("nb_trajets") > 0, F.col("total_retard") / F.col("nb_trajets"))
        .alias("moyenne_retard"),
    )


def _close(a, b, rtol: float):
    """NULL-safe equality of doubles within a relative tolerance."""
    both_null = a.isNull() & b.isNull()
    near = F.abs(a - b) <= F.greatest(
        F.lit(rtol) * F.abs(a), F.lit(rtol) * F.abs(b), F.lit(0.0)
    )
    return both_null | F.coalesce(near, F.lit(False))


def summary_consistency(
    lignes: DataFrame, recomputed_co2: DataFrame, rtol: float = SUMMARY_RTOL
) -> DataFrame:
    """Per line: do the stored summaries equal values recomputed from the data?

    ``stats_ok`` compares ``stats_trafic`` with the sum, count and mean of the
    line's own nested trip delays, computed inside the row. ``co2_ok``
    compares ``co2_moyen_ligne`` with ``recomputed_co2`` (id_ligne,
    co2_moyen_ligne), NULL equal to NULL.
    """
    s, c = non_null_sum_count(F.col("trafic.retard_minutes"))
    has_trips = F.coalesce(F.array_size(F.col("trafic")), F.lit(0)) > 0
    stored = F.col("stats_trafic")
    stats_ok = F.when(~has_trips, stored.isNull()).otherwise(
        stored.isNotNull()
        & _close(stored["total_retard"], F.coalesce(s, F.lit(0.0)), rtol)
        & (stored["nb_trajets"] == c)
        & _close(stored["moyenne_precalc"], F.when(c > 0, s / c), rtol)
    )
    fresh = recomputed_co2.select("id_ligne", F.col("co2_moyen_ligne").alias("__co2"))
    return (
        lignes.select("id_ligne", "co2_moyen_ligne", stats_ok.alias("stats_ok"))
        .join(fresh, "id_ligne", "left")
        .select(
            "id_ligne",
            F.coalesce(F.col("stats_ok"), F.lit(False)).alias("stats_ok"),
            _close(F.col("co2_moyen_ligne"), F.col("__co2"), rtol).alias("co2_ok"),
        )
    )
