"""The fourteen business questions answered over the relational source tables.

Each query follows the inner- and left-join semantics of the original SQL:
an inner join keeps every matching pair of rows, so repeated rows and
repeated ids count as often as they match. To keep that exact while scaling,
the large child tables (trips, calls, readings) are first reduced to sums and
counts per join key with map-side partial aggregation, and only those small
partial results travel through the join chain; a sum of per-key sums times
the number of matching parent rows equals the sum over the joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navette.functions.bands import percent, pollution_level, ridership_class
from navette.functions.timeparse import parse_local_time, to_day
from navette.plans.documents import reading_partials, reading_partials_by_line
from navette.sources.tables import SourceTables

DELAY_THRESHOLD_MINUTES = 10
TOP_DISTRICTS = 5


def _mean(s: str = "s", c: str = "c"):
    """``sum / count`` of pre-aggregated partials, NULL when the count is 0."""
    return F.when(F.sum(c) > 0, F.sum(s) / F.sum(c))


def _trip_partials(t: SourceTables) -> DataFrame:
    """Per line id: delay sum, non-null delay count and trip row count."""
    return (
        t.trafic.where(F.col("id_ligne").isNotNull())
        .groupBy("id_ligne")
        .agg(
            F.sum("retard_minutes").cast("double").alias("s"),
            F.count("retard_minutes").alias("c"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def rel_line_delay(t: SourceTables) -> DataFrame:
    """A: mean trip delay per line name, over lines with at least one trip, descending."""
    lines = t.ligne.where(F.col("id_ligne").isNotNull()).select("id_ligne", "nom_ligne")
    return (
        lines.join(_trip_partials(t), "id_ligne")
        .groupBy("nom_ligne")
        .agg(_mean().alias("moyenne_retard_minutes"))
        .orderBy(F.col("moyenne_retard_minutes").desc())
    )


def rel_daily_passengers(t: SourceTables) -> DataFrame:
    """B: mean over days of the daily expected boardings of each line.

    The line is the stop's. A call whose time does not parse falls in one
    NULL day. A day whose boardings are all NULL has a NULL total and is
    left out of the mean.
    """
    per_stop_day = (
        t.horaire.where(F.col("id_arret").isNotNull())
        .select("id_arret", to_day(parse_local_time(F.col("heure_prevue"))).alias("jour"),
                "passagers_estimes")
        .groupBy("id_arret", "jour")
        .agg(F.sum("passagers_estimes").alias("s"), F.count("passagers_estimes").alias("c"))
    )
    stops = t.arret.where(F.col("id_arret").isNotNull()).select("id_arret", "id_ligne")
    per_line_day = (
        per_stop_day.join(stops, "id_arret")
        .groupBy("id_ligne", "jour")
        .agg(F.when(F.sum("c") > 0, F.sum("s")).alias("total"))
    )
    known = t.ligne.where(F.col("id_ligne").isNotNull()).select("id_ligne").distinct()
    return (
        per_line_day.join(known, "id_ligne", "left_semi")
        .groupBy("id_ligne")
        .agg(F.avg("total").alias("moyenne_passagers_jour"))
        .orderBy(F.col("moyenne_passagers_jour").desc())
    )


def rel_incident_rate(t: SourceTables) -> DataFrame:
    """C: share of trips having an incident, per line name, lines without trips included.

    Trips are named through their line (a small dimension), flagged by a join
    with the distinct trip ids of the incidents, and reduced to one row per
    (name, trip id); that grouping reuses the join's partitioning on the trip
    id, so the trip table is shuffled once.
    """
    with_incident = (
        t.incident.where(F.col("id_trafic").isNotNull())
        .select("id_trafic")
        .distinct()
        .withColumn("has_incident", F.lit(True))
    )
    lines = t.ligne.where(F.col("id_ligne").isNotNull()).select("id_ligne", "nom_ligne")
    per_name_trip = (
        t.trafic.where(F.col("id_ligne").isNotNull() & F.col("id_trafic").isNotNull())
        .select("id_ligne", "id_trafic")
        .join(lines, "id_ligne")
        .join(with_incident, "id_trafic", "left")
        .groupBy("nom_ligne", "id_trafic")
        .agg(F.max(F.coalesce(F.col("has_incident"), F.lit(False))).alias("has_incident"))
    )
    per_name = per_name_trip.groupBy("nom_ligne").agg(
        F.count_if("has_incident").alias("nb_trafic_avec_incident"),
        F.count(F.lit(1)).alias("nb_total_trafic"),
    )
    names = t.ligne.select("nom_ligne").distinct()
    total = F.coalesce(F.col("nb_total_trafic"), F.lit(0)).cast("bigint")
    with_incident_count = F.coalesce(F.col("nb_trafic_avec_incident"), F.lit(0)).cast("bigint")
    return (
        names.join(per_name, names["nom_ligne"].eqNullSafe(per_name["nom_ligne"]), "left")
        .select(
            names["nom_ligne"],
            with_incident_count.alias("nb_trafic_avec_incident"),
            total.alias("nb_total_trafic"),
            F.coalesce(percent(with_incident_count, total), F.lit(0.0)).alias("taux_incident_pourcent"),
        )
        .orderBy(F.col("taux_incident_pourcent").desc())
    )


def rel_vehicle_co2(t: SourceTables) -> DataFrame:
    """D: each vehicle with the mean CO2 reading at the stops of its line, descending."""
    lines = t.ligne.where(F.col("id_ligne").isNotNull()).select("id_ligne")
    co2 = reading_partials_by_line(t, "CO2")
    return (
        t.vehicule.where(F.col("id_ligne").isNotNull())
        .select("id_vehicule", "immatriculation", "id_ligne")
        .join(lines, "id_ligne")
        .join(co2, "id_ligne")
        .groupBy("id_vehicule", "immatriculation")
        .agg(_mean().alias("moyenne_co2"))
        .orderBy(F.col("moyenne_co2").desc())
    )


def _stop_partials(t: SourceTables, sensor_type: str) -> DataFrame:
    """Per stop id: value sum, value count, chain count of one sensor type's readings."""
    sensors = t.capteur.where(
        (F.col("type_capteur") == F.lit(sensor_type))
        & F.col("id_capteur").isNotNull()
        & F.col("id_arret").isNotNull()
    ).select("id_capteur", "id_arret")
    return (
        reading_partials(t.mesure)
        .join(sensors, "id_capteur")
        .groupBy("id_arret")
        .agg(F.sum("s").alias("s"), F.sum("c").alias("c"), F.sum("n").alias("n"))
    )


def rel_noisiest_districts(t: SourceTables, k: int = TOP_DISTRICTS) -> DataFrame:
    """E: the ``k`` district names with the highest mean noise reading.

    District to bridge to stop to noise sensor to reading; a repeated bridge
    row counts its readings twice. Ties go to the name that sorts first.
    """
    stops = t.arret.where(F.col("id_arret").isNotNull()).select("id_arret")
    per_stop = _stop_partials(t, "Bruit").join(stops, "id_arret")
    districts = t.quartier.where(F.col("id_quartier").isNotNull()).select("id_quartier", "nom")
    return (
        t.arret_quartier.where(F.col("id_arret").isNotNull() & F.col("id_quartier").isNotNull())
        .join(per_stop, "id_arret")
        .join(districts, "id_quartier")
        .groupBy("nom")
        .agg(_mean().alias("moyenne_bruit_db"))
        .orderBy(F.col("moyenne_bruit_db").desc_nulls_last(), F.col("nom").asc_nulls_first())
        .limit(k)
    )


def rel_late_without_incident(
    t: SourceTables, threshold: int = DELAY_THRESHOLD_MINUTES
) -> DataFrame:
    """F: line names with a trip over ``threshold`` minutes late and no incident on any trip.

    The set difference over names (NULL equal to NULL) is computed as one
    grouping on the name with two flags, which Catalyst plans without a
    second pass over the trips.
    """
    with_incident = (
        t.incident.where(F.col("id_trafic").isNotNull()).select("id_trafic").distinct()
        .withColumn("inc", F.lit(True))
    )
    per_line = (
        t.trafic.where(F.col("id_ligne").isNotNull())
        .join(with_incident, "id_trafic", "left")
        .groupBy("id_ligne")
        .agg(
            F.max(F.coalesce(F.col("retard_minutes") > F.lit(threshold), F.lit(False))).alias("late"),
            F.max(F.coalesce(F.col("inc"), F.lit(False))).alias("inc"),
        )
    )
    lines = t.ligne.where(F.col("id_ligne").isNotNull()).select("id_ligne", "nom_ligne")
    return (
        lines.join(per_line, "id_ligne")
        .groupBy("nom_ligne")
        .agg(F.max("late").alias("late"), F.max("inc").alias("inc"))
        .where(F.col("late") & ~F.col("inc"))
        .select("nom_ligne")
    )


def rel_punctuality(t: SourceTables) -> DataFrame:
    """G: network-wide share of trips with a delay of exactly 0.

    NULL and negative delays are not punctual. With no trips at all the
    count is 0 and the other two columns NULL.
    """
    agg = t.trafic.agg(
        F.count(F.lit(1)).alias("total_trajets"),
        F.sum(F.when(F.col("retard_minutes") == 0, 1).otherwise(0)).cast("bigint")
        .alias("trajets_sans_retard"),
    )
    return agg.select(
        "total_trajets",
        "trajets_sans_retard",
        percent(F.col("trajets_sans_retard"), F.col("total_trajets"))
        .alias("taux_ponctualite_global_pourcent"),
    )


def rel_district_stops(t: SourceTables) -> DataFrame:
    """H: number of stop links per district name, zeros included, descending."""
    links = (
        t.arret_quartier.where(F.col("id_quartier").isNotNull())
        .groupBy("id_quartier")
        .agg(F.count("id_arret").alias("n"))
    )
    return (
        t.quartier.select("id_quartier", "nom")
        .join(links, "id_quartier", "left")
        .groupBy("nom")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("nombre_arrets"))
        .orderBy(F.col("nombre_arrets").desc())
    )


def rel_delay_vs_co2(t: SourceTables) -> DataFrame:
    """I: each line row's mean delay beside the mean CO2 at its stops, 0 when missing."""
    delays = _trip_partials(t).select(
        "id_ligne", F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("d")
    )
    co2 = reading_partials_by_line(t, "CO2").select(
        "id_ligne", F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("m")
    )
    lines = t.ligne.select("id_ligne", "nom_ligne")
    return (
        lines.join(delays, "id_ligne", "left")
        .join(co2, "id_ligne", "left")
        .select(
            "nom_ligne",
            F.coalesce(F.col("d"), F.lit(0.0)).alias("moyenne_retard"),
            F.coalesce(F.col("m"), F.lit(0.0)).alias("moyenne_co2"),
        )
        .orderBy(F.col("nom_ligne").asc())
    )


def rel_line_temperature(t: SourceTables) -> DataFrame:
    """J: mean temperature reading per line name, over the sensors at its stops, descending."""
    lines = t.ligne.where(F.col("id_ligne").isNotNull()).select("id_ligne", "nom_ligne")
    return (
        lines.join(reading_partials_by_line(t, "Temperature"), "id_ligne")
        .groupBy("nom_ligne")
        .agg(_mean().alias("moyenne_temperature"))
        .orderBy(F.col("moyenne_temperature").desc())
    )


def rel_driver_delay(t: SourceTables) -> DataFrame:
    """K: mean delay per driver name over all trips of their vehicles' lines.

    A trip counts once per vehicle the driver has on its line; namesakes merge.
    """
    drivers = t.chauffeur.where(F.col("id_chauffeur").isNotNull()).select("id_chauffeur", "nom")
    vehicles = t.vehicule.where(
        F.col("id_chauffeur").isNotNull() & F.col("id_ligne").isNotNull()
    ).select("id_chauffeur", "id_ligne")
    return (
        drivers.join(vehicles, "id_chauffeur")
        .join(_trip_partials(t), "id_ligne")
        .groupBy("nom")
        .agg(_mean().alias("moyenne_retard_minutes"))
        .orderBy(F.col("moyenne_retard_minutes").desc())
    )


def rel_electric_share(t: SourceTables) -> DataFrame:
    """L: share of electric vehicles per bus line name, over bus lines with vehicles."""
    per_line = (
        t.vehicule.where(F.col("id_ligne").isNotNull())
        .groupBy("id_ligne")
        .agg(
            F.count("id_vehicule").alias("v"),
            F.count_if(F.col("type_vehicule") == "Electrique").alias("e"),
        )
    )
    buses = t.ligne.where(
        (F.col("type") == "Bus") & F.col("id_ligne").isNotNull()
    ).select("id_ligne", "nom_ligne")
    return (
        buses.join(per_line, "id_ligne")
        .groupBy("nom_ligne")
        .agg(
            F.sum("v").cast("bigint").alias("total_vehicules"),
            F.sum("e").cast("bigint").alias("nb_electriques"),
        )
        .select(
            "nom_ligne",
            "total_vehicules",
            "nb_electriques",
            percent(F.col("nb_electriques"), F.col("total_vehicules"))
            .alias("pourcentage_electrique"),
        )
        .orderBy(F.col("pourcentage_electrique").desc())
    )


def rel_pollution_level(t: SourceTables) -> DataFrame:
    """M: mean reading and pollution band per CO2 sensor (id, latitude, longitude) with readings."""
    sensors = t.capteur.where(
        (F.col("type_capteur") == "CO2") & F.col("id_capteur").isNotNull()
    ).select("id_capteur", "latitude", "longitude")
    return (
        sensors.join(reading_partials(t.mesure), "id_capteur")
        .groupBy("id_capteur", "latitude", "longitude")
        .agg(_mean().alias("moyenne_co2"))
        .select(
            "id_capteur", "latitude", "longitude", "moyenne_co2",
            pollution_level(F.col("moyenne_co2")).alias("niveau_pollution"),
        )
        .orderBy(F.col("moyenne_co2").desc())
    )


def rel_ridership_class(t: SourceTables) -> DataFrame:
    """N: ridership band of every line row, by ridership descending."""
    return t.ligne.select(
        "nom_ligne",
        "type",
        "frequentation_moyenne",
        ridership_class(F.col("frequentation_moyenne")).alias("categorie_frequentation"),
    ).orderBy(F.col("frequentation_moyenne").desc_nulls_last())


RELATIONAL_QUERIES = {
    "A": rel_line_delay,
    "B": rel_daily_passengers,
    "C": rel_incident_rate,
    "D": rel_vehicle_co2,
    "E": rel_noisiest_districts,
    "F": rel_late_without_incident,
    "G": rel_punctuality,
    "H": rel_district_stops,
    "I": rel_delay_vs_co2,
    "J": rel_line_temperature,
    "K": rel_driver_delay,
    "L": rel_electric_share,
    "M": rel_pollution_level,
    "N": rel_ridership_class,
}
