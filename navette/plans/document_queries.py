"""The fourteen business questions answered over the document collections.

These read only the stored ``lignes``, ``quartiers`` and ``capteurs``
collections. Where a question reduces a document's own arrays (delays of a
line's trips, readings of a sensor) the reduction runs inside the row with
higher-order functions, so the document is never exploded and no shuffle is
needed; explosion is used only where elements must be regrouped across
documents (calls by day, stops to sensors).

A document may come as several rows, each with a page of its trips, calls or
readings. What each row gives is merged by sums per document, so the answers
are the same, and no busy line or sensor has to fit in one row. What belongs to
the document as a whole is only in its first row, whose ``page`` is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navette.functions.bands import percent, pollution_level, ridership_class
from navette.functions.timeparse import to_day
from navette.operators.nesting import array_len, non_null_sum_count
from navette.sources.tables import SourceTables

DELAY_THRESHOLD_MINUTES = 10
TOP_DISTRICTS = 5

# Source tables behind the parts of the documents that each question reads.
SOURCES = {
    "A": "ligne trafic",
    "B": "ligne arret horaire",
    "C": "ligne trafic incident",
    "D": "ligne arret capteur mesure vehicule",
    "E": "quartier arret_quartier arret capteur mesure",
    "F": "ligne trafic incident",
    "G": "ligne trafic",
    "H": "quartier arret_quartier",
    "I": "ligne trafic arret capteur mesure",
    "J": "ligne arret capteur mesure",
    "K": "ligne trafic vehicule chauffeur",
    "L": "ligne vehicule",
    "M": "capteur mesure",
    "N": "ligne",
}
# Columns of the child tables that no question reads.
UNREAD = {
    "horaire": ("id_vehicule",),
    "incident": ("description", "gravite"),
    "mesure": ("horodatage", "unite"),
}


def sources_for(code: str, t: SourceTables) -> SourceTables:
    """``t`` reduced to what question ``code`` needs, for documents built on the fly.

    Other tables are empty and unread columns NULL, so Spark drops their joins
    and scans while the documents keep their shape.
    """
    frames = {}
    for name, df in t.items():
        if name not in SOURCES[code].split():
            df = df.where(F.lit(False))
        blank = {c: F.lit(None).cast(df.schema[c].dataType) for c in UNREAD.get(name, ())}
        frames[name] = df.withColumns(blank) if blank else df
    return SourceTables(**frames)


def _first_rows(lignes: DataFrame) -> DataFrame:
    """One row per line document."""
    return lignes.where(F.col("page").isNull()) if "page" in lignes.columns else lignes


def _readings_sum_count(sensors: DataFrame) -> DataFrame:
    """Adds per-sensor in-row reading sum ``s``, value count ``c`` and element count ``n``.

    Only the ``valeur`` leaf of the readings is touched, so the scan reads
    that one nested column.
    """
    values = F.col("mesures.valeur")
    s, c = non_null_sum_count(values)
    return sensors.withColumns({"s": s, "c": c, "n": array_len(values)})


def _trip_delays() -> Column:
    """The delays of a line's trips, one per trip element (reads one nested leaf)."""
    return F.col("trafic.retard_minutes")


def _trip_incident_counts() -> Column:
    """Number of incidents of each trip element (reads the trips' incident arrays only)."""
    return F.transform(F.col("trafic.incidents"), lambda incidents: array_len(incidents))


def doc_line_delay(lignes: DataFrame) -> DataFrame:
    """A: mean delay per line name over the trip elements with a delay."""
    s, c = non_null_sum_count(F.col("trafic.retard_minutes"))
    return (
        lignes.select("nom_ligne", s.alias("s"), c.alias("c"))
        .groupBy("nom_ligne")
        .agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
        .where(F.col("c") > 0)
        .select("nom_ligne", (F.col("s") / F.col("c")).alias("moyenne_retard_minutes"))
        .orderBy(F.col("moyenne_retard_minutes").desc())
    )


def doc_daily_passengers(lignes: DataFrame) -> DataFrame:
    """B: mean of daily boarding totals per line over the calls nested in its stops.

    A NULL boarding counts as 0 and a NULL time forms one NULL day.
    """
    # Only the two leaves used are read: the calls' times and boardings,
    # flattened across the line's stops and zipped back into pairs.
    stops = lignes.select("id_ligne", F.explode("arrets").alias("st"))
    times = F.col("st.horaires.heure_prevue")
    boardings = F.col("st.horaires.passagers_estimes")
    calls = stops.select(
        "id_ligne", F.inline(F.arrays_zip(times.alias("t"), boardings.alias("p")))
    )
    return (
        calls.select(
            "id_ligne",
            to_day(F.col("t")).alias("jour"),
            F.coalesce(F.col("p"), F.lit(0)).alias("p"),
        )
        .groupBy("id_ligne", "jour")
        .agg(F.sum("p").alias("total"))
        .groupBy("id_ligne")
        .agg(F.avg("total").alias("moyenne_passagers_jour"))
        .orderBy(F.col("moyenne_passagers_jour").desc())
    )


def doc_incident_rate(lignes: DataFrame) -> DataFrame:
    """C: share of a line name's distinct trips that have incidents.

    Counted per document (distinct trip ids, id 0 included), then summed
    over documents sharing a name; lines without trips still give a row.
    """
    ids = F.coalesce(F.col("trafic.id_trafic"), F.array())
    counts = F.coalesce(_trip_incident_counts(), F.array())
    pairs = F.arrays_zip(ids.alias("id"), counts.alias("n"))
    total = F.array_size(F.array_distinct(ids))
    flagged = F.transform(F.filter(pairs, lambda e: e["n"] > 0), lambda e: e["id"])
    with_incident = F.array_size(F.array_distinct(flagged))
    per_doc = lignes.select(
        "nom_ligne", total.cast("bigint").alias("t"), with_incident.cast("bigint").alias("w")
    )
    return (
        per_doc.groupBy("nom_ligne")
        .agg(
            F.sum("w").alias("nb_trafic_avec_incident"),
            F.sum("t").alias("nb_total_trafic"),
        )
        .select(
            "nom_ligne",
            "nb_trafic_avec_incident",
            "nb_total_trafic",
            F.coalesce(
                percent(F.col("nb_trafic_avec_incident"), F.col("nb_total_trafic")), F.lit(0.0)
            ).alias("taux_incident_pourcent"),
        )
        .orderBy(F.col("taux_incident_pourcent").desc())
    )


def doc_vehicle_co2(lignes: DataFrame) -> DataFrame:
    """D: each cached vehicle with its line's stored mean CO2."""
    return (
        lignes.where(
            F.col("co2_moyen_ligne").isNotNull() & (array_len(F.col("vehicules_cache")) > 0)
        )
        .select(F.col("co2_moyen_ligne"), F.explode("vehicules_cache").alias("v"))
        .select(
            F.col("v.id_vehicule").alias("id_vehicule"),
            F.col("v.immatriculation").alias("immatriculation"),
            F.col("co2_moyen_ligne").alias("moyenne_co2"),
        )
        .orderBy(F.col("moyenne_co2").desc())
    )


def doc_noisiest_districts(
    quartiers: DataFrame, capteurs: DataFrame, k: int = TOP_DISTRICTS
) -> DataFrame:
    """E: the ``k`` district names with the highest mean noise over their stops' sensors.

    Each district matches each noise sensor whose stop is among its
    distinct stop ids once; sensors are reduced in-row to sums and counts
    and combined per stop (a partial aggregate, so a stop carrying many
    sensors is one row) before the equi-join on the stop id.
    """
    stops = quartiers.select(
        "nom", F.explode(F.array_distinct(F.col("arrets.id_arret"))).alias("id_arret")
    ).where(F.col("id_arret").isNotNull())
    noise = _readings_sum_count(
        capteurs.where(
            (F.col("type_capteur") == "Bruit") & F.col("arret.id_arret").isNotNull()
        ).select(F.col("arret.id_arret").alias("id_arret"), "mesures")
    ).where(F.col("n") > 0).groupBy("id_arret").agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    return (
        stops.join(noise, "id_arret")
        .groupBy("nom")
        .agg(F.when(F.sum("c") > 0, F.sum("s") / F.sum("c")).alias("moyenne_bruit_db"))
        .orderBy(F.col("moyenne_bruit_db").desc_nulls_last(), F.col("nom").asc_nulls_first())
        .limit(k)
    )


def doc_late_without_incident(
    lignes: DataFrame, threshold: int = DELAY_THRESHOLD_MINUTES
) -> DataFrame:
    """F: line documents with a trip over ``threshold`` minutes late and no trip with incidents."""
    late = F.coalesce(
        F.exists(_trip_delays(), lambda d: F.coalesce(d > threshold, F.lit(False))), F.lit(False)
    )
    incident = F.coalesce(F.exists(_trip_incident_counts(), lambda n: n > 0), F.lit(False))
    return (
        lignes.select("id_ligne", "nom_ligne", late.alias("late"), incident.alias("incident"))
        .groupBy("id_ligne", "nom_ligne")
        .agg(F.max("late").alias("late"), F.max("incident").alias("incident"))
        .where(F.col("late") & ~F.col("incident"))
        .select("nom_ligne")
    )


def doc_punctuality(lignes: DataFrame) -> DataFrame:
    """G: share of zero-delay trips over all trip elements; no row without trips."""
    delays = F.coalesce(_trip_delays(), F.array())
    per_doc = lignes.select(
        F.array_size(delays).alias("t"),
        F.array_size(F.filter(delays, lambda d: F.coalesce(d == 0, F.lit(False)))).alias("z"),
    )
    return (
        per_doc.agg(
            F.sum("t").cast("bigint").alias("total_trajets"),
            F.sum("z").cast("bigint").alias("trajets_sans_retard"),
        )
        .where(F.col("total_trajets") > 0)
        .select(
            "total_trajets",
            "trajets_sans_retard",
            percent(F.col("trajets_sans_retard"), F.col("total_trajets"))
            .alias("taux_ponctualite_global_pourcent"),
        )
    )


def doc_district_stops(quartiers: DataFrame) -> DataFrame:
    """H: number of distinct stops of each district document."""
    return quartiers.select(
        "nom", array_len(F.col("arrets.id_arret")).cast("bigint").alias("nombre_arrets")
    ).orderBy(F.col("nombre_arrets").desc())


def doc_delay_vs_co2(lignes: DataFrame, capteurs: DataFrame) -> DataFrame:
    """I: per line document, its in-row mean delay and the mean CO2 recomputed from sensors.

    The stored summaries are not used. Either mean is 0 when there is no
    element to average, and NULL when the elements carry no value.
    """
    s, c = non_null_sum_count(_trip_delays())
    delays = (
        lignes.select("id_ligne", "nom_ligne", s.alias("s"), c.alias("c"), array_len(_trip_delays()).alias("n"))
        .groupBy("id_ligne", "nom_ligne")
        .agg(F.sum("s").alias("s"), F.sum("c").alias("c"), F.sum("n").alias("n"))
    )
    delay = F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.when(F.col("c") > 0, F.col("s") / F.col("c")))
    co2 = (
        _readings_sum_count(
            capteurs.where(
                (F.col("type_capteur") == "CO2") & F.col("arret.id_ligne").isNotNull()
            ).select(F.col("arret.id_ligne").alias("id_ligne"), "mesures")
        )
        .groupBy("id_ligne")
        .agg(F.sum("s").alias("cs"), F.sum("c").alias("cc"), F.sum("n").alias("cn"))
    )
    mean_co2 = F.when(F.coalesce(F.col("cn"), F.lit(0)) == 0, F.lit(0.0)).otherwise(
        F.when(F.col("cc") > 0, F.col("cs") / F.col("cc"))
    )
    return (
        delays.select("id_ligne", "nom_ligne", delay.alias("moyenne_retard"))
        .join(co2, "id_ligne", "left")
        .select("nom_ligne", "moyenne_retard", mean_co2.alias("moyenne_co2"))
        .orderBy(F.col("nom_ligne").asc())
    )


def doc_line_temperature(lignes: DataFrame, capteurs: DataFrame) -> DataFrame:
    """J: mean temperature per line id from sensor documents, named from line documents."""
    per_line = (
        _readings_sum_count(
            capteurs.where(F.col("type_capteur") == "Temperature").select(
                F.col("arret.id_ligne").alias("id_ligne"), "mesures"
            )
        )
        .groupBy("id_ligne")
        .agg(F.sum("s").alias("s"), F.sum("c").alias("c"), F.sum("n").alias("n"))
        .where((F.col("n") > 0) & F.col("id_ligne").isNotNull())
    )
    return (
        per_line.join(_first_rows(lignes).select("id_ligne", "nom_ligne"), "id_ligne")
        .select(
            "nom_ligne",
            F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("moyenne_temperature"),
        )
        .orderBy(F.col("moyenne_temperature").desc())
    )


def doc_driver_delay(lignes: DataFrame) -> DataFrame:
    """K: mean delay per driver name, merging stored line totals over cache entries."""
    entries = lignes.where(
        F.col("stats_trafic").isNotNull() & (array_len(F.col("chauffeurs_cache.nom_chauffeur")) > 0)
    ).select(
        F.col("stats_trafic.total_retard").alias("total"),
        F.col("stats_trafic.nb_trajets").alias("n"),
        F.explode("chauffeurs_cache.nom_chauffeur").alias("nom"),
    )
    return (
        entries.groupBy("nom")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .select(
            "nom",
            F.coalesce(F.try_divide(F.col("total"), F.col("n").cast("double")), F.lit(0.0))
            .alias("moyenne_retard_minutes"),
        )
        .orderBy(F.col("moyenne_retard_minutes").desc())
    )


def doc_electric_share(lignes: DataFrame) -> DataFrame:
    """L: share of electric vehicles per bus line name over the vehicle caches."""
    kinds = F.col("vehicules_cache.type_vehicule")
    per_doc = lignes.where((F.col("type") == "Bus") & (array_len(kinds) > 0)).select(
        "nom_ligne",
        F.array_size(kinds).alias("v"),
        F.array_size(F.filter(kinds, lambda k: F.coalesce(k == "Electrique", F.lit(False)))).alias("e"),
    )
    return (
        per_doc.groupBy("nom_ligne")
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


def doc_pollution_level(capteurs: DataFrame) -> DataFrame:
    """M: mean reading and pollution band per CO2 sensor document with readings."""
    pages = _readings_sum_count(
        capteurs.where((F.col("type_capteur") == "CO2") & (array_len(F.col("mesures.valeur")) > 0))
    ).select(
        "id_capteur",
        F.get(F.col("position.coordinates"), 1).alias("latitude"),
        F.get(F.col("position.coordinates"), 0).alias("longitude"),
        "s",
        "c",
    )
    sensors = pages.groupBy("id_capteur", "latitude", "longitude").agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    mean = F.when(F.col("c") > 0, F.col("s") / F.col("c"))
    return sensors.select(
        "id_capteur",
        "latitude",
        "longitude",
        mean.alias("moyenne_co2"),
        pollution_level(mean).alias("niveau_pollution"),
    ).orderBy(F.col("moyenne_co2").desc())


def doc_ridership_class(lignes: DataFrame) -> DataFrame:
    """N: ridership band of each line document."""
    return _first_rows(lignes).select(
        "nom_ligne",
        "type",
        "frequentation_moyenne",
        ridership_class(F.col("frequentation_moyenne")).alias("categorie_frequentation"),
    ).orderBy(F.col("frequentation_moyenne").desc_nulls_last())


def run_document_query(code: str, collections: dict[str, DataFrame]) -> DataFrame:
    """Run business query ``code`` (A to N) over the collections."""
    lignes = collections["lignes"]
    quartiers = collections["quartiers"]
    capteurs = collections["capteurs"]
    table = {
        "A": lambda: doc_line_delay(lignes),
        "B": lambda: doc_daily_passengers(lignes),
        "C": lambda: doc_incident_rate(lignes),
        "D": lambda: doc_vehicle_co2(lignes),
        "E": lambda: doc_noisiest_districts(quartiers, capteurs),
        "F": lambda: doc_late_without_incident(lignes),
        "G": lambda: doc_punctuality(lignes),
        "H": lambda: doc_district_stops(quartiers),
        "I": lambda: doc_delay_vs_co2(lignes, capteurs),
        "J": lambda: doc_line_temperature(lignes, capteurs),
        "K": lambda: doc_driver_delay(lignes),
        "L": lambda: doc_electric_share(lignes),
        "M": lambda: doc_pollution_level(capteurs),
        "N": lambda: doc_ridership_class(lignes),
    }
    return table[code]()
