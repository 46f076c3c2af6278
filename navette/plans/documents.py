"""Building the three document collections from the source tables.

``lignes`` holds one document per line with its stops (each with districts,
scheduled calls and sensor ids), its trips (each with incidents), caches of
its vehicles and drivers, and two stored summaries: the trip delay
statistics and the mean CO2 at its stops. ``quartiers`` holds one document
per district with its normalized outline and its stops. ``capteurs`` holds
one document per sensor with its position, its stop and line, and its
cleaned readings.

Every part is computed as one row per parent key *before* it meets its
parent, so the final assembly is a chain of key-to-key joins and no child
table is ever multiplied by another. Ids match only when equal and non-null;
rows with a null key never nest, and children of unknown parents are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navette.functions.geojson import normalize_geometry
from navette.functions.timeparse import parse_local_time
from navette.functions.units import impute_unit
from navette.schemas import READING_ELEMENT
from navette.operators.nesting import nest, nest_distinct, one_row_per_key, ordered_struct_list
from navette.sources.tables import SourceTables

CO2 = "CO2"
READINGS_TYPE = f"array<{READING_ELEMENT}>"
# A page of a document holds the children whose ids share all but this many bits.
PAGE_BITS = 20


# ---------------------------------------------------------------- keys


def line_keys(t: SourceTables) -> DataFrame:
    """Distinct non-null line ids."""
    return t.ligne.where(F.col("id_ligne").isNotNull()).select("id_ligne").distinct()


def unique_lines(t: SourceTables) -> DataFrame:
    """One ``ligne`` row per non-null id (a repeated id keeps one of its rows)."""
    return one_row_per_key(t.ligne, "id_ligne")


def with_page(children: DataFrame, child_id: str, paged: bool) -> DataFrame:
    """``children`` with the ``page`` of their document they belong to, if ``paged``.

    Pages are ranges of the child's id, so a busy parent's children are spread
    over many rows of bounded size. Children without an id are dealt by their
    contents.
    """
    if not paged:
        return children
    key = F.coalesce(F.col(child_id), F.xxhash64(*children.columns))
    return children.withColumn("page", F.shiftright(key, PAGE_BITS))


def page_keys(children: DataFrame, parent_id: str) -> list[str]:
    """What ``children`` are grouped by: their parent and, if they have one, their page."""
    return [parent_id, "page"] if "page" in children.columns else [parent_id]


# ---------------------------------------------------------------- line parts


def reading_partials(mesure: DataFrame) -> DataFrame:
    """Per sensor id: sum and count of non-null values, and the number of readings.

    This reduces the largest table to one row per sensor with a map-side
    partial aggregate before any join, so a sensor producing a large share of
    all readings costs no more than any other.
    """
    return (
        mesure.where(F.col("id_capteur").isNotNull())
        .groupBy("id_capteur")
        .agg(
            F.sum("valeur").alias("s"),
            F.count("valeur").alias("c"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def reading_partials_by_line(t: SourceTables, sensor_type: str) -> DataFrame:
    """Per line id: value sum, value count and chain count of readings of one sensor type.

    Follows arret (on id_ligne) to capteur (on id_arret, type exactly
    ``sensor_type``) to mesure (on id_capteur), counting every matching
    row, repeats included, exactly as the inner-join chain would.
    """
    sensors = t.capteur.where(
        (F.col("type_capteur") == F.lit(sensor_type))
        & F.col("id_capteur").isNotNull()
        & F.col("id_arret").isNotNull()
    ).select("id_capteur", "id_arret")
    stops = t.arret.where(
        F.col("id_arret").isNotNull() & F.col("id_ligne").isNotNull()
    ).select("id_arret", "id_ligne")
    per_stop = (
        reading_partials(t.mesure)
        .join(sensors, "id_capteur")
        .groupBy("id_arret")
        .agg(F.sum("s").alias("s"), F.sum("c").alias("c"), F.sum("n").alias("n"))
    )
    return (
        per_stop.join(stops, "id_arret")
        .groupBy("id_ligne")
        .agg(F.sum("s").alias("s"), F.sum("c").alias("c"), F.sum("n").alias("n"))
    )


def _co2_means(t: SourceTables) -> DataFrame:
    return reading_partials_by_line(t, CO2).select(
        "id_ligne",
        F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("co2_moyen_ligne"),
    )


def line_co2(t: SourceTables) -> DataFrame:
    """Stored mean CO2 of each line, weighted by reading: (id_ligne, co2_moyen_ligne).

    NULL when no CO2 value exists for the line.
    """
    return line_keys(t).join(_co2_means(t), "id_ligne", "left")


def _fleet_caches(t: SourceTables) -> DataFrame:
    """Per line id: the driver cache and the vehicle cache, from one grouping of vehicles.

    ``chauffeurs_cache``: one entry per vehicle whose driver has a name,
    never deduplicated (a driver with two vehicles on the line appears twice).
    ``vehicules_cache``: the vehicles that have a plate. Both are ordered by
    vehicle id and NULL when empty.
    """
    # Named drivers per driver id (a repeated id keeps each of its named rows),
    # so that the vehicles stay one row each through the join.
    drivers = (
        t.chauffeur.where(F.col("id_chauffeur").isNotNull() & F.col("nom").isNotNull())
        .groupBy("id_chauffeur")
        .agg(F.sort_array(F.collect_list("nom")).alias("noms"))
    )
    vehicles = t.vehicule.where(F.col("id_ligne").isNotNull()).join(
        drivers, "id_chauffeur", "left"
    )
    entries = F.transform(
        F.col("noms"),
        lambda n: F.struct(F.col("id_chauffeur").alias("id_chauffeur"), n.alias("nom_chauffeur")),
    )
    per_vehicle = ordered_struct_list(
        [entries.alias("entries")], ["id_vehicule"], where=F.col("noms").isNotNull()
    )
    driver_cache = F.flatten(F.transform(per_vehicle, lambda v: v["entries"]))
    return vehicles.groupBy("id_ligne").agg(
        F.when(F.array_size(driver_cache) > 0, driver_cache).alias("chauffeurs_cache"),
        ordered_struct_list(
            [F.col("id_vehicule"), F.col("immatriculation"), F.col("type_vehicule")],
            ["id_vehicule"],
            where=F.col("immatriculation").isNotNull(),
            null_when_empty=True,
        ).alias("vehicules_cache"),
    )


def line_drivers(t: SourceTables) -> DataFrame:
    """Driver cache of each line: (id_ligne, chauffeurs_cache)."""
    caches = _fleet_caches(t).select("id_ligne", "chauffeurs_cache")
    return line_keys(t).join(caches, "id_ligne", "left")


def line_vehicles(t: SourceTables) -> DataFrame:
    """Vehicle cache of each line: (id_ligne, vehicules_cache)."""
    caches = _fleet_caches(t).select("id_ligne", "vehicules_cache")
    return line_keys(t).join(caches, "id_ligne", "left")


def _trips(t: SourceTables) -> DataFrame:
    return t.trafic.where(
        F.col("id_trafic").isNotNull() & F.col("id_ligne").isNotNull()
    )


def _delay_stats() -> Column:
    return F.struct(
        F.coalesce(F.sum("retard_minutes"), F.lit(0)).cast("double").alias("total_retard"),
        F.count("retard_minutes").alias("nb_trajets"),
        F.avg("retard_minutes").alias("moyenne_precalc"),
    )


def line_delay_stats(t: SourceTables) -> DataFrame:
    """Stored delay summary: (id_ligne, stats_trafic{total_retard, nb_trajets, moyenne_precalc}).

    NULL for a line without trips; the total is 0 and the mean NULL when the
    line's delays are all NULL.
    """
    stats = _trips(t).groupBy("id_ligne").agg(_delay_stats().alias("stats_trafic"))
    return line_keys(t).join(stats, "id_ligne", "left")


def nest_incidents(incidents: DataFrame) -> DataFrame:
    """Per trip id, its incidents ordered by incident id."""
    return nest(
        incidents,
        ["id_trafic"],
        [F.col("id_incident"), F.col("description"), F.col("gravite")],
        ["id_incident"],
        "incidents",
    )


def nest_trips(trips: DataFrame, incidents: DataFrame, paged: bool = False) -> DataFrame:
    """Per line id (and page): the nested trips and the delay summary, from one grouping of trips.

    Trips are ordered by id then delay, NULLs first, repeated trip rows kept,
    each with its ``incidents``, which are nested by trip (NULL when none).
    """
    trips = trips.select(*page_keys(trips, "id_ligne"), "id_trafic", "retard_minutes").join(incidents, "id_trafic", "left")
    trips = with_page(trips, "id_trafic", paged)
    return trips.groupBy(*page_keys(trips, "id_ligne")).agg(
        ordered_struct_list(
            [F.col("id_trafic"), F.col("retard_minutes"), F.col("incidents")],
            ["id_trafic", "retard_minutes"],
        ).alias("trafic"),
        _delay_stats().alias("stats_trafic"),
    )


def _trip_parts(t: SourceTables, paged: bool = False) -> DataFrame:
    return nest_trips(_trips(t), nest_incidents(t.incident), paged)


def line_trips(t: SourceTables) -> DataFrame:
    """Trips nested in lines with their incidents: (id_ligne, trafic).

    A line without trips has a NULL array; trips of unknown lines are
    dropped by the final join to the line keys.
    """
    nested = _trip_parts(t).select("id_ligne", "trafic")
    return line_keys(t).join(nested, "id_ligne", "left")


# ---------------------------------------------------------------- stop parts


def stop_keys(t: SourceTables) -> DataFrame:
    return t.arret.where(F.col("id_arret").isNotNull()).select("id_arret").distinct()


def stop_links(t: SourceTables) -> DataFrame:
    """Each stop's distinct districts and distinct sensor ids.

    (id_arret, quartiers array<{id_quartier, nom}>, capteurs_ids array<bigint>);
    an unknown district keeps its id with a NULL name.
    """
    names = one_row_per_key(t.quartier.select("id_quartier", "nom"), "id_quartier")
    links = (
        t.arret_quartier.where(
            F.col("id_arret").isNotNull() & F.col("id_quartier").isNotNull()
        )
        .select("id_arret", "id_quartier")
        .distinct()
        .join(names, "id_quartier", "left")
    )
    districts = nest(
        links,
        ["id_arret"],
        [F.col("id_quartier"), F.col("nom")],
        ["id_quartier"],
        "quartiers",
    )
    sensors = nest_distinct(t.capteur, "id_arret", "id_capteur", "capteurs_ids")
    return (
        stop_keys(t)
        .join(districts, "id_arret", "left")
        .join(sensors, "id_arret", "left")
    )


def unique_vehicles(t: SourceTables) -> DataFrame:
    return one_row_per_key(
        t.vehicule.select("id_vehicule", "type_vehicule", "immatriculation", "id_ligne"),
        "id_vehicule",
    )


def scheduled_calls(t: SourceTables) -> DataFrame:
    """Scheduled calls with a stop: (id_arret, id_horaire, heure_prevue, passagers_estimes, vehicule).

    The embedded vehicle is NULL without a vehicle id, the full vehicle (its own
    line as ``id_ligne_officielle``) for a known id, vehicle 0 included, and
    only the id for an unknown one.
    """
    vehicles = unique_vehicles(t).withColumnRenamed("id_ligne", "id_ligne_officielle")
    vehicle = F.when(
        F.col("id_vehicule").isNotNull(),
        F.struct("id_vehicule", "type_vehicule", "immatriculation", "id_ligne_officielle"),
    )
    return t.horaire.where(F.col("id_arret").isNotNull()).join(vehicles, "id_vehicule", "left").select(
        "id_arret",
        "id_horaire",
        parse_local_time(F.col("heure_prevue")).alias("heure_prevue"),
        "passagers_estimes",
        vehicle.alias("vehicule"),
    )


def nest_calls(calls: DataFrame, paged: bool = False) -> DataFrame:
    """Nest scheduled calls per stop (and page), ordered by call id, NULLs first."""
    calls = with_page(calls, "id_horaire", paged)
    fields = [F.col("heure_prevue"), F.col("passagers_estimes"), F.col("vehicule")]
    return nest(calls, page_keys(calls, "id_arret"), fields, ["id_horaire"], "horaires")


def stop_schedules(t: SourceTables, paged: bool = False) -> DataFrame:
    """Scheduled calls per stop: (id_arret, horaires), and the ``page`` if ``paged``.

    All-null calls are kept as elements.
    """
    return nest_calls(scheduled_calls(t), paged)


def nest_stops(stops: DataFrame) -> DataFrame:
    """Per line id (and page): its stops with coordinates, districts, calls and sensor ids, ordered by stop id."""
    fields = ("id_arret", "nom", "latitude", "longitude", "quartiers", "horaires", "capteurs_ids")
    return nest(stops, page_keys(stops, "id_ligne"), [F.col(c) for c in fields], ["id_arret"], "arrets")


def _nested_stops(t: SourceTables, paged: bool = False) -> DataFrame:
    """Per line id (and page of the calls): its stops with coordinates, districts, calls and sensor ids.

    One element per ``arret`` row with both ids, ordered by stop id.
    """
    per_stop = stop_links(t).join(stop_schedules(t, paged), "id_arret", "left")
    if paged:
        per_stop = per_stop.fillna(0, "page")
    stops = t.arret.where(
        F.col("id_arret").isNotNull() & F.col("id_ligne").isNotNull()
    ).join(per_stop, "id_arret", "left")
    return nest_stops(stops)


def line_stops(t: SourceTables) -> DataFrame:
    """Stops per line: (id_ligne, arrets)."""
    return line_keys(t).join(_nested_stops(t), "id_ligne", "left")


def build_lines(t: SourceTables, paged: bool = False) -> DataFrame:
    """The ``lignes`` collection: one nested document per distinct non-null line id.

    If ``paged``, a line has one row for each page of its trips and of its calls.
    """
    return (
        unique_lines(t)
        .join(_co2_means(t), "id_ligne", "left")
        .join(_fleet_caches(t), "id_ligne", "left")
        .join(_trip_parts(t, paged), "id_ligne", "left")
        .join(_nested_stops(t, paged), "id_ligne", "left")
        .select(
            "id_ligne",
            "nom_ligne",
            "type",
            "co2_moyen_ligne",
            "chauffeurs_cache",
            "vehicules_cache",
            "stats_trafic",
            "arrets",
            "trafic",
            "frequentation_moyenne",
        )
    )


# ---------------------------------------------------------------- districts


def normalize_geojson(t: SourceTables) -> DataFrame:
    """(id_quartier, geom) for every district row."""
    return t.quartier.select(
        "id_quartier", normalize_geometry(F.col("geojson")).alias("geom")
    )


def district_keys(t: SourceTables) -> DataFrame:
    """Distinct non-null district ids."""
    return t.quartier.where(F.col("id_quartier").isNotNull()).select("id_quartier").distinct()


def district_stops(t: SourceTables) -> DataFrame:
    """Distinct stops of each district, labelled by line: (id_quartier, id_arret, nom, id_ligne, nom_ligne).

    A stop unknown to ``arret`` keeps only its id; an unknown line gives a NULL line name.
    """
    lines = one_row_per_key(t.ligne.select("id_ligne", "nom_ligne"), "id_ligne")
    stops = one_row_per_key(t.arret.select("id_arret", "nom", "id_ligne"), "id_arret").join(
        lines, "id_ligne", "left"
    )
    links = t.arret_quartier.where(F.col("id_arret").isNotNull() & F.col("id_quartier").isNotNull())
    return (
        links.select("id_quartier", "id_arret").distinct().join(stops, "id_arret", "left")
        .select("id_quartier", "id_arret", "nom", "id_ligne", "nom_ligne")
    )


def build_districts(t: SourceTables) -> DataFrame:
    """The ``quartiers`` collection: outline and distinct stops labelled by line.

    ``arrets`` is NULL for a district without links.
    """
    fields = [F.col(c) for c in ("id_arret", "nom", "id_ligne", "nom_ligne")]
    nested = nest(district_stops(t), ["id_quartier"], fields, ["id_arret"], "arrets")
    districts = one_row_per_key(t.quartier, "id_quartier")
    return districts.join(nested, "id_quartier", "left").select(
        "id_quartier",
        "nom",
        normalize_geometry(F.col("geojson")).alias("geom"),
        "arrets",
    )


# ---------------------------------------------------------------- sensors


def sensor_types(t: SourceTables) -> DataFrame:
    """One (id_capteur, type_capteur) per sensor id."""
    return one_row_per_key(t.capteur.select("id_capteur", "type_capteur"), "id_capteur")


def impute_units(t: SourceTables) -> DataFrame:
    """(id_mesure, unite) for every reading, the missing unit inferred from the sensor type."""
    return t.mesure.join(sensor_types(t), "id_capteur", "left").select(
        "id_mesure", impute_unit(F.col("unite"), F.col("type_capteur")).alias("unite")
    )


def clean_readings(t: SourceTables) -> DataFrame:
    """Readings of known sensors with parsed time and imputed unit.

    (id_capteur, id_mesure, horodatage, valeur, unite); NaN values are
    already NULL from the reader. Readings of unknown sensors are dropped by
    the inner join on the sensor ids.
    """
    return t.mesure.join(sensor_types(t), "id_capteur").select(
        "id_capteur",
        "id_mesure",
        parse_local_time(F.col("horodatage")).alias("horodatage"),
        "valeur",
        impute_unit(F.col("unite"), F.col("type_capteur")).alias("unite"),
    )


def nest_readings(readings: DataFrame, paged: bool = False) -> DataFrame:
    """Nest cleaned readings per sensor (and page), ordered by reading id."""
    readings = with_page(readings, "id_mesure", paged)
    return nest(
        readings,
        page_keys(readings, "id_capteur"),
        [F.col("id_mesure"), F.col("horodatage"), F.col("valeur"), F.col("unite")],
        ["id_mesure"],
        "mesures",
    )


def sensor_readings(t: SourceTables) -> DataFrame:
    """(id_capteur, mesures) per distinct sensor id; an empty array without readings."""
    keys = t.capteur.where(F.col("id_capteur").isNotNull()).select("id_capteur").distinct()
    return keys.join(nest_readings(clean_readings(t)), "id_capteur", "left").select(
        "id_capteur",
        F.coalesce(F.col("mesures"), F.array().cast(READINGS_TYPE)).alias("mesures"),
    )


def sensor_headers(t: SourceTables) -> DataFrame:
    """Sensor documents without readings: id, type, position and embedded stop."""
    lines = one_row_per_key(t.ligne.select("id_ligne", "nom_ligne"), "id_ligne")
    stops = one_row_per_key(t.arret.select("id_arret", "nom", "id_ligne"), "id_arret").join(
        lines, "id_ligne", "left"
    )
    stop_struct = stops.select(
        F.col("id_arret").alias("__stop"),
        F.struct("id_arret", "nom", "id_ligne", "nom_ligne").alias("arret"),
    )
    sensors = one_row_per_key(t.capteur, "id_capteur")
    position = F.when(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
        F.struct(
            F.lit("Point").alias("type"),
            F.array(F.col("longitude"), F.col("latitude")).alias("coordinates"),
        ),
    )
    return sensors.join(
        stop_struct, sensors["id_arret"] == stop_struct["__stop"], "left"
    ).select("id_capteur", "type_capteur", position.alias("position"), "arret")


def build_sensors(t: SourceTables, paged: bool = False) -> DataFrame:
    """The ``capteurs`` collection: one document per distinct non-null sensor id.

    If ``paged``, a sensor has one row for each page of its readings.
    """
    return sensor_headers(t).join(
        nest_readings(clean_readings(t), paged), "id_capteur", "left"
    ).select(
        "id_capteur",
        "type_capteur",
        "position",
        "arret",
        F.coalesce(F.col("mesures"), F.array().cast(READINGS_TYPE)).alias("mesures"),
    )


def build_collections(t: SourceTables, paged: bool = False) -> dict[str, DataFrame]:
    """The three collections, keyed by their stored names; ``paged`` spreads a document over several rows."""
    return {
        "lignes": build_lines(t, paged),
        "quartiers": build_districts(t),
        "capteurs": build_sensors(t, paged),
    }
