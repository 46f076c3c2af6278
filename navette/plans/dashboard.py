"""The city map of the dashboard: one outline per district with its figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navette.functions.geojson import normalize_geometry
from navette.operators.nesting import one_row_per_key
from navette.sources.tables import SourceTables

# Sensor type -> column with the district's mean of its readings.
MEANS = {"CO2": "co2_moyen", "Bruit": "bruit_moyen", "Temperature": "temperature_moyenne"}


def stop_figures(t: SourceTables) -> DataFrame:
    """Per stop id: boardings, sensors, and the sum and count of readings of each type.

    Calls and readings are summed per stop and per sensor before any join, so a
    busy stop or sensor is one row from then on.
    """
    boardings = (
        t.horaire.where(F.col("id_arret").isNotNull()).groupBy("id_arret").agg(F.sum("passagers_estimes").alias("passagers"))
    )
    readings = t.mesure.where(F.col("id_capteur").isNotNull() & F.col("valeur").isNotNull()).groupBy("id_capteur").agg(
        F.sum("valeur").alias("somme"), F.count("valeur").alias("nombre")
    )
    sensors = one_row_per_key(t.capteur.select("id_capteur", "id_arret", "type_capteur"), "id_capteur")
    sums = [
        F.sum(F.when(F.col("type_capteur") == kind, F.col(part))).alias(f"{name}_{part}")
        for kind, name in MEANS.items() for part in ("somme", "nombre")
    ]
    measured = (
        sensors.where(F.col("id_arret").isNotNull()).join(readings, "id_capteur", "left")
        .groupBy("id_arret").agg(F.count(F.lit(1)).alias("nb_capteurs"), *sums)
    )
    return boardings.join(measured, "id_arret", "full")


def district_dashboard(t: SourceTables) -> DataFrame:
    """Per district: name, outline, stops, boardings, sensors and mean readings.

    A stop of two districts counts fully in both. A district without stops has
    zero stops and sensors, and no boardings or means.
    """
    links = t.arret_quartier.where(F.col("id_arret").isNotNull() & F.col("id_quartier").isNotNull()).distinct()
    figures = links.join(stop_figures(t), "id_arret", "left").groupBy("id_quartier").agg(
        F.count(F.lit(1)).alias("nb_arrets"),
        F.sum("passagers").alias("passagers"),
        F.sum("nb_capteurs").alias("nb_capteurs"),
        *((F.sum(f"{name}_somme") / F.sum(f"{name}_nombre")).alias(name) for name in MEANS.values()),
    )
    return one_row_per_key(t.quartier, "id_quartier").join(figures, "id_quartier", "left").select(
        "id_quartier",
        "nom",
        normalize_geometry(F.col("geojson")).alias("geom"),
        F.coalesce("nb_arrets", F.lit(0)).alias("nb_arrets"),
        "passagers",
        F.coalesce("nb_capteurs", F.lit(0)).alias("nb_capteurs"),
        *MEANS.values(),
    )


def write_map(districts: DataFrame, path: str) -> None:
    """Write the districts as a GeoJSON FeatureCollection, one feature per line.

    A large map spans several part files; joined in the order of their names
    they are one document.
    """
    geometry = F.when(
        F.col("geom").isNotNull(),
        F.struct(F.col("geom.type").alias("type"), F.try_parse_json("geom.coordinates").alias("coordinates")),
    )
    properties = F.struct(*(c for c in districts.columns if c != "geom"))
    feature = F.to_json(
        F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"), properties.alias("properties")),
        {"ignoreNullFields": "false"},
    )
    first = districts.agg(F.min("id_quartier")).first()[0]
    comma = F.when(F.col("id_quartier") == F.lit(first), "").otherwise(",")
    lines = districts.select(F.lit(1).alias("part"), "id_quartier", F.concat(comma, feature).alias("value"))
    ends = districts.sparkSession.createDataFrame(
        [(0, None, '{"type":"FeatureCollection","features":['), (2, None, "]}")], lines.schema
    )
    lines.unionByName(ends).orderBy("part", "id_quartier").select("value").write.text(path)
