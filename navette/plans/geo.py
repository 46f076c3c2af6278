"""Spatial questions over stops, sensors and districts.

* Sensors near each stop: great-circle distance within a radius, nearest
  first (what a point index on sensor positions answers).
* The nearest sensors of each stop, however far away they are.
* Districts near each stop: distance to the nearest point of the district's
  area, 0 inside it.
* Districts containing each sensor: point in the district's normalized
  Polygon or MultiPolygon outline (what a polygon index answers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navette.functions.geojson import normalize_geometry
from navette.operators.nearest import nearest
from navette.operators.spatial import DEFAULT_RADIUS_M, near, near_regions, polygons_from_geometry, within
from navette.sources.tables import SourceTables


def geo_near_sensors(t: SourceTables, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(id_arret, id_capteur, distance_m, rang) for every stop and sensor within ``radius_m``."""
    return near(
        t.arret.select("id_arret", "latitude", "longitude"),
        t.capteur.select("id_capteur", "latitude", "longitude"),
        radius_m,
        centre_cols=("id_arret", "latitude", "longitude"),
        point_cols=("id_capteur", "latitude", "longitude"),
    )


def nearest_sensors(t: SourceTables, k: int = 5) -> DataFrame:
    """(id_arret, id_capteur, distance_m, rang) of the ``k`` sensors nearest to every stop."""
    return nearest(
        t.arret,
        t.capteur,
        k,
        centre_cols=("id_arret", "latitude", "longitude"),
        point_cols=("id_capteur", "latitude", "longitude"),
    )


def _outlines(t: SourceTables) -> DataFrame:
    return t.quartier.select(
        "id_quartier", polygons_from_geometry(normalize_geometry(F.col("geojson"))).alias("polygons")
    )


def geo_near_districts(t: SourceTables, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(id_arret, id_quartier, distance_m) for every stop and district within ``radius_m``."""
    return near_regions(
        t.arret.select("id_arret", "longitude", "latitude"),
        _outlines(t),
        radius_m,
        point_cols=("id_arret", "longitude", "latitude"),
        region_cols=("id_quartier", "polygons"),
    )


def geo_within_districts(t: SourceTables) -> DataFrame:
    """(id_capteur, id_quartier) for every sensor position inside a district outline."""
    return within(
        t.capteur.select("id_capteur", "longitude", "latitude"),
        _outlines(t),
        point_cols=("id_capteur", "longitude", "latitude"),
        region_cols=("id_quartier", "polygons"),
    )
