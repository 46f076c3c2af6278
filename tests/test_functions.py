"""Column expressions: time parsing, unit inference, GeoJSON normalization, bands."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from navette.functions.bands import pollution_level, ridership_class
from navette.functions.geojson import normalize_geometry
from navette.functions.timeparse import parse_local_time
from navette.functions.units import impute_unit


def test_parse_local_time_accepts_iso_only(spark):
    cases = [
        ("2026-03-02 08:15:00", dt.datetime(2026, 3, 2, 8, 15)),
        ("2026-03-02T08:15", dt.datetime(2026, 3, 2, 8, 15)),
        ("2026-03-02 08:15:00.250000", dt.datetime(2026, 3, 2, 8, 15, 0, 250000)),
        ("08:15:00", None),
        ("02/03/2026 08:15", None),
        ("à confirmer", None),
        ("N/A", None),
        ("2026-02-30 08:15:00", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_local_time(F.col("t"))).collect()]
    assert got == [e for _, e in cases]


def test_impute_unit_first_match_and_no_conversion(spark):
    rows = [
        (None, "Bruit"), (None, "Capteur BRUIT"), (None, "Temp ext"), (None, "co2"),
        (None, " CO2 "), (None, "Humidite"), (None, None), ("", "CO2"), ("mg/m3", "CO2"),
        (None, "bruit temp co2"),
    ]
    df = spark.createDataFrame(rows, "unite string, type_capteur string")
    got = [r[0] for r in df.select(impute_unit(F.col("unite"), F.col("type_capteur"))).collect()]
    assert got == ["dB", "dB", "°C", "ppm", "ppm", None, None, "", "mg/m3", "dB"]


def test_normalize_geometry_cases(spark):
    polygon = {"type": "Polygon", "coordinates": [[[2.0, 48.0], [2.1, 48.0], [2.1, 48.1], [2.0, 48.0]]]}
    rows = [
        json.dumps(polygon),
        json.dumps({"type": "Feature", "geometry": polygon, "properties": {"a": 1}}),
        json.dumps({**polygon, "bbox": [0, 0, 1, 1]}),
        "  " + json.dumps(polygon) + "  ",
        json.dumps({"type": "Point", "coordinates": None}),
        json.dumps({"type": "Feature", "geometry": None}),
        json.dumps({"type": "FeatureCollection", "features": [{"type": "Feature", "geometry": polygon}]}),
        json.dumps({"type": "GeometryCollection", "geometries": [polygon]}),
        json.dumps([polygon]),
        "POLYGON((2 48, 2.1 48, 2.1 48.1, 2 48))",
        "not json",
        "",
        None,
    ]
    df = spark.createDataFrame([(r,) for r in rows], "g string")
    got = [r[0] for r in df.select(normalize_geometry(F.col("g")).alias("geom")).collect()]
    coords = json.dumps(polygon["coordinates"])
    assert got[0]["type"] == "Polygon" and json.loads(got[0]["coordinates"]) == json.loads(coords)
    assert got[1]["type"] == "Polygon" and json.loads(got[1]["coordinates"]) == json.loads(coords)
    assert got[2]["type"] == "Polygon"
    assert got[3]["type"] == "Polygon"
    assert got[4]["type"] == "Point" and got[4]["coordinates"] is None
    assert got[5:] == [None] * 8


def test_bands_boundaries(spark):
    df = spark.createDataFrame(
        [(801.0, 2001.0), (800.0, 2000.0), (450.5, 1000.5), (450.0, 1000.0), (None, None)],
        "co2 double, freq double",
    )
    got = df.select(
        pollution_level(F.col("co2")), ridership_class(F.col("freq"))
    ).collect()
    assert [tuple(r) for r in got] == [
        ("Élevé", "Haute Fréquentation"),
        ("Moyen", "Moyenne Fréquentation"),
        ("Moyen", "Moyenne Fréquentation"),
        ("Faible", "Basse Fréquentation"),
        ("Faible", "Basse Fréquentation"),
    ]
