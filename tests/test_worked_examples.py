"""Results worked out by hand on tables of a few rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from navette import jobs
from navette.functions.geojson import normalize_geometry
from navette.plans.relational import rel_delay_vs_co2, rel_electric_share, rel_late_without_incident
from navette.schemas import SOURCE_TABLES, source_schema
from navette.sources.tables import sources_from_frames


def tables(spark, **rows):
    """Source tables with the given rows as dicts; all other tables are empty."""
    frames = {}
    for name in SOURCE_TABLES:
        schema = source_schema(name)
        values = [tuple(r.get(c) for c in schema.names) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(values, schema)
    return sources_from_frames(frames)


def test_delay_beside_co2_in_order_of_names(spark):
    found = rel_delay_vs_co2(tables(
        spark,
        ligne=[{"id_ligne": 1, "nom_ligne": "B"}, {"id_ligne": 2, "nom_ligne": "A"}, {"id_ligne": 3, "nom_ligne": "C"}],
        trafic=[{"id_trafic": i, "id_ligne": line, "retard_minutes": d} for i, (line, d) in enumerate([(1, 4), (1, 8), (2, None)])],
        arret=[{"id_arret": 10, "id_ligne": 1}, {"id_arret": 11, "id_ligne": 3}],
        capteur=[{"id_capteur": 5, "id_arret": 10, "type_capteur": "CO2"}, {"id_capteur": 6, "id_arret": 11, "type_capteur": "Bruit"}],
        mesure=[{"id_mesure": i, "id_capteur": s, "valeur": v} for i, (s, v) in enumerate([(5, 400.0), (5, 500.0), (6, 60.0)])],
    ))
    assert [tuple(r) for r in found.collect()] == [("A", 0.0, 0.0), ("B", 6.0, 450.0), ("C", 0.0, 0.0)]


def test_late_lines_whose_name_never_had_an_incident(spark):
    # B shares its name with a line that had an incident; D is exactly ten minutes late.
    names = ["A", "B", "B", "C", "D", None]
    delays = [(1, 11), (1, None), (2, 30), (3, 0), (4, 12), (5, 10), (6, 45), (99, 60), (None, 60)]
    found = rel_late_without_incident(tables(
        spark,
        ligne=[{"id_ligne": i, "nom_ligne": name} for i, name in enumerate(names, 1)],
        trafic=[{"id_trafic": i, "id_ligne": line, "retard_minutes": d} for i, (line, d) in enumerate(delays)],
        incident=[{"id_incident": 1, "id_trafic": 3}, {"id_incident": 2, "id_trafic": 4}, {"id_incident": 3}],
    ))
    assert sorted(map(str, (r.nom_ligne for r in found.collect()))) == ["A", "None"]


def test_share_of_electric_buses_by_name(spark):
    kinds = [(1, "Electrique"), (1, "Diesel"), (2, "Electrique"), (2, "electrique"), (3, "Electrique"), (5, None), (None, "Electrique")]
    found = rel_electric_share(tables(
        spark,
        ligne=[{"id_ligne": i, "nom_ligne": name, "type": kind} for i, (name, kind) in enumerate(
            [("A", "Bus"), ("A", "Bus"), ("T", "Tramway"), ("empty", "Bus"), ("C", "Bus")], 1)],
        vehicule=[{"id_vehicule": i, "id_ligne": line, "type_vehicule": kind} for i, (line, kind) in enumerate(kinds)],
    ))
    assert [tuple(r) for r in found.collect()] == [("A", 4, 2, 50.0), ("C", 1, 0, 0.0)]


GEOMETRY = '{"type": "Point", "coordinates": [2.5, 48]}'


@pytest.mark.parametrize("text, valid", [
    (GEOMETRY, True), ("\n\t" + GEOMETRY + "\n", True), (GEOMETRY.replace(",", ",\n  "), True),
    ('{"type": "Feature", "geometry": ' + GEOMETRY + "}\n", True),
    (GEOMETRY.replace("{", '{"type": "Polygon", "id": 1, "id": 2, '), True), (GEOMETRY + "],[{}", False),
    (GEOMETRY + ',"end":1} ', False), (GEOMETRY + ",1] ", False), (GEOMETRY + ',"a":{}', False), ('"{}"', False),
    (GEOMETRY.replace('"', "'"), False),
    (GEOMETRY + " x}", False), (GEOMETRY + GEOMETRY, False), (GEOMETRY + "," + GEOMETRY, False), ("[" + GEOMETRY + "]", False),
])
def test_outline_is_one_json_object(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(normalize_geometry(F.col("t")).alias("g")).first()
    assert (row.g is not None) == valid
    if valid:
        assert (row.g.type, row.g.coordinates) == ("Point", "[2.5,48]")


def test_results_do_not_depend_on_ansi_mode(spark, sf0001):
    names = ("doc_district_stops", "flatten_line_trips", "doc_delay_vs_co2")
    strict = {n: sorted(map(repr, getattr(jobs, n)(spark, sf0001).collect())) for n in names}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert {n: sorted(map(repr, getattr(jobs, n)(spark, sf0001).collect())) for n in names} == strict
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
