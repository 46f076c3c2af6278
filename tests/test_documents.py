"""Nested document jobs, compared element by element with SQL over the source tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from navette import jobs
from navette.operators.nesting import flatten
from navette.plans.reference_sql import flattened_reference_sql

from table_checks import assert_same_rows, duckdb_views

FLAT = flattened_reference_sql()


def _flat_spark(spark, source_dir, name):
    if name == "line_vehicles":
        df = jobs.line_vehicles(spark, source_dir)
        return flatten(df, ["id_ligne"], "vehicules_cache",
                       [F.col(f"__e.{c}") for c in ("id_vehicule", "immatriculation", "type_vehicule")])
    if name == "line_drivers":
        df = jobs.line_drivers(spark, source_dir)
        return flatten(df, ["id_ligne"], "chauffeurs_cache",
                       [F.col("__e.id_chauffeur"), F.col("__e.nom_chauffeur")])
    if name == "line_delay_stats":
        return jobs.line_delay_stats(spark, source_dir).select("id_ligne", "stats_trafic.*")
    if name == "stop_links":
        df = jobs.stop_links(spark, source_dir)
        districts = flatten(df, ["id_arret"], "quartiers",
                            [F.lit("quartier").alias("kind"), F.col("__e.id_quartier").alias("id"),
                             F.col("__e.nom").alias("nom")])
        sensors = flatten(df, ["id_arret"], "capteurs_ids",
                          [F.lit("capteur").alias("kind"), F.col("__e").alias("id"),
                           F.lit(None).cast("string").alias("nom")])
        cols = ["id_arret", "kind", "pos", "id", "nom"]
        return districts.select(*cols).unionByName(sensors.select(*cols))
    if name == "stop_schedules":
        df = jobs.stop_schedules(spark, source_dir)
        return df.select("id_arret", F.explode("horaires").alias("h")).select(
            "id_arret", "h.heure_prevue", "h.passagers_estimes", "h.vehicule.id_vehicule",
            "h.vehicule.type_vehicule", "h.vehicule.immatriculation", "h.vehicule.id_ligne_officielle")
    if name == "line_stops":
        df = jobs.line_stops(spark, source_dir)
        return flatten(df, ["id_ligne"], "arrets", [
            F.col("__e.id_arret"), F.col("__e.nom"), F.col("__e.latitude"), F.col("__e.longitude"),
            F.coalesce(F.size("__e.quartiers"), F.lit(0)),
            F.coalesce(F.size("__e.horaires"), F.lit(0)),
            F.coalesce(F.size("__e.capteurs_ids"), F.lit(0)),
        ])
    if name == "flatten_sensor_readings":
        return jobs.flatten_sensor_readings(spark, source_dir)
    if name == "build_districts":
        df = jobs.build_districts(spark, source_dir)
        return flatten(df, ["id_quartier"], "arrets",
                       [F.col(f"__e.{c}") for c in ("id_arret", "nom", "id_ligne", "nom_ligne")])
    if name == "build_sensors":
        return jobs.build_sensors(spark, source_dir).select(
            "id_capteur", "type_capteur",
            F.get("position.coordinates", 0), F.get("position.coordinates", 1),
            "arret.id_arret", "arret.nom", "arret.id_ligne", "arret.nom_ligne")
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(FLAT))
def test_nested_jobs_match_flat_sql(spark, sf001, name):
    actual = [tuple(r) for r in _flat_spark(spark, sf001, name).collect()]
    expected = duckdb_views(sf001).execute(FLAT[name]).fetchall()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", ["line_stops", "line_vehicles", "stop_links", "stop_schedules", "build_districts",
                                  "build_sensors", "line_delay_stats"])
def test_nested_jobs_match_flat_sql_on_odd_tables(spark, odd_dir, name):
    actual = [tuple(r) for r in _flat_spark(spark, odd_dir, name).collect()]
    expected = duckdb_views(odd_dir).execute(FLAT[name]).fetchall()
    assert_same_rows(actual, expected)


def test_line_documents_have_declared_schema_and_one_row_per_id(spark, sf001):
    from navette.schemas import collection_schema

    lignes = jobs.build_lines(spark, sf001)
    assert lignes.schema.simpleString() == collection_schema("lignes").simpleString()
    ids = lignes.agg(F.count("*").alias("n"), F.count_distinct("id_ligne").alias("d")).first()
    assert ids["n"] == ids["d"]


def test_stored_summaries_agree_with_nested_trips(spark, odd_dir):
    rows = jobs.summary_consistency(spark, odd_dir).collect()
    assert rows and all(r["stats_ok"] and r["co2_ok"] for r in rows)


def test_flattened_trips_are_the_known_lines_trips(spark, odd_dir):
    flat = jobs.flatten_line_trips(spark, odd_dir).select("id_trafic", "retard_minutes")
    con = duckdb_views(odd_dir)
    expected = con.execute(
        "SELECT id_trafic, retard_minutes FROM trafic WHERE id_trafic IS NOT NULL "
        "AND id_ligne IN (SELECT id_ligne FROM ligne)"
    ).fetchall()
    assert_same_rows([tuple(r) for r in flat.collect()], expected)


def test_sensor_without_readings_has_empty_array(spark, sf001):
    sensors = jobs.build_sensors(spark, sf001)
    assert sensors.where(F.col("mesures").isNull()).count() == 0
    assert sensors.where(F.size("mesures") == 0).count() > 0


def test_vehicle_embedding_rules(spark):
    from navette.plans.documents import stop_schedules
    from navette.sources.tables import sources_from_frames
    from navette.schemas import SOURCE_DDL

    frames = {t: spark.createDataFrame([], ddl) for t, ddl in SOURCE_DDL.items()}
    frames["vehicule"] = spark.createDataFrame(
        [(0, 7, None, "Diesel", "AB-123-CD"), (5, 8, None, None, None)], SOURCE_DDL["vehicule"])
    frames["horaire"] = spark.createDataFrame(
        [(1, 1, 0, "2026-03-02 08:00:00", 3), (2, 1, 99, "bad", None), (3, 1, None, None, None),
         (None, 1, None, None, None), (4, None, 5, None, 1)],
        SOURCE_DDL["horaire"])
    rows = stop_schedules(sources_from_frames(frames)).collect()
    assert len(rows) == 1 and rows[0]["id_arret"] == 1
    calls = rows[0]["horaires"]
    assert len(calls) == 4
    # Null call id sorts first; the all-null call is kept as an element.
    assert calls[0]["vehicule"] is None and calls[0]["heure_prevue"] is None
    assert calls[1]["vehicule"]["id_vehicule"] == 0 and calls[1]["vehicule"]["id_ligne_officielle"] == 7
    assert calls[2]["vehicule"]["id_vehicule"] == 99 and calls[2]["vehicule"]["type_vehicule"] is None
    assert calls[2]["heure_prevue"] is None
    assert calls[3]["vehicule"] is None


def test_answers_do_not_depend_on_the_pages_of_a_document(spark, odd_dir, monkeypatch):
    from navette.plans import document_queries, documents
    from navette.sources.tables import read_sources

    monkeypatch.setattr(documents, "PAGE_BITS", 2)
    tables = read_sources(spark, odd_dir)
    assert documents.build_lines(tables, paged=True).count() > documents.build_lines(tables).count()
    whole = documents.build_collections(tables)
    for code in "ABCEFGIJKM":
        pages = documents.build_collections(document_queries.sources_for(code, tables), paged=True)
        got, expected = (document_queries.run_document_query(code, c).collect() for c in (pages, whole))
        assert_same_rows([tuple(r) for r in got], [tuple(r) for r in expected])
