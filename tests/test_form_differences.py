"""Cases where the relational and document forms of a business query differ by design.

Each test builds tiny made-up tables with the case in question and runs
both forms over them.
"""

from __future__ import annotations

import pytest

from navette.plans import document_queries as dq
from navette.plans import relational as rq
from navette.plans.documents import build_collections
from navette.schemas import SOURCE_DDL
from navette.sources.tables import sources_from_frames


@pytest.fixture
def tables(spark):
    def make(**rows):
        frames = {t: spark.createDataFrame(rows.get(t, []), ddl) for t, ddl in SOURCE_DDL.items()}
        return sources_from_frames(frames)
    return make


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_trip_id_zero_counts_in_both_forms(tables):
    t = tables(
        ligne=[(1, "L1", "Bus", 10.0)],
        trafic=[(0, 1, 5), (7, 1, 0)],
        incident=[(1, 0, "panne", "2")],
    )
    rel = _rows(rq.rel_incident_rate(t))
    doc = _rows(dq.doc_incident_rate(build_collections(t)["lignes"]))
    assert rel == doc == [("L1", 1, 2, 50.0)]


def test_all_null_delays_give_a_null_row_only_in_the_relational_form(tables):
    t = tables(ligne=[(1, "L1", "Bus", 1.0)], trafic=[(1, 1, None), (2, 1, None)])
    assert _rows(rq.rel_line_delay(t)) == [("L1", None)]
    assert _rows(dq.doc_line_delay(build_collections(t)["lignes"])) == []


def test_no_trips_gives_zero_row_only_in_the_relational_form(tables):
    t = tables(ligne=[(1, "L1", "Bus", 1.0)])
    assert _rows(rq.rel_punctuality(t)) == [(0, None, None)]
    assert _rows(dq.doc_punctuality(build_collections(t)["lignes"])) == []


def test_line_without_co2_values_gives_no_document_row(tables):
    t = tables(
        ligne=[(1, "L1", "Bus", 1.0)],
        vehicule=[(5, 1, None, "Diesel", "AB-123-CD")],
        arret=[(10, "Gare", 1, 48.0, 2.0)],
        capteur=[(100, 10, "CO2", 48.0, 2.0)],
        mesure=[(1, 100, "2026-03-02 08:00:00", None, "ppm")],
    )
    assert _rows(rq.rel_vehicle_co2(t)) == [(5, "AB-123-CD", None)]
    assert _rows(dq.doc_vehicle_co2(build_collections(t)["lignes"])) == []


def test_missing_stop_ids_never_match_each_other(tables):
    t = tables(
        quartier=[(1, "Centre", None), (2, "Nord", None)],
        arret_quartier=[(10, 1)],
        arret=[(10, "Gare", 1, 48.0, 2.0)],
        capteur=[(100, 10, "Bruit", 48.0, 2.0), (101, None, "Bruit", 48.0, 2.0)],
        mesure=[(1, 100, "2026-03-02 08:00:00", 60.0, "dB"), (2, 101, "2026-03-02 08:00:00", 90.0, "dB")],
    )
    c = build_collections(t)
    assert _rows(dq.doc_noisiest_districts(c["quartiers"], c["capteurs"])) == [("Centre", 60.0)]
    assert _rows(rq.rel_noisiest_districts(t)) == [("Centre", 60.0)]


def test_repeated_bridge_rows_count_twice_only_in_the_relational_form(tables):
    t = tables(quartier=[(1, "Centre", None)], arret_quartier=[(10, 1), (10, 1), (11, 1)])
    assert _rows(rq.rel_district_stops(t)) == [("Centre", 3)]
    assert _rows(dq.doc_district_stops(build_collections(t)["quartiers"])) == [("Centre", 2)]


def test_shared_names_merge_only_in_the_relational_form(tables):
    t = tables(
        ligne=[(1, "Ligne A", "Bus", 1.0), (2, "Ligne A", "Bus", 1.0)],
        trafic=[(1, 1, 15), (2, 2, 3)],
        incident=[(1, 2, "retard", "1")],
    )
    assert _rows(rq.rel_late_without_incident(t)) == []
    assert _rows(dq.doc_late_without_incident(build_collections(t)["lignes"])) == [("Ligne A",)]


def test_one_missing_coordinate_drops_both_only_in_the_document_form(tables):
    t = tables(
        capteur=[(100, None, "CO2", 48.5, None)],
        mesure=[(1, 100, "2026-03-02 08:00:00", 900.0, "ppm")],
    )
    assert _rows(rq.rel_pollution_level(t)) == [(100, 48.5, None, 900.0, "Élevé")]
    assert _rows(dq.doc_pollution_level(build_collections(t)["capteurs"])) == [(100, None, None, 900.0, "Élevé")]


def test_missing_optional_column_is_a_null_column(spark):
    from navette.sources.tables import conform

    raw = spark.createDataFrame([(1, "L1")], "id_ligne bigint, nom_ligne string")
    lignes = conform(raw, "ligne")
    assert lignes.columns == ["id_ligne", "nom_ligne", "type", "frequentation_moyenne"]
    assert _rows(rq.rel_ridership_class(sources_from_frames({
        **{t: spark.createDataFrame([], ddl) for t, ddl in SOURCE_DDL.items()}, "ligne": raw,
    }))) == [("L1", None, None, "Basse Fréquentation")]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from navette import jobs

    names = ["rel_daily_passengers", "doc_daily_passengers", "doc_incident_rate", "build_districts"]
    before = {n: _rows(getattr(jobs, n)(spark, sf001)) for n in names}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = {n: _rows(getattr(jobs, n)(spark, sf001)) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
