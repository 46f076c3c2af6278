"""Key audit, restoring from backups, document lookup and the district map."""

from __future__ import annotations

import json
import os
import re
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from navette.plans.audit import AT_FAULT, audit_source_keys
from navette.plans.dashboard import district_dashboard, write_map
from navette.plans.documents import build_collections
from navette.plans.lookup import example_requests, lookup_documents
from navette.schemas import SOURCE_DDL
from navette.sources.tables import read_sources, sources_from_frames


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="navette-repair-")


def _tables(spark, **rows):
    return sources_from_frames({t: spark.createDataFrame(rows.get(t, []), ddl) for t, ddl in SOURCE_DDL.items()})


def test_audit_sets_orphan_rows_aside(spark, odd_dir):
    folder = _scratch()
    t = read_sources(spark, odd_dir)
    rows = audit_source_keys(t, folder).collect()
    assert len(rows) == 21
    for r in rows:
        if r["parent"] is not None:
            aside = spark.read.parquet(os.path.join(folder, r["table_source"])).where(F.col(AT_FAULT) == r["colonne"])
            assert aside.count() == r["nb_orphelins"]
            assert aside.drop(AT_FAULT).exceptAll(t.get(r["table_source"])).count() == 0


def _busy_tables(spark):
    """Tables with one busy line, stop and sensor beside quiet ones; some ids are missing or come twice."""
    return _tables(
        spark,
        ligne=[(1, "Une", "Bus", 10.0), (2, "Deux", "Tram", None), (3, "Deux", None, 5.0)],
        arret=[(10, "Gare", 1, 48.0, 2.0), (10, "Gare", 1, 48.0, 2.0), (11, "Port", 1, None, None), (12, "Parc", 2, 48.1, 2.1)],
        chauffeur=[(1, "Ada")],
        vehicule=[(1, 1, 1, "Electrique", "AA-1"), (2, 2, 1, "Diesel", "BB-2")],
        horaire=[(i, 10, 1 + i % 3, f"2024-01-0{1 + i % 5}T08:00:00", i) for i in range(-20, 40)]
        + [(None, 10, None, None, 7), (5, 11, None, None, 1), (6, 12, None, None, 2)],
        trafic=[(i // 2, 1, i % 4) for i in range(60)] + [(100, 2, 0), (101, 9, 3)],
        incident=[(i, 3 * i, "panne", "haute") for i in range(10)] + [(50, 100, None, None)],
        capteur=[(1, 10, "CO2", 48.0, 2.0), (2, 11, "Temperature", None, None), (3, 12, "Bruit", 48.1, 2.1), (4, None, "CO2", None, None)],
        mesure=[(i, 1, f"2024-01-01T00:00:{i % 60:02}", float(i), None) for i in range(100)]
        + [(None, 1, None, 3.0, "ppm"), (7, 1, None, None, None), (8, 2, None, 20.0, None), (9, 3, None, 50.0, None), (9, 8, None, 1.0, None)],
    )


def test_district_map(spark):
    square = '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}'
    t = _tables(
        spark,
        quartier=[(1, "Nord", square), (2, "Sud", None), (3, "Sud", "junk"), (None, "lost", None)],
        arret_quartier=[(10, 1), (10, 1), (11, 1), (10, 2), (None, 2)],
        horaire=[(1, 10, None, None, 5), (1, 10, None, None, 5), (2, 11, None, None, None), (3, 99, None, None, 7)],
        capteur=[(100, 10, "CO2", None, None), (101, 10, "Bruit", None, None), (102, 11, "CO2", None, None)],
        mesure=[(1, 100, None, 4.0, None), (2, 100, None, 6.0, None), (3, 102, None, 11.0, None),
                (4, 101, None, float("nan"), None)],
    )
    rows = {r["id_quartier"]: tuple(r)[3:] for r in district_dashboard(t).collect()}
    assert rows == {
        1: (2, 10, 3, 7.0, None, None),
        2: (1, 10, 2, 5.0, None, None),
        3: (0, None, 0, None, None, None),
    }
    path = os.path.join(_scratch(), "map.geojson")
    write_map(district_dashboard(t), path)
    parts = sorted(n for n in os.listdir(path) if n.startswith("part-"))
    text = "".join(open(os.path.join(path, n), encoding="utf-8").read() for n in parts)
    features = json.loads(text)["features"]
    assert [f["properties"]["id_quartier"] for f in features] == [1, 2, 3]
    assert features[0]["geometry"] == json.loads(square) and features[1]["geometry"] is None
