"""Migration, JSON backups, CSV results, reports and their reload."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from navette.operators.compare import ERROR, MATCH, WARNING
from navette.plans.reports import (
    BYTE_ORDER_MARK,
    materialize_results,
    reconcile,
    reload_saved_results,
    result_path,
    run_report,
    write_result_csv,
)
from navette.schemas import COLLECTIONS
from navette.session import (
    DECODED_GROWTH,
    PARTITION_BYTES,
    input_bytes,
    shuffle_partitions_for,
    size_shuffle_partitions,
)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="navette-store-")


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _stored_share(spark, path: str) -> float:
    """Size of the files of a backup as a share of its text."""
    text = spark.read.text(path).agg(F.sum(F.octet_length("value"))).first()[0]
    return input_bytes(spark, path) / text


def test_csv_result_has_byte_order_mark_and_round_trips(spark):
    folder = _scratch()
    df = spark.createDataFrame(
        [("Élevé", 1, 2.5), ("Gare de l'Est", None, None)], "nom string, n bigint, v double"
    )
    path = result_path(folder, "A")
    assert write_result_csv(df, path) == 2
    parts = [p for p in os.listdir(path) if p.endswith(".csv")]
    with open(os.path.join(path, sorted(parts)[0]), "rb") as fh:
        assert fh.read(3) == BYTE_ORDER_MARK.encode("utf-8")
    loaded, summary = reload_saved_results(spark, folder)
    assert list(loaded) == ["A"]
    assert loaded["A"].columns == ["nom", "n", "v"]
    assert sorted(map(tuple, loaded["A"].collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    status = {r["code"]: r["charge"] for r in summary.collect()}
    assert status["A"] and not status["B"]


def test_report_records_errors_and_continues(spark):
    folder = _scratch()
    good = spark.createDataFrame([(1,)], "x int")

    def failing():
        return spark.range(3).select(F.raise_error(F.lit("boom")).cast("int").alias("x"))

    queries = {code: (lambda: good) for code in "ABCDEFGHIJKLMN"}
    queries["C"] = failing
    rows = {r["code"]: r for r in run_report(spark, queries, folder).collect()}
    assert len(rows) == 14
    assert rows["C"]["nb_lignes"] is None and "boom" in rows["C"]["erreur"]
    assert all(rows[c]["nb_lignes"] == 1 and rows[c]["erreur"] is None for c in rows if c != "C")


def test_stored_results_and_reconciliation_keep_code_order_and_errors(spark):
    folder = _scratch()
    good = spark.createDataFrame([(1, "a")], "x int, y string")
    other = spark.createDataFrame([(2, "a")], "x int, y string")

    def failing():
        return spark.range(3).select(F.raise_error(F.lit("boom")).cast("int").alias("x"))

    relational = {code: (lambda: good) for code in "ABCDEFGHIJKLMN"}
    relational["D"] = failing
    document = {code: (lambda: good) for code in "ABCDEFGHIJKLMN"}
    document["E"] = lambda: other
    stored = materialize_results(spark, relational, folder)
    assert stored["D"]() is None and stored["A"]().collect() == good.collect()
    rows = reconcile(spark, stored, document).collect()
    assert [r["code"] for r in rows] == list("ABCDEFGHIJKLMN")
    status = {r["code"]: r["statut"] for r in rows}
    assert status["D"] == ERROR and status["E"] == WARNING
    assert all(status[c] == MATCH for c in "ABCFGHIJKLMN")


def test_reconciliation_verdicts_and_score_agree(spark, sf0001):
    from navette import jobs
    from navette.plans.reports import migration_score

    verdicts = jobs.reconcile_reports(spark, sf0001)
    rows = {r["code"]: r["statut"] for r in verdicts.collect()}
    assert sorted(rows) == list("ABCDEFGHIJKLMN")
    assert set(rows.values()) <= {"✅", "⚠️", "❌"}
    # Queries E, F and J agree on these tables: no form-specific case touches them.
    assert rows["E"] == rows["F"] == rows["J"] == "✅"
    score = migration_score(verdicts).first()
    ok = sum(1 for s in rows.values() if s == "✅")
    assert (score["total_ok"], score["score"]) == (ok, 100 * ok // 14)


def test_input_bytes_sums_file_sizes_and_sizes_partitions(spark, sf0001):
    expected = sum(
        os.path.getsize(os.path.join(folder, name))
        for folder, _, names in os.walk(sf0001)
        for name in names
    )
    assert input_bytes(spark, sf0001) == expected
    # A launch-time count is kept as it is.
    assert size_shuffle_partitions(spark, sf0001) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert shuffle_partitions_for(0, 8) == 8
    assert shuffle_partitions_for(PARTITION_BYTES, 1) == DECODED_GROWTH
    assert shuffle_partitions_for(100 * 1024**4, 8000) == 100 * 1024**4 * DECODED_GROWTH // PARTITION_BYTES


def test_backup_job_counts_the_documents_it_writes(spark, sf0001):
    from navette import jobs
    from navette.plans.documents import build_collections
    from navette.sources.tables import read_sources

    rows = {r["collection"]: r for r in jobs.backup_collections_json(spark, sf0001).collect()}
    assert set(rows) == set(COLLECTIONS)
    built = build_collections(read_sources(spark, sf0001))
    for name, row in rows.items():
        lines = spark.read.text(row["fichier"]).count()
        assert row["documents"] == lines == built[name].count(), name
        assert _stored_share(spark, row["fichier"]) < 0.5, name


def test_reload_job_reads_back_every_saved_result(spark, sf0001):
    from navette import jobs
    from navette.plans.relational import RELATIONAL_QUERIES
    from navette.sources.tables import read_sources

    rows = jobs.reload_saved_results(spark, sf0001).collect()
    assert [r["code"] for r in rows] == list("ABCDEFGHIJKLMN")
    tables = read_sources(spark, sf0001)
    for r in rows:
        assert r["charge"] and r["erreur"] is None, r["code"]
        assert r["nb_lignes"] == RELATIONAL_QUERIES[r["code"]](tables).count(), r["code"]
