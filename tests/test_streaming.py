"""Structured Streaming jobs: resume without loss or duplication, hourly means."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from navette.functions.timeparse import parse_local_time
from navette.functions.units import impute_unit
from navette.sources.tables import read_table
from navette.streaming.hourly import hourly_sensor_means, stored_hours
from navette.streaming.readings import ingest_readings, run_until_done

from table_checks import assert_same_rows


def _split_readings(source_dir: str, parts: int) -> tuple[str, list[str]]:
    """Copy the readings into ``parts`` files of an otherwise empty table folder."""
    work = tempfile.mkdtemp(prefix="navette-stream-")
    table = pq.read_table(os.path.join(source_dir, "mesure.parquet"))
    folder = os.path.join(work, "mesure.parquet")
    os.makedirs(folder)
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    return folder, [(os.path.join(folder, f"part-{i}.parquet"), c) for i, c in enumerate(chunks)]


def _expected_clean(spark, source_dir):
    mesure = read_table(spark, source_dir, "mesure").dropDuplicates()
    types = read_table(spark, source_dir, "capteur").groupBy("id_capteur").agg(
        F.min("type_capteur").alias("type_capteur"))
    return mesure.join(types, "id_capteur", "left").select(
        "id_mesure", "id_capteur", parse_local_time(F.col("horodatage")).alias("horodatage"),
        "valeur", impute_unit(F.col("unite"), F.col("type_capteur")).alias("unite"))


def test_ingest_resumes_without_loss_or_duplicates(spark, sf0001):
    folder, chunks = _split_readings(sf0001, 3)
    source_dir = os.path.dirname(folder)
    out = tempfile.mkdtemp(prefix="navette-ingest-")
    table, checkpoint = os.path.join(out, "table"), os.path.join(out, "checkpoint")
    sensors = read_table(spark, sf0001, "capteur")
    for path, chunk in chunks[:2]:
        pq.write_table(chunk, path)
    run_until_done(ingest_readings(spark, source_dir, sensors, table, checkpoint, max_files_per_trigger=1))
    first = spark.read.parquet(table).count()
    # The stream stopped; more files arrive and it resumes from its checkpoint.
    pq.write_table(chunks[2][1], chunks[2][0])
    run_until_done(ingest_readings(spark, source_dir, sensors, table, checkpoint))
    run_until_done(ingest_readings(spark, source_dir, sensors, table, checkpoint))
    got = spark.read.parquet(table)
    assert first < got.count()
    expected = _expected_clean(spark, sf0001)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def _hours(rows):
    """Hourly counts and means, by going through the readings one after the other."""
    latest, kept = None, set()
    for row in rows:
        if row.id_capteur is not None and row.moment is not None:
            if latest is None or row.moment >= latest - timedelta(days=4):
                kept.add(tuple(row))
            latest = max(latest or row.moment, row.moment)
    hours = defaultdict(list)
    for row in kept:
        hours[row[1], row[5].replace(minute=0, second=0, microsecond=0)].append(row[3])
    result = []
    for key, values in hours.items():
        known = [v for v in values if v is not None]
        result.append((*key, len(known), sum(known) / len(known) if known else None))
    return result


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_hourly_means_leave_out_exactly_the_late_readings(spark, sf0001, odd_dir, table):
    source = odd_dir if table == "odd" else sf0001
    moment = parse_local_time(F.col("horodatage")).alias("moment")
    expected = _hours(read_table(spark, source, "mesure").coalesce(1).select("*", moment).collect())
    folder, chunks = _split_readings(source, 4)
    store, checkpoint = (os.path.join(tempfile.mkdtemp(prefix="navette-hourly-"), name) for name in ("table", "checkpoint"))
    finished = 0
    for part in (chunks[:3], chunks[3:]):
        for path, chunk in part:
            pq.write_table(chunk, path)
        # The stream stops after the first files and goes on from its checkpoint.
        for _ in range(2):
            run_until_done(hourly_sensor_means(spark, os.path.dirname(folder), store, checkpoint, 1, stretch_rows=50))
        assert stored_hours(spark, store).count() >= finished
        finished = stored_hours(spark, store).count()
    result = [tuple(r) for r in stored_hours(spark, store, with_open=True).collect()]
    assert 0 < finished < len(result)
    assert_same_rows(result, expected)
