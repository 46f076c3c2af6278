"""Reading the source tables from a SQLite file gives the same rows as the Parquet export."""

from __future__ import annotations

import os
import sqlite3
import tempfile

import pyarrow.parquet as pq

from navette.schemas import SOURCE_TABLES
from navette.sources.sqlite import read_sqlite_sources, read_sqlite_table
from navette.sources.tables import read_sources
from navette.plans.relational import rel_line_delay

from table_checks import assert_same_rows


def _sqlite_copy(source_dir: str) -> str:
    """A SQLite file with the tables of ``source_dir`` under the application's table names."""
    path = os.path.join(tempfile.mkdtemp(prefix="navette-sqlite-"), "transport.db")
    names = {t: ("ArretQuartier" if t == "arret_quartier" else t.capitalize()) for t in SOURCE_TABLES}
    with sqlite3.connect(path) as conn:
        for table in SOURCE_TABLES:
            data = pq.read_table(os.path.join(source_dir, f"{table}.parquet")).to_pylist()
            cols = list(data[0]) if data else []
            conn.execute(f'CREATE TABLE "{names[table]}" ({", ".join(cols)})')
            conn.executemany(
                f'INSERT INTO "{names[table]}" VALUES ({", ".join("?" * len(cols))})',
                [tuple(r[c] for c in cols) for r in data],
            )
    return path


def test_sqlite_tables_equal_parquet_tables(spark, odd_dir):
    db = _sqlite_copy(odd_dir)
    from_db = read_sqlite_sources(spark, db, partitions=3)
    from_parquet = read_sources(spark, odd_dir)
    for table in SOURCE_TABLES:
        a = [tuple(r) for r in from_db.get(table).collect()]
        b = [tuple(r) for r in from_parquet.get(table).collect()]
        assert_same_rows(a, b)
    assert_same_rows(
        [tuple(r) for r in rel_line_delay(from_db).collect()],
        [tuple(r) for r in rel_line_delay(from_parquet).collect()],
    )


def test_sqlite_values_convert_to_declared_types(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="navette-sqlite-"), "dirty.db")
    with sqlite3.connect(path) as conn:
        # Made-up dirty rows: text in a numeric column, a number in a text column.
        conn.execute("CREATE TABLE Trafic (id_trafic, id_ligne, retard_minutes)")
        conn.executemany("INSERT INTO Trafic VALUES (?, ?, ?)",
                         [(1, 2, 5), (2, "3", "n/a"), (3, None, 7.0)])
        conn.execute("CREATE TABLE Incident (id_incident, id_trafic, gravite)")
        conn.executemany("INSERT INTO Incident VALUES (?, ?, ?)", [(1, 1, 2), (2, 1, "Haute")])
    trips = sorted(map(tuple, read_sqlite_table(spark, path, "trafic").collect()))
    assert trips == [(1, 2, 5), (2, 3, None), (3, None, 7)]
    incidents = sorted(map(tuple, read_sqlite_table(spark, path, "incident").collect()))
    assert incidents == [(1, 1, None, "2"), (2, 1, None, "Haute")]
