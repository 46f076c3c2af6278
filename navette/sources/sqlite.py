"""Reading the source tables straight from a SQLite database file.

The operational database keeps the eleven tables in one SQLite file. This
Spark data source reads a table in parallel: the driver looks up the
table's rowid range and splits it into ranges, and each task opens the file
read-only and scans its own range with the standard ``sqlite3`` module.
Values are converted to the declared column types (SQLite stores any value
in any column); a value that does not convert becomes NULL, as a typed
read of a dirty export would give.

On a cluster the file must sit on storage every executor can open (a
shared mount); for very large databases an export to Parquet is the better
route, since Parquet scans push filters and columns down.

Usage::

    from navette.sources.sqlite import read_sqlite_sources
    tables = read_sqlite_sources(spark, "/mnt/shared/transport.db")
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from navette.schemas import SOURCE_DDL, SOURCE_TABLES
from navette.sources.tables import SourceTables, conform

FORMAT_NAME = "navette_sqlite"
# Rows per task when the caller does not give a number of partitions.
DEFAULT_ROWS_PER_PARTITION = 1_000_000

# Table names as the database spells them (the application's own DDL uses
# capitalized names); matched case-insensitively.
TABLE_ALIASES = {"arret_quartier": ("arretquartier", "arret_quartier")}


@dataclass(frozen=True)
class RowidRange(InputPartition):
    lo: int
    hi: int


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def resolve_table(conn: sqlite3.Connection, table: str) -> str:
    """The table's name as stored in the database (case and underscores may differ)."""
    names = [r[0] for r in conn.execute("SELECT name FROM sqlite_master WHERE type = 'table'")]
    wanted = {table.lower(), *TABLE_ALIASES.get(table.lower(), ())}
    for name in names:
        if name.lower() in wanted:
            return name
    raise ValueError(f"table {table!r} not found in the database")


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _converter(data_type):
    if isinstance(data_type, LongType):
        def to_long(v):
            if v is None or isinstance(v, bool):
                return None if v is None else int(v)
            if isinstance(v, int):
                return v
            try:
                f = float(v)
            except (TypeError, ValueError):
                return None
            return int(f) if f == f and f not in (float("inf"), float("-inf")) else None
        return to_long
    if isinstance(data_type, DoubleType):
        def to_double(v):
            if v is None:
                return None
            try:
                return float(v)
            except (TypeError, ValueError):
                return None
        return to_double
    if isinstance(data_type, StringType):
        def to_text(v):
            if v is None:
                return None
            if isinstance(v, bytes):
                return v.decode("utf-8", errors="replace")
            return str(v)
        return to_text
    raise TypeError(f"unsupported column type {data_type}")


class SQLiteTableReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.path = options["path"]
        self.table = options["table"]
        self.partitions_wanted = int(options.get("partitions", 0))

    def partitions(self):
        with _connect(self.path) as conn:
            name = resolve_table(conn, self.table)
            lo, hi, n = conn.execute(
                f"SELECT MIN(rowid), MAX(rowid), COUNT(*) FROM {_quote(name)}"
            ).fetchone()
        if not n:
            return [RowidRange(0, -1)]
        parts = self.partitions_wanted or max(1, -(-n // DEFAULT_ROWS_PER_PARTITION))
        step = max(1, -(-(hi - lo + 1) // parts))
        return [RowidRange(start, min(start + step - 1, hi)) for start in range(lo, hi + 1, step)]

    def read(self, partition: RowidRange) -> Iterator[tuple]:
        converters = [_converter(f.dataType) for f in self.schema.fields]
        with _connect(self.path) as conn:
            name = resolve_table(conn, self.table)
            present = {r[1].lower(): r[1] for r in conn.execute(f"PRAGMA table_info({_quote(name)})")}
            columns = ", ".join(
                _quote(present[f.name.lower()]) if f.name.lower() in present else "NULL"
                for f in self.schema.fields
            )
            cursor = conn.execute(
                f"SELECT {columns} FROM {_quote(name)} WHERE rowid BETWEEN ? AND ?",
                (partition.lo, partition.hi),
            )
            for row in cursor:
                yield tuple(conv(v) for conv, v in zip(converters, row))


class SQLiteTableSource(DataSource):
    """``spark.read.format("navette_sqlite").option("path", db).option("table", name).load()``.

    The schema is the table's declared schema, or the one given with
    ``.schema(...)``; columns missing from the database table read as NULL.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self):
        table = self.options.get("table", "")
        if table.lower() not in SOURCE_TABLES:
            raise ValueError(f"no declared schema for table {table!r}; pass one with .schema()")
        # DDL text: the data source runs in a Python worker without a JVM to parse it.
        return SOURCE_DDL[table.lower()]

    def reader(self, schema: StructType) -> DataSourceReader:
        return SQLiteTableReader(schema, dict(self.options))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(SQLiteTableSource)


def read_sqlite_table(
    spark: SparkSession, path: str, table: str, partitions: int | None = None
) -> DataFrame:
    """One source table from the SQLite file, conformed to its declared schema."""
    register(spark)
    reader = spark.read.format(FORMAT_NAME).option("path", path).option("table", table)
    if partitions:
        reader = reader.option("partitions", str(partitions))
    return conform(reader.load(), table)


def read_sqlite_sources(
    spark: SparkSession, path: str, partitions: int | None = None
) -> SourceTables:
    """The eleven source tables from the SQLite file, lazily."""
    return SourceTables(
        **{t: read_sqlite_table(spark, path, t, partitions) for t in SOURCE_TABLES}
    )
