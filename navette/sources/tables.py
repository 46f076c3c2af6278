"""Reading the eleven source tables with declared schemas.

Every column is read with its declared type, so a file that lacks an optional
column yields a typed NULL column instead of a failure, and projections and
filters still reach the Parquet scan. Floating-point NaN is turned into NULL
on ingest: downstream averages, bands and comparisons treat NaN as missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from navette.schemas import SOURCE_DDL, SOURCE_TABLES, struct_type
from navette.session import join_path


def nan_to_null(column: Column) -> Column:
    """NULL where the value is NaN, the value otherwise."""
    return F.nanvl(column, F.lit(None).cast("double"))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Give a frame exactly the declared columns of ``table``, in order.

    Missing columns become typed NULLs, present ones are cast to the declared
    type, extra columns are dropped and NaN becomes NULL.
    """
    schema = struct_type(SOURCE_DDL[table])
    present = {name.lower(): name for name in df.columns}
    cols = []
    for field in schema.fields:
        if field.name.lower() in present:
            c = F.col(f"`{present[field.name.lower()]}`").cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(source_dir: str, table: str) -> str:
    return join_path(source_dir, f"{table}.parquet")


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one source table from ``<source_dir>/<table>.parquet``.

    The declared schema is handed to the reader, so the scan reads only the
    columns a query uses and a missing column comes back as NULL.
    """
    schema = struct_type(SOURCE_DDL[table])
    raw = spark.read.schema(schema).parquet(table_path(source_dir, table))
    return conform(raw, table)


@dataclass(frozen=True)
class SourceTables:
    """The eleven source tables as lazily read DataFrames."""

    ligne: DataFrame
    quartier: DataFrame
    arret: DataFrame
    arret_quartier: DataFrame
    chauffeur: DataFrame
    vehicule: DataFrame
    horaire: DataFrame
    trafic: DataFrame
    incident: DataFrame
    capteur: DataFrame
    mesure: DataFrame

    def get(self, table: str) -> DataFrame:
        return getattr(self, table)

    def items(self):
        return [(t, self.get(t)) for t in SOURCE_TABLES]


def read_sources(spark: SparkSession, source_dir: str) -> SourceTables:
    """Read all eleven tables of ``source_dir`` lazily."""
    return SourceTables(**{t: read_table(spark, source_dir, t) for t in SOURCE_TABLES})


def sources_from_frames(frames: dict[str, DataFrame]) -> SourceTables:
    """Build SourceTables from in-memory frames, conforming each to its schema."""
    return SourceTables(**{t: conform(frames[t], t) for t in SOURCE_TABLES})


def scan_row_counts(tables: SourceTables) -> DataFrame:
    """Row count of each source table, repeats included: (table, nb_lignes).

    Each count is a metadata-light aggregate over its own scan; the eleven
    one-row results are unioned into a single small frame.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("nb_lignes")).select(
            F.lit(name).alias("table"), F.col("nb_lignes")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
