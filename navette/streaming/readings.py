"""Streaming ingest of the readings table.

Readings arrive as files; each micro-batch is cleaned (parsed time, NaN value as
NULL, unit imputed from the sensor type) and exact re-sent copies are dropped with
streaming deduplication, whose state is keyed by the whole row and spread over the
shuffle partitions. The result is appended to a Parquet table. The file sink and the
checkpoint together make each row land once, and a restart resumes from the
checkpoint. Late rows are kept whatever their lateness, so the deduplication state
is not bounded by a watermark; on a cluster the RocksDB state store keeps it on
local disk rather than in memory.

Source files are listed by Spark's file stream source, so a single-file table is
streamed from its folder with a file-name filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from navette.functions.timeparse import parse_local_time
from navette.functions.units import impute_unit
from navette.schemas import source_schema
from navette.session import join_path
from navette.sources.tables import nan_to_null, table_path

READING_COLUMNS = ("id_mesure", "id_capteur", "horodatage", "valeur", "unite")
CLEAN_READINGS_DDL = (
    "id_mesure bigint, id_capteur bigint, horodatage timestamp_ntz, valeur double, unite string"
)


def stream_table(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``table`` of ``source_dir`` as a streaming DataFrame with its declared schema."""
    path = table_path(source_dir, table)
    files = spark.read.schema(source_schema(table)).parquet(path).inputFiles()
    reader = spark.readStream.schema(source_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    if single_file:
        return reader.option("pathGlobFilter", path.rstrip("/").split("/")[-1]).parquet(source_dir)
    return reader.parquet(path)


def clean_readings_stream(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Parsed, NaN-free readings with imputed units; exact copies of a raw row dropped.

    ``sensors`` is the static sensor table; the stream-static left join keeps
    readings of unknown sensors (their unit stays as stored).
    """
    types = (
        sensors.where(F.col("id_capteur").isNotNull())
        .groupBy("id_capteur")
        .agg(F.min("type_capteur").alias("type_capteur"))
    )
    deduped = readings.withColumn("valeur", nan_to_null(F.col("valeur"))).dropDuplicates(
        list(READING_COLUMNS)
    )
    return deduped.join(types, "id_capteur", "left").select(
        "id_mesure",
        "id_capteur",
        parse_local_time(F.col("horodatage")).alias("horodatage"),
        "valeur",
        impute_unit(F.col("unite"), F.col("type_capteur")).alias("unite"),
    )


def ingest_readings(
    spark: SparkSession,
    source_dir: str,
    sensors: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest: append clean, deduplicated readings to ``out_dir``.

    Runs every available file and stops (``availableNow``); calling it again
    with the same checkpoint processes only new files.
    """
    stream = clean_readings_stream(
        stream_table(spark, source_dir, "mesure", max_files_per_trigger), sensors
    )
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(out_dir)
    )


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def stream_dirs(base: str) -> tuple[str, str]:
    """(output table, checkpoint) folders of a stream under ``base``."""
    return join_path(base, "table"), join_path(base, "checkpoint")
