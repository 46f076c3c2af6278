"""Hourly mean reading per sensor from a stream, with an exact rule for late readings.

A reading is too late if its time lies more than ``LATENESS`` before the latest time
among the readings ahead of it. That depends on the order of the rows, which a
watermark follows only from one micro-batch to the next. So each micro-batch finds
the running maximum itself: the maximum of every stretch of rows first, then what
each stretch starts with, then the maximum row by row inside the stretches.

An hour is stored once no reading can reach it any more. Readings of hours that are
still open, and the latest time so far, are stored with the same delivery, so they
become the next micro-batch's starting point together with the finished hours. A
micro-batch that Spark repeats after a stop finds its delivery and leaves it as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from navette.functions.timeparse import hour_start, parse_local_time
from navette.sources.page_store import PageStore
from navette.sources.tables import nan_to_null
from navette.streaming.readings import READING_COLUMNS, stream_table

LATENESS = "4 days"
# Successive rows whose running maximum one task finds.
STRETCH_ROWS = 100_000
HOURS_DDL = "id_capteur bigint, heure timestamp_ntz, nb bigint, moyenne double"
OPEN_DDL = (
    "id_mesure bigint, id_capteur bigint, horodatage string, valeur double, unite string, moment timestamp_ntz"
)
LATEST_DDL = "dernier timestamp_ntz"


def timed_readings(readings: DataFrame) -> DataFrame:
    """Readings with a sensor and a parseable time, with their place in the files they come from."""
    return readings.select(
        *READING_COLUMNS[:3],
        nan_to_null(F.col("valeur")).alias("valeur"),
        "unite",
        parse_local_time(F.col("horodatage")).alias("moment"),
        F.col("_metadata.file_path").alias("fichier"),
        F.col("_metadata.row_index").alias("ligne"),
    ).where("id_capteur IS NOT NULL AND moment IS NOT NULL")


def on_time(rows: DataFrame, latest: DataFrame, lateness: str = LATENESS, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """``rows`` without the late ones; ``latest`` has one row with the latest time before them, or NULL."""
    rows = rows.withColumn("bande", F.floor(F.col("ligne") / stretch_rows))
    # One row per stretch, so the order of all stretches fits in one task.
    ahead = Window.orderBy("fichier", "bande").rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy("fichier", "bande").agg(F.max("moment").alias("top"))
    starts = stretches.select("fichier", "bande", F.max("top").over(ahead).alias("avant"))
    inside = Window.partitionBy("fichier", "bande").orderBy("ligne").rowsBetween(Window.unboundedPreceding, -1)
    running = F.greatest(F.max("moment").over(inside), "avant", "dernier")
    return (
        rows.join(starts, ["fichier", "bande"])
        .join(F.broadcast(latest.limit(1)), F.lit(True))
        .withColumn("limite", running - F.expr(f"INTERVAL {lateness}"))
        .where("limite IS NULL OR moment >= limite")
        .select(*READING_COLUMNS, "moment")
    )


def hourly(rows: DataFrame) -> DataFrame:
    """(id_capteur, heure, nb, moyenne) over distinct readings."""
    return rows.distinct().groupBy("id_capteur", hour_start(F.col("moment")).alias("heure")).agg(
        F.count("valeur").alias("nb"), F.avg("valeur").alias("moyenne")
    )


def add_readings(store: PageStore, readings: DataFrame, name: str, lateness: str = LATENESS, stretch_rows: int = STRETCH_ROWS) -> None:
    """Store the hours that ``readings`` finish, and what stays open, as the delivery ``name``."""
    earlier = store.deliveries()
    if any(delivery.name == name for delivery in earlier):
        return
    if earlier:
        latest = store.read("dernier", LATEST_DDL, earlier[-1])
        kept = store.read("ouvertes", OPEN_DDL, earlier[-1])
    else:
        latest = store.spark.createDataFrame([(None,)], LATEST_DDL)
        kept = store.spark.createDataFrame([], OPEN_DDL)
    rows = timed_readings(readings)
    reached = rows.select(F.col("moment").alias("dernier")).union(latest).agg(F.max("dernier").alias("dernier")).first()[0]
    limit = F.lit(reached).cast("timestamp_ntz") - F.expr(f"INTERVAL {lateness}")
    closed = F.coalesce(hour_start(F.col("moment")) + F.expr("INTERVAL 1 HOUR") <= limit, F.lit(False))
    present = kept.unionByName(on_time(rows, latest, lateness, stretch_rows)).distinct()
    tables = {
        "heures": hourly(present.where(closed)),
        "ouvertes": present.where(~closed),
        "dernier": store.spark.createDataFrame([(reached,)], LATEST_DDL),
    }
    store.publish(store.stage(name, tables, new_version=not earlier))


def hourly_sensor_means(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    stretch_rows: int = STRETCH_ROWS,
) -> StreamingQuery:
    """Start the stream over all available readings; called again, it goes on with new files."""

    def add(batch: DataFrame, number: int) -> None:
        add_readings(PageStore(batch.sparkSession, store_dir), batch, f"lot-{number}", stretch_rows=stretch_rows)

    stream = stream_table(spark, source_dir, "mesure", max_files_per_trigger)
    return (
        stream.select("*", "_metadata")
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stored_hours(spark: SparkSession, store_dir: str, with_open: bool = False) -> DataFrame:
    """All finished hours, and with ``with_open`` the present state of those that are not."""
    store = PageStore(spark, store_dir)
    hours = store.read("heures", HOURS_DDL)
    if with_open:
        return hours.unionByName(hourly(store.read("ouvertes", OPEN_DDL, store.deliveries()[-1])))
    return hours
