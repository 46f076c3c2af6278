"""One function per named job, each taking (spark, source_dir) and returning a DataFrame.

``source_dir`` holds the eleven source tables as ``<table>.parquet``. Jobs
over the document model build the collections they need as lazy plans from
the source tables and hand them to the document query, which sees only the
documents. Jobs that store output (migration, reports, streams) write under
a fresh folder inside the session's shared checkpoint folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from navette.operators.nesting import flatten
from navette.operators.spatial import DEFAULT_RADIUS_M
from navette.plans import document_queries as dq
from navette.plans import documents as docs
from navette.plans import relational as rq
from navette.plans import summaries
from navette.plans import audit, dashboard, lookup, pages
from navette.plans.adhoc import DEFAULT_QUESTION, adhoc_query as run_adhoc
from navette.plans.geo import geo_near_districts as near_districts
from navette.plans.geo import geo_near_sensors as near_sensors
from navette.plans.geo import nearest_sensors as sensors_by_distance
from navette.plans.geo import geo_within_districts as within_districts
from navette.plans.migration import migrate, restore_collections as restore, write_json_backup
from navette.plans.readings import (
    profile_readings as readings_profile,
    reading_quantiles_approx as readings_quantiles,
    sensor_daily_means as readings_daily_means,
)
from navette.plans.reports import (
    materialize_results,
    migration_score as score_verdicts,
    reconcile,
    reload_saved_results as reload_results,
    run_report,
)
from navette.schemas import COLLECTIONS
from navette.session import join_path, new_work_dir
from navette.plans.stored import stored_rows
from navette.sources.collections import count_documents, document_count, read_collections
from navette.sources.page_store import PageStore
from navette.sources.tables import SourceTables, read_sources, scan_row_counts
from navette.streaming.hourly import hourly_sensor_means, stored_hours
from navette.streaming.readings import (
    CLEAN_READINGS_DDL,
    ingest_readings,
    run_until_done,
    stream_dirs,
)


def _tables(spark: SparkSession, source_dir: str) -> SourceTables:
    return read_sources(spark, source_dir)


def _collections(t: SourceTables) -> dict[str, DataFrame]:
    return docs.build_collections(t)


# ---------------------------------------------------------------- sources


def scan_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each of the eleven source tables read with declared schemas."""
    return scan_row_counts(_tables(spark, source_dir))


# ---------------------------------------------------------------- document parts


def line_co2(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.line_co2(_tables(spark, source_dir))


def line_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.line_drivers(_tables(spark, source_dir))


def line_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.line_vehicles(_tables(spark, source_dir))


def line_delay_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.line_delay_stats(_tables(spark, source_dir))


def line_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.line_trips(_tables(spark, source_dir))


def stop_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.stop_links(_tables(spark, source_dir))


def stop_schedules(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.stop_schedules(_tables(spark, source_dir))


def line_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.line_stops(_tables(spark, source_dir))


def normalize_geojson(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.normalize_geojson(_tables(spark, source_dir))


def impute_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.impute_units(_tables(spark, source_dir))


def sensor_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.sensor_readings(_tables(spark, source_dir))


def build_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.build_lines(_tables(spark, source_dir))


def build_districts(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.build_districts(_tables(spark, source_dir))


def build_sensors(spark: SparkSession, source_dir: str) -> DataFrame:
    return docs.build_sensors(_tables(spark, source_dir))


def flatten_line_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per trip element of each line document, with its position."""
    lignes = docs.build_lines(_tables(spark, source_dir))
    return flatten(
        lignes,
        ["id_ligne"],
        "trafic",
        [
            F.col("__e.id_trafic").alias("id_trafic"),
            F.col("__e.retard_minutes").alias("retard_minutes"),
            F.coalesce(F.array_size("__e.incidents"), F.lit(0)).cast("int").alias("nb_incidents"),
        ],
    )


def flatten_sensor_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per reading element of each sensor document, with its position."""
    capteurs = docs.build_sensors(_tables(spark, source_dir))
    return flatten(
        capteurs,
        ["id_capteur"],
        "mesures",
        [F.col(f"__e.{f}").alias(f) for f in ("id_mesure", "horodatage", "valeur", "unite")],
    )


# ---------------------------------------------------------------- summaries


def summary_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.summary_rollup(docs.build_lines(_tables(spark, source_dir)))


def network_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.network_delay(docs.build_lines(_tables(spark, source_dir)))


def summary_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return summaries.summary_consistency(docs.build_lines(t), docs.line_co2(t))


# ---------------------------------------------------------------- readings


def sensor_daily_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return readings_daily_means(_tables(spark, source_dir))


def reading_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return readings_quantiles(_tables(spark, source_dir))


def profile_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return readings_profile(_tables(spark, source_dir))


# ---------------------------------------------------------------- spatial


def geo_near_sensors(
    spark: SparkSession, source_dir: str, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    return near_sensors(_tables(spark, source_dir), radius_m)


def nearest_sensors(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest sensors of each stop, so that remote stops have readings to go by too."""
    return sensors_by_distance(_tables(spark, source_dir), k)


def geo_near_districts(
    spark: SparkSession, source_dir: str, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    return near_districts(_tables(spark, source_dir), radius_m)


def geo_within_districts(spark: SparkSession, source_dir: str) -> DataFrame:
    return within_districts(_tables(spark, source_dir))


# ---------------------------------------------------------------- business queries


def _rel(code: str):
    query = rq.RELATIONAL_QUERIES[code]

    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return query(_tables(spark, source_dir))

    run.__name__ = query.__name__
    run.__doc__ = query.__doc__
    return run


def _doc(code: str, name: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        needed = dq.sources_for(code, _tables(spark, source_dir))
        return dq.run_document_query(code, docs.build_collections(needed, paged=True))

    run.__name__ = name
    run.__doc__ = getattr(dq, name).__doc__
    return run


rel_line_delay = _rel("A")
rel_daily_passengers = _rel("B")
rel_incident_rate = _rel("C")
rel_vehicle_co2 = _rel("D")
rel_noisiest_districts = _rel("E")
rel_late_without_incident = _rel("F")
rel_punctuality = _rel("G")
rel_district_stops = _rel("H")
rel_delay_vs_co2 = _rel("I")
rel_line_temperature = _rel("J")
rel_driver_delay = _rel("K")
rel_electric_share = _rel("L")
rel_pollution_level = _rel("M")
rel_ridership_class = _rel("N")

doc_line_delay = _doc("A", "doc_line_delay")
doc_daily_passengers = _doc("B", "doc_daily_passengers")
doc_incident_rate = _doc("C", "doc_incident_rate")
doc_vehicle_co2 = _doc("D", "doc_vehicle_co2")
doc_noisiest_districts = _doc("E", "doc_noisiest_districts")
doc_late_without_incident = _doc("F", "doc_late_without_incident")
doc_punctuality = _doc("G", "doc_punctuality")
doc_district_stops = _doc("H", "doc_district_stops")
doc_delay_vs_co2 = _doc("I", "doc_delay_vs_co2")
doc_line_temperature = _doc("J", "doc_line_temperature")
doc_driver_delay = _doc("K", "doc_driver_delay")
doc_electric_share = _doc("L", "doc_electric_share")
doc_pollution_level = _doc("M", "doc_pollution_level")
doc_ridership_class = _doc("N", "doc_ridership_class")


# ---------------------------------------------------------------- migration and reports


def migrate_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the three collections (with JSON backups) in a fresh folder; (collection, documents)."""
    return migrate(spark, source_dir, new_work_dir(spark, "collections"))


def backup_collections_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a gzipped JSON backup of each collection; (collection, fichier, documents).

    The three backups are written side by side, and each document count is
    observed during its write rather than read back from the JSON.
    """
    target = new_work_dir(spark, "backup")
    collections = stored_rows(_tables(spark, source_dir))

    def backup(name: str) -> tuple[str, str, int]:
        written = Observation(f"backup_{name}")
        observed = collections[name].observe(written, document_count(collections[name]))
        path = write_json_backup(observed, target, name)
        return name, path, int(written.get["documents"])

    with ThreadPoolExecutor(max_workers=len(COLLECTIONS)) as pool:
        rows = list(pool.map(backup, COLLECTIONS))
    return spark.createDataFrame(rows, "collection string, fichier string, documents bigint")


def audit_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, orphans and repeated ids of every key column; orphan rows are set aside for repair."""
    return audit.audit_source_keys(_tables(spark, source_dir), new_work_dir(spark, "repair"))


def restore_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrate, then restore the stored collections from the JSON backups; (collection, documents, elements)."""
    target = new_work_dir(spark, "collections")
    migrate(spark, source_dir, target)
    return restore(spark, target, target)


def page_collections(spark: SparkSession, source_dir: str, taille_page: int = pages.PAGE_LENGTH) -> DataFrame:
    """Store the collections in pages; length, value count, sum and longest page of every long array."""
    store = PageStore(spark, new_work_dir(spark, "pages"))
    store.publish(pages.stage_collections(store, _tables(spark, source_dir), taille_page))
    return pages.page_figures(pages.PagedCollections(store))


def release_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store new collections and switch readers to them once every count agrees; (collection, champ, attendus, stockes)."""
    return pages.release(spark, _tables(spark, source_dir), new_work_dir(spark, "pages"))


def lookup_documents(
    spark: SparkSession, source_dir: str, demandes: list[lookup.Request] | None = None
) -> DataFrame:
    """Migrate, then find stored documents by key; by default one request for each of the seven keys."""
    target = new_work_dir(spark, "collections")
    migrate(spark, source_dir, target, backup=False)
    requests = lookup.example_requests(spark, target) if demandes is None else demandes
    return lookup.lookup_documents(spark, target, requests)


def district_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Figures of each district for the city map, which is written as GeoJSON beside them."""
    work = new_work_dir(spark, "dashboard")
    figures = dashboard.district_dashboard(_tables(spark, source_dir))
    figures.write.parquet(join_path(work, "districts"))
    stored = spark.read.schema(figures.schema).parquet(join_path(work, "districts"))
    dashboard.write_map(stored, join_path(work, "map.geojson"))
    return stored


def collection_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrate, then count the documents of each stored collection; (collection, documents, etat)."""
    target = new_work_dir(spark, "collections")
    migrate(spark, source_dir, target, backup=False)
    return count_documents(spark, target)


def _relational_queries(t: SourceTables) -> dict:
    return {code: (lambda q=q: q(t)) for code, q in rq.RELATIONAL_QUERIES.items()}


def _document_queries(collections: dict[str, DataFrame]) -> dict:
    return {code: (lambda c=code: dq.run_document_query(c, collections)) for code in rq.RELATIONAL_QUERIES}


def run_relational_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run and save the fourteen relational queries; (code, nb_lignes, erreur)."""
    t = _tables(spark, source_dir)
    return run_report(spark, _relational_queries(t), new_work_dir(spark, "report-sql"))


def run_document_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrate, then run and save the fourteen document queries over the stored collections."""
    target = new_work_dir(spark, "collections")
    migrate(spark, source_dir, target, backup=False)
    stored = read_collections(spark, target)
    return run_report(spark, _document_queries(stored), new_work_dir(spark, "report-doc"))


def reconcile_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict per code comparing the two forms; (code, statut).

    The collections are migrated once, each result of either form is
    computed once into the work folder (both forms at the same time), and
    the stored results are compared.
    """
    t = _tables(spark, source_dir)
    work = new_work_dir(spark, "reconcile")
    migrate(spark, source_dir, f"{work}/collections", backup=False)
    stored = read_collections(spark, f"{work}/collections")
    with ThreadPoolExecutor(max_workers=2) as pool:
        relational = pool.submit(materialize_results, spark, _relational_queries(t), f"{work}/rel")
        document = pool.submit(materialize_results, spark, _document_queries(stored), f"{work}/doc")
        stored_results = relational.result(), document.result()
    return reconcile(spark, *stored_results).select("code", "statut")


def migration_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """(total_ok, total_requetes, score, niveau) from the fourteen verdicts."""
    return score_verdicts(reconcile_reports(spark, source_dir))


def reload_saved_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the relational report, then reload it as at start-up; one summary row per code."""
    folder = new_work_dir(spark, "report-sql")
    run_report(spark, _relational_queries(_tables(spark, source_dir)), folder)
    _, summary = reload_results(spark, folder)
    return summary


def adhoc_query(
    spark: SparkSession, source_dir: str, question: str = DEFAULT_QUESTION, collection: str = "lignes"
) -> DataFrame:
    """Run an aggregation written in Spark SQL over one collection and profile its result."""
    collections = _collections(_tables(spark, source_dir))
    return run_adhoc(spark, collections, collection, question).profile


# ---------------------------------------------------------------- streams


def stream_readings_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the readings as a stream into a clean table; returns the table."""
    table, checkpoint = stream_dirs(new_work_dir(spark, "readings-ingest"))
    sensors = _tables(spark, source_dir).capteur
    run_until_done(ingest_readings(spark, source_dir, sensors, table, checkpoint))
    return spark.read.schema(CLEAN_READINGS_DDL).parquet(table)


def stream_hourly_sensor_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly mean per sensor from the readings stream, with the hours still open at its end."""
    store, checkpoint = stream_dirs(new_work_dir(spark, "hourly-means"))
    run_until_done(hourly_sensor_means(spark, source_dir, store, checkpoint))
    return stored_hours(spark, store, with_open=True)
