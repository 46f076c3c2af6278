"""Running the fourteen business queries as a report, reconciling the two forms, scoring.

A report runs each query of one form, writes its result as CSV and records
per query code its row count or its error; one failing query never stops
the others. The queries are submitted a few at a time from separate
threads, so that small queries share the cluster instead of queueing. Plans are lazy, so errors are caught around the write, where the
query actually runs. The row count is taken during the write with an
``Observation``, so each result is computed once.

Reconciliation compares the relational and document result of each code
with ``operators.compare`` and the score is the truncated percentage of
matching codes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from navette.operators.compare import ERROR, MATCH, compare_tables
from navette.session import join_path

CODES: tuple[str, ...] = tuple("ABCDEFGHIJKLMN")
BYTE_ORDER_MARK = "\ufeff"

# Migration score levels: all queries match, more than this share match, or fewer.
SCORE_PERFECT = "🏆"
SCORE_VALID = "✅"
SCORE_FAILED = "❌"
SCORE_VALID_ABOVE = 80

REPORT_SCHEMA = "code string, nb_lignes bigint, erreur string"

# The fourteen queries are independent and each leaves most task slots idle,
# so they are submitted from this many threads at once; Spark schedules the
# jobs of several threads side by side.
CONCURRENT_QUERIES = 4

T = TypeVar("T")


def per_code(work: Callable[[str], T], workers: int = CONCURRENT_QUERIES) -> dict[str, T | Exception]:
    """``work(code)`` for every code, a few at a time; a failure is returned in place of its result."""

    def guarded(code: str) -> T | Exception:
        try:
            return work(code)
        except Exception as exc:
            return exc

    with ThreadPoolExecutor(max_workers=workers) as pool:
        return dict(zip(CODES, pool.map(guarded, CODES)))


def result_path(folder: str, code: str) -> str:
    return join_path(folder, f"resultat_req_{code}.csv")


def write_result_csv(df: DataFrame, path: str) -> int:
    """Write a result as CSV with a header, UTF-8 with a byte-order mark; returns its row count.

    The mark is written as the first character of the first header name,
    which puts the bytes ``EF BB BF`` at the start of the file; Spark's CSV
    reader strips it again. Columns keep the query's order and a sorted
    result keeps its order across the part files.
    """
    observation = Observation("rows")
    first, *rest = df.columns
    out = df.select(F.col(f"`{first}`").alias(BYTE_ORDER_MARK + first), *[F.col(f"`{c}`") for c in rest])
    out = out.observe(observation, F.count(F.lit(1)).alias("n"))
    out.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)
    return int(observation.get["n"])


def run_report(
    spark: SparkSession,
    queries: Mapping[str, Callable[[], DataFrame]],
    out_dir: str,
) -> DataFrame:
    """Run each query, save it as CSV, and return (code, nb_lignes, erreur) per code."""
    results = per_code(lambda code: write_result_csv(queries[code](), result_path(out_dir, code)))
    rows = [
        (code, None, _error_text(r)) if isinstance(r, Exception) else (code, r, None)
        for code, r in results.items()
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _error_text(exc: Exception) -> str:
    text = f"{type(exc).__name__}: {exc}"
    return text.splitlines()[0] if text else type(exc).__name__


def read_result_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved result back, inferring column types."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def reload_saved_results(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Reload the saved result of each code, skipping missing or unreadable files.

    Returns the loaded frames by code and a summary
    (code, charge, nb_lignes, colonnes, erreur): ``charge`` says whether the
    result could be read, ``colonnes`` lists its column names.
    """

    def load(code: str) -> tuple[DataFrame, int]:
        df = read_result_csv(spark, result_path(folder, code))
        return df, df.count()

    loaded: dict[str, DataFrame] = {}
    rows = []
    for code, result in per_code(load).items():
        if isinstance(result, Exception):
            rows.append((code, False, None, None, _error_text(result)))
            continue
        df, n = result
        loaded[code] = df
        rows.append((code, True, n, ",".join(df.columns), None))
    summary = spark.createDataFrame(
        rows, "code string, charge boolean, nb_lignes bigint, colonnes string, erreur string"
    )
    return loaded, summary


def materialize_results(
    spark: SparkSession, queries: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, Callable[[], DataFrame | None]]:
    """Run each query once into ``<folder>/<code>`` (Parquet); a failed query gives None.

    Comparing stored results reads each result instead of recomputing its
    plan for every count and join of the comparison.
    """

    def store(code: str) -> DataFrame:
        df = queries[code]()
        path = join_path(folder, code)
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    stored = {
        code: None if isinstance(r, Exception) else r for code, r in per_code(store).items()
    }
    return {code: (lambda d=stored[code]: d) for code in CODES}


def reconcile(
    spark: SparkSession,
    relational: Mapping[str, Callable[[], DataFrame]],
    document: Mapping[str, Callable[[], DataFrame]],
) -> DataFrame:
    """(code, statut, message) per code, comparing the two forms of each query."""

    def check(code: str) -> tuple[str, str]:
        left, right = relational[code](), document[code]()
        if left is None or right is None:
            return ERROR, "missing or failed result"
        return compare_tables(left, right)

    rows = [
        (code, ERROR, _error_text(r)) if isinstance(r, Exception) else (code, *r)
        for code, r in per_code(check).items()
    ]
    return spark.createDataFrame(rows, "code string, statut string, message string")


def migration_score(verdicts: DataFrame, total: int = len(CODES)) -> DataFrame:
    """One row (total_ok, total_requetes, score, niveau) from per-code verdicts.

    Only exact matches count; warnings and errors are misses. The score is
    truncated, so 14, 12 and 11 matches out of 14 give 100, 85 and 78.
    """
    ok = verdicts.agg(F.count_if(F.col("statut") == MATCH).alias("total_ok"))
    score = F.floor(F.lit(100) * F.col("total_ok") / F.lit(total)).cast("int")
    return ok.select(
        F.col("total_ok").cast("bigint").alias("total_ok"),
        F.lit(total).cast("bigint").alias("total_requetes"),
        score.alias("score"),
    ).select(
        "*",
        F.when(F.col("score") == 100, F.lit(SCORE_PERFECT))
        .when(F.col("score") > SCORE_VALID_ABOVE, F.lit(SCORE_VALID))
        .otherwise(F.lit(SCORE_FAILED))
        .alias("niveau"),
    )
