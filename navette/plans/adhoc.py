"""Ad-hoc questions over the stored collections.

A caller names a collection and writes the aggregation in Spark SQL, with
the collection available as a view of the same name (nested fields are
reached with dots, arrays with ``explode`` or the higher-order functions).
Unknown collection names are rejected before anything runs. The result is
returned with a preview of its first rows in a total order and the profile
of its numeric columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navette.operators.profile import profile

PREVIEW_ROWS = 10

# Default question: trips and mean stored delay per line type.
DEFAULT_QUESTION = (
    "SELECT type, COUNT(*) AS nb_lignes, "
    "SUM(stats_trafic.nb_trajets) AS nb_trajets, "
    "SUM(stats_trafic.total_retard) / SUM(stats_trafic.nb_trajets) AS retard_moyen "
    "FROM {documents} GROUP BY type"
)


@dataclass(frozen=True)
class AdhocResult:
    result: DataFrame
    preview: DataFrame
    profile: DataFrame


def adhoc_query(
    spark: SparkSession, collections: dict[str, DataFrame], collection: str, sql: str
) -> AdhocResult:
    """Run ``sql`` against the named collection; raises ``KeyError`` for an unknown name.

    ``{documents}`` in the question stands for the collection. No view is
    created, so the caller's own views stay as they are.
    """
    if collection not in collections:
        raise KeyError(
            f"unknown collection {collection!r}; expected one of {sorted(collections)}"
        )
    result = spark.sql(sql, documents=collections[collection])
    order = [F.col(f"`{c}`").asc_nulls_first() for c in result.columns]
    preview = result.orderBy(*order).limit(PREVIEW_ROWS)
    return AdhocResult(result=result, preview=preview, profile=profile(result))
