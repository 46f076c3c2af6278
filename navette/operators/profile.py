"""Summary statistics of the numeric columns of a table.

For every numeric column: the table's row count, then over the column's
non-null values the count, mean, sample standard deviation, minimum,
quartiles and maximum. Quartiles are exact, interpolating linearly between
order statistics (the rank of quantile q among n sorted values is
q * (n - 1)).

The moments of all columns are one global aggregate over the table (a
partial row per task). Exact quartiles come from ``operators.quantiles``
over the columns side by side: it narrows a band of values around each
wanted rank with bucket counts instead of sorting the data, and only
per-column summaries reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from navette.operators.quantiles import column_order_statistics

QUARTILES: tuple[tuple[str, float], ...] = (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))

PROFILE_SCHEMA = (
    "colonne string, nb_lignes bigint, nb bigint, moyenne double, ecart_type double, "
    "min double, q25 double, q50 double, q75 double, max double"
)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per numeric column: (colonne, nb_lignes, nb, moyenne, ecart_type, min, q25, q50, q75, max).

    NaN counts as missing. ``ecart_type`` is NULL below two values, the other
    statistics are NULL when the column has no value.
    """
    spark = df.sparkSession
    cols = list(columns) if columns is not None else numeric_columns(df)
    if not cols:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    as_double = [
        F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")) for c in cols
    ]

    # The moments of every column in one global aggregate over the table as
    # it is (one partial row per task).
    moments = [F.count(F.lit(1)).alias("nb_lignes")]
    for i, v in enumerate(as_double):
        moments += [
            F.count(v).alias(f"nb_{i}"),
            F.avg(v).alias(f"moyenne_{i}"),
            F.stddev_samp(v).alias(f"ecart_type_{i}"),
            F.min(v).alias(f"min_{i}"),
            F.max(v).alias(f"max_{i}"),
        ]
    totals = df.agg(*moments).first()
    stats = {
        name: {
            "nb_lignes": totals["nb_lignes"],
            **{k: totals[f"{k}_{i}"] for k in ("nb", "moyenne", "ecart_type", "min", "max")},
        }
        for i, name in enumerate(cols)
    }
    wanted = {}
    for name, row in stats.items():
        if row["nb"]:
            ranks = set()
            for _, q in QUARTILES:
                h = q * (row["nb"] - 1)
                ranks.update({math.floor(h), math.ceil(h)})
            wanted[name] = ranks
    values = column_order_statistics(df.select(*(v.alias(c) for c, v in zip(cols, as_double))), wanted)
    rows = []
    for i, name in enumerate(cols):
        row = stats.get(name, {"nb_lignes": 0, "nb": 0})
        quartiles = []
        for _, q in QUARTILES:
            if not row.get("nb"):
                quartiles.append(None)
                continue
            h = q * (row["nb"] - 1)
            lo = values[(name, math.floor(h))]
            hi = values[(name, math.ceil(h))]
            quartiles.append(lo + (h - math.floor(h)) * (hi - lo))
        rows.append((
            name, int(row.get("nb_lignes") or 0), int(row.get("nb") or 0), row.get("moyenne"),
            row.get("ecart_type"), row.get("min"), *quartiles, row.get("max"),
        ))
    return spark.createDataFrame(rows, PROFILE_SCHEMA)
