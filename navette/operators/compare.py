"""Tolerant comparison of two result tables, as a distributed diff.

Two results are compared the way a migration check needs: both sides are
sorted on all their columns, then compared position by position with lower-
cased column names. Positions come from one ordered task when the exact
row count shows the result is small, and from a distributed sort with
per-partition offsets otherwise. Numbers agree within a relative tolerance (``1`` equals
``1.0``), NULL equals NULL, and any other value must be equal. Sizes and
emptiness are checked first, with two counts.

Verdicts: ``✅`` equal (or both empty), ``⚠️`` different shape or values,
``❌`` missing, failed or exactly one side empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from navette.operators.ranking import with_global_position

MATCH = "✅"
WARNING = "⚠️"
ERROR = "❌"

DEFAULT_RTOL = 1e-3
DEFAULT_ATOL = 1e-8


def values_agree(a: Column, b: Column, numeric: bool, rtol: float, atol: float) -> Column:
    """NULL-safe agreement of two values; numbers within the tolerance."""
    if not numeric:
        return a.cast("string").eqNullSafe(b.cast("string"))
    x = a.cast("double")
    y = b.cast("double")
    near = F.abs(x - y) <= F.greatest(F.lit(atol), F.lit(rtol) * F.abs(x), F.lit(rtol) * F.abs(y))
    return (x.isNull() & y.isNull()) | F.coalesce(near, F.lit(False))


def _lowered(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{i}") for i, c in enumerate(df.columns)])


def compare_tables(
    left: DataFrame | None,
    right: DataFrame | None,
    rtol: float = DEFAULT_RTOL,
    atol: float = DEFAULT_ATOL,
) -> tuple[str, str]:
    """Compare two results; returns (verdict, message).

    Only two row counts and one count of mismatching positions reach the
    driver; the rows themselves stay distributed.
    """
    if left is None or right is None:
        return ERROR, "missing result"
    n_left = left.count()
    n_right = right.count()
    if n_left == 0 and n_right == 0:
        return MATCH, "both empty"
    if n_left == 0 or n_right == 0:
        return ERROR, "one side is empty"
    if n_left != n_right:
        return WARNING, f"row counts differ: {n_left} vs {n_right}"
    if len(left.columns) != len(right.columns):
        return WARNING, f"column counts differ: {len(left.columns)} vs {len(right.columns)}"
    names_left = [c.lower() for c in left.columns]
    names_right = [c.lower() for c in right.columns]
    if names_left != names_right:
        return WARNING, "column names differ"
    numeric = [
        isinstance(a.dataType, NumericType) and isinstance(b.dataType, NumericType)
        for a, b in zip(left.schema.fields, right.schema.fields)
    ]
    lhs = _positioned(_lowered(left, "l"), "l")
    rhs = _positioned(_lowered(right, "r"), "r")
    joined = lhs.join(rhs, lhs["lpos"] == rhs["rpos"], "full_outer")
    agree = F.lit(True)
    for i, is_num in enumerate(numeric):
        agree = agree & values_agree(F.col(f"l{i}"), F.col(f"r{i}"), is_num, rtol, atol)
    agree = agree & F.col("lpos").isNotNull() & F.col("rpos").isNotNull()
    bad = joined.agg(F.count_if(~agree).alias("bad")).first()["bad"]
    if bad == 0:
        return MATCH, "equal"
    return WARNING, f"{bad} rows differ"


def _positioned(df: DataFrame, prefix: str) -> DataFrame:
    """Number the rows in the order of all their columns (rows equal in every column are interchangeable)."""
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    return with_global_position(df, order, name=f"{prefix}pos")
