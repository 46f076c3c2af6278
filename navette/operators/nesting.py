"""Nesting child rows into arrays of structs, and related helpers.

Nesting is a single ``groupBy`` on the parent key with ``collect_list`` of a
struct; the array is then sorted inside the row so that element order is
deterministic (``collect_list`` alone guarantees none). The sort key fields
lead the collected struct and are stripped afterwards. Parents are never
joined to raw children: children are first reduced to one row per parent key,
so sibling arrays never multiply each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ORDER_PREFIX = "__o"
_VALUE = "__v"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordered_struct_list(
    fields: Sequence[Column],
    order_by: Sequence[str | Column],
    where: Column | None = None,
    null_when_empty: bool = False,
) -> Column:
    """Aggregate expression: ``struct(fields)`` of every row, sorted by ``order_by``.

    Ascending, NULLs first; rows tied on the keys are ordered by their
    contents, so the result does not depend on partitioning. With ``where``,
    only the rows meeting it are gathered, so several arrays can be built
    from one grouping of the same rows; ``null_when_empty`` then gives NULL
    instead of an empty array.
    """
    keyed = F.struct(
        *[_as_col(c).alias(f"{_ORDER_PREFIX}{i}") for i, c in enumerate(order_by)],
        F.struct(*fields).alias(_VALUE),
    )
    if where is not None:
        keyed = F.when(where, keyed)
    gathered = F.transform(F.sort_array(F.collect_list(keyed)), lambda e: e[_VALUE])
    if null_when_empty:
        return F.when(F.array_size(gathered) > 0, gathered)
    return gathered


def nest(
    children: DataFrame,
    parent_keys: Sequence[str],
    fields: Sequence[Column],
    order_by: Sequence[str | Column],
    name: str,
) -> DataFrame:
    """One row per parent key with the children as ``name: array<struct<fields>>``.

    Rows whose parent key is NULL never nest anywhere.
    """
    present = children
    for key in parent_keys:
        present = present.where(F.col(key).isNotNull())
    return present.groupBy(*parent_keys).agg(
        ordered_struct_list(fields, order_by).alias(name)
    )


def nest_distinct(
    children: DataFrame, parent_key: str, value: str, name: str
) -> DataFrame:
    """One row per parent key with the sorted distinct non-null ``value`` array."""
    return (
        children.where(F.col(parent_key).isNotNull() & F.col(value).isNotNull())
        .groupBy(parent_key)
        .agg(F.sort_array(F.collect_set(value)).alias(name))
    )


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null ``key``, choosing deterministically.

    A repeated id takes the row whose remaining columns are smallest, so that
    reruns pick the same row whatever the partitioning. The choice is a
    partial (map-side) aggregate, so a hot key costs nothing extra.
    """
    others = [c for c in df.columns if c != key]
    if not others:
        return df.where(F.col(key).isNotNull()).select(key).distinct()
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*[F.col(c) for c in others])).alias("__row"))
        .select(key, *[F.col(f"__row.{c}").alias(c) for c in others])
    )


def non_null_sum_count(values: Column) -> tuple[Column, Column]:
    """In-row sum and count of the non-null elements of a numeric array.

    Used on nested arrays so that a document's readings or trips are reduced
    without exploding them into rows. The sum is NULL when no element counts.
    """
    kept = F.filter(values, lambda x: x.isNotNull())
    count = F.coalesce(F.array_size(kept), F.lit(0)).cast("bigint")
    total = F.when(
        count > 0,
        F.aggregate(kept, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double")),
    )
    return total, count


def array_len(arr: Column) -> Column:
    """Length of an array, 0 when the array is absent."""
    return F.coalesce(F.array_size(arr), F.lit(0))


def flatten(
    documents: DataFrame, keys: list[str], array_col: str, fields: list[Column], pos: str = "pos"
) -> DataFrame:
    """One row per element of ``array_col`` with its 0-based position.

    Documents whose array is NULL or empty give no row. ``fields`` are
    expressions over the element, which is available as column ``__e``.
    """
    return documents.select(*keys, F.posexplode(array_col).alias(pos, "__e")).select(
        *keys, F.col(pos).cast("int").alias(pos), *fields
    )
