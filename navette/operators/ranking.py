"""Row positions within groups, also for groups too large for one task.

``row_number()`` over a window without ``PARTITION BY`` moves every row into
one task. Here the sort is Spark's range-partitioned ``orderBy``; each row is
tagged with its partition and its index inside the partition
(``monotonically_increasing_id`` keeps the partition id in its upper bits),
per-partition counts give each partition's starting offset, and the position
is that offset plus the index. Only the count table (at most one row per
partition and group) is shuffled a second time, so any table size works.

The sorted, tagged frame is checkpointed to the shared checkpoint folder so
that the counts and the positions are computed from one materialized order.

``rank_in_groups`` numbers rows per group band by band, so that one key with a
large share of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navette.session import checkpoint_root

_PID = "__rank_part"
_MID = "__rank_row"
_BAND = "__rank_band"
_TIE = "__rank_tie"


def with_global_position(
    df: DataFrame,
    order_by: Sequence[Column],
    group_by: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group under ``order_by``.

    Groups are contiguous after sorting on (group_by, order_by); a group may
    span several partitions and a partition may hold several groups.
    """
    checkpoint_root(df.sparkSession)
    # Rows tied on every key are interchangeable, so a unique per-row value
    # is added as the last key: the range partitioner can then cut a long
    # run of tied rows (many copies of one row, a hot group of equal values)
    # across several tasks instead of sending the whole run to one.
    keys = [F.col(g).asc_nulls_first() for g in group_by] + list(order_by) + [F.col(_TIE)]
    tagged = (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .orderBy(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    group_cols = list(group_by)
    counts = tagged.groupBy(_PID, *group_cols).agg(
        F.count(F.lit(1)).alias("__rank_n"), F.min(_MID).alias("__rank_first")
    )
    running = Window.partitionBy(*[F.col(g) for g in group_cols]).orderBy(_PID)
    offsets = counts.select(
        F.col(_PID).alias("__rank_opart"),
        *[F.col(g).alias(f"__rank_g{i}") for i, g in enumerate(group_cols)],
        "__rank_first",
        (F.sum("__rank_n").over(running) - F.col("__rank_n")).alias("__rank_offset"),
    )
    cond = [F.col(_PID) == F.col("__rank_opart")] + [
        F.col(g).eqNullSafe(F.col(f"__rank_g{i}")) for i, g in enumerate(group_cols)
    ]
    return tagged.join(offsets, cond).select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("__rank_offset") + F.col(_MID) - F.col("__rank_first")).alias(name),
    )


def rank_in_groups(
    df: DataFrame, group: str, order_by: Sequence[Column], band: Column, name: str = "rang"
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group under ``order_by``.

    ``order_by`` should make the order total within a group (add a tie-break
    column) for the numbering to be deterministic. ``band`` cuts each group
    into consecutive stretches: it never falls as the order goes on. Rows are
    numbered inside their band, and the counts of the earlier bands are added.
    """
    banded = df.withColumn(_BAND, band)
    counts = banded.groupBy(group, _BAND).agg(F.count(F.lit(1)).alias("__rank_n"))
    earlier = F.sum("__rank_n").over(Window.partitionBy(group).orderBy(_BAND)) - F.col("__rank_n")
    before = counts.select(
        F.col(group).alias("__rank_group"), F.col(_BAND).alias("__rank_oband"), earlier.alias("__rank_before")
    )
    inside = F.row_number().over(Window.partitionBy(group, _BAND).orderBy(*order_by))
    numbered = banded.withColumn("__rank_inside", inside)
    own = numbered[group].eqNullSafe(before["__rank_group"]) & (numbered[_BAND] == before["__rank_oband"])
    return numbered.join(before, own).select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("__rank_before") + F.col("__rank_inside")).cast("int").alias(name),
    )
