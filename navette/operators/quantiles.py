"""Exact order statistics without sorting the data.

Every double has a 64-bit key, and keys sort as the numbers do. The value at a
rank is found digit by digit, from the highest bits of its key down: a pass counts
the values for each next digit among those that share the digits known so far, and
the counts say which digit holds the rank. The number of passes depends on the
number of bits alone, not on how wide or dense the values lie.

Only counts (at most ``buckets`` rows per wanted rank) reach the driver, partial
aggregation absorbs any hot value, and after the first pass only rows that share a
wanted rank's digits are counted.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 8192
# Bits that a pass settles at least, however few buckets are asked for.
LEAST_STEP = 8
INFINITE_KEY = 0x7FF << 52


def sort_keys(values: np.ndarray) -> np.ndarray:
    """The bits of doubles as longs, negated for negative ones, so that keys sort as values do."""
    bits = np.ascontiguousarray(values, dtype=np.float64).view(np.int64)
    return np.where(bits < 0, -(bits & np.int64(2**63 - 1)), bits)


def value_of(key: int) -> float:
    """The double with a sort key."""
    return struct.unpack(">d", struct.pack(">q", abs(key)))[0] * (-1 if key < 0 else 1)


def key_range(digits: int, shift: int) -> tuple[float, float]:
    """The least and the greatest double whose keys have these digits above bit ``shift``."""
    first = digits << shift
    ends = first, first + (1 << shift) - 1
    return tuple(value_of(max(-INFINITE_KEY, min(INFINITE_KEY, key))) for key in ends)


# For each group, in the order of the wanted ones, the digits known so far of its wanted values.
Shared = list[np.ndarray]


def count_digits(
    data: DataFrame,
    split: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
    shared: Shared,
    shift: int,
    lower: int,
) -> DataFrame:
    """(place, digits, n): values of each group by the digits of their keys above bit ``lower``.

    ``split`` gives the values of a batch with their group's place. From the second pass on
    (``shift`` below 64) only values whose digits above bit ``shift`` are among the group's
    ``shared`` ones count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, values in split(batch):
                keys, prefixes = sort_keys(values), shared[place]
                if shift < 64 and len(prefixes):
                    above = keys >> shift
                    keys = keys[prefixes[np.searchsorted(prefixes[:-1], above)] == above]
                if len(keys) and len(prefixes):
                    digits, n = np.unique(keys >> lower, return_counts=True)
                    columns = [pa.array(np.full(len(n), place, np.int32)), pa.array(digits), pa.array(n.astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["place", "digits", "n"])

    counted = data.mapInArrow(run, "place int, digits bigint, n bigint")
    return counted.groupBy("place", "digits").agg(F.sum("n").alias("n"))


def narrow(
    count: Callable[[Shared, int, int], DataFrame], wanted: Mapping[str, Iterable[int]], buckets: int
) -> dict[tuple[str, int], float]:
    """The values at the wanted ranks, digit by digit; ``count(shared, shift, lower)`` makes a pass."""
    step = max(LEAST_STEP, buckets.bit_length() - 1)
    groups = list(wanted)
    # Per wanted rank: the digits known so far, and how many of the group's values lie below them.
    known = {(group, rank): (0, 0) for group, ranks in wanted.items() for rank in ranks}
    shift = 64
    while shift and known:
        lower = max(0, shift - step)
        prefixes: dict[str, set[int]] = {group: set() for group in groups}
        for (group, _), (digits, _) in known.items():
            prefixes[group].add(digits)
        shared = [np.array(sorted(prefixes[group]), dtype=np.int64) for group in groups]
        counts: dict[tuple[str, int], list[tuple[int, int]]] = {}
        for place, digits, n in count(shared, shift, lower).collect():
            above = digits >> (shift - lower) if shift < 64 else 0
            counts.setdefault((groups[place], above), []).append((digits, n))
        ordered = {own: sorted(found) for own, found in counts.items()}
        narrowed = {}
        for (group, rank), (digits, below) in known.items():
            for following, n in ordered.get((group, digits), ()):
                if rank < below + n:
                    narrowed[group, rank] = following, below
                    break
                below += n
        known, shift = narrowed, lower
    return {target: value_of(digits) for target, (digits, _) in known.items()}


def order_statistics(
    long: DataFrame,
    key: str,
    value: str,
    wanted: Mapping[str, Iterable[int]],
    buckets: int = DEFAULT_BUCKETS,
) -> dict[tuple[str, int], float]:
    """Values at the wanted 0-based ranks of each group of ``long`` (key, value).

    ``value`` must be neither null nor NaN; infinite values sort at the ends. Returns
    {(group, rank): value}, without ranks that a group doesn't reach.
    """
    groups = list(wanted)
    data = long.where(F.col(key).isin(groups)).select(F.col(key).alias("k"), F.col(value).cast("double").alias("v"))

    def split(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        place_of = pc.index_in(batch.column("k"), pa.array(groups, batch.schema.field("k").type))
        for place in pc.unique(place_of).to_pylist():
            yield place, batch.column("v").filter(pc.equal(place_of, place)).to_numpy(zero_copy_only=False)

    return narrow(lambda *digits: count_digits(data, split, *digits), wanted, buckets)


def column_order_statistics(
    df: DataFrame, wanted: Mapping[str, Iterable[int]], buckets: int = DEFAULT_BUCKETS
) -> dict[tuple[str, int], float]:
    """Values at the wanted 0-based ranks of columns of ``df``: {(column, rank): value}.

    The columns are doubles without NaN; nulls don't count. Every pass reads them side by
    side, and takes only rows with a value in a range that still holds a wanted one.
    """

    def split(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for place, column in enumerate(batch.columns):
            yield place, column.drop_null().to_numpy(zero_copy_only=False)

    def count(shared: Shared, shift: int, lower: int) -> DataFrame:
        data = df.select(*(F.col(f"`{column}`") for column in wanted))
        if shift < 64:
            held = F.lit(False)
            for column, prefixes in zip(wanted, shared):
                for digits in prefixes.tolist():
                    held |= F.col(f"`{column}`").between(*key_range(digits, shift))
            data = data.where(held)
        return count_digits(data, split, shared, shift, lower)

    return narrow(count, wanted, buckets)
