"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in two halves, each quantised by its own centroids. A vector
belongs to the pair of its nearest centroids. A query visits pairs in order of
the sum of its distances to both centroids, taken from a heap, until it has seen
a set share of the vectors; those are ranked by their exact distance.

The vectors lie in blocks of a bounded size, dealt by hash, each with its own
lists of the common pairs. Every query visits every block, and the best of all
blocks are merged, so a crowded pair is spread over all tasks. Queries lie in
bounded blocks too: a task has one block of each kind, however large the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navette.llm.common import first_by_hash, written

CENTROIDS = 32
BLOCK_ROWS = 8192


def usable(vector: Column) -> Column:
    """True for vectors that hold only finite numbers and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def cluster(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's method; empty clusters restart at a random point."""
    rng = np.random.default_rng(1)
    centroids = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None],
                             points[rng.integers(0, len(points), len(centroids))])
    return centroids


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


@dataclass
class MultiIndex:
    """Centroids of the two halves."""

    first: np.ndarray
    second: np.ndarray

    @property
    def middle(self) -> int:
        return self.first.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The pair of nearest centroids of each vector, as one number."""
        a = squared_distances(vectors[:, : self.middle], self.first).argmin(axis=1)
        b = squared_distances(vectors[:, self.middle:], self.second).argmin(axis=1)
        return a * len(self.second) + b

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Centroid pairs by growing summed distance to ``query``."""
        a = squared_distances(query[None, : self.middle], self.first)[0]
        b = squared_distances(query[None, self.middle:], self.second)[0]
        by_a, by_b = a.argsort(), b.argsort()
        near_a, near_b = a[by_a].tolist(), b[by_b].tolist()
        # The next pair is the least of the rows' frontiers; row i opens when row i - 1 has moved on.
        heap = [(near_a[0] + near_b[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield int(by_a[i]) * len(b) + int(by_b[j])
            if j + 1 < len(near_b):
                heapq.heappush(heap, (near_a[i] + near_b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(near_a):
                heapq.heappush(heap, (near_a[i + 1] + near_b[0], i + 1, 0))


def search_block(
    index: MultiIndex, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, k: int, share: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each query, the up to ``k`` nearest seen: query row, vector id, distance."""
    cells = index.cells(vectors)
    order = cells.argsort(kind="stable")
    bounds = np.searchsorted(cells[order], np.arange(len(index.first) * len(index.second) + 1)).tolist()
    enough = max(int(share * len(ids)), 4 * k)
    rows, found, distances = [], [], []
    for row, query in enumerate(queries):
        lists, seen = [], 0
        for cell in index.visit(query):
            start, end = bounds[cell], bounds[cell + 1]
            if end > start:
                lists.append(order[start:end])
                seen += end - start
                if seen >= enough:
                    break
        at = np.concatenate(lists)
        exact = np.sqrt(((vectors[at] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[at], exact))[:k]
        rows.append(np.full(len(best), row))
        found.append(ids[at[best]])
        distances.append(exact[best])
    return np.concatenate(rows), np.concatenate(found), np.concatenate(distances)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(whole), -1)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 10, share: float = 0.6, sample: int = 10_000, query_rows: int = BLOCK_ROWS
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found of each query row, by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``. Ties go to the smaller id.
    Vectors that are null, zero, not finite or not of the commonest length take
    no part, nor do those without an id. Rows that share an id count as one
    vector that lies wherever any of them does. ``share`` is how much of each block a query sees; the centroids come
    from at most ``sample`` vectors. Of equal vectors only the ``k + 1`` with the
    smallest ids are indexed, as no other can be among anyone's nearest, and
    equal queries are searched once, about ``query_rows`` in a task.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    )
    lengths = rows.groupBy(F.array_size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    spark = vectors.sparkSession
    if lengths is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.array_size("embedding") == lengths["n"])
    points = np.array([r.embedding for r in first_by_hash(rows, "vec_id", sample).select("embedding").collect()])
    half = (points.shape[1] + 1) // 2
    index = MultiIndex(cluster(points[:, :half], CENTROIDS), cluster(points[:, half:], CENTROIDS))

    copy = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    total, queried = rows.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = total // BLOCK_ROWS + 1, queried // query_rows + 1

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    entries = written(
        rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("vec_id", "embedding").distinct(), "entries"
    ).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("part", every(query_blocks))
    asked = rows.where(is_query)
    distinct = asked.groupBy("embedding").agg(F.min("vec_id").alias("asked_id"))
    part = F.pmod(F.xxhash64("asked_id"), F.lit(query_blocks)).cast("int")
    everywhere = distinct.withColumn("part", part).withColumn("block", every(blocks))

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["asked_id", "vec_id", "score"]
        if not len(block) or not len(queries):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        row, found, distance = search_block(
            index, block["vec_id"].to_numpy(), matrix(block["embedding"]), matrix(queries["embedding"]), k + 1, share
        )
        return pa.table([pa.array(queries["asked_id"].to_numpy()[row]), pa.array(found), pa.array(distance)], names)

    hits = (
        entries.groupBy("block", "part").cogroup(everywhere.groupBy("block", "part"))
        .applyInArrow(search, "asked_id bigint, vec_id bigint, score double")
    )
    order = Window.orderBy("score", "vec_id")
    top = hits.withColumn("place", F.row_number().over(order.partitionBy("asked_id"))).where(F.col("place") <= k + 1)
    queries = asked.join(distinct, "embedding").select(F.col("vec_id").alias("query_id"), "asked_id")
    return (
        queries.join(top, "asked_id").where("vec_id <> query_id")
        .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(order.partitionBy("query_id")))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
