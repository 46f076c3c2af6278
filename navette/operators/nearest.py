"""The k nearest points of each centre, however far away they are.

Without a radius no grid cell size suits both a crowded city and a lone stop
outside it. The search therefore narrows from coarse cells to fine ones, all
centres at once, in rounds:

* Positions become points on the unit sphere, so that date line and poles are
  nothing special, and the straight distance between two of them grows with
  their distance on the ground.
* A cell keeps how many points it holds and the box around them. In each round
  a centre looks at the parts of the cells it still has. The farthest corners
  of the nearest boxes that hold k points together bound its search, and every
  cell that begins beyond the bound is left out. A centre thus keeps a handful
  of cells, whether it lies in a crowd or far from it.
* Only the points of the last, small cells are measured exactly.

The number of rounds follows from the most crowded cell, at most one per level.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navette.operators.spatial import haversine_m
from navette.session import checkpoint_root

AXES = ("x", "y", "z")
# Cells per axis grow fourfold from level to level; at level 10 a cell is 12 m wide.
BITS_PER_LEVEL = 2
LEVELS = 10
AXIS_BITS = BITS_PER_LEVEL * LEVELS
# The search starts at the finest level with at most this many cells, and ends
# at the first where no cell holds more positions than CELL_POINTS.
START_CELLS = 16
CELL_POINTS = 32
# Far above the rounding errors of unit vectors, and 6 micrometres on the ground.
SLACK = 1e-12


def nearest(
    centres: DataFrame,
    points: DataFrame,
    k: int,
    centre_cols: tuple[str, str, str] = ("id", "latitude", "longitude"),
    point_cols: tuple[str, str, str] = ("id", "latitude", "longitude"),
) -> DataFrame:
    """(centre id, point id, distance_m, rang) of each centre's ``k`` nearest points, all if fewer.

    ``rang`` counts from 1 by distance, ties by point id. Of an id with several
    positions the smallest distance counts, so repeated rows change nothing.
    Rows with a NULL id or a NULL, NaN or infinite coordinate take no part.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    checkpoint_root(points.sparkSession)
    placed = _count_once(_first_ids(_positions(points, point_cols), k)).checkpoint()
    start, end, first_cells = _search_levels(placed)
    searching = _positions(centres, centre_cols)
    kept = _nearest_cells(searching.withColumn("cell", F.explode(_literal_cells(first_cells))), k)
    for level in range(start + 1, end + 1):
        parts = _cells(placed, level).select(
            _cell_key(level - 1, level).alias("key"), F.struct("key", "held", *_BOX).alias("cell")
        )
        kept = _nearest_cells(kept.join(parts, "key").drop("key"), k)
    members = placed.select(
        _point_key(end).alias("key"),
        F.col("id").alias("near"),
        F.col("lat").alias("near_lat"),
        F.col("lon").alias("near_lon"),
    )
    distance = haversine_m(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"))
    by_distance = Window.partitionBy("id").orderBy("distance_m", "near")
    return (
        kept.join(members, "key")
        .groupBy("id", "near")
        .agg(F.min(distance).alias("distance_m"))
        .withColumn("rang", F.row_number().over(by_distance))
        .where(F.col("rang") <= k)
        .select(F.col("id").alias(centre_cols[0]), F.col("near").alias(point_cols[0]), "distance_m", "rang")
    )


def _positions(rows: DataFrame, columns: tuple[str, str, str]) -> DataFrame:
    """The distinct (id, lat, lon) of all usable rows, with their place x, y, z on the unit sphere."""
    key, lat, lon = (F.col(c) for c in columns)
    infinity = F.lit(float("inf"))
    usable = key.isNotNull() & (F.abs(lat) < infinity) & (F.abs(lon) < infinity)
    # Adding zero turns -0.0 into 0.0, which joins and groups tell apart otherwise.
    distinct = rows.where(usable).select(
        key.alias("id"), (lat + F.lit(0.0)).alias("lat"), (lon + F.lit(0.0)).alias("lon")
    ).distinct()
    north, east = F.radians("lat"), F.radians("lon")
    return distinct.select(
        "*",
        (F.cos(north) * F.cos(east)).alias("x"),
        (F.cos(north) * F.sin(east)).alias("y"),
        F.sin(north).alias("z"),
    )


def _first_ids(positions: DataFrame, k: int) -> DataFrame:
    """The ``k`` smallest ids of each position; the others tie with them and rank behind."""
    same_place = Window.partitionBy("lat", "lon").orderBy("id")
    return positions.withColumn("place", F.row_number().over(same_place)).where(F.col("place") <= k).drop("place")


def _count_once(positions: DataFrame) -> DataFrame:
    """``held`` is 1 at one position of each id and 0 at its others, so that sums never count an id twice."""
    home = positions.groupBy("id").agg(F.min(F.struct("lat", "lon")).alias("home"))
    home = home.select("id", "home.lat", "home.lon", F.lit(1).alias("held"))
    return positions.join(home, ["id", "lat", "lon"], "left").fillna(0, ["held"])


_BOX = tuple(f"{axis}{end}" for axis in AXES for end in (0, 1))


def _point_key(level: int) -> Column:
    """The cell of a point at a level: its steps along the three axes in one number."""
    top = 2**AXIS_BITS - 1

    def step(axis: str) -> Column:
        fine = F.floor((F.col(axis) + 1) * F.lit(2.0 ** (AXIS_BITS - 1)))
        fine = F.least(F.greatest(fine, F.lit(0)), F.lit(top)).cast("bigint")
        return F.shiftright(fine, AXIS_BITS - BITS_PER_LEVEL * level)

    return _packed([step(axis) for axis in AXES])


def _cell_key(level: int, of_level: int) -> Column:
    """The cell at a coarser ``level`` around the cell ``key`` of another level."""
    mask = F.lit(2**AXIS_BITS - 1).cast("bigint")
    steps = [F.shiftright("key", AXIS_BITS * place).bitwiseAND(mask) for place in (2, 1, 0)]
    return _packed([F.shiftright(step, BITS_PER_LEVEL * (of_level - level)) for step in steps])


def _packed(steps: list[Column]) -> Column:
    return functools.reduce(lambda key, step: F.shiftleft(key, AXIS_BITS).bitwiseOR(step), steps)


def _cells(placed: DataFrame, level: int) -> DataFrame:
    """Each cell of a level that holds points: how many ids count in it, its positions and their box."""
    ends = [f(axis).alias(f"{axis}{end}") for axis in AXES for end, f in enumerate((F.min, F.max))]
    return placed.groupBy(_point_key(level).alias("key")).agg(
        F.sum("held").alias("held"), F.count(F.lit(1)).alias("positions"), *ends
    )


def _search_levels(placed: DataFrame) -> tuple[int, int, list]:
    """First and last level of the search, and the at most START_CELLS cells it starts from."""
    levels = F.array(*[F.struct(F.lit(n).alias("level"), _point_key(n).alias("key")) for n in range(LEVELS + 1)])
    sizes = (
        placed.select(F.inline(levels))
        .groupBy("level", "key")
        .agg(F.count(F.lit(1)).alias("positions"))
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("cells"), F.max("positions").alias("most"))
        .collect()
    )
    if not sizes:
        return 0, 0, []
    start = max(row["level"] for row in sizes if row["cells"] <= START_CELLS)
    small = [row["level"] for row in sizes if row["most"] <= CELL_POINTS]
    end = max(start, min(small, default=LEVELS))
    return start, end, _cells(placed, start).collect()


def _literal_cells(cells: list) -> Column:
    fields = ", ".join(["key bigint", "held bigint", *(f"{end} double" for end in _BOX)])
    rows = [F.struct(*[F.lit(cell[name]).alias(name) for name in ("key", "held", *_BOX)]) for cell in cells]
    return F.array(*rows).cast(f"array<struct<{fields}>>")


def _nearest_cells(looked_at: DataFrame, k: int) -> DataFrame:
    """The cells of each centre that may hold one of its ``k`` nearest points, as ``key``."""

    def length(parts: list[Column]) -> Column:
        return F.sqrt(functools.reduce(lambda total, part: total + part * part, parts, F.lit(0.0)))

    def gaps(axis: str) -> tuple[Column, Column]:
        return F.col(f"cell.{axis}0") - F.col(axis), F.col(axis) - F.col(f"cell.{axis}1")

    least = length([F.greatest(*gaps(axis), F.lit(0.0)) for axis in AXES])
    most = length([F.greatest(*[F.abs(gap) for gap in gaps(axis)]) for axis in AXES])
    centre = Window.partitionBy("id", "lat", "lon")
    return (
        looked_at.withColumns({"least": least, "most": most})
        .withColumn("held", F.sum("cell.held").over(centre.orderBy("most")))
        .withColumn("bound", F.min(F.when(F.col("held") >= k, F.col("most"))).over(centre))
        .where(F.col("bound").isNull() | (F.col("least") <= F.col("bound") + SLACK))
        .select("id", "lat", "lon", *AXES, F.col("cell.key").alias("key"))
    )
