"""Spatial joins as grid equi-joins.

Spark has no spatial index, and a distance or containment condition in a
join would be planned as a nested loop over all pairs. Both joins here turn
the spatial condition into an equality on grid cells, so Spark plans an
ordinary hash or sort-merge join, and then apply the exact test to the
candidate pairs only.

* ``near``: points are bucketed into square cells of the search radius's
  angular size; each centre enumerates the cells of its bounding box on the
  sphere. The bounding box is exact (the longitude half-width of a spherical
  cap is ``asin(sin r / cos lat)``), so no pair within the radius is missed.
* ``within``: grid levels grow 16-fold in cell size; each polygon takes the
  finest level at which its bounding box spans at most 16 cells per axis and
  enumerates those cells, so a large or malformed outline never expands
  into more than 18 x 18 cells. Points carry their cell at each level that
  some outline uses, are joined on (level, cell), and an even-odd
  ray-crossing test over the polygon's rings (outer ring minus holes)
  decides containment.
* ``near_regions``: the same grid, with each bounding box widened by the
  radius, and the distance to the polygon's edges as the exact test.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navette.operators.ranking import rank_in_groups

# Mean Earth radius (m) of the spherical model used for great-circle distances.
EARTH_RADIUS_M = 6_371_008.8
RINGS = 256
DEFAULT_RADIUS_M = 200.0
# Finest grid cell size (degrees) used to pair points with polygon bounding boxes.
DEFAULT_CELL_DEG = 0.01
# Cell size ratio between successive grid levels, and the most cells per axis
# a polygon's bounding box covers at the level chosen for it.
LEVEL_FACTOR = 16

POLYGON_TYPE = "array<array<array<double>>>"
MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two (latitude, longitude) points in degrees."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = F.radians(lat2 - lat1)
    dl = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _lon_cell(lon: Column, width: float, n_lon: int) -> Column:
    return F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(width)), F.lit(n_lon))


def near(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float = DEFAULT_RADIUS_M,
    centre_cols: tuple[str, str, str] = ("id", "latitude", "longitude"),
    point_cols: tuple[str, str, str] = ("id", "latitude", "longitude"),
) -> DataFrame:
    """All (centre, point) pairs within ``radius_m``, with distance and rank.

    Returns (centre id, point id, distance_m, rang): ``rang`` numbers each
    centre's points from 1 by distance, ties by point id. Rows with a NULL id
    or coordinate take no part; repeated rows give repeated pairs. A centre's
    pairs are ranked in rings of equal area, so that one centre is no single task.
    """
    cid, clat, clon = centre_cols
    pid, plat, plon = point_cols
    theta = radius_m / EARTH_RADIUS_M
    cell = math.degrees(theta)
    # Longitude cells divide the full circle exactly, so an index past 360
    # degrees wraps onto the right cell.
    n_lon = max(1, math.floor(360.0 / cell))
    width = 360.0 / n_lon

    pts = points.where(
        F.col(pid).isNotNull() & F.col(plat).isNotNull() & F.col(plon).isNotNull()
    ).select(
        F.col(pid).alias("__pid"),
        F.col(plat).alias("__plat"),
        F.col(plon).alias("__plon"),
        F.floor(F.col(plat) / F.lit(cell)).alias("__cy"),
        _lon_cell(F.col(plon), width, n_lon).alias("__cx"),
    )

    lat = F.col(clat)
    cos_lat = F.cos(F.radians(lat))
    ratio = F.lit(math.sin(theta)) / cos_lat
    # Longitude half-width of the cap; the whole circle of longitudes near a pole.
    half_width = F.when(
        (cos_lat > 0) & (ratio < 1), F.degrees(F.asin(ratio))
    ).otherwise(F.lit(180.0))
    # One extra cell on each side absorbs rounding at cell edges.
    lon0 = F.floor((F.col(clon) - half_width + F.lit(180.0)) / F.lit(width)) - 1
    lon1 = F.floor((F.col(clon) + half_width + F.lit(180.0)) / F.lit(width)) + 1
    lon_span = F.least(lon1, lon0 + F.lit(n_lon - 1))
    ctr = (
        centres.where(
            F.col(cid).isNotNull() & F.col(clat).isNotNull() & F.col(clon).isNotNull()
        )
        .select(
            F.col(cid).alias("__cid"),
            F.col(clat).alias("__clat"),
            F.col(clon).alias("__clon"),
            F.sequence(
                F.floor((lat - F.lit(cell)) / F.lit(cell)),
                F.floor((lat + F.lit(cell)) / F.lit(cell)),
            ).alias("__ys"),
            F.sequence(lon0, lon_span).alias("__xs"),
        )
        .select("*", F.explode("__ys").alias("__cy"))
        .select("*", F.explode("__xs").alias("__x"))
        .select(
            "__cid", "__clat", "__clon", "__cy",
            F.pmod(F.col("__x"), F.lit(n_lon)).alias("__cx"),
        )
    )
    dist = haversine_m(F.col("__clat"), F.col("__clon"), F.col("__plat"), F.col("__plon"))
    pairs = (
        ctr.join(pts, ["__cy", "__cx"])
        .select("__cid", "__pid", dist.alias("distance_m"))
        .where(F.col("distance_m") <= F.lit(radius_m))
    )
    ring = F.floor(F.pow(F.col("distance_m") / F.lit(radius_m), F.lit(2)) * F.lit(RINGS))
    ranked = rank_in_groups(pairs, "__cid", [F.col("distance_m"), F.col("__pid")], ring, "rang")
    return ranked.select(
        F.col("__cid").alias(cid), F.col("__pid").alias(pid), "distance_m", "rang"
    )


def polygons_from_geometry(geom: Column) -> Column:
    """``array<polygon>`` from a normalized Polygon or MultiPolygon, else NULL.

    ``geom`` is ``struct<type, coordinates>`` with coordinates as JSON text.
    A polygon is a list of rings (outer first, then holes), a ring a list of
    [x, y] positions.
    """
    as_polygon = F.from_json(geom["coordinates"], POLYGON_TYPE)
    as_multi = F.from_json(geom["coordinates"], MULTIPOLYGON_TYPE)
    return (
        F.when(geom["type"] == "Polygon", F.array(as_polygon))
        .when(geom["type"] == "MultiPolygon", as_multi)
    )


def _ring_is_valid(ring: Column) -> Column:
    """At least four positions, each with finite x and y."""

    def good_position(p: Column) -> Column:
        return (
            (F.array_size(p) >= 2) & F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull()
            & ~F.isnan(F.get(p, 0)) & ~F.isnan(F.get(p, 1))
        )

    return (F.array_size(ring) >= 4) & F.forall(ring, good_position)


def polygons_are_valid(polygons: Column) -> Column:
    """Every polygon has at least one ring and every ring is valid."""
    return (
        polygons.isNotNull()
        & (F.array_size(polygons) > 0)
        & F.forall(polygons, lambda poly: (F.array_size(poly) > 0) & F.forall(poly, _ring_is_valid))
    )


def _ring_contains(ring: Column, x: Column, y: Column) -> Column:
    """Even-odd ray-crossing test of point (x, y) against one ring (edges taken cyclically)."""
    n = F.array_size(ring)

    def crossing(i: Column) -> Column:
        a = F.get(ring, i)
        b = F.get(ring, F.pmod(i + 1, n))
        xi, yi = F.get(a, 0), F.get(a, 1)
        xj, yj = F.get(b, 0), F.get(b, 1)
        straddles = (yi > y) != (yj > y)
        x_cross = F.try_divide((xj - xi) * (y - yi), yj - yi) + xi
        return F.when(straddles & (x < x_cross), 1).otherwise(0)

    crossings = F.aggregate(
        F.sequence(F.lit(0), n - 1), F.lit(0), lambda acc, i: acc + crossing(i)
    )
    return F.pmod(crossings, F.lit(2)) == 1


def polygon_contains(polygon: Column, x: Column, y: Column) -> Column:
    """Inside the outer ring and outside every hole."""
    outer = _ring_contains(F.get(polygon, 0), x, y)
    holes = F.slice(polygon, 2, F.greatest(F.array_size(polygon) - 1, F.lit(1)))
    in_hole = F.exists(holes, lambda ring: _ring_contains(ring, x, y))
    return outer & ~F.coalesce(in_hole, F.lit(False))


def within(
    points: DataFrame,
    regions: DataFrame,
    point_cols: tuple[str, str, str] = ("id", "x", "y"),
    region_cols: tuple[str, str] = ("id", "polygons"),
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """Distinct (point id, region id) pairs where the point lies in one of the region's polygons.

    ``polygons`` is ``array<polygon>`` with [x, y] positions (x = longitude).
    Regions with invalid rings are left out; points with a NULL id or
    coordinate take no part.
    """
    pid, px, py = point_cols
    rid, rpoly = region_cols
    polys = regions.where(F.col(rid).isNotNull() & polygons_are_valid(F.col(rpoly))).select(
        F.col(rid).alias("__rid"), F.posexplode(rpoly).alias("__k", "__poly")
    )
    placed = points.where(F.col(pid).isNotNull() & F.col(px).isNotNull() & F.col(py).isNotNull()).select(
        F.col(pid).alias("__pid"), F.col(px).alias("__x"), F.col(py).alias("__y")
    )
    return (
        _candidates(placed, polys, cell_deg)
        .where(polygon_contains(F.col("__poly"), F.col("__x"), F.col("__y")))
        .select(F.col("__pid").alias(pid), F.col("__rid").alias(rid))
        .distinct()
    )


def polygon_distance_m(polygon: Column, x: Column, y: Column) -> Column:
    """Metres from point (x, y) in degrees to the nearest point of the polygon's area, 0 inside it.

    The nearest point of each edge is found on a plane around the point, where
    degrees of longitude are as wide as they are there; its distance is then
    taken on the sphere.
    """
    width = F.cos(F.radians(y))

    def to_edge(a: Column, b: Column) -> Column:
        east, north = F.get(b, 0) - F.get(a, 0), F.get(b, 1) - F.get(a, 1)
        along = (x - F.get(a, 0)) * east * width * width + (y - F.get(a, 1)) * north
        part = F.coalesce(F.try_divide(along, east * east * width * width + north * north), F.lit(0.0))
        part = F.least(F.greatest(part, F.lit(0.0)), F.lit(1.0))
        return haversine_m(y, x, F.get(a, 1) + part * north, F.get(a, 0) + part * east)

    def to_ring(ring: Column) -> Column:
        return F.array_min(
            F.transform(ring, lambda a, i: to_edge(a, F.get(ring, F.pmod(i + 1, F.array_size(ring)))))
        )

    return F.when(polygon_contains(polygon, x, y), F.lit(0.0)).otherwise(F.array_min(F.transform(polygon, to_ring)))


def near_regions(
    points: DataFrame,
    regions: DataFrame,
    radius_m: float = DEFAULT_RADIUS_M,
    point_cols: tuple[str, str, str] = ("id", "x", "y"),
    region_cols: tuple[str, str] = ("id", "polygons"),
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """(point id, region id, distance_m) of all points within ``radius_m`` of a region's area.

    Positions are [longitude, latitude] in degrees. Rows with a NULL id or
    coordinate and regions with invalid rings take no part. Repeated rows are
    compared once and give repeated pairs.
    """
    pid, px, py = point_cols
    rid, rpoly = region_cols
    usable = F.col(pid).isNotNull() & F.col(px).isNotNull() & F.col(py).isNotNull()
    placed = points.where(usable).groupBy(pid, px, py).agg(F.count(F.lit(1)).alias("n"))
    # A point near the date line is also looked for a full turn away.
    reach = _lon_reach(F.abs(F.col(py)), radius_m)
    turns = F.filter(
        F.array(F.lit(0.0), F.lit(-360.0), F.lit(360.0)),
        lambda turn: (turn == 0) | (F.abs(F.col(px) + turn) <= 180 + reach),
    )
    placed = placed.select(
        F.struct(F.col(pid).alias("id"), F.col(px).alias("x"), F.col(py).alias("y"), "n").alias("__pid"),
        F.col(py).alias("__y"),
        F.explode(turns).alias("turn"),
    ).select("__pid", (F.col("__pid.x") + F.col("turn")).alias("__x"), "__y")
    polys = (
        regions.where(F.col(rid).isNotNull() & polygons_are_valid(F.col(rpoly)))
        .groupBy(rid, rpoly)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.struct(F.col(rid).alias("id"), F.xxhash64(rpoly).alias("outline"), "n").alias("__rid"),
            F.posexplode(rpoly).alias("__k", "__poly"),
        )
    )
    distance = polygon_distance_m(F.col("__poly"), F.col("__x"), F.col("__y"))
    return (
        _candidates(placed, polys, cell_deg, radius_m)
        .select("__pid", "__rid", distance.alias("distance_m"))
        .where(F.col("distance_m") <= F.lit(radius_m))
        .groupBy("__pid", "__rid")
        .agg(F.min("distance_m").alias("distance_m"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__pid.n") * F.col("__rid.n"))))
        .select(F.col("__pid.id").alias(pid), F.col("__rid.id").alias(rid), "distance_m")
    )


def _lon_reach(lat: Column, radius_m: float) -> Column:
    """Degrees of longitude that ``radius_m`` spans at most around latitude ``lat`` (not negative)."""
    theta = radius_m / EARTH_RADIUS_M
    ratio = F.lit(math.sin(theta)) / F.cos(F.radians(F.least(lat, F.lit(90.0))))
    return F.when((ratio >= 0) & (ratio < 1), F.degrees(F.asin(ratio))).otherwise(F.lit(360.0))


def _candidates(points: DataFrame, polys: DataFrame, cell_deg: float, margin_m: float = 0.0) -> DataFrame:
    """Pairs whose point shares a grid cell with the polygon's bounding box, widened by ``margin_m``.

    ``points`` has (__pid, __x, __y), ``polys`` (__rid, __k, __poly); the pairs have all but ``__k``.
    """
    top = grid_levels(cell_deg)
    outer = F.get(F.col("__poly"), 0)
    xs = F.transform(outer, lambda p: F.get(p, 0))
    ys = F.transform(outer, lambda p: F.get(p, 1))
    boxed = polys.select(
        "__rid",
        "__k",
        F.array_min(xs).alias("__x0"),
        F.array_max(xs).alias("__x1"),
        F.array_min(ys).alias("__y0"),
        F.array_max(ys).alias("__y1"),
    )
    if margin_m:
        high = math.degrees(margin_m / EARTH_RADIUS_M)
        farthest = F.greatest(F.abs("__y0"), F.abs("__y1")) + high
        wide = _lon_reach(farthest, margin_m)
        boxed = boxed.select(
            "__rid",
            "__k",
            (F.col("__x0") - wide).alias("__x0"),
            (F.col("__x1") + wide).alias("__x1"),
            (F.col("__y0") - high).alias("__y0"),
            (F.col("__y1") + high).alias("__y1"),
        )
    span = F.greatest(F.col("__x1") - F.col("__x0"), F.col("__y1") - F.col("__y0"))
    boxed = boxed.withColumn("__lvl", _level_for(span, cell_deg, top))
    # Points are tagged only at the levels some outline uses (at most
    # top + 2 small numbers read back): a level without outlines would send
    # every point to its few coarse cells for nothing.
    used = sorted(r["__lvl"] for r in boxed.select("__lvl").distinct().collect())
    levels = F.array(*[F.lit(v) for v in used]) if used else F.array().cast("array<int>")
    pts = (
        points.select("__pid", "__x", "__y", F.explode(levels).alias("__lvl"))
        .select(
            "*",
            _cell_at(F.col("__x"), F.col("__lvl"), cell_deg, top).alias("__cx"),
            _cell_at(F.col("__y"), F.col("__lvl"), cell_deg, top).alias("__cy"),
        )
    )
    covered = (
        boxed.select(
            "__rid",
            "__k",
            "__lvl",
            F.sequence(
                _cell_at(F.col("__x0"), F.col("__lvl"), cell_deg, top),
                _cell_at(F.col("__x1"), F.col("__lvl"), cell_deg, top),
            ).alias("__xs"),
            F.sequence(
                _cell_at(F.col("__y0"), F.col("__lvl"), cell_deg, top),
                _cell_at(F.col("__y1"), F.col("__lvl"), cell_deg, top),
            ).alias("__ys"),
        )
        .select("__rid", "__k", "__lvl", "__ys", F.explode("__xs").alias("__cx"))
        .select("__rid", "__k", "__lvl", "__cx", F.explode("__ys").alias("__cy"))
    )
    shapes = polys.select("__rid", "__k", "__poly")
    candidates = covered.join(pts, ["__lvl", "__cx", "__cy"]).select(
        "__rid", "__k", "__pid", "__x", "__y"
    )
    return candidates.join(shapes, ["__rid", "__k"]).drop("__k")


def grid_levels(cell_deg: float) -> int:
    """Index of the coarsest grid level, whose cells are at least a full turn (360 degrees) wide."""
    return max(0, math.ceil(math.log(360.0 / cell_deg, LEVEL_FACTOR)))


def _cell_size(lvl: Column, cell_deg: float) -> Column:
    return F.lit(cell_deg) * F.pow(F.lit(float(LEVEL_FACTOR)), lvl.cast("double"))


def _cell_at(coord: Column, lvl: Column, cell_deg: float, top: int) -> Column:
    """Cell index of a coordinate at a level; the level above ``top`` is one cell holding everything."""
    return F.when(lvl <= F.lit(top), F.floor(coord / _cell_size(lvl, cell_deg))).otherwise(
        F.lit(0).cast("bigint")
    )


def _level_for(span: Column, cell_deg: float, top: int) -> Column:
    """Finest level at which a bounding box of width ``span`` covers at most LEVEL_FACTOR cells per axis.

    A box wider than the coarsest grid level (only possible with coordinates
    outside the usual degree ranges) takes the single catch-all cell.
    """
    fit = F.ceil(F.log(float(LEVEL_FACTOR), span / F.lit(cell_deg * LEVEL_FACTOR)))
    return F.least(F.greatest(F.coalesce(fit, F.lit(0)), F.lit(0)), F.lit(top + 1)).cast("int")
