"""Operators: global positions, profile, tolerant comparison, spatial joins."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from navette.operators.compare import ERROR, MATCH, WARNING, compare_tables
from navette.operators.profile import profile
from navette.operators.ranking import rank_in_groups, with_global_position
from navette.operators.spatial import EARTH_RADIUS_M, near, within
from navette.plans.reports import migration_score


def test_global_position_is_dense_per_group(spark):
    rows = [(g, float(v)) for g in ("a", "b", None) for v in random.Random(1).sample(range(500), 200)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    out = with_global_position(df, [F.col("v").asc()], group_by=["g"]).collect()
    for g in ("a", "b", None):
        part = sorted((r["v"], r["pos"]) for r in out if r["g"] == g)
        assert [p for _, p in part] == list(range(200))


def test_global_position_spreads_copies_of_one_row(spark):
    # A third of the rows are copies of one row; positions stay dense and the
    # sorted copies are spread over several partitions.
    rows = [("a", 1.0)] * 600 + [("a", float(v)) for v in range(1200)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    out = with_global_position(df, [F.col("v").asc()], group_by=["g"])
    got = sorted((r["v"], r["pos"]) for r in out.collect())
    assert [p for _, p in got] == list(range(1800))
    assert [v for v, _ in got] == sorted(v for _, v in rows)
    # The same sort as the operator's, with small partitions left unmerged.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = (
            df.withColumn("t", F.monotonically_increasing_id())
            .orderBy("g", "v", "t")
            .withColumn("p", F.spark_partition_id())
            .where(F.col("v") == 1.0)
            .select("p")
            .distinct()
            .count()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spread > 1


def test_profile_matches_numpy(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([1, 2, 3, None]), rng.choice([None, float("nan"), rng.uniform(0, 100)]))
            for i in range(1000)]
    df = spark.createDataFrame(rows, "a bigint, b bigint, c double")
    got = {r["colonne"]: r for r in profile(df).collect()}
    assert list(got) == ["a", "b", "c"]
    for name, idx in (("a", 0), ("b", 1), ("c", 2)):
        vals = np.array([r[idx] for r in rows if r[idx] is not None and not (
            isinstance(r[idx], float) and math.isnan(r[idx]))], dtype=float)
        r = got[name]
        assert r["nb_lignes"] == 1000 and r["nb"] == len(vals)
        assert r["moyenne"] == pytest.approx(vals.mean())
        assert r["ecart_type"] == pytest.approx(vals.std(ddof=1))
        for label, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert r[label] == pytest.approx(np.quantile(vals, q))
        assert r["min"] == vals.min() and r["max"] == vals.max()


def test_profile_single_value_has_no_deviation(spark):
    r = profile(spark.createDataFrame([(5.0,)], "x double")).first()
    assert r["nb"] == 1 and r["ecart_type"] is None and r["q50"] == 5.0


def test_compare_tables_rules(spark):
    base = spark.createDataFrame([("x", 1, 2.0), ("y", None, 3.0)], "n string, a bigint, b double")
    same_shuffled = spark.createDataFrame(
        [("y", None, 3.0000001), ("x", 1.0, 2.0)], "N string, a double, b double"
    )
    assert compare_tables(base, same_shuffled)[0] == MATCH
    off = spark.createDataFrame([("x", 1, 2.1), ("y", None, 3.0)], "n string, a bigint, b double")
    assert compare_tables(base, off)[0] == WARNING
    fewer = base.limit(1)
    assert compare_tables(base, fewer)[0] == WARNING
    empty = base.limit(0)
    assert compare_tables(empty, spark.createDataFrame([], "z int"))[0] == MATCH
    assert compare_tables(base, empty)[0] == ERROR
    assert compare_tables(base, None)[0] == ERROR
    renamed = base.withColumnRenamed("b", "c")
    assert compare_tables(base, renamed)[0] == WARNING


@pytest.mark.parametrize("ok, score, level", [(14, 100, "🏆"), (12, 85, "✅"), (11, 78, "❌"), (0, 0, "❌")])
def test_migration_score_truncates(spark, ok, score, level):
    verdicts = spark.createDataFrame(
        [(str(i), MATCH if i < ok else WARNING) for i in range(14)], "code string, statut string"
    )
    r = migration_score(verdicts).first()
    assert (r["total_ok"], r["total_requetes"], r["score"], r["niveau"]) == (ok, 14, score, level)


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, a)))


def test_near_equals_brute_force(spark):
    rng = random.Random(3)
    # Made-up points around a city, plus points near the antimeridian and a pole.
    centres = [(i, 48.85 + rng.uniform(-0.01, 0.01), 2.35 + rng.uniform(-0.01, 0.01)) for i in range(60)]
    points = [(i, 48.85 + rng.uniform(-0.01, 0.01), 2.35 + rng.uniform(-0.01, 0.01)) for i in range(80)]
    centres += [(1000, 10.0, 179.9995), (1001, 89.9995, 0.0)]
    points += [(1000, 10.0, -179.9995), (1001, 89.9995, 120.0), (1002, None, 1.0)]
    cdf = spark.createDataFrame(centres, "id bigint, latitude double, longitude double")
    pdf = spark.createDataFrame(points, "id bigint, latitude double, longitude double")
    got = {(r[0], r[1]): (r[2], r[3]) for r in near(cdf, pdf, 200.0).collect()}
    expected = {}
    for cid, clat, clon in centres:
        found = sorted(
            (_haversine(clat, clon, plat, plon), pid)
            for pid, plat, plon in points
            if plat is not None and _haversine(clat, clon, plat, plon) <= 200.0
        )
        for rank, (d, pid) in enumerate(found, start=1):
            expected[(cid, pid)] = (d, rank)
    assert set(got) == set(expected)
    for key, (d, rank) in expected.items():
        assert got[key][0] == pytest.approx(d, rel=1e-9)
        assert got[key][1] == rank


def test_near_ranks_hot_centres_across_tasks(spark):
    rng = random.Random(11)
    # Made-up positions: one centre with many points around it, a few sparse ones.
    centres = [(1, 45.0, 5.0), (2, 45.01, 5.01), (3, 44.0, 4.0)]
    points = [(i, 45.0 + rng.uniform(-0.001, 0.001), 5.0 + rng.uniform(-0.001, 0.001)) for i in range(300)]
    points += [(1000 + i, 45.01, 5.01) for i in range(3)]  # equal distances: ties by id
    cdf = spark.createDataFrame(centres, "id bigint, latitude double, longitude double")
    pdf = spark.createDataFrame(points, "id bigint, latitude double, longitude double")
    spread = {(r[0], r[1]): (r[2], r[3]) for r in near(cdf, pdf, 200.0).collect()}
    assert sorted(rank for (c, _), (_, rank) in spread.items() if c == 1) == list(range(1, 301))
    assert [spread[(2, 1000 + i)][1] for i in range(3)] == [1, 2, 3]


def test_rank_in_groups_matches_sorting_with_null_and_hot_groups(spark):
    rng = random.Random(2)
    rows = [("hot", rng.randint(0, 50), i) for i in range(500)]
    rows += [("cold", rng.randint(0, 50), i) for i in range(7)]
    rows += [(None, rng.randint(0, 50), i) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, v int, i int")
    got = {
        (r["g"], r["i"]): r["rang"]
        for r in rank_in_groups(df, "g", [F.col("v"), F.col("i")], F.floor(F.col("v") / 7), "rang").collect()
    }
    expected = {}
    for g in ("hot", "cold", None):
        ordered = sorted((v, i) for gg, v, i in rows if gg == g)
        for rank, (_, i) in enumerate(ordered, start=1):
            expected[(g, i)] = rank
    assert got == expected


def _inside(poly, x, y):
    def ring_in(ring):
        inside = False
        n = len(ring)
        for i in range(n):
            (xi, yi), (xj, yj) = ring[i], ring[(i + 1) % n]
            if (yi > y) != (yj > y) and x < (xj - xi) * (y - yi) / (yj - yi) + xi:
                inside = not inside
        return inside
    return ring_in(poly[0]) and not any(ring_in(h) for h in poly[1:])


def test_within_equals_brute_force(spark):
    square = [[0.0, 0.0], [0.05, 0.0], [0.05, 0.05], [0.0, 0.05], [0.0, 0.0]]
    hole = [[0.02, 0.02], [0.03, 0.02], [0.03, 0.03], [0.02, 0.03], [0.02, 0.02]]
    triangle = [[0.04, 0.04], [0.09, 0.04], [0.04, 0.09], [0.04, 0.04]]
    regions = [
        (1, [[square, hole]]),
        (2, [[triangle], [[[0.1, 0.1], [0.12, 0.1], [0.12, 0.12], [0.1, 0.1]]]]),
        (3, [[[[0.0, 0.0], [1.0, 1.0]]]]),  # too few positions: not a valid ring
    ]
    rng = random.Random(5)
    pts = [(i, rng.uniform(-0.01, 0.13), rng.uniform(-0.01, 0.13)) for i in range(400)]
    rdf = spark.createDataFrame(regions, "id bigint, polygons array<array<array<array<double>>>>")
    pdf = spark.createDataFrame(pts + [(999, None, 0.01)], "id bigint, x double, y double")
    got = {(r[0], r[1]) for r in within(pdf, rdf, cell_deg=0.01).collect()}
    expected = {
        (pid, rid)
        for pid, x, y in pts
        for rid, polys in regions[:2]
        if any(_inside(p, x, y) for p in polys)
    }
    assert got == expected


def test_within_handles_outlines_of_any_size(spark):
    # Made-up outlines: a continent-sized box, a box crossing zero, a thin
    # sliver and a polygon far outside the usual degree ranges.
    big = [[-60.0, -40.0], [70.0, -40.0], [70.0, 50.0], [-60.0, 50.0], [-60.0, -40.0]]
    around_zero = [[-0.3, -0.2], [0.4, -0.2], [0.4, 0.25], [-0.3, 0.25], [-0.3, -0.2]]
    sliver = [[1.0, 1.0], [1.0001, 1.0], [1.0001, 3.0], [1.0, 3.0], [1.0, 1.0]]
    far = [[-5000.0, -5000.0], [5000.0, -5000.0], [5000.0, 5000.0], [-5000.0, 5000.0], [-5000.0, -5000.0]]
    regions = [(1, [[big]]), (2, [[around_zero]]), (3, [[sliver]]), (4, [[far]])]
    rng = random.Random(9)
    pts = [(i, rng.uniform(-80.0, 90.0), rng.uniform(-60.0, 70.0)) for i in range(300)]
    pts += [(300 + i, rng.uniform(-0.5, 0.5), rng.uniform(-0.5, 0.5)) for i in range(100)]
    pts += [(400 + i, 1.00005, rng.uniform(0.5, 3.5)) for i in range(30)]
    pts += [(500, 6000.0, 0.0), (501, -170.0, -80.0)]
    rdf = spark.createDataFrame(regions, "id bigint, polygons array<array<array<array<double>>>>")
    pdf = spark.createDataFrame(pts, "id bigint, x double, y double")
    got = {(r[0], r[1]) for r in within(pdf, rdf, cell_deg=0.01).collect()}
    expected = {
        (pid, rid)
        for pid, x, y in pts
        for rid, polys in regions
        if any(_inside(p, x, y) for p in polys)
    }
    assert got == expected
    assert within(pdf, rdf.where(F.col("id") > 100), cell_deg=0.01).count() == 0


def test_order_statistics_exact_on_hot_and_spread_values(spark):
    from navette.operators.quantiles import order_statistics

    rng = random.Random(11)
    hot = [("a", 400.0)] * 700
    spread = [("a", rng.choice([-1e12, 1e-9, 3.0, 1e15]) * rng.random()) for _ in range(1300)]
    ties = [("b", float(i // 50)) for i in range(5000)]
    rows = hot + spread + ties
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    wanted = {"a": [0, 1, 699, 700, 1000, 1999], "b": [0, 2500, 4999]}
    got = order_statistics(df, "k", "v", wanted, buckets=8)
    for group, ranks in wanted.items():
        values = sorted(v for k, v in rows if k == group)
        for r in ranks:
            assert got[(group, r)] == values[r]


def test_approximate_quartiles_rank_within_one_percent(spark, sf001):
    from navette import jobs
    from table_checks import duckdb_views

    got = {r["type_capteur"]: r for r in jobs.reading_quantiles_approx(spark, sf001).collect()}
    con = duckdb_views(sf001)
    rows = con.execute(
        "SELECT c.type_capteur, CASE WHEN isnan(m.valeur) THEN NULL ELSE m.valeur END AS v "
        "FROM mesure m JOIN capteur c ON c.id_capteur = m.id_capteur"
    ).fetchall()
    by_type: dict = {}
    for t, v in rows:
        if v is not None:
            by_type.setdefault(t, []).append(v)
    assert set(got) == {t for t, _ in rows}
    for t, values in by_type.items():
        values.sort()
        n = len(values)
        assert got[t]["nb"] == n
        for label, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            x = got[t][label]
            lo = sum(1 for v in values if v < x)
            hi = sum(1 for v in values if v <= x)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (t, label)


def test_adhoc_query_rejects_unknown_collections(spark, sf0001):
    from navette.plans.adhoc import adhoc_query
    from navette.plans.documents import build_collections
    from navette.sources.tables import read_sources

    collections = build_collections(read_sources(spark, sf0001))
    with pytest.raises(KeyError):
        adhoc_query(spark, collections, "bus_stops", "SELECT 1")
    out = adhoc_query(
        spark, collections, "capteurs",
        "SELECT type_capteur, SIZE(mesures) AS nb FROM {documents}",
    )
    assert out.preview.count() <= 10
    assert [r["colonne"] for r in out.profile.collect()] == ["nb"]


def _normalized(text):
    """GeoJSON geometry (type, coordinates) as the outline normalization defines it."""
    import json

    try:
        obj = json.loads(text) if text is not None else None
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    if "type" in obj and "coordinates" in obj:
        return obj["type"], obj["coordinates"]
    geom = obj.get("geometry")
    if isinstance(geom, dict) and "type" in geom and "coordinates" in geom:
        return geom["type"], geom["coordinates"]
    return None


def _valid_polygons(kind, coords):
    polys = [coords] if kind == "Polygon" else coords if kind == "MultiPolygon" else None
    if not polys:
        return None
    for poly in polys:
        if not poly:
            return None
        for ring in poly:
            if len(ring) < 4 or any(len(p) < 2 or p[0] is None or p[1] is None for p in ring):
                return None
    return polys


def test_districts_containing_sensors_equal_brute_force(spark, sf001):
    from navette import jobs
    from table_checks import duckdb_views

    con = duckdb_views(sf001)
    districts = con.execute("SELECT id_quartier, geojson FROM quartier WHERE id_quartier IS NOT NULL").fetchall()
    sensors = con.execute(
        "SELECT id_capteur, longitude, latitude FROM capteur WHERE id_capteur IS NOT NULL "
        "AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)"
    ).fetchall()
    expected = set()
    for qid, text in districts:
        geom = _normalized(text)
        polys = _valid_polygons(*geom) if geom else None
        if not polys:
            continue
        for sid, x, y in sensors:
            if any(_inside(p, x, y) for p in polys):
                expected.add((sid, qid))
    got = {(r[0], r[1]) for r in jobs.geo_within_districts(spark, sf001).collect()}
    assert expected and got == expected


def test_order_statistics_with_infinite_values(spark):
    from navette.operators.quantiles import order_statistics

    values = [float("-inf")] * 2 + [i / 4 for i in range(50)] + [float("inf")] * 3
    df = spark.createDataFrame([("a", v) for v in values], "k string, v double")
    ranks = (0, 1, 2, 20, 51, 52, 54)
    assert order_statistics(df, "k", "v", {"a": ranks}) == {("a", r): values[r] for r in ranks}


def test_order_statistics_take_the_same_passes_for_any_range(spark, monkeypatch):
    from navette.operators import quantiles

    passes = []
    frame = type(spark.range(1))
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda self: passes.append(1) or collect(self))
    ends = [-1.7e308, -5e-324, 0.0, 5e-324, 2.2250738585072014e-308, 1.7e308, float("-inf"), float("inf")]
    near = [1.0, math.nextafter(1.0, 2), math.nextafter(1.0, 0), math.nextafter(1024.0, 0), 1024.0, -1024.0]
    exponents = [sign * 2.0**e for e in range(-1074, 1024, 7) for sign in (-1, 1)]
    for values in (ends, near, [7.0] * 9, exponents):
        df = spark.createDataFrame([("a", v) for v in values], "k string, v double")
        passes.clear()
        found = quantiles.order_statistics(df, "k", "v", {"a": range(len(values) + 1)})
        assert found == {("a", rank): v for rank, v in enumerate(sorted(values))}
        assert len(passes) == 5


def test_column_order_statistics_read_columns_side_by_side(spark):
    from navette.operators.quantiles import column_order_statistics

    columns = {
        "wide": [float("-inf"), -1.7e308, -3.5, -0.0, 5e-324, 2.0, None, 1.7e308, float("inf"), float("inf")],
        "of ids": [float(i) for i in range(1, 11)],
        "hot": [4.25] * 6 + [None] * 4,
        "empty": [None] * 10,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` double" for c in columns)).repartition(3)
    expected = {
        (column, rank): value
        for column, values in columns.items()
        for rank, value in enumerate(sorted(v for v in values if v is not None))
    }
    for buckets in (256, 8192):
        assert column_order_statistics(df, {c: range(11) for c in columns}, buckets) == expected


def test_regions_near_points_equal_brute_force(spark):
    from navette.operators.spatial import EARTH_RADIUS_M, near_regions

    def ring(x, y, half):
        return [[x - half, y - half], [x + half, y - half], [x + half, y + half], [x - half, y + half], [x - half, y - half]]

    regions = [
        (1, [[ring(2.0, 48.0, 0.02), ring(2.0, 48.0, 0.01)]]),
        (2, [[ring(2.05, 48.0, 0.01)], [ring(2.0, 48.05, 0.01)]]),
        (3, [[ring(179.99, 60.0, 0.0099)]]),
        (3, [[ring(179.99, 60.0, 0.0099)]]),
        (4, [[[[0.0, 0.0], [1.0, None], [1.0, 1.0], [0.0, 0.0]]]]),
        (5, [[ring(2.0, 48.0, 30.0)]]),
        (None, [[ring(2.0, 48.0, 1.0)]]),
    ]
    steps = [i / 100 for i in range(-4, 8)]
    points = [(i, 2.0 + x + 0.003, 48.0 + y + 0.002) for i, (x, y) in enumerate((x, y) for x in steps for y in steps)]
    points += [points[0], (900, -179.9995, 60.0), (901, None, 48.0), (None, 2.0, 48.0)]

    def metres(x0, y0, x1, y1):
        a, b = math.radians(y0), math.radians(y1)
        h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(x1 - x0) / 2) ** 2
        return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))

    def distance(polygon, x, y):
        if _inside(polygon, x, y):
            return 0.0
        return min(
            metres(x, y, a[0] + (b[0] - a[0]) * k / 2000, a[1] + (b[1] - a[1]) * k / 2000)
            for r in polygon for a, b in zip(r, r[1:]) for k in range(2001)
        )

    expected = {}
    for pid, x, y in points:
        for rid, polygons in regions:
            if None in (pid, x, y, rid) or rid in (4, 5):
                continue
            d = min(distance(p, x, y) for p in polygons)
            if d <= 800:
                expected.setdefault((pid, rid), []).append(d)
    got = {}
    rows = near_regions(
        spark.createDataFrame(points, "id int, x double, y double"),
        spark.createDataFrame(regions, "id int, polygons array<array<array<array<double>>>>"),
        800.0,
    ).collect()
    for row in rows:
        got.setdefault((row[0], row[1]), []).append(row[2])
    everywhere = {k: got.pop(k) for k in list(got) if k[1] == 5}
    assert len(everywhere) == len({p[0] for p in points if None not in p}) - 1
    assert len(got[900, 3]) == 2 and got.keys() == expected.keys()
    for key, found in got.items():
        assert found == pytest.approx(expected[key], rel=1e-3, abs=0.01), key
