"""The k nearest points equal a comparison of all pairs, in crowded and in empty areas."""

from __future__ import annotations

import math
import random

import pytest

from navette.operators.nearest import nearest
from navette.operators.spatial import EARTH_RADIUS_M

DDL = "id bigint, latitude double, longitude double"


def _metres(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def _usable(rows):
    return [r for r in rows if None not in r and all(math.isfinite(v) for v in r[1:])]


def _brute_force(centres, points, k):
    best = {}
    for cid, *c in _usable(centres):
        for pid, *p in _usable(points):
            d = _metres(c, p)
            best.setdefault(cid, {})[pid] = min(d, best.get(cid, {}).get(pid, d))
    return {cid: sorted((d, pid) for pid, d in found.items())[:k] for cid, found in best.items()}


def _check(spark, centres, points, k):
    result = nearest(spark.createDataFrame(centres, DDL), spark.createDataFrame(points, DDL), k)
    found = {}
    for cid, pid, distance, rang in sorted(result.collect(), key=lambda r: (r[0], r[3])):
        found.setdefault(cid, []).append((distance, pid))
        assert rang == len(found[cid])
    expected = _brute_force(centres, points, k)
    assert found.keys() == expected.keys()
    for cid, rows in expected.items():
        assert [pid for _, pid in found[cid]] == [pid for _, pid in rows]
        assert [d for d, _ in found[cid]] == pytest.approx([d for d, _ in rows], rel=1e-9, abs=1e-6)


def test_crowded_and_sparse_areas(spark):
    rng = random.Random(4)
    # Made-up positions: a crowd within 2 km, a few lone points, both sides of the date line, a pole.
    crowd = [(i, 48.85 + rng.random() / 50, 2.35 + rng.random() / 50) for i in range(600)]
    lone = [(1000 + i, rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(12)]
    edges = [(2000, 10.0, 179.99), (2001, 10.0, -179.98), (2002, 89.99, 20.0), (2003, 89.98, -160.0)]
    centres = [(i, 48.8 + rng.random() / 10, 2.3 + rng.random() / 10) for i in range(40)]
    centres += [(100 + i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(40)]
    centres += [(200, 10.0, -179.999), (201, 90.0, 0.0)]
    for k in (1, 7):
        _check(spark, centres, crowd + lone + edges, k)


def test_repeated_and_unusable_rows(spark):
    centres = [(1, 45.0, 5.0), (1, 45.0, 5.0), (1, 46.0, 5.0), (2, -0.0, 0.0), (None, 1.0, 1.0), (3, None, 1.0)]
    points = [(n, 45.5, 5.0) for n in range(60, 0, -1)]
    points += [(5, 46.0, 5.0), (5, 0.0, 0.0), (7, float("nan"), 5.0), (8, float("inf"), 0.0), (None, 45.0, 5.0)]
    for k in (1, 4, 100):
        _check(spark, centres, points, k)


def test_empty_sides(spark):
    some, none = [(1, 45.0, 5.0)], []
    _check(spark, some, none, 3)
    _check(spark, none, some, 3)
    with pytest.raises(ValueError):
        nearest(spark.createDataFrame(some, DDL), spark.createDataFrame(some, DDL), 0)
