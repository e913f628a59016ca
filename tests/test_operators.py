"""Operators against brute-force answers on rows built here."""

import math
from collections import Counter
import random

import pytest
from pyspark.sql import functions as F

from landfall.operators.components import connected_components
from landfall.operators.interpolate import interpolate_linear
from landfall.operators.lookup import broadcast_if_small
from landfall.operators.nearest import nearest_neighbours
from landfall.operators.ranking import global_top_k_dense, latest_per_key, top_k_dense


def test_top_k_dense_keeps_ties(spark):
    df = spark.createDataFrame([("a", 5), ("a", 5), ("a", 4), ("a", 3), ("a", 1), ("b", 2)],
                               "g string, v int")
    got = sorted(tuple(r) for r in top_k_dense(df, ["g"], "v", 2).collect())
    assert got == [("a", 4, 2), ("a", 5, 1), ("a", 5, 1), ("b", 2, 1)]


def test_global_top_k_dense_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(1, 30)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v int")
    got = sorted((r["id"], r["rank"]) for r in global_top_k_dense(df, "v", 4).collect())
    top = sorted({v for _, v in rows}, reverse=True)[:4]
    want = sorted((i, top.index(v) + 1) for i, v in rows if v in top)
    assert got == want


def test_latest_per_key_keeps_every_row_on_newest_date(spark):
    import datetime as dt
    d1, d2 = dt.date(2013, 8, 1), dt.date(2013, 9, 1)
    df = spark.createDataFrame([("x", d1, 1.0), ("x", d2, 2.0), ("x", d2, None), ("y", d1, 3.0)],
                               "k string, d date, v double")
    got = Counter(tuple(r) for r in latest_per_key(df, ["k"], "d").collect())
    assert got == Counter([("x", d2, 2.0), ("x", d2, None), ("y", d1, 3.0)])


def test_broadcast_if_small(spark):
    df = spark.range(10)
    assert "broadcast" in broadcast_if_small(df, 10)._jdf.queryExecution().analyzed().toString().lower()
    assert broadcast_if_small(df, 9) is df


def test_interpolation_matches_python(spark):
    import datetime as dt
    base = dt.date(2000, 1, 1)
    series = {"s1": [1.0, None, None, 4.0, None], "s2": [None, 2.0, None, 8.0], "s3": [None]}
    rows = [(k, base + dt.timedelta(days=31 * i), v) for k, vs in series.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    got = {(r.k, r.d): (r.value, r.filled) for r in
           interpolate_linear(df, ["k"], "d", "v").collect()}
    for k, d, v in rows:
        known = [(dd, vv) for kk, dd, vv in rows if kk == k and vv is not None]
        before = [p for p in known if p[0] < d]
        after = [p for p in known if p[0] > d]
        if v is not None:
            assert got[(k, d)] == (v, False)
        elif before and after:
            (bd, bv), (ad, av) = before[-1], after[0]
            want = bv + (av - bv) * (d - bd).days / (ad - bd).days
            assert got[(k, d)][0] == pytest.approx(want) and got[(k, d)][1] is True
        else:
            assert got[(k, d)] == (None, False)


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(220)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(100, 160)]  # a long chain
    edges += [("n001", "outside")]  # an edge to a node outside the graph is ignored
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "id string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.id: r.component for r in got.collect()} == _components(nodes, edges)


def _haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_neighbours_exact(spark):
    rnd = random.Random(5)
    pts = {f"a{i:03d}": (rnd.uniform(25, 49), rnd.uniform(-124, -67)) for i in range(150)}
    pts.update({"dense1": (40.0, -100.0), "dense2": (40.0, -100.0), "dense3": (40.0, -100.0),
                "near": (40.0001, -100.0), "lonely": (-60.0, 150.0), "pole": (89.9, 10.0)})
    df = spark.createDataFrame([(k, v[0], v[1]) for k, v in pts.items()],
                               "id string, lat double, lon double")
    got = {r.id: (r.nearest_id, r.distance_km) for r in
           nearest_neighbours(df, "id", "lat", "lon").collect()}
    assert set(got) == set(pts)
    for k, p in pts.items():
        best = min((_haversine(p, q), o) for o, q in pts.items() if o != k)
        assert got[k][0] == best[1], k
        assert got[k][1] == pytest.approx(best[0], abs=1e-6)


def test_nearest_neighbours_across_the_antimeridian_and_pole(spark):
    pts = {"east": (10.0, 179.99), "west": (10.0, -179.99), "far": (10.0, 170.0),
           "pole_a": (89.99, 0.0), "pole_b": (89.99, 180.0), "mid": (0.0, 0.0)}
    df = spark.createDataFrame([(k, v[0], v[1]) for k, v in pts.items()],
                               "id string, lat double, lon double")
    got = {r.id: r.nearest_id for r in nearest_neighbours(df, "id", "lat", "lon").collect()}
    assert got["east"] == "west" and got["west"] == "east"
    assert got["pole_a"] == "pole_b" and got["pole_b"] == "pole_a"
    for k, p in pts.items():
        best = min((_haversine(p, q), o) for o, q in pts.items() if o != k)
        assert got[k] == best[1], k
