import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.functions.shuffle import shuffled
from blotter.operators import spatial as G
from blotter.operators.zones import locate_points

ZONE_SCHEMA = "zone_id string, zoning string, feature_no int, borough string, geometry array<array<array<array<double>>>>"


def square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def ray_inside(ring, x, y):
    inside = False
    for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            inside = not inside
    return inside


def on_ring(ring, x, y):
    for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if cross == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return True
    return False


def brute_force(zones, x, y, zoning):
    best = None
    for zone_id, z, fno, _, geom in zones:
        if z != zoning:
            continue
        for part in geom:
            outer, holes = part[0], part[1:]
            if on_ring(outer, x, y) or not ray_inside(outer, x, y):
                continue
            if any(on_ring(h, x, y) or ray_inside(h, x, y) for h in holes):
                continue
            if best is None or fno < best[0]:
                best = (fno, zone_id)
    return best[1] if best else "NONE"


# Made-up zone layer: a holed square, an enclave filling the hole, a two-part feature, a concave
# feature, and a large feature listed first that overlaps the others.
ZONES = [
    ("Z0", "postal", 0, "A", [[square(0.0, 0.0, 0.3, 0.3)]]),
    ("Z1", "postal", 1, "A", [[square(0.0, 0.0, 1.0, 1.0), square(0.4, 0.4, 0.6, 0.6)]]),
    ("Z2", "postal", 2, "A", [[square(0.4, 0.4, 0.6, 0.6)]]),
    ("Z3", "postal", 3, "B", [[square(2.0, 0.0, 3.0, 1.0)], [square(5.0, 0.0, 6.0, 1.0)]]),
    ("Z4", "postal", 4, "B", [[[[1.0, 2.0], [2.0, 2.0], [2.0, 3.0], [1.5, 2.5], [1.0, 3.0], [1.0, 2.0]]]]),
]

POINTS = [
    (0.1, 0.1), (0.5, 0.5), (0.8, 0.8), (0.4, 0.5), (1.0, 0.5), (0.35, 0.35), (2.5, 0.5), (5.5, 0.5),
    (4.0, 0.5), (1.5, 2.7), (1.2, 2.7), (1.5, 2.2), (9.0, 9.0), (0.6, 0.45), (0.0, 0.0),
]


def test_locate_points_matches_brute_force_on_edge_cases(spark):
    zones = spark.createDataFrame(ZONES, ZONE_SCHEMA)
    pts = spark.createDataFrame([(f"p{i}", y, x) for i, (x, y) in enumerate(POINTS)], "key string, lat double, lon double")
    got = {r.key: r.zone for r in locate_points(pts, zones, "key", {"postal": ("zone", "NONE")}, cell=0.25).collect()}
    want = {f"p{i}": brute_force(ZONES, x, y, "postal") for i, (x, y) in enumerate(POINTS)}
    assert got == want
    assert got["p1"] == "Z2"  # inside the hole: only the enclave holds it
    assert got["p3"] == "NONE"  # on the hole's ring: outside both
    assert got["p4"] == "NONE"  # on the outer ring
    assert got["p0"] == "Z0"  # overlap: lowest feature number wins
    assert got["p7"] == "Z3"  # second part
    assert got["p9"] == "NONE"  # in the notch of the concave feature


def test_zone_assignment_matches_brute_force_on_sample(spark, odd):
    from blotter.plans.geo import distinct_points
    from blotter.sources.complaints import complaints, table

    zones = table(spark, odd, "zones")
    zone_rows = [tuple(r) for r in zones.select("zone_id", "zoning", "feature_no", "borough", "geometry").collect()]
    pts = distinct_points(complaints(spark, odd)).orderBy("lat_lon").limit(150)
    located = locate_points(pts, zones, "lat_lon", {"postal": ("postal_zone", "NF"), "tract": ("tract", "NF")})
    for r in located.collect():
        assert r.postal_zone == brute_force(zone_rows, r.lon, r.lat, "postal").replace("NONE", "NF")
        assert r.tract == brute_force(zone_rows, r.lon, r.lat, "tract").replace("NONE", "NF")


def _grid_units(spark):
    # A 3 x 3 grid of unit squares with made-up values; corners touch, so queen neighbours apply.
    rows = []
    values = [10, 2, 3, 4, 50, 6, 7, 8, 90]
    for i in range(3):
        for j in range(3):
            k = 3 * i + j
            rows.append(("g", k, [[square(float(j), float(i), j + 1.0, i + 1.0)]], values[k]))
    units = spark.createDataFrame(rows, "zoning string, feature_no int, geometry array<array<array<array<double>>>>, value long")
    return units, np.array(values, float)


def _dense_weights():
    w = np.zeros((9, 9))
    for a in range(9):
        for b in range(9):
            if a != b and abs(a // 3 - b // 3) <= 1 and abs(a % 3 - b % 3) <= 1:
                w[a, b] = 1
    return w / w.sum(axis=1, keepdims=True)


def test_queen_weights_moran_and_local_moran_match_numpy(spark):
    units, v = _grid_units(spark)
    weights = G.row_standardize(G.queen_neighbors(units))
    w = _dense_weights()
    got = np.zeros((9, 9))
    for r in weights.collect():
        got[r.src, r.dst] = r.w
    assert np.allclose(got, w)
    z = v - v.mean()
    i_expected = 9 / w.sum() * (z @ w @ z) / (z @ z)
    gm = G.global_moran(units.drop("geometry"), weights, "value").first()
    assert abs(gm.moran_i - i_expected) < 1e-12
    lm = {r.feature_no: r for r in G.local_moran(units.drop("geometry"), weights, "value").collect()}
    lag = w @ z
    for k in range(9):
        assert abs(lm[k].local_i - 8 * z[k] * lag[k] / (z @ z)) < 1e-12
    fit = G.spatial_lag(units.drop("geometry"), weights, "value").agg(F.expr("regr_slope(lag, value)")).first()[0]
    assert abs(fit - i_expected) < 1e-9  # no islands: the scatter slope equals Moran's I


def test_permutation_tests_are_deterministic_and_bounded(spark):
    units, _ = _grid_units(spark)
    base = units.drop("geometry")
    weights = G.row_standardize(G.queen_neighbors(units))
    a = G.global_moran_test(base, weights, "value", permutations=99, seed=7).first()
    b = G.global_moran_test(base.repartition(3), weights.repartition(2), "value", permutations=99, seed=7).first()
    assert a.p_sim == b.p_sim and 0.01 <= a.p_sim <= 0.5
    la = {r.feature_no: r.p_sim for r in G.local_moran_test(base, weights, "value", 99, 7).collect()}
    lb = {r.feature_no: r.p_sim for r in G.local_moran_test(base.repartition(4), weights, "value", 99, 7).collect()}
    assert la == lb and all(0.01 <= p <= 0.5 for p in la.values())


@pytest.mark.parametrize("size", [1, 2, 5, 9, 206])
def test_shuffles_are_even_permutations_of_all_places(size):
    keys = 3000
    found = shuffled(np.tile(np.arange(size), keys), np.full(keys * size, size), np.repeat(np.arange(keys), size)).reshape(keys, size)
    assert (np.sort(found, 1) == np.arange(size)).all()
    counts = np.stack([np.bincount(found[:, k], minlength=size) for k in range(size)])
    expected = keys / size
    assert ((counts - expected) ** 2 / expected).sum() < (size - 1) ** 2 + 5 * size + 5


def test_global_test_matches_numpy_over_the_same_shuffles(spark):
    units, v = _grid_units(spark)
    weights = G.row_standardize(G.queen_neighbors(units))
    got = G.global_moran_test(units.drop("geometry"), weights, "value", permutations=199, seed=7).first()
    keys = [r[0] for r in spark.range(1, 200).orderBy("id").select(F.xxhash64(F.lit(7), F.lit("g"), F.col("id").cast("int"))).collect()]
    w, z = _dense_weights(), v - v.mean()
    moran = lambda x: 9 / w.sum() * (x @ w @ x) / (x @ x)
    sims = [moran(z[shuffled(np.arange(9), np.full(9, 9), np.full(9, key, np.int64))]) for key in keys]
    reached = sum(s >= moran(z) - 1e-12 for s in sims)
    assert got.p_sim == (min(reached, 199 - reached) + 1) / 200


def test_local_test_is_near_the_exact_probabilities(spark):
    """All ways to draw a unit's neighbours from the others, counted out; a unit far off has none."""
    units, v = _grid_units(spark)
    far = spark.createDataFrame([("g", 9, [[square(9.0, 9.0, 10.0, 10.0)]], 1)], units.schema)
    units = units.union(far)
    weights = G.row_standardize(G.queen_neighbors(units))
    tested = {r.feature_no: r for r in G.hot_cold_spots(G.local_moran_test(units.drop("geometry"), weights, "value")).collect()}
    z = np.append(v, 1) - np.append(v, 1).mean()
    for unit, own in enumerate(_dense_weights() > 0):
        others = np.delete(z, unit)
        sums = np.array([sum(x) for x in itertools.combinations(others, int(own.sum()))]) * z[unit]
        reached = (sums >= z[:9][own].sum() * z[unit] - 1e-9).mean()
        assert abs(tested[unit].p_sim - min(reached, 1 - reached)) < 0.05
    assert (tested[9].p_sim, tested[9].quadrant, tested[9].spot) == (0.001, 3, 2)


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (5, 6), (7, 7), (9, 8), (3, 4), (10, 11), (11, 12), (12, 10)]
    nodes = sorted({n for e in edges for n in e} | {20})
    nd = spark.createDataFrame([("g", n) for n in nodes], "zoning string, node int")
    ed = spark.createDataFrame([("g", a, b) for a, b in edges], "zoning string, src int, dst int")
    got = {r.node: r.label for r in G.connected_components(nd, ed).collect()}
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: find(n) for n in nodes}


def test_spatial_reports_are_consistent(spark, sf001):
    from blotter.plans import geo

    neighbors = geo.queen_neighbors(spark, sf001)
    sums = neighbors.groupBy("zoning", "src").agg(F.sum("w").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)
    pairs = {(r.zoning, r.src, r.dst) for r in neighbors.collect()}
    assert all((z, d, s) in pairs for z, s, d in pairs)
    totals = geo.zone_totals(spark, sf001).agg(F.sum("incidents")).first()[0]
    za = geo.zone_assignment(spark, sf001)
    assigned = za.filter(F.col("postal_zone") != "ZIP_NOT_FOUND").agg(F.sum("n")).first()[0]
    tracts = za.filter(F.col("tract") != "CT_NOT_FOUND").agg(F.sum("n")).first()[0]
    assert totals == assigned + tracts


def test_points_are_grouped_by_hash_and_parsed_once(spark):
    """Made-up point texts, plain and odd; those that are no two numbers are left out."""
    from blotter.functions import parse
    from blotter.plans.geo import distinct_points

    texts = ["(40.5, -73.9)", "(40.5,-73.9)", "( +.5e1 ,\t7. )", "(1, 2)\n", "(1, 2", "(1, 2, 3)", "(a, 2)", "(1, )", "(NaN, 1)", "((1), 2)", "(1e999, 2)", "", None]
    rows = spark.createDataFrame([(x,) for x in texts * 2], "lat_lon string")
    points = distinct_points(rows)
    lat, lon = parse.point_parts("lat_lon")
    expected = {(r.lat_lon, r.lat, r.lon, 2) for r in rows.select("lat_lon", lat.alias("lat"), lon.alias("lon")).collect() if None not in (r.lat, r.lon)}
    assert len(expected) == 5 and {tuple(r) for r in points.collect()} == expected
    plan = points._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
