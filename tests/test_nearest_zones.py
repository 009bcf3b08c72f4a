"""Nearest zones against the distances from every point to every edge."""

import math

import pytest
from pyspark.sql import functions as F

from blotter.operators.nearest_zones import nearest_zones
from blotter.plans import geo
from blotter.sources.complaints import table


def edge_metres(px, py, a, b):
    ax, ay, bx, by = a[0] * 84_300, a[1] * 111_195, b[0] * 84_300, b[1] * 111_195
    length = (bx - ax) ** 2 + (by - ay) ** 2
    t = min(1, max(0, ((px - ax) * (bx - ax) + (py - ay) * (by - ay)) / length)) if length else 0
    return math.hypot(px - ax - t * (bx - ax), py - ay - t * (by - ay))


def plain_nearest(zones, zoning, lat, lon):
    far = sorted((feature_no, zone_id, min(edge_metres(lon * 84_300, lat * 111_195, a, b) for part in geometry for ring in part for a, b in zip(ring, ring[1:])))
                 for zone_id, z, feature_no, geometry in zones if z == zoning)
    least = min(x[2] for x in far)
    return next((zone_id, least) for _, zone_id, distance in far if distance < least + 0.001)


def ring(x, y, size):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def test_holes_parts_ties_and_far_points(spark):
    """Made-up squares: one with a hole, one of two parts, and two that touch."""
    zones = [("b", "postal", 7, [[ring(0.0, 0.0, 0.1), ring(0.02, 0.02, 0.06)]]), ("a", "postal", 3, [[ring(0.1, 0.0, 0.1)], [ring(3.0, 3.0, 0.01)]]),
             ("t", "tract", 1, [[ring(0.5, 0.5, 0.1)]]), ("e", "tract", 2, [[[[0.0, 0.0]]], []])]
    layer = spark.createDataFrame(zones, "zone_id string, zoning string, feature_no int, geometry array<array<array<array<double>>>>")
    places = [(0.05, 0.05), (0.05, 0.079), (0.1, 0.1), (0.1005, 0.1), (0.15, 0.1), (2.9, 2.9), (-40.0, 170.0), (0.0, 0.0), (90.0, -180.0), (0.3, 0.3)]
    points = spark.createDataFrame([(z, f"{p}", *p) for z in ("postal", "tract") for p in places] + [("none", "x", 1.0, 1.0), ("postal", "y", None, 1.0)],
                                   "zoning string, key string, lat double, lon double")
    found = {(r.zoning, r.key): (r.zone_id, r.distance) for r in nearest_zones(points, layer, "key").collect()}
    assert len(found) == 2 * len(places)
    for z in ("postal", "tract"):
        for p in places:
            zone_id, distance = plain_nearest(zones[:3], z, *p)
            assert found[z, f"{p}"][0] == zone_id
            assert found[z, f"{p}"][1] == pytest.approx(distance, abs=1e-6)
    assert found["postal", "(0.1, 0.1)"] == ("a", 0.0)
    assert nearest_zones(points.limit(0), layer, "key").count() == 0


def test_repaired_points(spark, odd, tmp_path):
    zones = [(r.zone_id, r.zoning, r.feature_no, r.geometry) for r in table(spark, odd, "zones").collect()]
    assigned = geo.zone_assignment(spark, odd)
    repaired = geo.unmatched_point_repair(spark, odd, lookup_dir=f"{tmp_path}/lookup", totals_dir=f"{tmp_path}/totals").collect()
    points = {r.lat_lon: r for r in assigned.collect()}
    missing = {"postal": "ZIP_NOT_FOUND", "tract": "CT_NOT_FOUND"}
    unmatched = {(z, r.lat_lon) for r in points.values() for z, zone in (("postal", r.postal_zone), ("tract", r.tract)) if zone == missing[z]}
    assert {(r.zoning, r.lat_lon) for r in repaired} == unmatched and len(repaired) == len(unmatched)
    for r in sorted(repaired)[::max(1, len(repaired) // 150)]:
        point = points[r.lat_lon]
        zone_id, distance = plain_nearest(zones, r.zoning, point.lat, point.lon)
        assert (r.n, r.zone_id, r.distance_m) == (point.n, zone_id if distance <= 1000 else missing[r.zoning], math.floor(distance))
    lookup = {r.lat_lon: r for r in spark.read.parquet(f"{tmp_path}/lookup").collect()}
    labels = {(r.zoning, r.lat_lon): r.zone_id for r in repaired}
    assert {k: (r.postal_zone, r.tract) for k, r in lookup.items()} == {
        k: (labels.get(("postal", k), r.postal_zone), labels.get(("tract", k), r.tract)) for k, r in points.items()}
    totals = {r.zoning: r.n for r in spark.read.parquet(f"{tmp_path}/totals").groupBy("zoning").agg(F.sum("incidents").alias("n")).collect()}
    assert totals["postal"] == sum(r.n for r in lookup.values() if r.postal_zone != "ZIP_NOT_FOUND")
    assert any(r.distance_m > 1000 for r in repaired) and any(r.zone_id not in missing.values() for r in repaired)
