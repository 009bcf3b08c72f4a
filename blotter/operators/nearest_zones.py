"""The nearest zone of points that lie in none.

Distances are measured to the edges of all rings. A point is first compared with the edges in its own grid cell
and those around it; any edge nearer than the side of a cell is among them. Points that find none that near try
again with cells four times as wide, and so on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import stage

#: Metres per degree, on a plane around the city.
LATITUDE_METRES = 111_195.0
LONGITUDE_METRES = 84_300.0
#: Features less farther than this than the nearest one are as near.
TIE_METRES = 0.001

_FIRST_CELL = 1_000.0
_WIDER = 4
#: Beyond this side, in metres, all edges share a cell.
_WHOLE_PLANE = 1e8


def ring_edges(zones: DataFrame) -> DataFrame:
    """(zoning, feature_no, zone_id, ax, ay, bx, by): the edges of every ring of every part, in metres."""
    rings = zones.select("zoning", "feature_no", "zone_id", F.explode(F.flatten("geometry")).alias("ring"))
    ends = F.arrays_zip(F.slice("ring", 1, F.greatest(F.size("ring") - 1, F.lit(0))).alias("a"), F.slice("ring", 2, F.size("ring")).alias("b"))
    edges = rings.select("zoning", "feature_no", "zone_id", F.explode(ends).alias("edge"))
    return edges.select("zoning", "feature_no", "zone_id", *(
        (F.col(f"edge.{end}")[axis] * metres).alias(f"{end}{name}")
        for end in "ab" for axis, name, metres in ((0, "x", LONGITUDE_METRES), (1, "y", LATITUDE_METRES))))


def edge_distance(x: Column, y: Column) -> Column:
    """From the point (x, y) to the nearest spot on the edge from (ax, ay) to (bx, by)."""
    ax, ay, dx, dy = F.col("ax"), F.col("ay"), F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    along = F.coalesce(F.try_divide((x - ax) * dx + (y - ay) * dy, dx * dx + dy * dy), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(x - ax - along * dx, y - ay - along * dy)


def _cell(metres: Column, side: float) -> Column:
    return F.floor(metres / side) if side < _WHOLE_PLANE else F.lit(0).cast("long")


def _in_cells(edges: DataFrame, side: float) -> DataFrame:
    """Each edge once for every cell that its box touches or that lies beside one of those."""
    for axis in "xy":
        low, high = F.least(f"a{axis}", f"b{axis}"), F.greatest(f"a{axis}", f"b{axis}")
        around = (_cell(low, side) - 1, _cell(high, side) + 1) if side < _WHOLE_PLANE else (F.lit(0).cast("long"),) * 2
        edges = edges.withColumn(f"c{axis}", F.explode(F.sequence(*around)))
    return edges


def nearest_zones(points: DataFrame, zones: DataFrame, key: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """The zone nearest to each point, among those of the point's ``zoning``: ``zoning``, ``key``, ``zone_id`` and ``distance`` in metres.

    ``zoning`` and ``key`` tell points apart. The lowest ``feature_no`` wins among features as near as ``TIE_METRES``.
    Points of a zoning without zones, or without coordinates, are left out.
    """
    edges = stage(ring_edges(zones), "ring_edges")
    box = edges.groupBy("zoning").agg(*(f(g(f"a{axis}", f"b{axis}")).alias(f"{axis}_{name}")
                                        for axis in "xy" for f, g, name in ((F.min, F.least, "min"), (F.max, F.greatest, "max"))))
    outside = lambda axis: F.greatest(F.lit(0.0), F.col(f"{axis}_min") - F.col(axis), F.col(axis) - F.col(f"{axis}_max"))
    left = points.select("zoning", key, (F.col(lon) * LONGITUDE_METRES).alias("x"), (F.col(lat) * LATITUDE_METRES).alias("y")).join(box, "zoning")
    left = stage(left.select("zoning", key, "x", "y", F.greatest(outside("x"), outside("y")).alias("at_least")).filter("x IS NOT NULL AND y IS NOT NULL"), "unplaced_points")

    found, side = None, _FIRST_CELL
    while True:
        ahead = left.agg(F.min("at_least")).first()[0]
        if ahead is None:
            break
        while side < min(ahead, _WHOLE_PLANE):
            side *= _WIDER
        near = left.withColumns({"cx": _cell(F.col("x"), side), "cy": _cell(F.col("y"), side)}).join(_in_cells(edges, side), ["zoning", "cx", "cy"])
        features = near.groupBy("zoning", key, "feature_no", "zone_id").agg(F.min(edge_distance(F.col("x"), F.col("y"))).alias("distance"))
        each = features.groupBy("zoning", key).agg(F.min("distance").alias("distance"), F.collect_list(F.struct("feature_no", "zone_id", F.col("distance").alias("far"))).alias("all"))
        first = F.array_min(F.filter("all", lambda f: f["far"] < F.col("distance") + TIE_METRES))
        settled = each.select("zoning", key, first["zone_id"].alias("zone_id"), "distance")
        if side < _WHOLE_PLANE:
            settled = settled.filter(F.col("distance") + TIE_METRES <= side)
        settled = stage(settled, "nearest_zones")
        found = settled if found is None else found.union(settled)
        if side >= _WHOLE_PLANE:
            break
        left, side = stage(left.join(settled, ["zoning", key], "left_anti"), "unplaced_points"), side * _WIDER
    return found if found is not None else left.select("zoning", key, F.lit("").alias("zone_id"), F.lit(0.0).alias("distance"))
