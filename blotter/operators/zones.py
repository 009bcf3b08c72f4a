"""Assigning points to zone features.

Containment is found with a grid-cell equi-join: every point falls in one cell, and every polygon part lists
the cells it has a share in. Cells that no ring passes through lie in a part as a whole, so their points need
no further test; only points in cells on a ring are tested exactly. The table of cells follows the zone layer,
not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geometry import in_part, ring_bounds

DEFAULT_CELL_DEGREES = 0.0025
#: Share of a cell by which a ring may miss it and still count as passing through, for rounding.
SLACK = 1e-6

PART = ["zoning", "feature_no", "zone_id", "part_no"]


def zone_parts(zones: DataFrame) -> DataFrame:
    """One row per polygon part: (zoning, feature_no, zone_id, part_no, part, outer-ring box)."""
    parts = zones.select("zoning", "feature_no", "zone_id", F.posexplode("geometry").alias("part_no", "part"))
    x0, x1, y0, y1 = ring_bounds(F.col("part")[0])
    return parts.select(
        "zoning", "feature_no", "zone_id", "part_no", "part",
        x0.alias("x_min"), x1.alias("x_max"), y0.alias("y_min"), y1.alias("y_max"),
    ).filter(F.col("x_min").isNotNull())


def _part_edges(parts: DataFrame) -> DataFrame:
    """Edges of each part's rings, by ``ring_no``, from (ax, ay) on the left to (bx, by)."""
    rings = parts.select(*PART, F.posexplode("part").alias("ring_no", "ring")).filter(F.size("ring") > 1)
    steps = F.transform(F.sequence(F.lit(1), F.size("ring") - 1), lambda i: F.array_sort(F.array(F.get("ring", i - 1), F.get("ring", i))))
    edges = rings.select(*PART, "ring_no", F.explode(steps).alias("e"))
    return edges.select(*PART, "ring_no", *(F.col("e")[end][axis].alias(f"{name}{side}") for end, name in ((0, "a"), (1, "b")) for axis, side in ((0, "x"), (1, "y"))))


def part_cells(parts: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """The grid cells (cx, cy) that each part has a share in, with ``inner``.

    ``inner`` cells lie in the part as a whole, off every ring. Per zoning and cell, features that come after one
    with the cell inside it are left out, as they never win.
    """
    column = F.explode(F.sequence(F.floor(F.col("ax") / cell - SLACK), F.floor(F.col("bx") / cell + SLACK)))
    edges = _part_edges(parts).withColumn("cx", column)
    slope = F.coalesce(F.try_divide(F.col("by") - F.col("ay"), F.col("bx") - F.col("ax")), F.lit(0.0))
    height = lambda x: F.col("ay") + slope * (x - F.col("ax"))

    # Where an edge enters and leaves a column of cells; a vertical one has all its length in it.
    upright = F.col("ax") == F.col("bx")
    enters = F.when(upright, F.col("ay")).otherwise(height(F.greatest("ax", F.col("cx") * cell)))
    leaves = F.when(upright, F.col("by")).otherwise(height(F.least("bx", (F.col("cx") + 1) * cell)))
    rows = F.sequence(F.floor(F.least(enters, leaves) / cell - SLACK), F.floor(F.greatest(enters, leaves) / cell + SLACK))
    crossed = edges.select(*PART, "cx", F.explode(rows).alias("cy"), F.lit(None).cast("int").alias("ring_no"))

    # Up a column's middle, a ring's inside lies between its first crossing and its second, and so on.
    middle = (F.col("cx") + 0.5) * cell
    crossings = edges.filter((F.col("ax") <= middle) & (middle < F.col("bx"))).groupBy(*PART, "ring_no", "cx").agg(F.array_sort(F.collect_list(height(middle) / cell - 0.5)).alias("y"))
    spans = F.transform(F.sequence(F.lit(1), F.size("y") - 1, F.lit(2)), lambda i: F.struct(F.ceil(F.get("y", i - 1)).alias("low"), (F.ceil(F.get("y", i)) - 1).alias("high")))
    spans = crossings.filter(F.size("y") > 1).select(*PART, "ring_no", "cx", F.inline(spans)).filter("low <= high")
    filled = spans.select(*PART, "ring_no", "cx", F.explode(F.sequence("low", "high")).alias("cy"))
    cells = crossed.unionByName(filled).repartition("zoning", "cx", "cy").groupBy(*PART, "cx", "cy").agg(
        F.bool_and(F.col("ring_no").isNotNull()).alias("inner"), F.max("ring_no").alias("hole")).filter("NOT inner OR hole = 0")
    first = F.min(F.when(F.col("inner"), F.col("feature_no"))).over(Window.partitionBy("zoning", "cx", "cy"))
    return cells.withColumn("first", first).filter("first IS NULL OR feature_no <= first").select("cx", "cy", *PART, "inner")


def locate_points(
    points: DataFrame, zones: DataFrame, key: str, zonings: dict[str, tuple[str, str]],
    x: str = "lon", y: str = "lat", cell: float = DEFAULT_CELL_DEGREES,
) -> DataFrame:
    """Each point row with one zone column per zoning, in a single pass over the points.

    ``zonings`` maps a zoning to (output column, not-found label). Among the features of a zoning
    that contain the point, the lowest ``feature_no`` wins. ``key`` identifies a point row.
    """
    shapes = zone_parts(zones)
    cells = part_cells(shapes, cell)
    # The ring test is compute-heavy per row while point rows are small, so adaptive execution would
    # pack them into few tasks; spread them evenly over the configured shuffle partitions instead.
    n_parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = points.repartition(n_parts, key).withColumn("cx", F.floor(F.col(x) / cell).cast("long")).withColumn(
        "cy", F.floor(F.col(y) / cell).cast("long")
    )
    # Only cells on a ring need the part's shape.
    cand = keyed.join(cells, ["cx", "cy"], "left").withColumn("part_no", F.when(~F.col("inner"), F.col("part_no")))
    cand = cand.join(shapes, PART, "left")
    px, py = F.col(x), F.col(y)
    # A cheap box test (inside whole-stage codegen) guards the exact ring test.
    in_box = (px > F.col("x_min")) & (px < F.col("x_max")) & (py > F.col("y_min")) & (py < F.col("y_max"))
    hit = F.when(F.col("inner"), F.lit(True)).otherwise(F.coalesce(in_box, F.lit(False)) & in_part(F.col("part"), px, py))
    cand = cand.withColumn("_hit", hit)
    best = [
        F.min(F.when(F.col("_hit") & (F.col("zoning") == z), F.struct("feature_no", "zone_id"))).alias(f"_{col}")
        for z, (col, _) in zonings.items()
    ]
    others = [c for c in points.columns if c != key]
    found = cand.groupBy(key).agg(*[F.first(c).alias(f"_p_{c}") for c in others], *best)
    return found.select(
        key, *[F.col(f"_p_{c}").alias(c) for c in others],
        *[F.coalesce(F.col(f"_{col}.zone_id"), F.lit(missing)).alias(col) for z, (col, missing) in zonings.items()],
    )
