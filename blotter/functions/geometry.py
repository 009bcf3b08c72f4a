"""Point-in-polygon as Spark higher-order-function expressions.

Geometry is ``array<array<array<array<double>>>>``: parts, rings, vertices ``[x, y]`` with x the
longitude. The first ring of a part is its outer ring and later rings are holes; rings are closed.
A point lies in a feature when it is inside the outer ring of some part and inside none of that
part's holes (even-odd rule). A point on any ring counts as outside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _segments(ring: Column) -> Column:
    return F.sequence(F.lit(0), F.size(ring) - 2)


def on_ring(ring: Column, x: Column, y: Column) -> Column:
    """True when (x, y) lies exactly on a segment of ``ring``."""

    def touches(i):
        ax, ay = ring[i][0], ring[i][1]
        bx, by = ring[i + 1][0], ring[i + 1][1]
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        return (
            (cross == 0)
            & (x >= F.least(ax, bx)) & (x <= F.greatest(ax, bx))
            & (y >= F.least(ay, by)) & (y <= F.greatest(ay, by))
        )

    return F.when(F.size(ring) < 2, F.lit(False)).otherwise(F.exists(_segments(ring), touches))


def inside_ring(ring: Column, x: Column, y: Column) -> Column:
    """Even-odd ray casting towards +x: True when the crossing count is odd."""

    def crossing(acc, i):
        ax, ay = ring[i][0], ring[i][1]
        bx, by = ring[i + 1][0], ring[i + 1][1]
        straddles = (ay > y) != (by > y)
        hit = straddles & (x < (bx - ax) * (y - ay) / (by - ay) + ax)
        return F.when(hit, acc + 1).otherwise(acc)

    crossings = F.when(F.size(ring) < 2, F.lit(0)).otherwise(
        F.aggregate(_segments(ring), F.lit(0), crossing)
    )
    return crossings % 2 == 1


def strictly_inside_ring(ring: Column, x: Column, y: Column) -> Column:
    return ~on_ring(ring, x, y) & inside_ring(ring, x, y)


def in_part(part: Column, x: Column, y: Column) -> Column:
    """True when (x, y) is strictly inside the part's outer ring and outside all its holes, off every ring."""
    outer = part[0]
    holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))
    clear_of_holes = F.forall(holes, lambda h: ~on_ring(h, x, y) & ~inside_ring(h, x, y))
    return strictly_inside_ring(outer, x, y) & clear_of_holes



def ring_bounds(ring: Column) -> tuple[Column, Column, Column, Column]:
    """(min x, max x, min y, max y) of one ring."""
    xs = F.transform(ring, lambda v: v[0])
    ys = F.transform(ring, lambda v: v[1])
    return F.array_min(xs), F.array_max(xs), F.array_min(ys), F.array_max(ys)
