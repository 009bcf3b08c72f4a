"""Crowded areas against distances between all spots."""

import time

import numpy as np
import pytest

from blotter.operators.crowding import crowded_areas
from blotter.plans import patrols
from blotter.sources.complaints import complaints


def plain_areas(spots: dict[tuple[int, int], int], reach: int, one_in: int) -> set[tuple]:
    places = sorted(spots)
    at, n = np.array(places).reshape(-1, 2), np.array([spots[p] for p in places])
    near = [((at - p) ** 2).sum(1) <= reach ** 2 for p in at]
    left = {k for k in range(len(at)) if n[near[k]].sum() * one_in >= n.sum()}
    areas = set()
    while left:
        first = min(left)
        area, waiting = set(), [first]
        while waiting:
            k = waiting.pop()
            if k in left:
                left.remove(k)
                area.add(k)
                waiting += np.flatnonzero(near[k]).tolist()
        areas.add((*places[first], len(area), int(n[list(area)].sum())))
    return areas


@pytest.mark.parametrize("seed", range(3))
def test_made_up_spots(spark, seed):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-3000, 3000, (8, 2))
    places = np.concatenate([centres[rng.integers(0, 8, 300)] + rng.integers(-250, 250, (300, 2)), [[x, 9000] for x in range(0, 4000, 100)], [[20_000, 5], [20_100, 5], [20_201, 5]]])
    spots = {tuple(map(int, p)): int(rng.integers(1, 5)) for p in places} | {(20_000, 5): 90, (20_201, 5): 90}
    df = spark.createDataFrame([(*p, n) for p, n in spots.items()], "x long, y long, n long")
    for one_in in (20, 100):
        found = crowded_areas(df, 100, one_in)
        assert {tuple(r) for r in found.collect()} == plain_areas(spots, 100, one_in)
    assert crowded_areas(df.limit(0), 100, 20).count() == 0


def test_complaints(spark, odd):
    spots = {}
    for r in complaints(spark, odd).select("x_coord_cd", "y_coord_cd").collect():
        if r[0] and r[1] and r[0].strip().isdigit() and r[1].strip().isdigit():
            place = int(r[0]), int(r[1])
            spots[place] = spots.get(place, 0) + 1
    found = {tuple(r) for r in patrols.hot_areas(spark, odd).collect()}
    assert found and found == plain_areas(spots, 500, 2000)


def test_many_spots_close_together(spark):
    """Every spot of a full square is near most others; comparing them pair by pair would take minutes."""
    side = 400
    square = spark.range(side * side).selectExpr(f"id % {side} AS x", f"id div {side} AS y", "1L AS n")
    began = time.monotonic()
    assert [tuple(r) for r in crowded_areas(square, 300, 4).collect()] == [(0, 0, side * side, side * side)]
    assert time.monotonic() - began < 60
