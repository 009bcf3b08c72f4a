"""Areas where cases crowd together, whatever borders run through them."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.spatial import connected_components
from blotter.session import stage


def _beside(cells: DataFrame, reach: int) -> DataFrame:
    """Each row once for every cell at most ``reach`` cells away in both directions, as (``nx``, ``ny``)."""
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    return cells.withColumn("nx", F.explode(F.transform(steps, lambda d: F.col("cx") + d))).withColumn(
        "ny", F.explode(F.transform(steps, lambda d: F.col("cy") + d)))


def _cases_around(reach: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Adds up the cases at most ``reach`` from each spot of a block that is its ``own``.

    Running totals along each row of the plane give the cases of a disc row by row, so the work per spot depends
    on ``reach`` alone, not on how many other spots are near.
    """
    halves = np.array([math.isqrt(reach ** 2 - d ** 2) for d in range(reach + 1)])

    def count(spots: pd.DataFrame) -> pd.DataFrame:
        spots = spots.sort_values("y")
        x, y, n = (spots[c].to_numpy() for c in ("x", "y", "n"))
        x = x - x.min() + reach
        own = spots["own"].to_numpy()
        own_x, own_y, around = x[own], y[own], np.zeros(own.sum(), "int64")
        rows, begins = np.unique(y, return_index=True)
        for row, begin, end in zip(rows, begins, [*begins[1:], len(y)]):
            total = np.zeros(x.max() + reach + 2, "int64")
            total[x[begin:end] + 1] = n[begin:end]
            total = total.cumsum()
            near = slice(*np.searchsorted(own_y, [row - reach, row + reach + 1]))
            half = halves[np.abs(own_y[near] - row)]
            around[near] += total[own_x[near] + half + 1] - total[own_x[near] - half]
        return spots.loc[own, ["x", "y", "n"]].assign(around=around)

    return count


def _touching_cells(dense: DataFrame, reach: int, steps: int) -> DataFrame:
    """Pairs of cells (``src``, ``dst``) up to ``steps`` apart that hold spots at most ``reach`` from each other.

    Of two cells in different columns, only the spots at the facing end of each row can be the nearest ones; of two
    cells in one column, those at the facing end of each spot column.
    """
    def facing(line: str, across: str, ahead: Column) -> DataFrame:
        ends = dense.groupBy("cx", "cy", line).agg(F.max(across).alias("last"), F.min(across).alias("first"))
        ends = stage(ends, "cell_ends")
        a = _beside(ends, steps).filter(ahead).alias("a")
        near = (F.col("b.first") - F.col("a.last")) ** 2 + (F.col(f"b.{line}") - F.col(f"a.{line}")) ** 2 <= reach ** 2
        found = a.join(ends.alias("b"), (F.col("a.nx") == F.col("b.cx")) & (F.col("a.ny") == F.col("b.cy")) & near, "left_semi")
        return found.select(F.struct("cx", "cy").alias("src"), F.struct(F.col("nx").alias("cx"), F.col("ny").alias("cy")).alias("dst")).distinct()

    return facing("y", "x", F.expr("nx > cx")).union(facing("x", "y", F.expr("nx = cx AND ny > cy")))


def crowded_areas(spots: DataFrame, reach: int, one_in: int) -> DataFrame:
    """Groups of dense spots: ``x`` and ``y`` of the first, ``n_spots`` and ``n``, the cases on them.

    ``spots`` has distinct places (x, y) in whole units and their cases ``n``. A spot is dense when the cases at most
    ``reach`` away, its own included, are at least one in ``one_in`` of all. Dense spots at most ``reach`` apart share an
    area, also through others. Only neighbourhoods with enough cases for that are looked at closely.
    """
    placed = spots.withColumns({"cx": F.floor(F.col("x") / reach), "cy": F.floor(F.col("y") / reach)})
    placed = stage(placed, "spots")
    needed = (placed.agg(F.sum("n")).first()[0] or 0) / one_in
    around = _beside(placed.groupBy("cx", "cy").agg(F.sum("n").alias("n")), 1).groupBy("nx", "ny").agg(F.sum("n").alias("around"))
    busy = around.filter(F.col("around") >= needed).select(F.col("nx").alias("cx"), F.col("ny").alias("cy"))

    # Blocks are two cells wide, so a spot and the cells around it lie in two blocks each way.
    block = lambda c: F.floor(c / 2).cast("long")
    blocks = busy.select(block(F.col("cx")).alias("bx"), block(F.col("cy")).alias("by")).distinct()
    both = lambda c: F.explode(F.array(block(F.col(c) - 1), block(F.col(c) + 1)))
    spread = placed.withColumn("bx", both("cx")).withColumn("by", both("cy")).join(blocks, ["bx", "by"])
    own = (F.col("bx") == block(F.col("cx"))) & (F.col("by") == block(F.col("cy")))
    counted = spread.select("bx", "by", "x", "y", "n", own.alias("own")).groupBy("bx", "by").applyInPandas(_cases_around(reach), "x long, y long, n long, around long")
    dense = counted.filter(F.col("around") >= needed)

    # In a cell with a diagonal of at most ``reach``, all dense spots share an area, so cells are linked, not spots.
    side = int(reach / 2 ** 0.5)
    dense = stage(dense.select("x", "y", "n", F.floor(F.col("x") / side).alias("cx"), F.floor(F.col("y") / side).alias("cy")), "dense_spots")
    links = _touching_cells(dense, reach, -(-reach // side)).select(F.lit("").alias("zoning"), "src", "dst")
    nodes = dense.select(F.lit("").alias("zoning"), F.struct("cx", "cy").alias("node")).distinct()
    areas = connected_components(nodes, links).select("node.cx", "node.cy", "label")
    found = dense.join(areas, ["cx", "cy"]).groupBy("label").agg(F.min(F.struct("x", "y")).alias("first"), F.count("*").alias("n_spots"), F.sum("n").alias("n"))
    return found.select("first.x", "first.y", "n_spots", "n")
