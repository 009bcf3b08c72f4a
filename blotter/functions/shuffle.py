"""Random orderings that are computed, not sorted: where a shuffle puts each of a number of places."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Python workers receive this module's functions by value, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUNDS = 4


def shuffled(place: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where the shuffle named by ``key`` puts each ``place`` of 0 to ``size`` - 1.

    Places are laid out in rows of a near-square grid. Each round turns all rows, then all columns, each by
    an amount that a hash of its number gives, which never puts two places on one. The grid's last row can have
    more places than needed; a place that lands there moves on until it is back among the others.
    """
    place, size, key = place.astype(np.int64), size.astype(np.int64), key.astype(np.uint64)
    width = np.ceil(np.sqrt(size)).astype(np.int64)
    height = -(-size // np.maximum(width, 1))

    def turn(number: np.ndarray, turns: int, at: np.ndarray) -> np.ndarray:
        x = key[at] * np.uint64(0x9E3779B97F4A7C15) + number.astype(np.uint64) * np.uint64(0xD1342543DE82EF95) + np.uint64(turns)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return ((x ^ (x >> np.uint64(31))) >> np.uint64(1)).astype(np.int64)

    out, at = place.copy(), np.arange(len(place))
    while len(at):
        row, column = np.divmod(out[at], width[at])
        for k in range(ROUNDS):
            column = (column + turn(row, 2 * k, at)) % width[at]
            row = (row + turn(column, 2 * k + 1, at)) % height[at]
        out[at] = row * width[at] + column
        at = at[out[at] >= size[at]]
    return out


def shuffled_place(place: Column, size: Column, key: Column) -> Column:
    """``shuffled`` as a column; ``key`` is a long."""

    @F.pandas_udf("long")
    def apply(place: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(shuffled(place.to_numpy(), size.to_numpy(), key.to_numpy()))

    return apply(place, size, key)
