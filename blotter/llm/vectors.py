"""Embedding columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import stage


def usable(column: str) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    value = F.col(column).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(value) > 0), F.lit(False))


def numbered(vectors: DataFrame, id_column: str, vector_column: str, *others: str) -> DataFrame:
    """Rows with a number of their own, so that repeated ids stay apart: ``row``, ``id``, ``vector`` and others."""
    return stage(vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
        F.when(usable(vector_column), F.col(vector_column)).alias("vector"), *others), "vectors")


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)
