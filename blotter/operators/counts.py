"""Counting operators.

Every count report is a partial-plus-final hash aggregation. When the grouping keys are costly
functions of a few raw text columns (calendar checks, time-zone offsets, regular expressions),
``count_by`` first counts rows per distinct raw value with a cheap map-side hash aggregate, then
derives the keys from those few distinct values and re-aggregates. Parsing cost then follows the
number of distinct raw values, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.parse import blank_to_null


def _named(cols: Mapping[str, Column | str]) -> list[Column]:
    return [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in cols.items()]


def count_by(
    df: DataFrame,
    keys: Mapping[str, Column | str],
    raw: Mapping[str, Column | str] | None = None,
    count_col: str = "n",
) -> DataFrame:
    """Rows per key, as ``keys`` columns plus a bigint ``count_col``.

    ``raw`` names narrow expressions over ``df`` to aggregate on first; ``keys`` are then
    expressions over those raw columns. Without ``raw``, keys are expressions over ``df``.
    """
    if raw:
        pre = df.groupBy(*_named(raw)).agg(F.count(F.lit(1)).alias("_n"))
        return pre.groupBy(*_named(keys)).agg(F.sum("_n").cast("long").alias(count_col))
    return df.groupBy(*_named(keys)).agg(F.count(F.lit(1)).cast("long").alias(count_col))


def count_text(df: DataFrame, column: str, name: str) -> DataFrame:
    """Rows per distinct text value; NULL and the empty string form one NULL group."""
    return count_by(df, {name: blank_to_null(column)})


def presence_counts(df: DataFrame, column: str, label: str) -> DataFrame:
    """``label`` for rows with any value in ``column`` against the blank group (NULL)."""
    present = blank_to_null(column).isNotNull()
    return count_by(df, {"presence": F.when(present, F.lit(label))})


def peak_and_trough(counts: DataFrame, group: str, bucket: str, n: str = "n") -> DataFrame:
    """Per group, the bucket with the most rows and the one with the fewest; ties to the smaller bucket."""
    return counts.groupBy(group).agg(
        F.max_by(bucket, F.struct(F.col(n), -F.col(bucket))).alias(f"peak_{bucket}"),
        F.max(n).alias("peak_n"),
        F.min_by(bucket, F.struct(F.col(n), F.col(bucket))).alias(f"low_{bucket}"),
        F.min(n).alias("low_n"),
    )
