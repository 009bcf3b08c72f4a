"""Reshaping, set and key operations over long tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pivot_counts(df: DataFrame, index: Sequence[str], column: str, values: Sequence, measure: str = "n") -> DataFrame:
    """Long to wide with sums, one column per listed value (0 where absent).

    The values are given, so Spark needs no extra pass to discover them.
    """
    wide = df.groupBy(*index).pivot(column, list(values)).agg(F.sum(measure))
    return wide.select(*index, *[F.coalesce(F.col(f"`{v}`"), F.lit(0)).alias(str(v)) for v in values])


def stack_periods(df: DataFrame, ids: Sequence[str], columns: dict[str, int | str], label: str = "period",
                  value: str = "value") -> DataFrame:
    """Wide to long: one row per id and listed column, with the column's period label; repeats kept."""
    entries = F.array(*[F.struct(F.lit(p).alias(label), F.col(c).alias(value)) for c, p in columns.items()])
    return df.select(*ids, F.inline(entries))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key: the first by ``order`` (unlike ``dropDuplicates``, which keeps any row)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur on more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n")).filter(F.col("n") > 1)


def backfill_lookup(df: DataFrame, retry: DataFrame, keys: Sequence[str], col: str, failed: Sequence[str]) -> DataFrame:
    """Replaces failed labels in ``col`` with the label from ``retry`` (same keys) when it has one."""
    fixes = retry.select(*keys, F.col(col).alias("_retry")).filter(~F.col("_retry").isin(list(failed)))
    out = df.join(fixes, list(keys), "left")
    fixed = F.when(F.col(col).isin(list(failed)) & F.col("_retry").isNotNull(), F.col("_retry")).otherwise(F.col(col))
    return out.withColumn(col, fixed).drop("_retry")


def filter_by_total(df: DataFrame, entity: str, value: str, low: float | None = None,
                    high: float | None = None) -> DataFrame:
    """Keeps whole entities whose total ``value`` is at least ``low`` and above ``high`` (each optional)."""
    totals = df.groupBy(entity).agg(F.sum(value).alias("_total"))
    cond = F.lit(True)
    if low is not None:
        cond = cond & (F.col("_total") >= low)
    if high is not None:
        cond = cond & (F.col("_total") > high)
    return df.join(totals.filter(cond).select(entity), entity, "left_semi")


def align_lagged(df: DataFrame, entity: str, period: str, x: str, y: str, lag: int = 1) -> DataFrame:
    """Pairs ``x`` at period t with ``y`` at period t + lag of the same entity (lag may be negative)."""
    later = df.select(entity, (F.col(period) - lag).alias(period), F.col(y).alias(f"{y}_lagged"))
    return df.select(entity, period, x).join(later, [entity, period], "inner")
