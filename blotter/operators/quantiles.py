"""Exact order statistics without sorting or gathering a column.

Values are first reduced to (group, value, count). The range of a group's values is cut into buckets, and the
counts tell which bucket holds a wanted rank; only that bucket is cut again, until it has few enough distinct values
to put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import stage

BUCKETS = 4096
#: Distinct values that one task puts in order.
ORDERED_VALUES = 100_000


def value_counts(df: DataFrame, group: str, value: str) -> DataFrame:
    """(g, v, c): how often each value occurs per group, written once. NULL values are skipped."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    return stage(counts.agg(F.count(F.lit(1)).alias("c")), "value_counts")


def _narrowed(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` (g, rank, low, high, before, values) with the range cut to the bucket that holds the rank."""
    ranges = targets.select("g", "low", "high", "before").distinct()
    # Halves, as the width of the range itself can be beyond the largest number.
    share = F.try_divide(F.col("v") / 2 - F.col("low") / 2, F.col("high") / 2 - F.col("low") / 2)
    bucket = F.least(F.floor(F.coalesce(share, F.lit(0.0)) * BUCKETS), F.lit(BUCKETS - 1))
    inside = counts.join(ranges, "g").filter("v BETWEEN low AND high").groupBy("g", "low", "before", bucket.alias("bucket")).agg(
        F.sum("c").alias("c"), F.count("*").alias("values"), F.min("v").alias("first"), F.max("v").alias("last"))
    upto = F.col("before") + F.sum("c").over(Window.partitionBy("g", "low", "before").orderBy("bucket"))
    buckets = inside.withColumn("upto", upto).drop("before")
    holds = (F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("c"))
    return targets.select("g", "rank", "low").join(buckets, ["g", "low"]).filter(holds).select(
        "g", "rank", F.col("first").alias("low"), F.col("last").alias("high"), (F.col("upto") - F.col("c")).alias("before"), "values")


def exact_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """(group, p, q): quantile ``p`` of ``value`` per group, linear interpolation between order
    statistics at position p * (count - 1). NULL values are skipped."""
    return counted_quantiles(value_counts(df, group, value), group, probs)


def counted_quantiles(counts: DataFrame, group: str, probs: Sequence[float]) -> DataFrame:
    """``exact_quantiles`` of the values in ``counts``, which ``value_counts`` made."""
    per = counts.groupBy("g").agg(F.sum("c").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"), F.count("*").alias("values"))
    wanted = per.withColumn("p", F.explode(F.array(*map(F.lit, map(float, probs))))).withColumn("pos", F.col("p") * (F.col("n") - 1))
    wanted = stage(wanted.withColumns({"lo": F.floor("pos"), "hi": F.ceil("pos")}), "wanted_ranks")
    targets = wanted.select("g", F.explode(F.array("lo", "hi")).alias("rank"), "low", "high", F.lit(0).cast("long").alias("before"), "values").distinct()
    while not targets.filter(F.col("values") > ORDERED_VALUES).isEmpty():
        targets = stage(_narrowed(counts, targets), "rank_buckets")

    ranges = targets.select("g", "low", "high", "before").distinct()
    inside = counts.join(ranges, "g").filter("v BETWEEN low AND high")
    upto = F.col("before") + F.sum("c").over(Window.partitionBy("g", "low", "before").orderBy("v"))
    ordered = inside.select("g", "v", "c", "low", upto.alias("upto"))
    holds = (F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("c"))
    hits = targets.select("g", "rank", "low").join(ordered, ["g", "low"]).filter(holds).select("g", "rank", "v")
    for end in ("lo", "hi"):
        wanted = wanted.join(hits.select("g", F.col("rank").alias(end), F.col("v").alias(f"v_{end}")), ["g", end])
    q = F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))
    return wanted.select(F.col("g").alias(group), "p", q.alias("q"))
