"""Daily series: zero-filled panels, moving windows, standard scores and outliers.

Series are long tables (series, date, value). Windows partition by series and order by date; the
panel holds one row per day and series, so a partition's size follows the date range, never the
number of complaints.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_panel(counts: DataFrame, series: Sequence[str], series_col: str = "series") -> DataFrame:
    """Zero for each missing (date, series) pair of a date seen in any series.

    The series list is a parameter, so it is attached to each date by ``explode``.
    """
    dates = counts.select("date").distinct()
    grid = dates.select("date", F.explode(F.array(*[F.lit(s) for s in series])).alias(series_col))
    out = grid.join(counts, [series_col, "date"], "left")
    return out.select(series_col, "date", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def add_total_series(panel: DataFrame, series_col: str = "series", total: str = "TOTAL") -> DataFrame:
    """Adds the per-date sum of all series as one more series."""
    totals = panel.groupBy("date").agg(F.sum("n").cast("long").alias("n"))
    return panel.unionByName(totals.select(F.lit(total).alias(series_col), "date", "n"))


def centered_mean(panel: DataFrame, series_col: str, width: int = 10, value: str = "n") -> DataFrame:
    """Mean of ``width`` rows around each row (``width // 2`` before), NULL unless all exist."""
    before = width // 2
    w = Window.partitionBy(series_col).orderBy("date").rowsBetween(-before, width - before - 1)
    full = F.count(value).over(w) == width
    return panel.withColumn(f"mean{width}", F.when(full, F.avg(value).over(w)))


def trailing_sum(panel: DataFrame, series_col: str, width: int = 5, value: str = "n") -> DataFrame:
    """Sum of the current row and the ``width - 1`` before it, NULL unless all exist."""
    w = Window.partitionBy(series_col).orderBy("date").rowsBetween(-(width - 1), 0)
    full = F.count(value).over(w) == width
    return panel.withColumn(f"sum{width}", F.when(full, F.sum(value).over(w)).cast("long"))


def standardize(panel: DataFrame, series_col: str, value: str = "n") -> DataFrame:
    """z = (value - series mean) / series sample deviation.

    Moments are aggregated per series and joined back, rather than computed by an unordered window.
    """
    moments = panel.groupBy(series_col).agg(
        F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd")
    )
    out = panel.join(moments, series_col, "left")
    z = F.when(F.col("_sd") > 0, (F.col(value) - F.col("_mean")) / F.col("_sd"))
    return out.withColumn("z", z).drop("_mean", "_sd")


def sigma_outliers(panel: DataFrame, series_col: str, k: float = 4.0) -> DataFrame:
    """Rows whose |z| is strictly above ``k``, marked 'high' or 'low'."""
    z = standardize(panel, series_col)
    out = z.filter(F.abs(F.col("z")) > k)
    return out.withColumn("side", F.when(F.col("z") > 0, "high").otherwise("low"))


def outlier_breadth(outliers: DataFrame) -> DataFrame:
    """Per date, how many series were high, low, or either."""
    return outliers.groupBy("date").agg(
        F.count_if(F.col("side") == "high").cast("long").alias("n_high"),
        F.count_if(F.col("side") == "low").cast("long").alias("n_low"),
    ).withColumn("n_any", F.col("n_high") + F.col("n_low"))


def extreme_days(daily: DataFrame, k: int = 10, skip_new_year: bool = True) -> DataFrame:
    """The ``k`` lowest days, the ``k`` highest, and the ``k`` highest without 1 January.

    Each list is a top-k (``orderBy`` + ``limit`` plans as a take-ordered), ties by earlier date.
    """
    lists = [
        ("lowest", daily.orderBy(F.asc("n"), F.asc("date")).limit(k)),
        ("highest", daily.orderBy(F.desc("n"), F.asc("date")).limit(k)),
    ]
    if skip_new_year:
        not_jan1 = daily.filter(~((F.month("date") == 1) & (F.dayofmonth("date") == 1)))
        lists.append(("highest_not_jan1", not_jan1.orderBy(F.desc("n"), F.asc("date")).limit(k)))
    out = None
    for name, top in lists:
        ascending = name == "lowest"
        order = [F.asc("n") if ascending else F.desc("n"), F.asc("date")]
        ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(*order)))
        ranked = ranked.select(F.lit(name).alias("list"), F.col("rank").cast("int"), "date", "n")
        out = ranked if out is None else out.unionByName(ranked)
    return out


def share_within(df: DataFrame, partition: Sequence[str], value: str = "n", out: str = "share") -> DataFrame:
    """Each row's share of its partition total."""
    w = Window.partitionBy(*partition)
    return df.withColumn(out, F.try_divide(F.col(value).cast("double"), F.sum(value).over(w)))


def period_change(df: DataFrame, entity: str, period: str, value: str, out: str) -> DataFrame:
    """(this period - previous period) / previous period; NULL without the directly preceding
    period or when it is 0."""
    w = Window.partitionBy(entity).orderBy(period)
    prev_p = F.lag(period).over(w)
    prev_v = F.lag(value).over(w)
    change = F.when(
        (prev_p == F.col(period) - 1) & prev_v.isNotNull() & (prev_v != 0),
        (F.col(value) - prev_v) / prev_v,
    )
    return df.withColumn(out, change.cast("double"))
