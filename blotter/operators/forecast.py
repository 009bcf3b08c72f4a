"""Forecasts of daily counts from the calendar: level, weekday, month and recurring days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _factor(rows: DataFrame, keys: dict[str, Column], expected: str, name: str, strength: float) -> DataFrame:
    """``rows`` with ``expected`` multiplied by what a group's counts are of its expected counts.

    ``strength`` expected events are added to both sides, so groups with few events stay near 1.
    """
    rows = rows.withColumns(keys)
    seen = rows.filter("known").groupBy(*keys).agg(
        ((F.sum("n") + strength) / (F.sum(expected) + strength)).alias("_factor"))
    return rows.join(seen, list(keys), "left").withColumn(name, F.col(expected) * F.coalesce("_factor", F.lit(1.0))).drop("_factor")


def forecast_days(history: DataFrame, days: DataFrame, strength: float = 50.0) -> DataFrame:
    """Expected counts ``forecast`` for ``days`` (series, date) from ``history`` (series, date, n).

    ``history`` has every day of the past, 0 included; it must not hold days to forecast. A series' level in
    the year before the first forecast day is scaled by factors for weekdays and months, per series, and
    for days of the year, such as holidays, over all series. A series without history gets 0.
    """
    history = history.withColumn("year", F.year("date"))
    level = history.groupBy("series", "year").agg(F.avg("n").alias("level"))
    latest = level.groupBy("series").agg(F.max_by("level", "year").alias("latest"))
    past = history.join(level, ["series", "year"]).select("series", "date", "n", "level", F.lit(True).alias("known"))
    ahead = days.join(latest, "series", "left").select(
        "series", "date", F.lit(0).cast("long").alias("n"), F.coalesce("latest", F.lit(0.0)).alias("level"), F.lit(False).alias("known"))
    rows = past.unionByName(ahead)
    series = F.col("series")
    rows = _factor(rows, {"_s": series, "_weekday": F.weekday("date")}, "level", "by_weekday", strength)
    rows = _factor(rows, {"_s": series, "_month": F.month("date")}, "by_weekday", "by_month", strength)
    rows = _factor(rows, {"_m": F.month("date"), "_d": F.dayofmonth("date")}, "by_month", "forecast", strength)
    return rows.filter("NOT known").select("series", "date", "forecast")
