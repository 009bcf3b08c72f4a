"""Column preparation steps as DataFrame -> DataFrame operators, for use with ``DataFrame.transform``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import parse as P


def with_date_parts(df: DataFrame, col: str, mode: str = "fixed", prefix: str = "") -> DataFrame:
    """Adds ``year``, ``month``, ``day`` (NULL on failure, no calendar check) and ``date`` (a real day).

    ``fixed`` reads characters 1-2, 4-5 and 7 on; ``split`` splits on '/' and accepts unpadded parts.
    """
    if mode == "fixed":
        m, d, y = P.fixed_date_parts(col)
        date = P.fixed_real_date(col)
    elif mode == "split":
        m, d, y = P.split_date_parts(col)
        date = P.split_real_date(col)
    else:
        raise ValueError(f"mode must be 'fixed' or 'split', not {mode!r}")
    ok = P.all_present(m, d, y)
    return df.select(
        "*",
        F.when(ok, y).alias(f"{prefix}year"), F.when(ok, m).alias(f"{prefix}month"),
        F.when(ok, d).alias(f"{prefix}day"), date.alias(f"{prefix}date"),
    )


def with_time_parts(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Adds ``hour`` and ``minute`` with no range check (hour 24 survives); NULL when either fails."""
    h, mi = P.hour_of(col), P.minute_of(col)
    ok = P.all_present(h, mi)
    return df.select("*", F.when(ok, h).alias(f"{prefix}hour"), F.when(ok, mi).alias(f"{prefix}minute"))


def with_hour_of_week(df: DataFrame, date: str = "date", hour: str = "hour") -> DataFrame:
    """Adds ``weekday`` (Monday 0) and ``hour_of_week`` = 24 * weekday + hour."""
    wd = P.weekday_of(date)
    return df.select("*", wd.alias("weekday"), (24 * wd + F.col(hour)).alias("hour_of_week"))


def with_dst_flag(df: DataFrame, date: str, tz: str, standard_offset_minutes: int, out: str = "dst") -> DataFrame:
    """Adds 1 when ``tz`` observes daylight time at local midnight of the date, else 0."""
    return df.withColumn(out, P.dst_flag(F.col(date), tz, standard_offset_minutes))


def with_point(df: DataFrame, col: str = "lat_lon") -> DataFrame:
    """Adds ``lat`` and ``lon`` from '(lat, lon)' text and drops rows whose text holds no point."""
    lat, lon = P.point_parts(col)
    out = df.select("*", lat.alias("lat"), lon.alias("lon"))
    return out.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def keep_known(df: DataFrame, keys: Sequence[str], sentinels: Sequence = (), since: str | None = None,
               date: str = "date") -> DataFrame:
    """Drops rows with a NULL or sentinel key, and rows dated before ``since``."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
        if sentinels:
            cond = cond & ~F.col(k).isin(list(sentinels))
    if since:
        cond = cond & (F.col(date) >= F.lit(since).cast("date"))
    return df.filter(cond)


def drop_heaped_dates(df: DataFrame, date: str = "date", rule: str = "month_starts") -> DataFrame:
    """Drops dates where unknown dates pile up: every 1st of a month, or only 1 January."""
    d = F.col(date)
    if rule == "month_starts":
        return df.filter(F.dayofmonth(d) != 1)
    if rule == "new_year":
        return df.filter(~((F.month(d) == 1) & (F.dayofmonth(d) == 1)))
    raise ValueError(f"rule must be 'month_starts' or 'new_year', not {rule!r}")


def label_unknown(df: DataFrame, col: str, label: str = "UNKNOWN") -> DataFrame:
    """A blank category (NULL or empty) becomes ``label``."""
    return df.withColumn(col, F.coalesce(P.blank_to_null(col), F.lit(label)))


def trim_extremes(df: DataFrame, cols: Sequence[str], limit: float = 0.25) -> DataFrame:
    """Keeps rows where every listed absolute value is strictly under ``limit``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.abs(F.col(c)) < limit)
    return df.filter(cond)
