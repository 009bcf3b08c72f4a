"""Daily series and borough comparison reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions import parse as P
from blotter.operators import series as S
from blotter.operators.counts import count_by
from blotter.operators.reshape import pivot_counts
from blotter.plans.sql import CLEAN, sql_blank, sql_hour, sql_split_date
from blotter.session import stage
from blotter.sources.complaints import complaints, table


def _daily_counts(df: DataFrame, boroughs_only: bool = True) -> DataFrame:
    """Rows per (borough, parsed start date); unparseable dates left out."""
    if boroughs_only:
        df = df.filter(F.col("boro_nm").isin(presets.BOROUGHS))
    out = count_by(
        df, {"series": F.col("b"), "date": P.split_real_date("d")},
        raw={"b": "boro_nm", "d": "cmplnt_fr_dt"},
    )
    return out.filter(F.col("date").isNotNull())


def _borough_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = stage(_daily_counts(complaints(spark, data_dir)), "daily_borough")
    return S.fill_panel(daily, presets.BOROUGHS)


def daily_borough_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled daily complaint counts of the five boroughs plus their 'TOTAL' series."""
    return S.add_total_series(_borough_panel(spark, data_dir))


_SD = sql_split_date("cmplnt_fr_dt")
_BOROUGH_IN = "(" + ", ".join(f"'{b}'" for b in presets.BOROUGHS) + ")"
_PANEL = f"""d AS (SELECT boro_nm AS series, {_SD} AS date, count(*) AS n FROM c
WHERE boro_nm IN {_BOROUGH_IN} AND {_SD} IS NOT NULL GROUP BY 1, 2),
g AS (SELECT DISTINCT date FROM d), s AS (SELECT unnest([{', '.join(f"'{b}'" for b in presets.BOROUGHS)}]) AS series),
p AS (SELECT s.series, g.date, coalesce(d.n, 0) AS n FROM g CROSS JOIN s LEFT JOIN d USING (series, date))"""

DAILY_BOROUGH_PANEL_SQL = f"""WITH {CLEAN}, {_PANEL}
SELECT series, date, n FROM p UNION ALL SELECT 'TOTAL', date, sum(n)::BIGINT FROM p GROUP BY date"""


def daily_centered_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-row centred moving mean of each borough's zero-filled daily series."""
    panel = _borough_panel(spark, data_dir)
    out = S.centered_mean(panel, "series", 10)
    return out.select(F.col("series").alias("borough"), "date", "n", "mean10")


DAILY_CENTERED_MEAN_SQL = f"""WITH {CLEAN}, {_PANEL}
SELECT series AS borough, date, n, CASE WHEN count(n) OVER w = 10 THEN avg(n) OVER w END AS mean10
FROM p WINDOW w AS (PARTITION BY series ORDER BY date ROWS BETWEEN 5 PRECEDING AND 4 FOLLOWING)"""


def daily_trailing_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-row trailing sum of each borough's zero-filled daily series."""
    panel = _borough_panel(spark, data_dir)
    out = S.trailing_sum(panel, "series", 5)
    return out.select(F.col("series").alias("borough"), "date", "n", "sum5")


DAILY_TRAILING_SUM_SQL = f"""WITH {CLEAN}, {_PANEL}
SELECT series AS borough, date, n, CASE WHEN count(n) OVER w = 5 THEN sum(n) OVER w END::BIGINT AS sum5
FROM p WINDOW w AS (PARTITION BY series ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""


def daily_sigma_outliers(spark: SparkSession, data_dir: str, k: float = 4.0) -> DataFrame:
    """Days from 2006 on (1sts of months left out) more than ``k`` sample deviations from their
    series mean, for the five boroughs and their total."""
    panel = S.add_total_series(_borough_panel(spark, data_dir))
    kept = panel.filter((F.col("date") >= F.lit("2006-01-01").cast("date")) & (F.dayofmonth("date") != 1))
    return S.sigma_outliers(kept, "series", k).select("series", "date", "n", "z", "side")


DAILY_SIGMA_OUTLIERS_SQL = f"""WITH {CLEAN}, {_PANEL},
a AS (SELECT series, date, n FROM p UNION ALL SELECT 'TOTAL', date, sum(n) FROM p GROUP BY date),
k AS (SELECT * FROM a WHERE date >= DATE '2006-01-01' AND day(date) <> 1),
z AS (SELECT series, date, n, (n - avg(n) OVER (PARTITION BY series)) / stddev_samp(n) OVER (PARTITION BY series) AS z FROM k)
SELECT series, date, n::BIGINT AS n, z, CASE WHEN z > 0 THEN 'high' ELSE 'low' END AS side FROM z WHERE abs(z) > 4"""


def outlier_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each outlier date, how many series were high, low, or either."""
    return S.outlier_breadth(daily_sigma_outliers(spark, data_dir))


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten quietest and ten busiest days citywide from 2006 on, and the busiest without 1 January."""
    daily = count_by(
        complaints(spark, data_dir), {"date": P.split_real_date("d")}, raw={"d": "cmplnt_fr_dt"}
    ).filter(F.col("date") >= F.lit("2006-01-01").cast("date"))
    return S.extreme_days(stage(daily, "daily_total"), 10)


EXTREME_DAYS_SQL = f"""WITH {CLEAN}, d AS (SELECT {_SD} AS date, count(*) AS n FROM c GROUP BY 1),
k AS (SELECT * FROM d WHERE date >= DATE '2006-01-01')
SELECT 'lowest' AS list, row_number() OVER (ORDER BY n, date)::INT AS rank, date, n FROM k QUALIFY rank <= 10
UNION ALL SELECT 'highest', row_number() OVER (ORDER BY n DESC, date)::INT AS rank, date, n FROM k QUALIFY rank <= 10
UNION ALL SELECT 'highest_not_jan1', row_number() OVER (ORDER BY n DESC, date)::INT AS rank, date, n FROM k
WHERE NOT (month(date) = 1 AND day(date) = 1) QUALIFY rank <= 10"""


def borough_endpoint_change(spark: SparkSession, data_dir: str, first: int = 2006, last: int = 2015) -> DataFrame:
    """Fractional change in yearly complaints from ``first`` to ``last`` per borough, to 4 places."""
    df = complaints(spark, data_dir).filter(F.col("boro_nm").isin(presets.BOROUGHS))
    years = count_by(df, {"borough": F.col("b"), "year": P.fixed_year("d")},
                     raw={"b": "boro_nm", "d": "cmplnt_fr_dt"})
    ends = years.groupBy("borough").agg(
        F.sum(F.when(F.col("year") == first, F.col("n"))).cast("long").alias(f"n{first}"),
        F.sum(F.when(F.col("year") == last, F.col("n"))).cast("long").alias(f"n{last}"),
    ).filter(F.col(f"n{first}").isNotNull() & F.col(f"n{last}").isNotNull())
    change = F.bround((F.col(f"n{last}") - F.col(f"n{first}")) / F.col(f"n{first}"), 4)
    return ends.withColumn("change", change)


def borough_level_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borough's share of the complaints of each offense level (blank boroughs left out)."""
    df = complaints(spark, data_dir)
    counts = count_by(df, {"level": F.col("law_cat_cd"), "borough": P.blank_to_null("boro_nm")})
    counts = counts.filter(F.col("borough").isNotNull())
    return S.share_within(counts, ["level"])


BOROUGH_LEVEL_SHARES_SQL = f"""WITH {CLEAN}, k AS (SELECT law_cat_cd AS level, {sql_blank('boro_nm')} AS borough, count(*) AS n
FROM c GROUP BY 1, 2)
SELECT level, borough, n, n / sum(n) OVER (PARTITION BY level) AS share FROM k WHERE borough IS NOT NULL"""


def borough_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per resident by borough and offense level; NULL rate without a population row."""
    df = complaints(spark, data_dir)
    counts = count_by(df, {"borough": P.blank_to_null("boro_nm"), "level": F.col("law_cat_cd")})
    pop = table(spark, data_dir, "borough_population")
    out = counts.join(pop, "borough", "left")
    return out.select("borough", "level", "n", F.try_divide(F.col("n").cast("double"), F.col("population")).alias("rate"))


BOROUGH_PER_CAPITA_SQL = f"""WITH {CLEAN}, k AS (SELECT {sql_blank('boro_nm')} AS borough, law_cat_cd AS level, count(*) AS n
FROM c GROUP BY 1, 2)
SELECT k.borough, level, n, n / p.population AS rate FROM k LEFT JOIN borough_population p ON k.borough = p.borough"""


def hour_of_week_level_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per hour of the week (24 * weekday + hour), one column per offense level."""
    date = P.split_real_date("d")
    hour = P.to_int("h")
    df = complaints(spark, data_dir)
    counts = count_by(
        df,
        {"hour_of_week": 24 * P.weekday_of(date) + hour, "level": F.col("k"),
         "_ok": date.isNotNull() & hour.between(0, 23)},
        raw={"d": "cmplnt_fr_dt", "h": F.substring("cmplnt_fr_tm", 1, 2), "k": "law_cat_cd"},
    ).filter(F.col("_ok"))
    levels = [(lv, lv.lower()) for lv in presets.LEVELS]
    wide = counts.groupBy("hour_of_week").pivot("level", [lv for lv, _ in levels]).agg(F.sum("n"))
    return wide.select(
        F.col("hour_of_week").cast("int"),
        *[F.coalesce(F.col(f"`{lv}`"), F.lit(0)).cast("long").alias(name) for lv, name in levels],
    )


_H = sql_hour("cmplnt_fr_tm")
HOUR_OF_WEEK_LEVEL_PIVOT_SQL = f"""WITH {CLEAN}, k AS (SELECT (24 * (isodow({_SD}) - 1) + {_H})::INT AS how, law_cat_cd AS level FROM c
WHERE {_SD} IS NOT NULL AND {_H} BETWEEN 0 AND 23)
SELECT how AS hour_of_week, count(*) FILTER (WHERE level = 'FELONY') AS felony,
count(*) FILTER (WHERE level = 'MISDEMEANOR') AS misdemeanor, count(*) FILTER (WHERE level = 'VIOLATION') AS violation
FROM k GROUP BY 1"""


def borough_level_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per borough (blank as NULL), one column per offense level."""
    counts = count_by(complaints(spark, data_dir), {"borough": P.blank_to_null("boro_nm"), "level": F.col("law_cat_cd")})
    wide = pivot_counts(counts, ["borough"], "level", presets.LEVELS)
    return wide.select("borough", *[F.col(lv).cast("long").alias(lv.lower()) for lv in presets.LEVELS])


BOROUGH_LEVEL_PIVOT_SQL = f"""WITH {CLEAN}
SELECT {sql_blank('boro_nm')} AS borough, count(*) FILTER (WHERE law_cat_cd = 'FELONY') AS felony,
count(*) FILTER (WHERE law_cat_cd = 'MISDEMEANOR') AS misdemeanor, count(*) FILTER (WHERE law_cat_cd = 'VIOLATION') AS violation
FROM c GROUP BY 1"""


def borough_hour_of_week_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each named borough's share of the complaints in each hour of the week (parsed dates, hours 0-23)."""
    date = P.split_real_date("d")
    hour = P.to_int("h")
    df = complaints(spark, data_dir).filter(F.col("boro_nm").isin(presets.BOROUGHS))
    counts = count_by(
        df,
        {"hour_of_week": 24 * P.weekday_of(date) + hour, "borough": F.col("b"),
         "_ok": date.isNotNull() & hour.between(0, 23)},
        raw={"d": "cmplnt_fr_dt", "h": F.substring("cmplnt_fr_tm", 1, 2), "b": "boro_nm"},
    ).filter(F.col("_ok")).drop("_ok")
    return S.share_within(counts, ["hour_of_week"]).select("hour_of_week", "borough", "n", "share")


BOROUGH_HOUR_OF_WEEK_SHARES_SQL = f"""WITH {CLEAN}, k AS (SELECT (24 * (isodow({_SD}) - 1) + {_H})::INT AS hour_of_week,
boro_nm AS borough FROM c WHERE boro_nm IN {_BOROUGH_IN} AND {_SD} IS NOT NULL AND {_H} BETWEEN 0 AND 23),
g AS (SELECT hour_of_week, borough, count(*) AS n FROM k GROUP BY 1, 2)
SELECT hour_of_week, borough, n, n / sum(n) OVER (PARTITION BY hour_of_week) AS share FROM g"""
