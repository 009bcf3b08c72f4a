"""Reports for planning patrols and staff: near repeats, forecasts, periods against a year earlier, and likely hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions import parse as P
from blotter.functions.verdicts import check_time
from blotter.operators.crowding import crowded_areas
from blotter.operators.forecast import forecast_days
from blotter.operators.near_repeats import near_repeats
from blotter.plans.records import mdy_date
from blotter.plans.sql import CLEAN, sql_int, sql_split_date
from blotter.schema import VALID
from blotter.session import stage
from blotter.sources.complaints import complaints


def near_repeat_rates(spark: SparkSession, data_dir: str, days: int = 14, feet: int = 1000) -> DataFrame:
    """Per offense code, the share of complaints that follow an earlier one of the same code within ``days``
    days and ``feet`` feet.

    Complaints without a start date, code or position are left out. Those of one day are no repeats of each other.
    """
    columns = {"kind": "ky_cd", "x": "x_coord_cd", "y": "y_coord_cd", "d": "cmplnt_fr_dt"}
    raw = complaints(spark, data_dir).groupBy(*[F.col(c).alias(name) for name, c in columns.items()]).agg(F.count("*").alias("_n"))
    cases = raw.select(P.to_int("kind").alias("kind"), P.split_real_date("d").alias("date"),
                       P.to_long("x").alias("x"), P.to_long("y").alias("y"), "_n").dropna()
    cases = stage(cases.groupBy("kind", "date", "x", "y").agg(F.sum("_n").alias("n")), "cases")
    rates = near_repeats(cases, days, feet).groupBy(F.col("kind").alias("offense_code")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("repeat"), F.col("n")).otherwise(0)).alias("n_repeat"))
    return rates.withColumn("share", F.col("n_repeat") / F.col("n"))


def borough_day_forecast(spark: SparkSession, data_dir: str, year: int = 2015, first_year: int = 2006) -> DataFrame:
    """Complaints of each borough on every day of ``year``, and a forecast from what was reported before it.

    The forecast learns from start dates from ``first_year`` on.
    """
    start, end, first = (F.make_date(F.lit(y), F.lit(m), F.lit(d)) for y, m, d in ((year, 1, 1), (year, 12, 31), (first_year, 1, 1)))
    raw = complaints(spark, data_dir).filter(F.col("boro_nm").isin(presets.BOROUGHS)).groupBy(
        F.col("boro_nm").alias("series"), F.col("cmplnt_fr_dt").alias("d"), F.col("rpt_dt").alias("r")).agg(F.count("*").alias("_n"))
    dated = raw.select("series", P.split_real_date("d").alias("date"), (mdy_date("r") < start).alias("early"), "_n")
    daily = stage(dated.filter(F.col("date").between(first, end)).groupBy("series", "date").agg(
        F.sum("_n").alias("n"), F.coalesce(F.sum(F.when(F.col("early"), F.col("_n"))), F.lit(0)).alias("n_early")), "daily")

    grid = spark.range(1).select(F.explode(F.sequence(first, end)).alias("date")).select(
        "date", F.explode(F.array(*[F.lit(b) for b in presets.BOROUGHS])).alias("series"))
    days = grid.join(daily, ["series", "date"], "left").fillna(0, ["n", "n_early"])
    history = days.filter(F.col("date") < start).select("series", "date", F.col("n_early").alias("n"))
    ahead = days.filter(F.col("date") >= start).select("series", "date", "n")
    forecast = forecast_days(history, ahead.select("series", "date"))
    return ahead.join(forecast, ["series", "date"]).select(F.col("series").alias("borough"), "date", "n", "forecast")


def hot_areas(spark: SparkSession, data_dir: str, feet: int = 500, one_in: int = 2000) -> DataFrame:
    """Areas where complaints crowd together: within ``feet`` of each of their spots lies one in ``one_in`` complaints or more."""
    raw = complaints(spark, data_dir).groupBy("x_coord_cd", "y_coord_cd").agg(F.count("*").alias("_n"))
    spots = raw.groupBy(P.to_long("x_coord_cd").alias("x"), P.to_long("y_coord_cd").alias("y")).agg(F.sum("_n").alias("n"))
    return crowded_areas(spots.dropna(), feet, one_in)


def precinct_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per precinct and offense in the last week, four weeks and year to date, against a year earlier.

    Periods end on the latest report date of all complaints. Precincts and codes that are missing are groups of their own.
    """
    raw = complaints(spark, data_dir).groupBy("rpt_dt", "addr_pct_cd", "ky_cd").agg(F.count("*").alias("_n"))
    daily = raw.groupBy(mdy_date("rpt_dt").alias("date"), P.to_long("addr_pct_cd").alias("precinct"), P.to_long("ky_cd").alias("offense_code")).agg(F.sum("_n").alias("_n"))
    daily = stage(daily.filter("date IS NOT NULL"), "reported_days")
    as_of = F.lit(daily.agg(F.max("date")).first()[0]).cast("date")
    before = F.add_months(as_of, -12)

    def periods(end: Column, counts_now: bool) -> list[Column]:
        begins = {"week": F.date_sub(end, 6), "four_weeks": F.date_sub(end, 27), "year": F.trunc(end, "year")}
        return [F.when(F.col("date").between(begin, end), F.struct(F.lit(name).alias("period"), F.lit(counts_now).alias("now"))) for name, begin in begins.items()]

    rows = daily.select("precinct", "offense_code", "_n", F.inline(F.array_compact(F.array(*periods(as_of, True), *periods(before, False)))))
    total = lambda now: F.coalesce(F.sum(F.when(F.col("now") == now, F.col("_n"))), F.lit(0)).cast("long")
    out = rows.groupBy("precinct", "offense_code", "period").agg(total(True).alias("n"), total(False).alias("n_before"))
    change = F.try_divide((F.col("n") - F.col("n_before")).cast("double"), "n_before")
    return out.select("precinct", "offense_code", "period", as_of.alias("as_of"), "n", "n_before", change.alias("change"))


_REPORTED = f"CASE WHEN regexp_full_match(rpt_dt, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN {sql_split_date('rpt_dt')} END"
PRECINCT_PERIOD_REPORT_SQL = f"""WITH {CLEAN},
d AS (SELECT {_REPORTED} AS date, {sql_int('addr_pct_cd')} AS precinct, {sql_int('ky_cd')} AS offense_code FROM c),
a AS (SELECT max(date) AS as_of, (max(date) - INTERVAL 1 YEAR)::DATE AS before FROM d),
p AS (SELECT 'week' AS period, as_of - 6 AS low, as_of AS high, before - 6 AS low_before, before AS high_before FROM a
UNION ALL SELECT 'four_weeks', as_of - 27, as_of, before - 27, before FROM a
UNION ALL SELECT 'year', date_trunc('year', as_of)::DATE, as_of, date_trunc('year', before)::DATE, before FROM a),
r AS (SELECT precinct, offense_code, period, count(*) FILTER (date BETWEEN low AND high) AS n,
count(*) FILTER (date BETWEEN low_before AND high_before) AS n_before FROM d CROSS JOIN p GROUP BY ALL)
SELECT precinct, offense_code, period, as_of, n, n_before, CASE WHEN n_before > 0 THEN (n - n_before) / n_before END AS change
FROM r CROSS JOIN a WHERE n + n_before > 0"""


def likely_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected complaints of each offense level in every hour of the week, where many are only known to lie in a span.

    A complaint counts 1, spread evenly from start to end, or in the hour of its start if its end is unknown or not
    after it. Hour 0 begins on Monday at midnight; days have 24 hours throughout.
    """
    monday, week = F.lit("1900-01-01").cast("date"), 7 * 24 * 3600

    def seconds(date: str, time: str) -> Column:
        of_day = P.hour_of(time) * 3600 + P.minute_of(time) * 60 + P.second_of(time)
        return F.when(check_time(time) == VALID, F.datediff(P.split_real_date(date), monday).cast("long") * 86_400 + of_day)

    known = complaints(spark, data_dir).select(F.col("law_cat_cd").alias("level"), seconds("cmplnt_fr_dt", "cmplnt_fr_tm").alias("start"),
                                               seconds("cmplnt_to_dt", "cmplnt_to_tm").alias("end")).filter("start IS NOT NULL")
    span = F.greatest(F.coalesce(F.col("end") - F.col("start"), F.lit(0)), F.lit(0))
    spans = stage(known.groupBy("level", F.pmod("start", F.lit(week)).alias("start"), span.alias("span")).agg(F.count("*").alias("n")), "spans")

    # Whole weeks of a span give every hour the same; what is left over runs through less than a week of hours.
    even = spans.groupBy("level").agg(F.sum(F.when(F.col("span") > 0, F.col("n") * F.floor(F.col("span") / week) * 3600 / F.col("span")).otherwise(0.0)).alias("even"))
    rest = spans.withColumn("stop", F.col("start") + F.when(F.col("span") == 0, 1).otherwise(F.col("span") % week)).filter("stop > start")
    hours = rest.withColumn("hour", F.explode(F.sequence(F.floor(F.col("start") / 3600), F.floor((F.col("stop") - 1) / 3600))))
    inside = F.least("stop", (F.col("hour") + 1) * 3600) - F.greatest("start", F.col("hour") * 3600)
    shares = hours.groupBy("level", (F.col("hour") % 168).cast("int").alias("hour_of_week")).agg(F.sum(F.col("n") * inside / F.greatest("span", F.lit(1))).alias("share"))
    every = even.withColumn("hour_of_week", F.explode(F.sequence(F.lit(0), F.lit(167))))
    same = every["level"].eqNullSafe(shares["level"]) & (every["hour_of_week"] == shares["hour_of_week"])
    return every.join(shares, same, "left").select(every["level"], every["hour_of_week"], (F.col("even") + F.coalesce("share", F.lit(0.0))).alias("expected"))
