"""Count reports over the complaint table.

Each report reads ``complaints`` from a data folder, drops repeated header lines and counts
every other row, so unfiltered reports sum to the input row count. Rows that fail to parse
stay in a sentinel bucket (0, 99, -9 or -99 as each report states) rather than being lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions import parse as P
from blotter.operators.counts import count_by, count_text, peak_and_trough, presence_counts
from blotter.plans.sql import CLEAN, sql_blank, sql_fixed_parts, sql_hour, sql_int
from blotter.sources.complaints import complaints, table


def fixed_ymd(raw_date: str):
    """Fixed-position (year, month, day), all 0 when any part fails."""
    m, d, y = P.fixed_date_parts(raw_date)
    ok = P.all_present(m, d, y)
    return (
        F.when(ok, y).otherwise(0),
        F.when(ok, m).otherwise(0),
        F.when(ok, d).otherwise(0),
    )


def borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per borough text; blank borough is its own (NULL) group."""
    return count_text(complaints(spark, data_dir), "boro_nm", "borough")


BOROUGH_COUNTS_SQL = f"""WITH {CLEAN}
SELECT {sql_blank('boro_nm')} AS borough, count(*) AS n FROM c GROUP BY 1"""


def borough_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per borough and offense level, both as exact text."""
    df = complaints(spark, data_dir)
    return count_by(df, {"borough": P.blank_to_null("boro_nm"), "level": F.col("law_cat_cd")})


BOROUGH_LEVEL_COUNTS_SQL = f"""WITH {CLEAN}
SELECT {sql_blank('boro_nm')} AS borough, law_cat_cd AS level, count(*) AS n FROM c GROUP BY 1, 2"""


def year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per start year (fixed positions, 0 for failures), largest first."""
    y, _, _ = fixed_ymd("d")
    out = count_by(complaints(spark, data_dir), {"year": y}, raw={"d": "cmplnt_fr_dt"})
    return out.orderBy(F.desc("n"), F.asc("year"))


_FM, _FD, _FY = sql_fixed_parts("cmplnt_fr_dt")
_FOK = f"({_FM} IS NOT NULL AND {_FD} IS NOT NULL AND {_FY} IS NOT NULL)"

YEAR_COUNTS_SQL = f"""WITH {CLEAN}
SELECT CASE WHEN {_FOK} THEN {_FY} ELSE 0 END AS year, count(*) AS n FROM c GROUP BY 1"""


def month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per start month of year (fixed positions, 0 for failures), largest first."""
    _, m, _ = fixed_ymd("d")
    out = count_by(complaints(spark, data_dir), {"month": m}, raw={"d": "cmplnt_fr_dt"})
    return out.orderBy(F.desc("n"), F.asc("month"))


MONTH_COUNTS_SQL = f"""WITH {CLEAN}
SELECT CASE WHEN {_FOK} THEN {_FM} ELSE 0 END AS month, count(*) AS n FROM c GROUP BY 1"""


def year_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per start year and month with an unpadded 'year-month' label."""
    y, m, _ = fixed_ymd("d")
    out = count_by(complaints(spark, data_dir), {"year": y, "month": m}, raw={"d": "cmplnt_fr_dt"})
    return out.select(
        F.concat_ws("-", "year", "month").alias("label"), "year", "month", "n"
    ).orderBy("year", "month")


YEAR_MONTH_COUNTS_SQL = f"""WITH {CLEAN}, k AS (
SELECT CASE WHEN {_FOK} THEN {_FY} ELSE 0 END AS year, CASE WHEN {_FOK} THEN {_FM} ELSE 0 END AS month FROM c)
SELECT year || '-' || month AS label, year, month, count(*) AS n FROM k GROUP BY ALL"""


def day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per start (year, month, day) as parsed, with no calendar check."""
    y, m, d = fixed_ymd("d")
    out = count_by(
        complaints(spark, data_dir), {"year": y, "month": m, "day": d}, raw={"d": "cmplnt_fr_dt"}
    )
    return out.select(
        F.concat_ws("-", "year", "month", "day").alias("label"), "year", "month", "day", "n"
    ).orderBy("year", "month", "day")


DAY_COUNTS_SQL = f"""WITH {CLEAN}, k AS (
SELECT CASE WHEN {_FOK} THEN {_FY} ELSE 0 END AS year, CASE WHEN {_FOK} THEN {_FM} ELSE 0 END AS month,
CASE WHEN {_FOK} THEN {_FD} ELSE 0 END AS day FROM c)
SELECT year || '-' || month || '-' || day AS label, year, month, day, count(*) AS n FROM k GROUP BY ALL"""


def hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per start hour; blank or bad times fall into hour 0."""
    df = complaints(spark, data_dir)
    out = count_by(df, {"hour": F.coalesce(P.hour_of("cmplnt_fr_tm"), F.lit(0))})
    return out.orderBy(F.desc("n"), F.asc("hour"))


HOUR_COUNTS_SQL = f"""WITH {CLEAN}
SELECT coalesce({sql_hour('cmplnt_fr_tm')}, 0) AS hour, count(*) AS n FROM c GROUP BY 1"""


def hour_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per start hour and minute with an 'hour-minute' label; failures are 0-0."""
    h, mi = P.hour_of("t"), P.minute_of("t")
    ok = P.all_present(h, mi)
    out = count_by(
        complaints(spark, data_dir),
        {"hour": F.when(ok, h).otherwise(0), "minute": F.when(ok, mi).otherwise(0)},
        raw={"t": "cmplnt_fr_tm"},
    )
    return out.select(F.concat_ws("-", "hour", "minute").alias("label"), "hour", "minute", "n")


_H = sql_hour("cmplnt_fr_tm")
_MI = sql_int("substring(cmplnt_fr_tm, 4, 2)")
HOUR_MINUTE_COUNTS_SQL = f"""WITH {CLEAN}, k AS (
SELECT CASE WHEN {_H} IS NOT NULL AND {_MI} IS NOT NULL THEN {_H} ELSE 0 END AS hour,
CASE WHEN {_H} IS NOT NULL AND {_MI} IS NOT NULL THEN {_MI} ELSE 0 END AS minute FROM c)
SELECT hour || '-' || minute AS label, hour, minute, count(*) AS n FROM k GROUP BY ALL"""


def joint_datetime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts at five grains where a failure in the date or the hour voids both.

    One aggregation with grouping sets serves all grains from a single scan.
    """
    m, d, y = P.fixed_date_parts("d")
    h = P.hour_of("t")
    ok = P.all_present(m, d, y, h)
    df = complaints(spark, data_dir)
    pre = df.groupBy(
        F.col("cmplnt_fr_dt").alias("d"), F.substring("cmplnt_fr_tm", 1, 2).alias("t")
    ).agg(F.count(F.lit(1)).alias("_n"))
    keyed = pre.select(
        F.when(ok, y).otherwise(0).alias("year"),
        F.when(ok, m).otherwise(0).alias("month"),
        F.when(ok, d).otherwise(0).alias("day"),
        F.when(ok, h).otherwise(99).alias("hour"),
        "_n",
    )
    sets = keyed.groupingSets(
        [["year"], ["month"], ["year", "month"], ["year", "month", "day"], ["hour"]],
        "year", "month", "day", "hour",
    ).agg(F.sum("_n").cast("long").alias("n"), F.grouping_id().alias("gid"))
    # grouping_id bits, high to low: year, month, day, hour (1 = not grouped).
    grain = (
        F.when(F.col("gid") == 0b0111, "year")
        .when(F.col("gid") == 0b1011, "month")
        .when(F.col("gid") == 0b0011, "year_month")
        .when(F.col("gid") == 0b0001, "day")
        .when(F.col("gid") == 0b1110, "hour")
    )
    key = (
        F.when(F.col("gid") == 0b0111, F.col("year").cast("string"))
        .when(F.col("gid") == 0b1011, F.col("month").cast("string"))
        .when(F.col("gid") == 0b0011, F.concat_ws("-", "year", "month"))
        .when(F.col("gid") == 0b0001, F.concat_ws("-", "year", "month", "day"))
        .when(F.col("gid") == 0b1110, F.col("hour").cast("string"))
    )
    return sets.select(grain.alias("grain"), key.alias("key"), "n")


_JOK = f"({_FOK} AND {_H} IS NOT NULL)"
JOINT_DATETIME_COUNTS_SQL = f"""WITH {CLEAN}, k AS (
SELECT CASE WHEN {_JOK} THEN {_FY} ELSE 0 END AS y, CASE WHEN {_JOK} THEN {_FM} ELSE 0 END AS m,
CASE WHEN {_JOK} THEN {_FD} ELSE 0 END AS d, CASE WHEN {_JOK} THEN {_H} ELSE 99 END AS h FROM c)
SELECT 'year' AS grain, CAST(y AS VARCHAR) AS key, count(*) AS n FROM k GROUP BY 1, 2
UNION ALL SELECT 'month', CAST(m AS VARCHAR), count(*) FROM k GROUP BY 1, 2
UNION ALL SELECT 'year_month', y || '-' || m, count(*) FROM k GROUP BY 1, 2
UNION ALL SELECT 'day', y || '-' || m || '-' || d, count(*) FROM k GROUP BY 1, 2
UNION ALL SELECT 'hour', CAST(h AS VARCHAR), count(*) FROM k GROUP BY 1, 2"""


def borough_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per borough and start hour; unparseable hours are 99."""
    df = complaints(spark, data_dir)
    return count_by(
        df,
        {"borough": P.blank_to_null("boro_nm"), "hour": F.coalesce(P.hour_of("cmplnt_fr_tm"), F.lit(99))},
    )


BOROUGH_HOUR_COUNTS_SQL = f"""WITH {CLEAN}
SELECT {sql_blank('boro_nm')} AS borough, coalesce({_H}, 99) AS hour, count(*) AS n FROM c GROUP BY 1, 2"""


def busiest_quietest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough, the busiest and the quietest start hour with their counts."""
    return peak_and_trough(borough_hour_counts(spark, data_dir), "borough", "hour")


BUSIEST_QUIETEST_HOUR_SQL = f"""WITH {CLEAN}, k AS (
SELECT {sql_blank('boro_nm')} AS borough, coalesce({_H}, 99) AS hour, count(*) AS n FROM c GROUP BY 1, 2)
SELECT borough, arg_max(hour, (n, -hour)) AS peak_hour, max(n) AS peak_n,
arg_min(hour, (n, hour)) AS low_hour, min(n) AS low_n FROM k GROUP BY borough"""


def borough_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per borough and start year; only the year must parse, else 99."""
    return count_by(
        complaints(spark, data_dir),
        {"borough": P.blank_to_null("b"), "year": F.coalesce(P.fixed_year("d"), F.lit(99))},
        raw={"b": "boro_nm", "d": "cmplnt_fr_dt"},
    )


BOROUGH_YEAR_COUNTS_SQL = f"""WITH {CLEAN}
SELECT {sql_blank('boro_nm')} AS borough, coalesce({_FY}, 99) AS year, count(*) AS n FROM c GROUP BY 1, 2"""


def borough_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per borough and start (year, month, day) split on '/'; failures are -9."""
    m, d, y = P.split_date_parts("d")
    ok = P.all_present(m, d, y)
    return count_by(
        complaints(spark, data_dir),
        {
            "borough": P.blank_to_null("b"),
            "year": F.when(ok, y).otherwise(-9),
            "month": F.when(ok, m).otherwise(-9),
            "day": F.when(ok, d).otherwise(-9),
        },
        raw={"b": "boro_nm", "d": "cmplnt_fr_dt"},
    )


def _weekday_hour(level_or_borough: str, with_dst: bool = False) -> dict:
    date = P.split_real_date("d")
    keys = {}
    if level_or_borough == "borough":
        keys["borough"] = P.blank_to_null("k")
    else:
        keys["level"] = F.col("k")
    keys["weekday"] = F.coalesce(P.weekday_of(date), F.lit(-99))
    if with_dst:
        keys["dst"] = F.coalesce(
            P.dst_flag(date, presets.TIME_ZONE, presets.STANDARD_OFFSET_MINUTES), F.lit(-9)
        )
    keys["hour"] = F.coalesce(P.to_int("h"), F.lit(99))
    return keys


def _weekday_hour_raw(key_col: str) -> dict:
    return {"k": key_col, "d": "cmplnt_fr_dt", "h": F.substring("cmplnt_fr_tm", 1, 2)}


def borough_weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per borough, weekday (Monday 0, -99 unparseable) and start hour (99 unparseable)."""
    return count_by(
        complaints(spark, data_dir), _weekday_hour("borough"), raw=_weekday_hour_raw("boro_nm")
    )


def level_weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per offense level, weekday and start hour."""
    return count_by(
        complaints(spark, data_dir), _weekday_hour("level"), raw=_weekday_hour_raw("law_cat_cd")
    )


def level_weekday_dst_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level by weekday by hour, split by the daylight-time flag of the start date (-9 unparseable)."""
    return count_by(
        complaints(spark, data_dir),
        _weekday_hour("level", with_dst=True),
        raw=_weekday_hour_raw("law_cat_cd"),
    )


def premises_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per premises type text."""
    return count_text(complaints(spark, data_dir), "prem_typ_desc", "premises")


PREMISES_COUNTS_SQL = f"""WITH {CLEAN}
SELECT {sql_blank('prem_typ_desc')} AS premises, count(*) AS n FROM c GROUP BY 1"""


def offense_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per offense code (-99 blank), description and detail code (-9 blank)."""
    return count_by(
        complaints(spark, data_dir),
        {
            "offense_code": F.coalesce(P.to_int("ky_cd"), F.lit(-99)),
            "description": P.blank_to_null("ofns_desc"),
            "detail_code": F.coalesce(P.to_int("pd_cd"), F.lit(-9)),
        },
    )


OFFENSE_CODE_COUNTS_SQL = f"""WITH {CLEAN}
SELECT coalesce({sql_int('ky_cd')}, -99) AS offense_code, {sql_blank('ofns_desc')} AS description,
coalesce({sql_int('pd_cd')}, -9) AS detail_code, count(*) AS n FROM c GROUP BY ALL"""


def park_presence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints in any park ('All Parks') against the blank group."""
    return presence_counts(complaints(spark, data_dir), "parks_nm", "All Parks")


PARK_PRESENCE_COUNTS_SQL = f"""WITH {CLEAN}
SELECT CASE WHEN {sql_blank('parks_nm')} IS NOT NULL THEN 'All Parks' END AS presence, count(*) AS n FROM c GROUP BY 1"""


def housing_presence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints in any public housing development against the blank group."""
    return presence_counts(complaints(spark, data_dir), "hadevelopt", "All Public Housing")


HOUSING_PRESENCE_COUNTS_SQL = f"""WITH {CLEAN}
SELECT CASE WHEN {sql_blank('hadevelopt')} IS NOT NULL THEN 'All Public Housing' END AS presence, count(*) AS n
FROM c GROUP BY 1"""


def jurisdiction_borough_counts(
    spark: SparkSession, data_dir: str, targets: list[str] | None = None
) -> DataFrame:
    """For each target agency, its complaints against all others ('Other'), by borough.

    One scan serves every target: rows are first counted per (agency, borough), and each
    target then relabels those few groups.
    """
    targets = targets or presets.JURISDICTION_TARGETS
    df = complaints(spark, data_dir)
    pre = df.groupBy(
        F.col("juris_desc").alias("j"), P.blank_to_null("boro_nm").alias("borough")
    ).agg(F.count(F.lit(1)).alias("_n"))
    per_target = pre.select(
        F.explode(F.array(*[F.lit(t) for t in targets])).alias("target"), "j", "borough", "_n"
    )
    return per_target.groupBy(
        "target",
        F.when(F.col("j") == F.col("target"), F.col("target")).otherwise(F.lit("Other")).alias("grp"),
        "borough",
    ).agg(F.sum("_n").cast("long").alias("n"))


JURISDICTION_BOROUGH_COUNTS_SQL = f"""WITH {CLEAN}, t(target) AS (VALUES ('METRO NORTH'), ('STATN IS RAPID TRANS'))
SELECT target, CASE WHEN juris_desc = target THEN target ELSE 'Other' END AS grp, {sql_blank('boro_nm')} AS borough,
count(*) AS n FROM c, t GROUP BY ALL"""


def point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per point text; blank points form one NULL group."""
    return count_text(complaints(spark, data_dir), "lat_lon", "lat_lon")


POINT_COUNTS_SQL = f"""WITH {CLEAN}
SELECT {sql_blank('lat_lon')} AS lat_lon, count(*) AS n FROM c GROUP BY 1"""


def point_year_counts(spark: SparkSession, data_dir: str, after: int = 2009) -> DataFrame:
    """Complaints per point text and start year (99 unparseable), for years after ``after``."""
    out = count_by(
        complaints(spark, data_dir),
        {"lat_lon": P.blank_to_null("lat_lon"), "year": F.coalesce(P.fixed_year("cmplnt_fr_dt"), F.lit(99))},
    )
    return out.filter(F.col("year") > after)


POINT_YEAR_COUNTS_SQL = f"""WITH {CLEAN}
SELECT * FROM (SELECT {sql_blank('lat_lon')} AS lat_lon, coalesce({_FY}, 99) AS year, count(*) AS n FROM c GROUP BY 1, 2)
WHERE year > 2009"""


def season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per meteorological season of the start month, plus their 'total'."""
    _, m, _ = fixed_ymd("d")
    season = F.lit(None).cast("string")
    for name, months in presets.SEASONS.items():
        season = F.when(m.isin(months), F.lit(name)).otherwise(season)
    per_season = count_by(
        complaints(spark, data_dir), {"season": season}, raw={"d": "cmplnt_fr_dt"}
    ).filter(F.col("season").isNotNull())
    rolled = per_season.rollup("season").agg(F.sum("n").cast("long").alias("n"))
    return rolled.select(F.coalesce("season", F.lit("total")).alias("season"), "n")


SEASON_COUNTS_SQL = f"""WITH {CLEAN}, k AS (
SELECT CASE WHEN {_FOK} THEN {_FM} ELSE 0 END AS m FROM c), s AS (
SELECT CASE WHEN m IN (3, 4, 5) THEN 'spring' WHEN m IN (6, 7, 8) THEN 'summer' WHEN m IN (9, 10, 11) THEN 'autumn'
WHEN m IN (12, 1, 2) THEN 'winter' END AS season FROM k)
SELECT season, count(*) AS n FROM s WHERE season IS NOT NULL GROUP BY 1
UNION ALL SELECT 'total', count(*) FROM s WHERE season IS NOT NULL"""


def heaped_date_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start year, the share of complaints dated on a 1st of the month, and on 1 January."""
    date = P.split_real_date("d")
    days = count_by(complaints(spark, data_dir), {"date": date}, raw={"d": "cmplnt_fr_dt"})
    days = days.filter(F.col("date").isNotNull())
    out = days.groupBy(F.year("date").alias("year")).agg(
        F.sum("n").cast("long").alias("n"),
        F.sum(F.when(F.dayofmonth("date") == 1, F.col("n")).otherwise(0)).cast("long").alias("n_first"),
        F.sum(
            F.when((F.dayofmonth("date") == 1) & (F.month("date") == 1), F.col("n")).otherwise(0)
        ).cast("long").alias("n_jan1"),
    )
    return out.withColumn("share_first", F.col("n_first") / F.col("n"))


def precinct_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per precinct, start year and start month, with the borough whose range holds the precinct."""
    y, m, _ = fixed_ymd("d")
    counted = count_by(complaints(spark, data_dir), {"precinct": P.to_int("p"), "year": y, "month": m},
                       raw={"p": "addr_pct_cd", "d": "cmplnt_fr_dt"})
    ranges = table(spark, data_dir, "area_bounds").filter("pct_min <= pct_max")
    precincts = ranges.select("area", F.explode(F.sequence("pct_min", "pct_max")).alias("precinct"))
    boroughs = precincts.groupBy("precinct").agg(F.min("area").alias("borough"))
    return counted.join(boroughs, "precinct", "left").select("precinct", "borough", "year", "month", "n")


PRECINCT_MONTH_COUNTS_SQL = f"""WITH {CLEAN}, k AS (SELECT {sql_int('addr_pct_cd')} AS precinct,
CASE WHEN {_FOK} THEN {_FY} ELSE 0 END AS year, CASE WHEN {_FOK} THEN {_FM} ELSE 0 END AS month, count(*) AS n
FROM c GROUP BY ALL)
SELECT precinct, (SELECT min(area) FROM area_bounds WHERE precinct BETWEEN pct_min AND pct_max) AS borough, year, month, n FROM k"""


def monthly_level_trend(spark: SparkSession, data_dir: str, first_year: int = 2006) -> DataFrame:
    """Complaints per offense level and month from ``first_year`` on, with the sum of twelve months and the
    fractional change on the same month a year before.

    Both are NULL while the months they need lie before ``first_year``.
    """
    y, m, _ = fixed_ymd("d")
    counted = count_by(complaints(spark, data_dir).filter(F.col("law_cat_cd").isin(presets.LEVELS)),
                       {"level": F.col("k"), "year": y, "month": m}, raw={"k": "law_cat_cd", "d": "cmplnt_fr_dt"})
    counted = counted.filter(F.col("month").between(1, 12) & (F.col("year") >= first_year))
    levels = [F.sum(F.when(F.col("level") == v, F.col("n"))).alias(v) for v in presets.LEVELS]
    months = counted.groupBy("year", "month").agg(*levels)
    rows = months.select("year", "month", F.inline(F.array(*[
        F.struct(F.lit(v).alias("level"), F.coalesce(v, F.lit(0)).alias("n")) for v in presets.LEVELS])))
    rows = rows.withColumn("at", F.col("year").cast("long") * 12 + F.col("month"))
    by_month = Window.partitionBy("level").orderBy("at")
    before = F.nullif(F.sum("n").over(by_month.rangeBetween(-12, -12)), F.lit(0))
    year_sum = F.when(F.col("at") >= first_year * 12 + 12, F.sum("n").over(by_month.rangeBetween(-11, 0)))
    return rows.select("level", "year", "month", "n", year_sum.alias("sum12"),
                       F.try_divide((F.col("n") - before).cast("double"), before).alias("yoy"))


MONTHLY_LEVEL_TREND_SQL = f"""WITH {CLEAN}, t AS (SELECT law_cat_cd AS level, {_FY} AS year, {_FM} AS month, count(*) AS n FROM c
WHERE {_FOK} AND {_FM} BETWEEN 1 AND 12 AND {_FY} >= 2006 AND law_cat_cd IN ('FELONY', 'MISDEMEANOR', 'VIOLATION') GROUP BY ALL),
g AS (SELECT l.level, d.year, d.month, coalesce(t.n, 0) AS n, d.year::BIGINT * 12 + d.month AS k
FROM (SELECT DISTINCT year, month FROM t) d CROSS JOIN (SELECT unnest(['FELONY', 'MISDEMEANOR', 'VIOLATION']) AS level) l LEFT JOIN t USING (level, year, month))
SELECT level, year, month, n,
CASE WHEN a.k >= 2006 * 12 + 12 THEN (SELECT sum(b.n) FROM g b WHERE b.level = a.level AND b.k BETWEEN a.k - 11 AND a.k) END::BIGINT AS sum12,
(SELECT (a.n - b.n) / b.n FROM g b WHERE b.level = a.level AND b.k = a.k - 12 AND b.n > 0) AS yoy FROM g a"""
