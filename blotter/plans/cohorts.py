"""Cohort reports: complaint counts on treatment and control days, paired differences and t tests.

Designs: the weeks around daylight-time changes, race days against their listed control days, and
all four events (races and parades) together. Rows outside a study stay in sentinel buckets so the
counts still sum to the input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions import parse as P
from blotter.operators.cohorts import (
    calendar_arms, calendar_pairs, dst_pairs, dst_study_arm, paired_differences, paired_hour_differences,
    shifted_pairs,
)
from blotter.operators.stats import one_sample_t_test
from blotter.session import stage
from blotter.sources.complaints import complaints, table

TZ, STD = presets.TIME_ZONE, presets.STANDARD_OFFSET_MINUTES


def _by_date(df: DataFrame, key_col: str, with_hour: bool = False) -> DataFrame:
    """Rows per (key, raw start-date text[, hour text]), then the parsed start date."""
    cols = [F.col(key_col).alias("k"), F.col("cmplnt_fr_dt").alias("d")]
    if with_hour:
        cols.append(F.substring("cmplnt_fr_tm", 1, 2).alias("h"))
    pre = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return pre.withColumn("date", P.split_real_date("d"))


def _key(name: str) -> F.Column:
    return (P.blank_to_null("k") if name == "borough" else F.col("k")).alias(name)


def _dst_counts(spark, data_dir, key_col, name) -> DataFrame:
    pre = _by_date(complaints(spark, data_dir), key_col)
    arm = dst_study_arm(F.col("date"), TZ, STD)
    parsed = F.col("date").isNotNull()
    out = pre.groupBy(
        _key(name),
        F.when(arm.isNotNull(), F.col("date")).alias("date"),
        F.coalesce(P.weekday_of("date"), F.lit(-99)).alias("weekday"),
        F.when(~parsed, -9).when(arm.isNull(), -1).otherwise(arm).alias("arm"),
    )
    return out.agg(F.sum("_n").cast("long").alias("n"))


def dst_week_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints by borough, date, weekday and daylight-time arm around each clock change."""
    return _dst_counts(spark, data_dir, "boro_nm", "borough")


def dst_week_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints by offense level, date, weekday and daylight-time arm around each clock change."""
    return _dst_counts(spark, data_dir, "law_cat_cd", "level")


def dst_week_level_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints on daylight-study dates by level, weekday, start hour (99 unparseable) and arm."""
    pre = _by_date(complaints(spark, data_dir), "law_cat_cd", with_hour=True)
    arm = dst_study_arm(F.col("date"), TZ, STD)
    study = pre.withColumn("arm", arm).filter(F.col("arm").isNotNull())
    return study.groupBy(
        F.col("k").alias("level"),
        P.weekday_of("date").alias("weekday"),
        F.coalesce(P.to_int("h"), F.lit(99)).alias("hour"),
        "arm",
    ).agg(F.sum("_n").cast("long").alias("n"))


def _event_counts(spark, data_dir, key_col, name, events, with_hour) -> DataFrame:
    pre = _by_date(complaints(spark, data_dir), key_col, with_hour)
    arms = calendar_arms(table(spark, data_dir, "event_calendar"), events)
    joined = pre.join(arms, "date", "left")
    parsed = F.col("date").isNotNull()
    in_study = F.col("arm").isNotNull()
    keys = [
        _key(name),
        F.when(in_study, F.col("date")).alias("date"),
    ]
    if with_hour:
        keys.append(F.when(in_study, F.coalesce(P.to_int("h"), F.lit(99))).otherwise(99).alias("hour"))
    keys.append(F.when(~parsed, -99).when(~in_study, -9).otherwise(F.col("arm")).alias("arm"))
    return joined.groupBy(*keys).agg(F.sum("_n").cast("long").alias("n"))


def event_day_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints by borough, date and arm on race days (1) and their control days (0)."""
    return _event_counts(spark, data_dir, "boro_nm", "borough", presets.RACE_EVENTS, False)


def event_day_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints by offense level, date and arm on race days and their control days."""
    return _event_counts(spark, data_dir, "law_cat_cd", "level", presets.RACE_EVENTS, False)


def event_hour_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints by borough, date, start hour and arm on race and control days."""
    return _event_counts(spark, data_dir, "boro_nm", "borough", presets.RACE_EVENTS, True)


def event_hour_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints by offense level, date, start hour and arm on race and control days."""
    return _event_counts(spark, data_dir, "law_cat_cd", "level", presets.RACE_EVENTS, True)


def combined_event_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints by borough, date and arm for races and parades together; a date counts once."""
    return _event_counts(spark, data_dir, "boro_nm", "borough", presets.ALL_EVENTS, False)


def _daily_borough(df: DataFrame) -> DataFrame:
    """Rows per (named borough, parsed start date)."""
    pre = _by_date(df.filter(F.col("boro_nm").isin(presets.BOROUGHS)), "boro_nm")
    return pre.filter(F.col("date").isNotNull()).groupBy(F.col("k").alias("borough"), "date").agg(
        F.sum("_n").cast("long").alias("n")
    )


def _dst_study_pairs(spark: SparkSession) -> DataFrame:
    first, last = (F.lit(day).cast("date") for day in presets.STUDY_DAYS)
    return dst_pairs(spark.range(1).select(F.explode(F.sequence(first, last)).alias("date")), TZ, STD)


def paired_daily_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment minus control complaints per borough for each matched pair of days.

    Design 'events' pairs each race calendar row; design 'dst' pairs every daylight day of the study
    years with the standard-time day a week before (spring) or after (autumn), also days without
    complaints.
    """
    daily = stage(_daily_borough(complaints(spark, data_dir)), "daily_borough")
    designs = {"events": calendar_pairs(table(spark, data_dir, "event_calendar"), presets.RACE_EVENTS),
               "dst": _dst_study_pairs(spark)}
    diffs = [paired_differences(pairs, daily, presets.BOROUGHS).select(F.lit(design).alias("design"), "*")
             for design, pairs in designs.items()]
    return diffs[0].unionByName(diffs[1])


def _start_hour(text: str) -> F.Column:
    """Start hour of a two-character text: 0 to 24, or 99 when it is no integer; other hours are NULL."""
    hour = F.coalesce(P.to_int(text), F.lit(99))
    return F.when(hour.between(0, 24) | (hour == 99), hour)


def paired_hourly_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment minus control complaints per borough and start hour for each race pair of days.

    A pair covers the hours seen on either of its two dates, in any borough. An hour that only one of
    the two dates has gives 0 for every borough.
    """
    pairs = calendar_pairs(table(spark, data_dir, "event_calendar"), presets.RACE_EVENTS)
    pre = _by_date(complaints(spark, data_dir), "boro_nm", with_hour=True).withColumn("hour", _start_hour("h"))
    hourly = pre.filter("date IS NOT NULL AND hour IS NOT NULL").groupBy(F.col("k").alias("borough"), "date", "hour").agg(
        F.sum("_n").alias("n"))
    return paired_hour_differences(pairs, hourly, presets.BOROUGHS)


def paired_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sample t tests of the daily paired differences against zero, per design and borough."""
    diffs = paired_daily_differences(spark, data_dir)
    return one_sample_t_test(diffs, "diff", ["design", "borough"]).select(
        "design", "borough", "n", "mean_diff", "sd", "t", "df", "p_value"
    )


def treatment_effect_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """t tests of treatment minus control complaints for every design, by borough and by offense level.

    Designs are the daylight-time weeks ('dst'), the races ('races') and all events together
    ('all_events'). Days are tested in every design, single hours in the races.
    """
    calendar = table(spark, data_dir, "event_calendar")
    races = calendar_pairs(calendar, presets.RACE_EVENTS)
    designs = {"dst": _dst_study_pairs(spark), "races": races, "all_events": shifted_pairs(calendar)}
    dimensions = {"borough": presets.BOROUGHS, "level": presets.LEVELS}

    raw = complaints(spark, data_dir).groupBy(
        F.col("boro_nm").alias("borough"), F.col("law_cat_cd").alias("level"), F.col("cmplnt_fr_dt").alias("d"),
        F.substring("cmplnt_fr_tm", 1, 2).alias("h"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    dated = raw.select("borough", "level", P.split_real_date("d").alias("date"), _start_hour("h").alias("hour"), "_n")
    rows = stage(dated.filter("date IS NOT NULL").groupBy("borough", "level", "date", "hour").agg(F.sum("_n").alias("n")),
                 "study_rows")

    diffs = []
    for dimension, groups in dimensions.items():
        tag = lambda df, design, grain: df.select(
            F.lit(design).alias("design"), F.lit(grain).alias("grain"), F.lit(dimension).alias("dimension"),
            F.col(dimension).alias("grp"), "diff")
        daily = rows.groupBy(dimension, "date").agg(F.sum("n").alias("n"))
        diffs += [tag(paired_differences(pairs, daily, groups, dimension), design, "day") for design, pairs in designs.items()]
        hourly = rows.filter("hour IS NOT NULL").groupBy(dimension, "date", "hour").agg(F.sum("n").alias("n"))
        diffs.append(tag(paired_hour_differences(races, hourly, groups, dimension), "races", "hour"))
    keys = ["design", "grain", "dimension", "grp"]
    return one_sample_t_test(reduce(DataFrame.unionByName, diffs), "diff", keys).select(*keys, "n", "mean_diff", "t", "p_value")
