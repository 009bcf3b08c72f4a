"""Treatment and control cohorts of days.

A cohort assigns each calendar date an arm: 1 for treatment, 0 for control. Dates come from two
designs: the weeks around daylight-time changes, and event calendars whose rows pair a treatment
date with a control date. Date-level attributes depend only on the date, so the jobs first count
rows per raw date text and resolve arms on those few distinct dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import parse as P


def dst_study_arm(date: Column, tz: str, standard_offset_minutes: int) -> Column:
    """Arm of a date in the daylight-time study: its own flag when the flag differs from the flag
    seven days before or after; NULL outside the study or for a NULL date."""
    flag = P.dst_flag(date, tz, standard_offset_minutes)
    before = P.dst_flag(F.date_sub(date, 7), tz, standard_offset_minutes)
    after = P.dst_flag(F.date_add(date, 7), tz, standard_offset_minutes)
    return F.when((flag != before) | (flag != after), flag)


def calendar_arms(calendar: DataFrame, events: Sequence[str]) -> DataFrame:
    """(date, arm) for the chosen events: treatment dates 1, control dates 0, treatment wins.

    One row per distinct date, so the table is bounded by the number of calendar days.
    """
    chosen = calendar.filter(F.col("event").isin(list(events)))
    both = chosen.select(F.col("treatment_date").alias("date"), F.lit(1).alias("arm")).unionByName(
        chosen.select(F.col("control_date").alias("date"), F.lit(0).alias("arm"))
    )
    return both.groupBy("date").agg(F.max("arm").alias("arm"))


def calendar_pairs(calendar: DataFrame, events: Sequence[str]) -> DataFrame:
    """Distinct (treatment_date, control_date) pairs of the chosen events."""
    return (
        calendar.filter(F.col("event").isin(list(events)))
        .select("treatment_date", "control_date")
        .distinct()
    )


def shifted_pairs(calendar: DataFrame) -> DataFrame:
    """Distinct (treatment_date, control_date) pairs of all events of a calendar.

    A control date that is a treatment date of any event moves on by whole weeks until it is none. The
    calendar lists single days, so all its treatment dates fit in one row.
    """
    treated = F.collect_set("treatment_date").over(Window.partitionBy())
    weeks = F.sequence(F.lit(0), F.size("_treated"))
    free = F.filter(F.transform(weeks, lambda k: F.date_add("control_date", k * 7)),
                    lambda day: ~F.array_contains("_treated", day))
    return calendar.withColumn("_treated", treated).select("treatment_date", free[0].alias("control_date")).distinct()


def dst_pairs(dates: DataFrame, tz: str, standard_offset_minutes: int) -> DataFrame:
    """Daylight-time pairs from a table of candidate dates (column ``date``).

    A date with flag 1 is paired with the date seven days before when that one has flag 0 (spring),
    and with the date seven days after when that one has flag 0 (autumn).
    """
    d = F.col("date")
    flag = P.dst_flag(d, tz, standard_offset_minutes)
    before = P.dst_flag(F.date_sub(d, 7), tz, standard_offset_minutes)
    after = P.dst_flag(F.date_add(d, 7), tz, standard_offset_minutes)
    cands = dates.select("date").distinct().filter(flag == 1)
    spring = cands.filter(before == 0).select(d.alias("treatment_date"), F.date_sub(d, 7).alias("control_date"))
    autumn = cands.filter(after == 0).select(d.alias("treatment_date"), F.date_add(d, 7).alias("control_date"))
    return spring.unionByName(autumn)


def paired_differences(
    pairs: DataFrame, daily: DataFrame, groups: Sequence[str], group_col: str = "borough"
) -> DataFrame:
    """Treatment minus control count per pair and group; an absent count is 0.

    ``daily`` holds (group_col, date, n). Every pair gets a row for each of ``groups``: the group
    list is a parameter, so it is attached by ``explode`` rather than by a join.
    """
    expanded = pairs.select(
        "*", F.explode(F.array(*[F.lit(g) for g in groups])).alias(group_col)
    )
    t = daily.select(group_col, F.col("date").alias("treatment_date"), F.col("n").alias("_t"))
    c = daily.select(group_col, F.col("date").alias("control_date"), F.col("n").alias("_c"))
    out = expanded.join(t, [group_col, "treatment_date"], "left").join(c, [group_col, "control_date"], "left")
    diff = F.coalesce(F.col("_t"), F.lit(0)) - F.coalesce(F.col("_c"), F.lit(0))
    return out.select(group_col, "treatment_date", "control_date", diff.cast("long").alias("diff"))


def paired_hour_differences(
    pairs: DataFrame, hourly: DataFrame, groups: Sequence[str], group_col: str = "borough"
) -> DataFrame:
    """Treatment minus control count per pair, hour and group.

    ``hourly`` holds (group_col, date, hour, n) for all rows, also those of other groups: they decide which
    hours a pair has. In an hour that only one of the two dates has, every difference is 0.
    """
    side = lambda day, sign: F.struct(F.col(day).alias("date"), F.lit(sign).alias("_sign"))
    days = pairs.select("*", F.inline(F.array(side("treatment_date", 1), side("control_date", -1))))
    signed = F.col("_sign") * F.col("n")
    sums = [F.struct(F.lit(g).alias(group_col), F.sum(F.when(F.col(group_col) == g, signed)).alias("_diff")) for g in groups]
    per_hour = days.join(hourly, "date").groupBy("treatment_date", "control_date", "hour").agg(
        (F.min("_sign") != F.max("_sign")).alias("_both"), F.array(*sums).alias("_groups"))
    diff = F.when(F.col("_both"), F.coalesce("_diff", F.lit(0))).otherwise(0)
    return per_hour.select("*", F.inline("_groups")).select(
        group_col, "treatment_date", "control_date", "hour", diff.cast("long").alias("diff"))
