"""Whole results of the cohort counts over a few complaints and events made up for these tests."""

from __future__ import annotations

from datetime import date

import pytest

from blotter.plans import cohorts
from blotter.schema import COMPLAINT_COLUMNS

#: Borough, level, start date and start time.
COMPLAINTS = [
    ("BRONX", "FELONY", "11/02/2014", "10:00:00"),
    ("BRONX", "FELONY", "11/2/2014", "10:30:00"),
    ("BRONX", "FELONY", "11/09/2014", None),
    ("QUEENS", "VIOLATION", "11/16/2014", "09:00:00"),
    ("QUEENS", "VIOLATION", "03/10/2015", "24:00:00"),
    ("QUEENS", "VIOLATION", "03/03/2015", "07:15:00"),
    ("", "FELONY", "02/30/2011", "07:00:00"),
]
#: The second event takes place on the control day of the first.
EVENTS = [
    ("harbor_marathon", date(2014, 11, 2), date(2014, 11, 9)),
    ("march_parade", date(2014, 11, 9), date(2014, 11, 16)),
]
RACE, AFTER, LATER = (date(2014, 11, day) for day in (2, 9, 16))
SPRING, WINTER = date(2015, 3, 10), date(2015, 3, 3)


@pytest.fixture()
def folder(spark, scratch_dir) -> str:
    names = ("boro_nm", "law_cat_cd", "cmplnt_fr_dt", "cmplnt_fr_tm")
    rows = [tuple(dict(zip(names, row)).get(c) for c in COMPLAINT_COLUMNS) for row in COMPLAINTS]
    complaints = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COMPLAINT_COLUMNS))
    complaints.write.parquet(f"{scratch_dir}/complaints.parquet")
    events = spark.createDataFrame(EVENTS, "event string, treatment_date date, control_date date")
    events.write.parquet(f"{scratch_dir}/event_calendar.parquet")
    return scratch_dir


def result(df, *columns: str) -> set[tuple]:
    rows = [tuple(row) for row in df.select(*columns).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_race_days(spark, folder):
    assert result(cohorts.event_day_borough_counts(spark, folder), "borough", "date", "arm", "n") == {
        ("BRONX", RACE, 1, 2), ("BRONX", AFTER, 0, 1), ("QUEENS", None, -9, 3), (None, None, -99, 1)}
    assert result(cohorts.event_day_level_counts(spark, folder), "level", "date", "arm", "n") == {
        ("FELONY", RACE, 1, 2), ("FELONY", AFTER, 0, 1), ("VIOLATION", None, -9, 3), ("FELONY", None, -99, 1)}


def test_race_hours(spark, folder):
    assert result(cohorts.event_hour_borough_counts(spark, folder), "borough", "date", "hour", "arm", "n") == {
        ("BRONX", RACE, 10, 1, 2), ("BRONX", AFTER, 99, 0, 1), ("QUEENS", None, 99, -9, 3), (None, None, 99, -99, 1)}
    assert result(cohorts.event_hour_level_counts(spark, folder), "level", "date", "hour", "arm", "n") == {
        ("FELONY", RACE, 10, 1, 2), ("FELONY", AFTER, 99, 0, 1), ("VIOLATION", None, 99, -9, 3), ("FELONY", None, 99, -99, 1)}


def test_a_control_day_with_another_event_is_treated(spark, folder):
    assert result(cohorts.combined_event_borough_counts(spark, folder), "borough", "date", "arm", "n") == {
        ("BRONX", RACE, 1, 2), ("BRONX", AFTER, 1, 1), ("QUEENS", LATER, 0, 1), ("QUEENS", None, -9, 2), (None, None, -99, 1)}


def test_weeks_around_clock_changes(spark, folder):
    # Clocks went forward on 8 March 2015, between the two March dates; 16 November has no change within a week.
    found = result(cohorts.dst_week_level_counts(spark, folder), "level", "date", "weekday", "arm", "n")
    assert {row for row in found if row[0] == "VIOLATION"} == {
        ("VIOLATION", SPRING, 1, 1, 1), ("VIOLATION", WINTER, 1, 0, 1), ("VIOLATION", None, 6, -1, 1)}
    assert ("FELONY", None, -99, -9, 1) in found
    found = result(cohorts.dst_week_borough_counts(spark, folder), "borough", "date", "weekday", "arm", "n")
    assert {row for row in found if row[0] != "BRONX"} == {
        ("QUEENS", SPRING, 1, 1, 1), ("QUEENS", WINTER, 1, 0, 1), ("QUEENS", None, 6, -1, 1), (None, None, -99, -9, 1)}
    found = result(cohorts.dst_week_level_hourly(spark, folder), "level", "weekday", "hour", "arm", "n")
    assert {row for row in found if row[0] == "VIOLATION"} == {("VIOLATION", 1, 24, 1, 1), ("VIOLATION", 1, 7, 0, 1)}
