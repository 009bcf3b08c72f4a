"""Whole results of the weekday, hour and day counts over a few complaints made up for these tests."""

from __future__ import annotations

import pytest

from blotter.plans import counts
from blotter.schema import COMPLAINT_COLUMNS

#: Borough, level, start date and start time.
COMPLAINTS = [
    ("BRONX", "FELONY", "07/04/2015", "23:10:00"),
    ("BRONX", "FELONY", "07/04/2015", "23:59:00"),
    ("BRONX", "FELONY", "01/05/2015", "00:00:00"),
    ("QUEENS", "VIOLATION", "07/01/1970", "24:00:00"),
    ("QUEENS", "VIOLATION", "11/17/1883", "12:00:00"),
    ("QUEENS", "VIOLATION", "06/01/1013", "12:00:00"),
    (None, "FELONY", "02/30/2011", None),
    ("BRONX", "FELONY", None, "08:00:00"),
]


@pytest.fixture()
def folder(spark, scratch_dir) -> str:
    names = ("boro_nm", "law_cat_cd", "cmplnt_fr_dt", "cmplnt_fr_tm")
    rows = [tuple(dict(zip(names, row)).get(c) for c in COMPLAINT_COLUMNS) for row in COMPLAINTS]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COMPLAINT_COLUMNS)).write.parquet(f"{scratch_dir}/complaints.parquet")
    return scratch_dir


def result(df, *columns: str) -> set[tuple]:
    rows = [tuple(row) for row in df.select(*columns).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_level_weekday_hour_with_daylight_flag(spark, folder):
    found = result(counts.level_weekday_dst_hour_counts(spark, folder), "level", "weekday", "dst", "hour", "n")
    assert found == {
        ("FELONY", 5, 1, 23, 2),
        ("FELONY", 0, 0, 0, 1),
        ("VIOLATION", 2, 1, 24, 1),
        ("VIOLATION", 5, 0, 12, 1),
        ("VIOLATION", 1, 0, 12, 1),
        ("FELONY", -99, -9, 99, 1),
        ("FELONY", -99, -9, 8, 1),
    }


def test_level_weekday_hour(spark, folder):
    found = result(counts.level_weekday_hour_counts(spark, folder), "level", "weekday", "hour", "n")
    assert found == {
        ("FELONY", 5, 23, 2), ("FELONY", 0, 0, 1), ("VIOLATION", 2, 24, 1), ("VIOLATION", 5, 12, 1),
        ("VIOLATION", 1, 12, 1), ("FELONY", -99, 99, 1), ("FELONY", -99, 8, 1),
    }


def test_borough_weekday_hour(spark, folder):
    found = result(counts.borough_weekday_hour_counts(spark, folder), "borough", "weekday", "hour", "n")
    assert found == {
        ("BRONX", 5, 23, 2), ("BRONX", 0, 0, 1), ("QUEENS", 2, 24, 1), ("QUEENS", 5, 12, 1),
        ("QUEENS", 1, 12, 1), (None, -99, 99, 1), ("BRONX", -99, 8, 1),
    }


def test_borough_day(spark, folder):
    found = result(counts.borough_day_counts(spark, folder), "borough", "year", "month", "day", "n")
    assert found == {
        ("BRONX", 2015, 7, 4, 2), ("BRONX", 2015, 1, 5, 1), ("QUEENS", 1970, 7, 1, 1), ("QUEENS", 1883, 11, 17, 1),
        ("QUEENS", 1013, 6, 1, 1), (None, 2011, 2, 30, 1), ("BRONX", -9, -9, -9, 1),
    }
