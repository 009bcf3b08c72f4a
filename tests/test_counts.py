import pytest
from pyspark.sql import functions as F

from blotter.plans import counts as Q
from oracle import assert_same, duck

CASES = [
    (Q.borough_counts, Q.BOROUGH_COUNTS_SQL),
    (Q.borough_level_counts, Q.BOROUGH_LEVEL_COUNTS_SQL),
    (Q.year_counts, Q.YEAR_COUNTS_SQL),
    (Q.month_counts, Q.MONTH_COUNTS_SQL),
    (Q.year_month_counts, Q.YEAR_MONTH_COUNTS_SQL),
    (Q.day_counts, Q.DAY_COUNTS_SQL),
    (Q.hour_counts, Q.HOUR_COUNTS_SQL),
    (Q.hour_minute_counts, Q.HOUR_MINUTE_COUNTS_SQL),
    (Q.joint_datetime_counts, Q.JOINT_DATETIME_COUNTS_SQL),
    (Q.borough_hour_counts, Q.BOROUGH_HOUR_COUNTS_SQL),
    (Q.busiest_quietest_hour, Q.BUSIEST_QUIETEST_HOUR_SQL),
    (Q.borough_year_counts, Q.BOROUGH_YEAR_COUNTS_SQL),
    (Q.premises_counts, Q.PREMISES_COUNTS_SQL),
    (Q.offense_code_counts, Q.OFFENSE_CODE_COUNTS_SQL),
    (Q.park_presence_counts, Q.PARK_PRESENCE_COUNTS_SQL),
    (Q.housing_presence_counts, Q.HOUSING_PRESENCE_COUNTS_SQL),
    (Q.jurisdiction_borough_counts, Q.JURISDICTION_BOROUGH_COUNTS_SQL),
    (Q.point_counts, Q.POINT_COUNTS_SQL),
    (Q.point_year_counts, Q.POINT_YEAR_COUNTS_SQL),
    (Q.season_counts, Q.SEASON_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd), sql)


def _total_rows(spark, folder):
    from blotter.sources.complaints import complaints

    return complaints(spark, folder).count()


UNFILTERED = [
    Q.borough_counts, Q.borough_level_counts, Q.year_counts, Q.hour_counts,
    Q.borough_day_counts, Q.borough_weekday_hour_counts, Q.level_weekday_hour_counts,
    Q.level_weekday_dst_hour_counts, Q.offense_code_counts, Q.point_counts,
]


@pytest.mark.parametrize("query", UNFILTERED, ids=[q.__name__ for q in UNFILTERED])
def test_unfiltered_counts_sum_to_input(spark, odd, query):
    total = query(spark, odd).agg(F.sum("n")).first()[0]
    assert total == _total_rows(spark, odd)


def test_header_rows_dropped_but_repeats_kept(spark):
    from blotter.schema import COMPLAINT_COLUMNS
    from blotter.sources.complaints import drop_header_rows

    header = tuple(COMPLAINT_COLUMNS)
    data = tuple("x" for _ in COMPLAINT_COLUMNS)
    partial = ("cmplnt_num",) + tuple(None for _ in COMPLAINT_COLUMNS[1:])
    df = spark.createDataFrame([header, data, data, partial], COMPLAINT_COLUMNS)
    assert drop_header_rows(df).count() == 3


def test_dst_flag_change_days(spark):
    from blotter.functions.parse import dst_flag

    df = spark.createDataFrame(
        [("2015-03-07",), ("2015-03-08",), ("2015-03-09",), ("2015-10-31",), ("2015-11-01",), ("2015-11-02",)],
        "d string",
    )
    flags = [r[0] for r in df.select(dst_flag(F.to_date("d"), "America/New_York", -300)).collect()]
    assert flags == [0, 0, 1, 1, 1, 0]
