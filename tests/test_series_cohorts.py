import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.plans import cohorts as C
from blotter.plans import series as S
from oracle import assert_same, duck

CASES = [
    (S.daily_borough_panel, S.DAILY_BOROUGH_PANEL_SQL),
    (S.daily_centered_mean, S.DAILY_CENTERED_MEAN_SQL),
    (S.daily_trailing_sum, S.DAILY_TRAILING_SUM_SQL),
    (S.daily_sigma_outliers, S.DAILY_SIGMA_OUTLIERS_SQL),
    (S.extreme_days, S.EXTREME_DAYS_SQL),
    (S.borough_level_shares, S.BOROUGH_LEVEL_SHARES_SQL),
    (S.borough_per_capita, S.BOROUGH_PER_CAPITA_SQL),
    (S.hour_of_week_level_pivot, S.HOUR_OF_WEEK_LEVEL_PIVOT_SQL),
    (S.borough_level_pivot, S.BOROUGH_LEVEL_PIVOT_SQL),
    (S.borough_hour_of_week_shares, S.BOROUGH_HOUR_OF_WEEK_SHARES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd), sql)


COHORT_COUNTS = [
    C.dst_week_borough_counts, C.dst_week_level_counts, C.event_day_borough_counts,
    C.event_day_level_counts, C.event_hour_borough_counts, C.event_hour_level_counts,
    C.combined_event_borough_counts,
]


@pytest.mark.parametrize("query", COHORT_COUNTS, ids=[q.__name__ for q in COHORT_COUNTS])
def test_cohort_counts_sum_to_input(spark, odd, query):
    from blotter.sources.complaints import complaints

    assert query(spark, odd).agg(F.sum("n")).first()[0] == complaints(spark, odd).count()


def test_t_test_matches_numpy(spark, sf001):
    diffs = C.paired_daily_differences(spark, sf001)
    tests = {(r.design, r.borough): r for r in C.paired_t_tests(spark, sf001).collect()}
    for (design, borough), r in tests.items():
        xs = np.array([d.diff for d in diffs.filter((F.col("design") == design) & (F.col("borough") == borough)).collect()], float)
        assert r.n == len(xs)
        assert abs(r.mean_diff - xs.mean()) < 1e-9
        if xs.std(ddof=1) > 0:
            assert abs(r.t - xs.mean() / (xs.std(ddof=1) / np.sqrt(len(xs)))) < 1e-9


def test_event_arms_treatment_wins(spark):
    import datetime as dt

    from blotter.operators.cohorts import calendar_arms

    cal = spark.createDataFrame(
        [("a", dt.date(2020, 1, 1), dt.date(2020, 1, 8)), ("b", dt.date(2020, 1, 8), dt.date(2020, 1, 15))],
        "event string, treatment_date date, control_date date",
    )
    arms = {r.date.isoformat(): r.arm for r in calendar_arms(cal, ["a", "b"]).collect()}
    assert arms == {"2020-01-01": 1, "2020-01-08": 1, "2020-01-15": 0}


def test_p_value_known_points():
    from blotter.functions.stats import t_two_sided_p

    got = t_two_sided_p(np.array([2.228138851986, 0.0, 1.0]), np.array([10.0, 5.0, 1.0]))
    assert np.allclose(got, [0.05, 1.0, 0.5], atol=1e-9)
