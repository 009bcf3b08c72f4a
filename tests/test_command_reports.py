"""The period report, the hour profile and the weather model against plain computations."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from blotter.operators.stats import partial_effects
from blotter.plans import patrols, weather
from blotter.sources.complaints import RAW_SCHEMA
from oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_periods_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(patrols.precinct_period_report(spark, path), duck(path), patrols.PRECINCT_PERIOD_REPORT_SQL)


def complaint(**values):
    return tuple(values.get(name) for name in RAW_SCHEMA.names)


def test_periods_end_on_a_leap_day(spark, tmp_path):
    days = ["02/29/2012", "02/23/2012", "02/22/2012", "02/28/2011", "02/22/2011", "02/21/2011", "01/01/2011", "12/31/2011", None, "02/30/2012"]
    spark.createDataFrame([complaint(rpt_dt=d, ky_cd="101") for d in days], RAW_SCHEMA).write.parquet(f"{tmp_path}/complaints.parquet")
    found = {r.period: (r.as_of, r.n, r.n_before, r.change) for r in patrols.precinct_period_report(spark, str(tmp_path)).collect()}
    day = dt.date(2012, 2, 29)
    assert found == {"week": (day, 2, 2, 0.0), "four_weeks": (day, 3, 3, 0.0), "year": (day, 3, 4, -0.25)}


def test_hours_of_spans(spark, tmp_path):
    """Made-up spans: within an hour, over midnight on Sunday, of several weeks, backwards, without an end, without a start."""
    spans = [("01/04/2010", "10:15:00", "01/04/2010", "10:45:00"), ("01/10/2010", "22:30:00", "01/11/2010", "01:00:00"), ("01/05/2010", "03:10:20", "02/20/2010", "17:00:01"),
             ("01/05/2010", "03:10:20", "01/12/2010", "03:10:20"), ("01/05/2010", "09:59:59", "01/04/2010", "10:00:00"), ("1/6/2010", "00:00:00", None, "10:00:00"),
             ("01/07/2010", "12:00:00", "01/08/2010", "24:00:00"), ("01/07/2010", "24:00:00", "01/08/2010", "10:00:00"), ("02/30/2010", "10:00:00", None, None)]
    rows = [complaint(law_cat_cd=level, cmplnt_fr_dt=a, cmplnt_fr_tm=b, cmplnt_to_dt=c, cmplnt_to_tm=d) for k, (a, b, c, d) in enumerate(spans) for level in ("FELONY", "felony" if k % 2 else None)]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{tmp_path}/complaints.parquet")
    read = lambda day, time: None if not day or time == "24:00:00" or day.startswith("02/30") else dt.datetime.strptime(f"{day} {time}", "%m/%d/%Y %H:%M:%S")
    expected = defaultdict(lambda: np.zeros(168))
    for row in rows:
        level, start, end = row[11], read(row[1], row[2]), read(row[3], row[4])
        if start is None:
            continue
        if end is None or end <= start:
            expected[level][start.weekday() * 24 + start.hour] += 1
            continue
        at = start
        while at < end:
            following = min(end, at.replace(minute=0, second=0) + dt.timedelta(hours=1))
            expected[level][at.weekday() * 24 + at.hour] += (following - at) / (end - start)
            at = following
    found = patrols.likely_hour_profile(spark, str(tmp_path)).collect()
    assert len(found) == 168 * len(expected)
    for r in found:
        assert r.expected == pytest.approx(expected[r.level][r.hour_of_week], abs=1e-9)


def test_effects_match_a_whole_fit(spark):
    rng = np.random.default_rng(3)
    n = 120
    a, b, f, g = rng.normal(size=n) + 500, rng.normal(size=n), rng.integers(0, 4, n), rng.integers(0, 3, n)
    y = 3 * a - 2 * b + f * 5 + g + rng.normal(size=n)
    rows = [("all", float(y[k]), float(a[k]), float(b[k]), float(f[k]), 7.0, int(f[k]), int(g[k])) for k in range(n)]
    rows += [("few", *row[1:]) for row in rows[:5]] + [("all", None, 1.0, 1.0, 1.0, 1.0, 1, 1)]
    df = spark.createDataFrame(rows, "s string, y double, a double, b double, same double, flat double, f int, g int")
    found = {(r.s, r.measure): r for r in partial_effects(df, "y", ["a", "b", "same", "flat"], ["f", "g"], "s").collect()}
    x = np.column_stack([a, b, np.ones(n), *(f == k for k in range(1, 4)), *(g == k for k in range(1, 3))]).astype(float)
    coefficients = np.linalg.solve(x.T @ x, x.T @ y)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * ((y - x @ coefficients) ** 2).sum() / (n - 8))
    for k, measure in enumerate("ab"):
        r = found["all", measure]
        assert (r.n, r.df) == (n, n - 8)
        assert (r.effect, r.std_error) == (pytest.approx(coefficients[k], rel=1e-6), pytest.approx(errors[k], rel=1e-6))
    assert all((found["all", m].effect, found["all", m].std_error) == (None, None) for m in ("same", "flat"))
    assert all(found["few", m].std_error is None for m in ("a", "b", "same", "flat"))


def test_weather_model_has_every_series_and_measure(spark, sf001):
    found = weather.weather_effect_model(spark, sf001).collect()
    assert len(found) == 24 and len({(r.series, r.measure) for r in found}) == 24
    for r in found:
        assert r.n_days > 1000 and r.t == pytest.approx(r.effect / r.std_error) and 0 <= r.p_value <= 1
