"""Near repeats, station surroundings, paired differences and forecasts against plain Python on small rows."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from blotter.operators.cohorts import paired_hour_differences, shifted_pairs
from blotter.operators.forecast import forecast_days
from blotter.operators.near_repeats import near_repeats
from blotter.plans import cohorts, counts, geo, patrols, records, transit
from blotter.schema import COMPLAINT_COLUMNS
from oracle import assert_same, duck

DAY = dt.date(2014, 3, 1)


@pytest.mark.parametrize("query,sql", [
    (counts.precinct_month_counts, counts.PRECINCT_MONTH_COUNTS_SQL),
    (counts.monthly_level_trend, counts.MONTHLY_LEVEL_TREND_SQL),
], ids=["precinct_month_counts", "monthly_level_trend"])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd), sql)


def test_near_repeats_match_all_pairs(spark):
    draw = random.Random(5)
    rows = {(draw.randint(1, 2), DAY + dt.timedelta(draw.randint(0, 60)), draw.randint(-3000, 3000), draw.randint(-3000, 3000))
            for _ in range(400)}
    # Exactly at both limits, and just beyond each.
    rows |= {(9, DAY, 0, 0), (9, DAY + dt.timedelta(14), 600, 800), (8, DAY, 0, 0), (8, DAY + dt.timedelta(14), 601, 800),
             (7, DAY, 0, 0), (7, DAY + dt.timedelta(15), 0, 0), (6, DAY, 0, 0), (6, DAY, 1, 1)}
    want = {a: any(a[0] == b[0] and 1 <= (a[1] - b[1]).days <= 14 and math.dist(a[2:], b[2:]) <= 1000 for b in rows) for a in rows}
    got = near_repeats(spark.createDataFrame(list(rows), "kind int, date date, x long, y long"), 14, 1000).collect()
    assert {tuple(r)[:4]: r["repeat"] for r in got} == want and len(got) == len(want)
    assert want[(9, DAY + dt.timedelta(14), 600, 800)] and not want[(8, DAY + dt.timedelta(14), 601, 800)]


def test_near_repeats_send_few_copies(spark, capsys):
    """Events go to few blocks around them, not to every small cell in reach, and results are not joined back to them."""
    events = spark.range(1000).selectExpr("1 AS kind", "date_add(DATE'2014-03-01', int(id)) AS date", "id * 37 AS x", "id * 91 AS y", "id AS n")
    found = near_repeats(events, 14, 1000)
    found.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") <= 3
    assert found.columns == [*events.columns, "repeat"] and found.count() == 1000


def test_near_stations_match_all_pairs(spark):
    draw = random.Random(6)
    doors = [(f"s{k % 7}", 40.7 + draw.uniform(-0.01, 0.01), -73.9 + draw.uniform(-0.01, 0.01)) for k in range(20)]
    points = [(f"p{k}", 40.7 + draw.uniform(-0.015, 0.015), -73.9 + draw.uniform(-0.015, 0.015)) for k in range(300)]

    def metres(a, b):
        f, g = math.radians(a[1]), math.radians(b[1])
        h = math.sin((f - g) / 2) ** 2 + math.cos(f) * math.cos(g) * math.sin(math.radians(a[2] - b[2]) / 2) ** 2
        return 2 * 6371000 * math.asin(math.sqrt(h))

    want = {(d[0], p[0]) for d in doors for p in points if metres(d, p) <= 250}
    got = transit.near_stations(spark.createDataFrame(points, "lat_lon string, lat double, lon double"),
                                spark.createDataFrame(doors + doors, "station string, lat double, lon double"), 250).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 20


def test_hour_differences_need_both_dates(spark):
    after = DAY + dt.timedelta(7)
    hourly = spark.createDataFrame(
        [("A", DAY, 8, 3), ("A", after, 8, 1), ("A", DAY, 9, 5), ("A", DAY, 10, 5), (None, after, 10, 1)],
        "borough string, date date, hour int, n long")
    pairs = spark.createDataFrame([(DAY, after)], "treatment_date date, control_date date")
    got = {(r.borough, r.hour): r["diff"] for r in paired_hour_differences(pairs, hourly, ["A", "B"]).collect()}
    assert got == {("A", 8): 2, ("B", 8): 0, ("A", 9): 0, ("B", 9): 0, ("A", 10): 5, ("B", 10): 0}


def test_control_dates_move_past_treatment_dates(spark):
    week = lambda k: DAY + dt.timedelta(7 * k)
    calendar = spark.createDataFrame([("a", week(0), week(1)), ("b", week(1), week(2)), ("c", week(2), week(1)), ("d", week(0), week(1))],
                                     "event string, treatment_date date, control_date date")
    assert {tuple(r) for r in shifted_pairs(calendar).collect()} == {(week(0), week(3)), (week(1), week(3)), (week(2), week(3))}


def test_treatment_effects_agree_with_paired_tests(spark, sf001):
    tests = {(r.design, r.grain, r.dimension, r.grp): r for r in cohorts.treatment_effect_tests(spark, sf001).collect()}
    assert len(tests) == 32
    for r in cohorts.paired_t_tests(spark, sf001).collect():
        got = tests[({"events": "races"}.get(r.design, r.design), "day", "borough", r.borough)]
        assert (got.n, got.mean_diff, got.t, got.p_value) == pytest.approx((r.n, r.mean_diff, r.t, r.p_value), nan_ok=True)
    hours = {}
    for r in cohorts.paired_hourly_differences(spark, sf001).collect():
        hours.setdefault(r.borough, []).append(r["diff"])
    for borough, diffs in hours.items():
        got = tests[("races", "hour", "borough", borough)]
        assert got.n == len(diffs) and got.mean_diff == pytest.approx(np.mean(diffs))


def test_forecast_learns_weekdays_and_defaults_to_zero(spark):
    days = [dt.date(2012, 1, 1) + dt.timedelta(k) for k in range(1096)]
    history = spark.createDataFrame([("A", d, 300 if d.weekday() == 5 else 100) for d in days], "series string, date date, n long")
    ahead = spark.createDataFrame([(s, dt.date(2015, 1, k)) for s in "AB" for k in range(1, 15)], "series string, date date")
    got = {(r.series, r.date): r.forecast for r in forecast_days(history, ahead).collect()}
    assert len(got) == 28
    for (series, date), value in got.items():
        assert value == 0 if series == "B" else abs(value - (300 if date.weekday() == 5 else 100)) < 60


def test_forecast_ignores_later_reports_and_beats_last_year(spark, sf01):
    rows = patrols.borough_day_forecast(spark, sf01).collect()
    assert len(rows) == 5 * 365 and all(r.forecast >= 0 for r in rows)
    n = {(r.borough, r.date): r.n for r in rows}
    last_year = [(n[b, d - dt.timedelta(7)] - v) ** 2 for (b, d), v in n.items() if d.timetuple().tm_yday > 7]
    assert np.mean([(r.forecast - r.n) ** 2 for r in rows]) < np.mean(last_year)


def test_zone_rates_cover_zones_without_residents(spark, sf001):
    rows = geo.zone_incident_rates(spark, sf001).collect()
    totals = {r.zone_id: r.incidents for r in geo.zone_totals(spark, sf001).filter("zoning = 'postal'").collect()}
    per_zone = {}
    for r in rows:
        per_zone[r.zone_id] = per_zone.get(r.zone_id, 0) + r.incidents
        assert (r.rate is None) == (not r.population)
    assert all(per_zone[z] <= totals[z] for z in per_zone) and set(per_zone) <= set(totals)


def test_lead_lag_study_has_all_rows(spark, odd):
    rows = transit.ridership_lead_lag_study(spark, odd).collect()
    assert sorted((r.min_total, r.lag) for r in rows) == [(m, k) for m in (0, 1000) for k in (-1, 0, 1)]
    assert all(r.slope is None and r.r is None and r.p_value is None for r in rows if r.n < 2)


def test_upsert_keeps_earlier_ids_and_later_versions(spark, scratch_dir):
    def raw(rows):
        filled = [tuple({"cmplnt_num": i, "rpt_dt": d, "ofns_desc": text}.get(c) for c in COMPLAINT_COLUMNS) for i, d, text in rows]
        return spark.createDataFrame(filled, ", ".join(f"{c} string" for c in COMPLAINT_COLUMNS))

    path = f"{scratch_dir}/current"
    current = lambda: {r.id: r.ofns_desc for r in records.current_complaints(spark, path).collect()}
    first = raw([("1", "01/01/2014", "a"), ("2", "01/05/2014", "b"), ("3", None, "c"), (None, "01/01/2014", "x"), ("A 5", "01/01/2014", "text")])
    second = raw([("2", "01/04/2014", "older"), ("3", "01/04/2014", "dated"), ("4", "01/04/2014", "new")])
    records.upsert_complaints(first, path)
    assert current() == {"1": "a", "2": "b", "3": "c", "A 5": "text"}
    records.upsert_complaints(second, path)
    assert current() == {"1": "a", "2": "b", "3": "dated", "4": "new", "A 5": "text"}
    stored = spark.read.parquet(path).count()
    records.upsert_complaints(second, path)
    assert spark.read.parquet(path).count() == stored == 6
