"""Whole results of reports and statistics against plain computations over the same rows."""

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from blotter.functions import verdicts
from blotter.operators import series, spatial, stats
from blotter.operators.text import clean_count, fold_row_pairs
from blotter.plans import codes, counts, geo, transit, validation, weather
from blotter.plans import series as series_plans
from blotter.sources.complaints import complaints, table

INTEGER = re.compile(r"\s*[+-]?[0-9]+\s*")


@pytest.fixture(scope="module")
def rows(spark, odd):
    return complaints(spark, odd).collect()


def split_date(text):
    parts = (text or "").split("/")
    if len(parts) == 3 and all(INTEGER.fullmatch(p) for p in parts):
        try:
            return dt.date(int(parts[2]), int(parts[0]), int(parts[1]))
        except ValueError:
            return None


def test_verdicts_of_cells(spark):
    df = spark.createDataFrame([(x,) for x in ["12", "-3", "1.5", "1e3", "x", "", None, " ", ".5", "1,2"]], "c string")
    checked = df.select(verdicts.check_present("c"), verdicts.check_integer("c"), verdicts.check_float("c")).collect()
    v, n, i = "VALID", "NULL", "INVALID/OUTLIER"
    assert [r[0] for r in checked] == [v, v, v, v, v, n, n, v, v, v]
    assert [r[1] for r in checked] == [v, v, i, i, i, n, n, i, i, i]
    assert [r[2] for r in checked] == [v, v, v, v, i, n, n, i, v, i]


def test_code_verdicts(spark, odd, rows):
    pairs = {(r.offense_code, r.detail_code) for r in codes.pruned_code_pairs(spark, odd).collect()}
    number = lambda text: int(text) if text and INTEGER.fullmatch(text) else None
    expected = Counter()
    for r in rows:
        listed = (number(r.ky_cd), number(r.pd_cd)) in pairs
        for name, value in (("ky_cd", r.ky_cd), ("pd_cd", r.pd_cd)):
            fits = bool(value) and len(value) == 3 and number(value) is not None and (listed or (name == "ky_cd" and value == "101"))
            expected[r.cmplnt_num, name, value, "VALID" if fits else "INVALID/OUTLIER" if value else "NULL"] += 1
    found = Counter(tuple(r[c] for c in ("cmplnt_num", "column_name", "value", "verdict")) for r in validation.offense_code_verdicts(spark, odd).collect())
    normal = lambda c: Counter({(a, b, v or None, w): n for (a, b, v, w), n in c.items() if v}) + Counter((a, b, None, w) for (a, b, v, w), n in c.items() if not v for _ in range(n))
    assert normal(found) == normal(expected)


def test_heaped_dates_and_endpoints(spark, odd, rows):
    days = [d for r in rows if (d := split_date(r.cmplnt_fr_dt))]
    expected = {y: (n, sum(d.year == y and d.day == 1 for d in days), sum(d.year == y and (d.month, d.day) == (1, 1) for d in days)) for y, n in Counter(d.year for d in days).items()}
    found = {r.year: r for r in counts.heaped_date_share(spark, odd).collect()}
    assert {y: (r.n, r.n_first, r.n_jan1) for y, r in found.items()} == expected
    assert all(r.share_first == pytest.approx(r.n_first / r.n) for r in found.values())

    year = Counter((r.boro_nm, r.cmplnt_fr_dt[6:].strip()) for r in rows if r.cmplnt_fr_dt)
    for r in series_plans.borough_endpoint_change(spark, odd).collect():
        before, after = year[r.borough, "2006"], year[r.borough, "2015"]
        change = (Decimal(after - before) / Decimal(before)).quantize(Decimal("0.0001"), ROUND_HALF_EVEN)
        assert (r.n2006, r.n2015, r.change) == (before, after, float(change))


def test_counts_come_in_order(spark, odd, rows):
    found = [(r.n, r.year) for r in counts.year_counts(spark, odd).collect()]
    assert len(found) > 10 and found == sorted(found, key=lambda x: (-x[0], x[1]))
    points = {r.lat_lon: (r.n, r.intensity) for r in geo.point_density(spark, odd).collect()}
    number = r"\s*[+-]?[0-9]+(\.[0-9]*)?\s*"
    expected = Counter(r.lat_lon for r in rows if r.lat_lon and re.fullmatch(rf"\s*\({number},{number}\)\s*", r.lat_lon))
    assert points == {text: (n, min(n, 75)) for text, n in expected.items()}


def test_outliers_and_changes(spark):
    marked = spark.createDataFrame([(1, "high"), (1, "low"), (1, "high"), (2, "low")], "date int, side string")
    assert {tuple(r) for r in series.outlier_breadth(marked).collect()} == {(1, 2, 1, 3), (2, 0, 1, 1)}
    panel = spark.createDataFrame([("a", 2010, 4), ("a", 2011, 5), ("a", 2013, 9), ("a", 2014, 0), ("a", 2015, 3), ("b", 2011, 1)], "e string, y int, v int")
    changes = {(r.e, r.y): r.change for r in series.period_change(panel, "e", "y", "v", "change").collect()}
    assert changes == {("a", 2010): None, ("a", 2011): 0.25, ("a", 2013): None, ("a", 2014): -1.0, ("a", 2015): None, ("b", 2011): None}


def test_row_pairs(spark):
    lines = spark.createDataFrame([(0, "A F subway", None), (1, "1,234", "5"), (2, "B", ""), (3, " ", "x"), (4, "C", None)], "k long, a string, b string")
    folded = fold_row_pairs(lines, "k", "a", ["a", "b"]).select("pair_no", "label", clean_count("a"), clean_count("b"))
    assert {tuple(r) for r in folded.collect()} == {(0, "A F subway", 1234, 5), (1, "B", None, None), (2, "C", None, None)}


def test_correlation_and_fit(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 12, 40).astype(float)
    y = x * 2 + rng.normal(size=40) * 9
    df = spark.createDataFrame([("g", a, b) for a, b in zip(x.tolist(), y.tolist())] + [("g", None, 1.0)], "g string, x double, y double")
    r = np.corrcoef(x, y)[0, 1]
    pearson = stats.pearson_test(df, "x", "y", ["g"]).first()
    assert (pearson.n, pearson.r) == (40, pytest.approx(r))
    fit = stats.linear_fit(df, "y", "x", ["g"]).first()
    slope, intercept = np.polyfit(x, y, 1)
    assert (fit.slope, fit.intercept, fit.r2) == (pytest.approx(slope), pytest.approx(intercept), pytest.approx(r * r))
    # The tail beyond |t|, by adding up the density.
    t = r * np.sqrt(38 / (1 - r * r))
    grid = np.linspace(0, abs(t), 200_001)
    density = (1 + grid ** 2 / 38) ** -19.5
    whole = np.linspace(0, 400, 2_000_001)
    share = np.trapezoid(density, grid) / np.trapezoid((1 + whole ** 2 / 38) ** -19.5, whole)
    assert pearson.p_value == pytest.approx(1 - share, abs=1e-6)
    rho = stats.spearman_test(df, "x", "y", ["g"]).first().rho
    assert rho == pytest.approx(np.corrcoef(pd.Series(x).rank(), pd.Series(y).rank())[0, 1])


def test_weather_correlations(spark, sf001):
    panel = series_plans.daily_borough_panel(spark, sf001).toPandas()
    days = panel.merge(weather.weather_extract(spark, sf001).toPandas(), on="date")
    found = weather.weather_count_correlation(spark, sf001).collect()
    assert len(found) == 24
    for r in found:
        own = days[days["series"] == r.series][["n", r.measure]].dropna().astype(float)
        assert (r.n, r.rho) == (len(own), pytest.approx(own["n"].rank().corr(own[r.measure].rank()), abs=1e-9))


def test_decile_classes(spark):
    values = [float(x) for x in [*range(37), 5, 5, 5]]
    df = spark.createDataFrame([("z", x) for x in values], "zoning string, lag double")
    cuts = np.quantile(values, np.arange(1, 10) / 10)
    assert all(r.klass == (cuts < r.lag).sum() for r in spatial.quantile_classes(df, "lag").collect())


def test_station_names_and_panel(spark, odd):
    parsed = transit.ridership_parse(spark, odd).collect()
    located = transit.station_zones(spark, odd).collect()
    stations, lines = Counter(s for _, s in {(r.station_no, r.station) for r in parsed}), Counter(r.station for r in located)
    found = {r.station: tuple(r)[1:] for r in transit.station_name_match(spark, odd).collect() if r.station is not None}
    assert found == {s: (s in stations, s in lines, stations[s], lines[s]) for s in (set(stations) | set(lines)) - {None}}

    zone = {r.station: r.zone_id for r in located if lines[r.station] == 1 and r.zone_id != "ZIP_NOT_FOUND"}
    riders = defaultdict(int)
    for r in parsed:
        if r.station in zone and r.riders is not None:
            riders[zone[r.station], r.year] += r.riders
    panel = {(r.zone_id, r.year): r for r in transit.zone_ridership_incident_panel(spark, odd).collect()}
    assert {key: r.riders for key, r in panel.items()} == dict(riders)
    assigned = {r.lat_lon: r.postal_zone for r in geo.zone_assignment(spark, odd).collect()}
    incidents = Counter((assigned.get(r.lat_lon), r.cmplnt_fr_dt[6:].strip()) for r in complaints(spark, odd).select("lat_lon", "cmplnt_fr_dt").filter(F.col("cmplnt_fr_dt").isNotNull()).collect())
    for (zone_id, year), r in panel.items():
        before = panel.get((zone_id, year - 1))
        assert r.incidents == incidents[zone_id, str(year)]
        assert r.rider_change == (pytest.approx((r.riders - before.riders) / before.riders) if before and before.riders else None)
        assert r.incident_change == (pytest.approx((r.incidents - before.incidents) / before.incidents) if before and before.incidents else None)
