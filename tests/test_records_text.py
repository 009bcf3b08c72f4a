import datetime as dt

from pyspark.sql import functions as F

from blotter.plans import records as R
from oracle import duck, rows_of_spark, rows_of_sql
from blotter.plans.sql import CLEAN


def test_describe_coordinates_matches_duckdb(spark, odd):
    got = {r.column_name: r for r in R.describe_coordinates(spark, odd).collect()}
    con = duck(odd)
    for name in ("latitude", "longitude", "x_coord_cd", "y_coord_cd"):
        from blotter.plans.sql import sql_double

        row = con.execute(
            f"""WITH {CLEAN}, v AS (SELECT {sql_double(name)} AS v FROM c) SELECT count(v), avg(v), stddev_samp(v),
            min(v), quantile_cont(v, 0.25), quantile_cont(v, 0.5), quantile_cont(v, 0.75), max(v) FROM v WHERE v IS NOT NULL"""
        ).fetchall()[0]
        g = got[name]
        assert g["count"] == row[0]
        for a, b in zip([g.mean, g.sd, g["min"], g.q25, g.median, g.q75, g["max"]], row[1:]):
            assert abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_exact_quantiles_small_groups(spark):
    from blotter.operators.quantiles import exact_quantiles
    import numpy as np

    vals = [("a", float(v)) for v in [5, 1, 1, 3, 9, 2]] + [("b", 7.0)] + [("c", float(v)) for v in range(100)]
    df = spark.createDataFrame(vals, "g string, v double")
    got = {(r.g, r.p): r.q for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.9]).collect()}
    for g in "abc":
        xs = np.array([v for k, v in vals if k == g])
        for p in (0.25, 0.5, 0.9):
            assert abs(got[(g, p)] - np.quantile(xs, p)) < 1e-12


def test_approx_reports_within_tolerance(spark, odd):
    con = duck(odd)
    exact = dict(con.execute(
        f"WITH {CLEAN} SELECT NULLIF(addr_pct_cd, ''), count(DISTINCT NULLIF(lat_lon, '')) FROM c GROUP BY 1"
    ).fetchall())
    got = {r.precinct: r.approx_points for r in R.approx_distinct_points_by_precinct(spark, odd).collect()}
    assert set(got) == set(exact)
    close = sum(1 for k, v in exact.items() if abs(got[k] - v) <= 0.05 * max(v, 1))
    assert close >= 0.95 * len(exact)
    q = R.approx_report_delay_quantiles(spark, odd).collect()
    assert all(r.q25 <= r.q50 <= r.q75 <= r.q99 for r in q)


def test_duplicates_and_latest_versions(spark, odd, scratch_dir):
    con = duck(odd)
    from blotter.schema import COMPLAINT_COLUMNS

    cols = ", ".join(COMPLAINT_COLUMNS)
    sql = f"""WITH {CLEAN}, v AS (SELECT {cols}, count(*) AS k FROM c WHERE NULLIF(cmplnt_num, '') IS NOT NULL GROUP BY ALL)
    SELECT cmplnt_num, sum(k)::BIGINT, count(*)::BIGINT FROM v GROUP BY 1 HAVING sum(k) >= 2"""
    assert rows_of_spark(R.complaint_id_duplicates(spark, odd)) == rows_of_sql(con, sql)
    latest = R.complaint_latest_versions(spark, odd, out_dir=f"{scratch_dir}/current")
    n_ids = con.execute(f"WITH {CLEAN} SELECT count(DISTINCT cmplnt_num) FROM c WHERE NULLIF(cmplnt_num, '') IS NOT NULL").fetchall()[0][0]
    assert latest.count() == n_ids
    assert spark.read.parquet(f"{scratch_dir}/current").count() == n_ids


def test_latest_version_prefers_parseable_latest_report_date(spark):
    from blotter.schema import COMPLAINT_COLUMNS

    def row(rpt, desc):
        v = dict.fromkeys(COMPLAINT_COLUMNS, None)
        v.update(cmplnt_num="100000001", rpt_dt=rpt, ofns_desc=desc)
        return tuple(v[c] for c in COMPLAINT_COLUMNS)

    from blotter.sources.complaints import RAW_SCHEMA

    df = spark.createDataFrame([row("01/05/2010", "a"), row("bad", "b"), row("3/7/2011", "c"), row("01/05/2010", "a")],
                               RAW_SCHEMA)
    out = R.latest_versions(R._versions(df)).collect()
    assert len(out) == 1 and out[0].ofns_desc == "c" and out[0].n_versions == 3


def test_versions_differ_in_place_of_missing_values(spark):
    from blotter.schema import COMPLAINT_COLUMNS
    from blotter.sources.complaints import RAW_SCHEMA

    row = lambda **values: tuple(({"cmplnt_num": "1"} | values).get(c) for c in COMPLAINT_COLUMNS)
    rows = [row(ofns_desc="a"), row(pd_desc="a"), row(pd_desc="a", ofns_desc=""), row(ofns_desc="a"), row()]
    assert sorted(r["_rows"] for r in R._versions(spark.createDataFrame(rows, RAW_SCHEMA)).collect()) == [1, 1, 1, 2]


def test_rows_travel_once_to_find_latest_versions(spark, odd, capsys):
    from blotter.sources.complaints import complaints

    R.latest_versions(R._versions(complaints(spark, odd))).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_duplicates_are_found_without_moving_whole_rows(spark, odd, capsys):
    import re

    R.complaint_id_duplicates(spark, odd).explain()
    moved = re.findall(r"Exchange hashpartitioning\((.*)\)", capsys.readouterr().out)
    assert moved and not any("ofns_desc" in keys for keys in moved)


def test_ingest_types_columns_and_rerun_replaces(spark, odd, scratch_dir):
    target = f"{scratch_dir}/typed"
    first = R.ingest_complaints(spark, odd, out_dir=target).count()
    again = R.ingest_complaints(spark, odd, out_dir=target)
    assert again.count() == first
    schema = dict((f.name, f.dataType.simpleString()) for f in again.schema.fields)
    assert schema["cmplnt_num"] == "bigint" and schema["rpt_dt"] == "date" and schema["latitude"] == "double"
    assert schema["cmplnt_fr_tm"] == "string"
    assert again.filter(F.col("boro_nm") == "").count() == 0


def test_ingest_gathers_years_before_writing(spark, odd, scratch_dir):
    """Whatever the files of the input, rows of a year are written by few tasks, each with few rows to sort."""
    from blotter.sources.complaints import complaints

    complaints(spark, odd).repartition(6).write.parquet(f"{scratch_dir}/complaints.parquet")
    typed = R.ingest_complaints(spark, scratch_dir, out_dir=f"{scratch_dir}/typed")
    years = spark.read.parquet(f"{scratch_dir}/typed").select("report_year").distinct().count()
    assert len(typed.inputFiles()) == years > 1


# Made-up weather pages for the extraction rules.
PAGE = (
    '<table><tr><td><span>Mean Temperature</span></td><td><span class="wx-data"><span class="wx-value">41</span></span></td></tr>'
    '<tr><td><span>Average Humidity</span></td><td>63</td></tr>'
    '<tr><td><span>Precipitation</span></td><td><span class="wx-value">T</span></td></tr>'
    '<tr><td><span>Max Wind Speed</span></td><td><span class="wx-value">12.5</span></td></tr></table>'
)


def test_weather_extraction_rules(spark):
    from blotter.plans.weather import extract_weather

    pages = spark.createDataFrame(
        [
            (dt.date(2010, 1, 1), "u", "<html>error</html>", dt.datetime(2017, 1, 1, 0, 0)),
            (dt.date(2010, 1, 1), "u", PAGE, dt.datetime(2017, 1, 2, 0, 0)),
            (dt.date(2010, 1, 2), "u", "<html>error</html>", dt.datetime(2017, 1, 1, 0, 0)),
        ],
        "page_date date, url string, html string, fetched_at timestamp_ntz",
    )
    got = {r.date: r for r in extract_weather(pages).collect()}
    day = got[dt.date(2010, 1, 1)]
    assert (day.temp, day.humidity, day.precipitation, day.snowfall, day.max_wind) == (41.0, 63.0, None, None, 12.5)
    assert got[dt.date(2010, 1, 2)].temp is None


def test_station_label_split(spark):
    from blotter.operators.text import split_station_label

    labels = ["Granite Rd F subway Q subway", "64 Heights-Chapel Av", "Elm  Sq 4 subway", "A B C"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    station, routes = split_station_label(F.col("label"))
    got = [(r.s, r.r) for r in df.select(station.alias("s"), routes.alias("r")).collect()]
    assert got[0] == ("Granite Rd", ["F", "Q"] + ["0"] * 9)
    assert got[1] == ("64 Heights-Chapel Av", ["0"] * 11)
    assert got[2] == ("Elm Sq", ["4"] + ["0"] * 10)
    assert got[3][0] == "A B C"


def test_ridership_parse_and_name_match(spark, odd):
    from blotter.plans.transit import ridership_parse, station_name_match

    rp = ridership_parse(spark, odd)
    raw_pairs = spark.read.parquet(f"{odd}/ridership_raw.parquet").filter(F.col("line_no") % 2 == 0).count()
    assert rp.count() == 6 * raw_pairs
    m = station_name_match(spark, odd)
    assert m.filter(~F.col("in_ridership") & ~F.col("in_entrances")).count() == 0


def test_duplicate_station_names_match_sql(spark, odd):
    from blotter.plans.transit import DUPLICATE_STATION_NAMES_SQL, duplicate_station_names
    from oracle import assert_same

    assert_same(duplicate_station_names(spark, odd), duck(odd), DUPLICATE_STATION_NAMES_SQL)
