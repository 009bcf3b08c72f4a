import datetime as dt


from blotter.operators import prepare as PR
from blotter.operators import reshape as RS
from blotter.sources.sinks import read_side_table, write_table


def test_date_and_time_parts(spark):
    df = spark.createDataFrame([("02/30/2015", "24:05:00"), ("1/2/2015", "bad"), (None, None)], "d string, t string")
    fixed = PR.with_date_parts(df, "d", "fixed").collect()
    assert (fixed[0].year, fixed[0].month, fixed[0].day, fixed[0].date) == (2015, 2, 30, None)
    assert fixed[1].year is None
    split = PR.with_date_parts(df, "d", "split").collect()
    assert split[1].date == dt.date(2015, 1, 2)
    times = PR.with_time_parts(df, "t").collect()
    assert (times[0].hour, times[0].minute) == (24, 5) and times[1].hour is None


def test_hour_of_week_point_and_filters(spark):
    df = spark.createDataFrame([(dt.date(2015, 3, 9), 5, "(40.5, -73.9)", "")], "date date, hour int, p string, b string")
    row = PR.with_point(PR.with_hour_of_week(df), "p").collect()[0]
    assert (row.weekday, row.hour_of_week, row.lat, row.lon) == (0, 5, 40.5, -73.9)
    assert PR.label_unknown(df, "b").first().b == "UNKNOWN"
    days = spark.createDataFrame([(dt.date(2015, 1, 1),), (dt.date(2015, 2, 1),), (dt.date(2015, 2, 2),)], "date date")
    assert PR.drop_heaped_dates(days).count() == 1
    assert PR.drop_heaped_dates(days, rule="new_year").count() == 2
    assert PR.keep_known(days, ["date"], since="2015-02-01").count() == 2


def test_reshape_operators(spark):
    long = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "x", 3)], "k string, c string, n long")
    wide = {r.k: (r.x, r.y) for r in RS.pivot_counts(long, ["k"], "c", ["x", "y"]).collect()}
    assert wide == {"a": (1, 2), "b": (3, 0)}
    w = spark.createDataFrame([("s", 1, 2)], "k string, y2010 int, y2011 int")
    assert [tuple(r) for r in RS.stack_periods(w, ["k"], {"y2010": 2010, "y2011": 2011}).collect()] == [
        ("s", 2010, 1), ("s", 2011, 2)]
    rows = spark.createDataFrame([("s", 3.0, 1.0), ("s", 1.0, 9.0), ("t", 2.0, 2.0)], "k string, a double, b double")
    firsts = {r.k: r.b for r in RS.first_per_key(rows, ["k"], ["a"]).collect()}
    assert firsts == {"s": 9.0, "t": 2.0}
    assert [r.k for r in RS.duplicate_keys(rows, ["k"]).collect()] == ["s"]
    assert {r.k for r in RS.filter_by_total(rows, "k", "a", low=3.0).collect()} == {"s"}


def test_backfill_and_lag(spark):
    base = spark.createDataFrame([("p1", "Z1"), ("p2", "ZIP_NOT_FOUND")], "p string, zone string")
    retry = spark.createDataFrame([("p2", "Z9"), ("p1", "ZIP_NOT_FOUND")], "p string, zone string")
    got = {r.p: r.zone for r in RS.backfill_lookup(base, retry, ["p"], "zone", ["ZIP_NOT_FOUND"]).collect()}
    assert got == {"p1": "Z1", "p2": "Z9"}
    panel = spark.createDataFrame([("z", 2010, 1.0, 10.0), ("z", 2011, 2.0, 20.0)], "e string, t int, x double, y double")
    pairs = RS.align_lagged(panel, "e", "t", "x", "y", 1).collect()
    assert [(r.t, r.x, r.y_lagged) for r in pairs] == [(2010, 1.0, 20.0)]


def test_write_and_read_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int")
    write_table(df, f"{scratch_dir}/t", fmt="csv", single_file=True)
    back = read_side_table(spark, f"{scratch_dir}/t", "k string, n int")
    assert sorted(tuple(r) for r in back.collect()) == [("a", 1), ("b", 2)]
    write_table(df, f"{scratch_dir}/p")
    assert spark.read.parquet(f"{scratch_dir}/p").count() == 2


def test_geojson_zone_round_trip(spark, scratch_dir):
    import glob
    import json

    from blotter.sources.zones import read_zones, write_zones

    square = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]
    # Made-up layer: one Polygon and one MultiPolygon feature, ids with a leading zero.
    collection = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"postalCode": "07001", "borough": "A"},
             "geometry": {"type": "Polygon", "coordinates": [square]}},
            {"type": "Feature", "properties": {"postalCode": "07002", "borough": "B"},
             "geometry": {"type": "MultiPolygon", "coordinates": [[square], [square]]}},
        ],
    }
    path = f"{scratch_dir}/zones.geojson"
    with open(path, "w") as f:
        json.dump(collection, f, indent=1)
    zones = read_zones(spark, path, "postal", "postalCode", "borough").orderBy("feature_no").collect()
    assert [(z.zone_id, z.feature_no, z.borough, len(z.geometry)) for z in zones] == [
        ("07001", 0, "A", 1), ("07002", 1, "B", 2)]
    write_zones(read_zones(spark, path, "postal", "postalCode", "borough"), f"{scratch_dir}/out")
    lines = [json.loads(x) for f in glob.glob(f"{scratch_dir}/out/zoning=postal/*.txt") for x in open(f)]
    assert sorted(x["properties"]["zone_id"] for x in lines) == ["07001", "07002"]
    assert all(x["geometry"]["type"] == "MultiPolygon" for x in lines)
