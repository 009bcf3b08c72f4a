"""Delimited files with odd values and broken records, and names spelled differently."""

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.names import near_names, plain_name
from blotter.plans import records, transit
from blotter.schema import COMPLAINT_COLUMNS
from blotter.sources.complaints import RAW_SCHEMA, table
from blotter.sources.sinks import read_in_order, read_side_table, write_in_order


def test_broken_records_are_set_aside(spark, tmp_path):
    """Made-up records: quoted commas, quotes and line breaks, then records with fields missing, added or of another type."""
    (tmp_path / "a.csv").write_text('k,n,t\nx,1," a ""b"", \\ c"\n"two\nlines",2,é \nshort,3\nlong,4,x,y\n,,\nword,five,x\n"cut\n2",7', newline="")
    (tmp_path / "b.csv").write_text("k,n,t\nx,1,\n", newline="")
    found = read_side_table(spark, str(tmp_path), "k string, n int, t string", broken="bad")
    rows = [("x", 1, ' a "b", \\ c', None), ("two\nlines", 2, "é ", None), (None, None, None, "short,3"), (None, None, None, "long,4,x,y"),
            (None, None, None, None), (None, None, None, "word,five,x"), (None, None, None, '"cut\n2",7'), ("x", 1, None, None)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(rows, key=repr)
    assert sorted(r.k for r in found.select("k", "n").collect() if r.k) == ["two\nlines", "x", "x"]


def test_large_files_are_read_in_parts(spark, tmp_path):
    """Made-up records: values with line breaks, some longer than a part, and quotes inside plain values."""
    rows = [(str(k), ["plain", 'a "b"\n\n, c', "line\n" * 40, 'in"ch', None][k % 5]) for k in range(300)]
    text = lambda v: '"' + v.replace('"', '""') + '"' if v and set(v) & set(",\n") else v or ""
    for name, part in (("a", rows[:200]), ("b", rows[200:])):
        (tmp_path / f"{name}.csv").write_text("k,t\n" + "".join(f"{k},{text(t)}\n" for k, t in part) + "\n", newline="")
    settings = {"spark.sql.files.maxPartitionBytes": "100b", "spark.sql.files.openCostInBytes": "1b"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        schema = T.StructType([T.StructField(c, T.StringType()) for c in "kt"])
        side, numbered = read_side_table(spark, str(tmp_path), schema, broken="bad"), read_in_order(spark, str(tmp_path), schema)
        assert side.rdd.getNumPartitions() > 50
        assert sorted(map(tuple, side.collect()), key=repr) == sorted(((*row, None) for row in rows), key=repr)
        assert [tuple(r) for r in numbered.orderBy("line_no").collect()] == [(i, *row) for i, row in enumerate(rows, 1)]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_complaint_files(spark, tmp_path):
    one = [f"{k}" for k in range(24)]
    (tmp_path / "a.csv").write_text("\n".join([",".join(COMPLAINT_COLUMNS), ",".join(one), ",".join(COMPLAINT_COLUMNS), ",".join(one[:21]), ",".join(one)]))
    found = sorted(map(tuple, records.import_complaint_files(spark, str(tmp_path)).collect()), key=repr)
    assert found == sorted([(*one, None)] * 2 + [(*[None] * 24, ",".join(one[:21]))], key=repr)


def report_day(text):
    month, day, year = (text or "//").split("/")
    return (year, month.zfill(2), day.zfill(2)) if year else ()


def test_export_is_in_order(spark, odd, tmp_path):
    odd_values = [" lead", "back\\slash", 'quo"te', "two\nlines", "cr\rlf\r\n", "", None, "a,b", "é", "#"]
    rows = table(spark, odd, "complaints").limit(3000).collect()
    rows += [(*rows[k][:7], value, *rows[k][8:]) for k, value in enumerate(odd_values)] + [rows[5]] * 500 + [tuple(COMPLAINT_COLUMNS)]
    for name in ("one", "two"):
        spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{tmp_path}/{name}/complaints.parquet")
        found = records.ordered_complaint_export(spark, f"{tmp_path}/{name}", f"{tmp_path}/out").orderBy("line_no").collect()
        rows = rows[:2000] + rows[3000:]  # fewer rows the second time, so files of the first must be gone
        kept = [tuple(v or None for v in row) for row in spark.read.parquet(f"{tmp_path}/{name}/complaints.parquet").collect() if tuple(row) != tuple(COMPLAINT_COLUMNS)]
        expected = sorted(kept, key=lambda r: (report_day(r[5]), [(v is not None, (v or "").encode()) for v in r]))
        assert [r.line_no for r in found] == list(range(1, len(kept) + 1))
        assert [tuple(r)[1:] for r in found] == expected


def test_rows_written_in_order_keep_every_character(spark, tmp_path):
    """Made-up values with the characters that mark ends and breaks."""
    values = [None, "\x00", "\x01", "\x01\x02", "\x01\x03", "\x02", "a", "a\x00", "a\x00b", "a\x01", "a\x02", "a b", "ab", "\r", "x\r", '"', '""', ",", "\n", " ", "#", "é", "\U0001f600", "\uffee"]
    rows = [(a, b) for a in values for b in values]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "ab"])
    write_in_order(spark.createDataFrame(rows, schema).repartition(5), str(tmp_path), F.lit(1))
    found = read_in_order(spark, str(tmp_path), schema)
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()  # rows are numbered where they are read
    expected = sorted(rows, key=lambda r: [(v or "").encode() for v in r])
    assert [tuple(r) for r in found.orderBy("line_no").collect()] == [(i, *r) for i, r in enumerate(expected, 1)]


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_names_match_all_pairs(spark):
    random.seed(2)
    names = ["", "a", "é", "167 st", "167th st", *("".join(random.choices("abé ", k=random.randint(0, 9))) for _ in range(150))]
    left, right = names[:90], names[60:] + names[:5]
    frame = lambda x: spark.createDataFrame([(n,) for n in x], "name string")
    for edits in (1, 2):
        found = {tuple(r) for r in near_names(frame(left), frame(right), edits).collect()}
        assert found == {(a, b, d) for a in left for b in right if (d := edits_between(a, b)) <= edits}


def test_stations_get_their_best_candidate(spark, sf001, odd):
    for folder in (sf001, odd):
        plain = lambda name: " ".join(name.lower().split())
        lines = {}
        for r in table(spark, folder, "entrances").collect():
            lines.setdefault((r.station, r.line), set()).update(r.routes)
        zones = {(r.station, r.line): r.zone_id for r in transit.station_zones(spark, folder).collect()}
        stations = {r.station_no: (r.station, set(r.routes) - {"0"}) for r in transit.ridership_parse(spark, folder).collect()}
        found = transit.station_match_candidates(spark, folder).collect()
        assert len(found) == len(stations)
        for r in found:
            name, routes = stations[r.station_no]
            best = min(((d, -len(routes & own), s, line) for (s, line), own in lines.items()
                        if name is not None and (d := edits_between(plain(name), plain(s))) <= 2), default=None)
            expected = (best[2], best[3], best[0], -best[1], zones[best[2], best[3]]) if best else (None,) * 5
            assert tuple(r) == (r.station_no, name, *expected)
    assert spark.range(1).select(plain_name(F.lit("\t A  b\n"))).first()[0] == "a b"
