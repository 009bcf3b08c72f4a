import calendar
import re

import pytest
from pyspark.sql import functions as F

from blotter.functions import verdicts
from blotter.plans import audits as A
from blotter.plans import codes as C
from blotter.plans import validation as V
from oracle import assert_same, duck

CASES = [
    (A.city_bounds_audit, A.CITY_BOUNDS_AUDIT_SQL),
    (A.area_bounds_audit, A.AREA_BOUNDS_AUDIT_SQL),
    (A.rikers_precinct_counts, A.RIKERS_PRECINCT_COUNTS_SQL),
    (V.id_verdicts, V.ID_VERDICTS_SQL),
    (V.date_verdicts, V.DATE_VERDICTS_SQL),
    (V.time_verdicts, V.TIME_VERDICTS_SQL),
    (V.domain_verdicts, V.DOMAIN_VERDICTS_SQL),
    (V.precinct_verdicts, V.PRECINCT_VERDICTS_SQL),
    (C.ambiguous_detail_codes, C.AMBIGUOUS_DETAIL_CODES_SQL),
    (C.pruned_code_pairs, C.PRUNED_CODE_PAIRS_SQL),
    (C.code_pair_coverage, C.CODE_PAIR_COVERAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd), sql)


DATE_AUDITS = [
    (A.report_before_start_audit, A.REPORT_BEFORE_START_AUDIT_SQL),
    (A.report_before_end_audit, A.REPORT_BEFORE_END_AUDIT_SQL),
    (A.end_before_start_audit, A.END_BEFORE_START_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", DATE_AUDITS, ids=[c[0].__name__ for c in DATE_AUDITS])
def test_date_audits_match_sql_and_write_listing(spark, odd, scratch_dir, query, sql):
    counts = query(spark, odd, listing_dir=f"{scratch_dir}/listing")
    assert_same(counts, duck(odd), sql)
    listed = spark.read.parquet(f"{scratch_dir}/listing").count()
    flagged = counts.filter(F.col("flag") == "Y").select("n").first()
    assert listed == (flagged[0] if flagged else 0)


def test_lookups_match_sql_and_write_json(spark, odd, scratch_dir):
    import json
    import glob

    out = f"{scratch_dir}/lookups"
    assert_same(C.offense_code_lookups(spark, odd, out_dir=out), duck(odd), C.OFFENSE_CODE_LOOKUPS_SQL)
    files = glob.glob(f"{out}/direction=parent_to_child/*.txt")
    text = "".join(open(f).read() for f in files)
    parsed = json.loads(text)
    assert all(isinstance(v, list) for v in parsed.values())


def test_offense_code_verdicts_rules(spark):
    from blotter.operators.codes import prune_code_pairs
    from blotter.operators.validation import code_pair_flags, complaint_rules, verdict_rows
    from blotter.schema import COMPLAINT_COLUMNS

    def row(ky, pd):
        values = dict.fromkeys(COMPLAINT_COLUMNS, "x")
        values["ky_cd"], values["pd_cd"] = ky, pd
        return tuple(values[c] for c in COMPLAINT_COLUMNS)

    from blotter.sources.complaints import RAW_SCHEMA

    df = spark.createDataFrame(
        [row("101", None), row("101", "999"), row("105", "361"), row("106", "361"), row("", "361"), row("1050", "361")],
        RAW_SCHEMA,
    )
    pairs = spark.createDataFrame([(105, 361, 7)], "offense_code int, detail_code int, n long")
    rules = [r for r in complaint_rules() if r.column in ("ky_cd", "pd_cd")]
    out = verdict_rows(code_pair_flags(df, prune_code_pairs(pairs)), rules).collect()
    got = [(r.column_name, r.value, r.verdict) for r in out]
    assert ("ky_cd", "101", "VALID") in got
    assert ("pd_cd", None, "NULL") in got
    assert got.count(("ky_cd", "105", "VALID")) == 1
    assert ("ky_cd", "106", "INVALID/OUTLIER") in got
    assert ("ky_cd", "", "NULL") in got
    assert ("ky_cd", "1050", "INVALID/OUTLIER") in got
    assert ("pd_cd", "999", "INVALID/OUTLIER") in got


def test_profile_is_consistent_with_cell_verdicts(spark, sf001):
    prof = V.column_profile(spark, sf001)
    cells = V.cell_verdicts(spark, sf001)
    from_cells = {(r[0], r[1]): r[2] for r in cells.groupBy("column_name", "verdict").count().collect()}
    from_prof = {
        (r.column_name, r.label): r.n for r in prof.filter(F.col("facet") == "valid_ind").collect()
    }
    assert from_cells == from_prof
    rows = cells.select("cmplnt_num").count()
    assert rows == 24 * V.id_verdicts(spark, sf001).count()


def test_cell_verdicts_are_compiled(spark, sf001, capsys):
    """The JVM compiles no method of 8,000 bytes or more, and running one uncompiled takes several times as long."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        V.cell_verdicts(spark, sf001).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_dates_and_times_by_calendar(spark):
    days = [(m, d, y) for y in (1899, 1900, 1964, 1965, 2000, 2014, 2015, 2016) for m in range(14) for d in range(33)]
    real = lambda m, d, y: 1 <= m <= 12 and 1 <= d <= calendar.monthrange(y, m)[1]
    dates = {f"{m:02}/{d:02}/{y}": real(m, d, y) and 1965 <= y <= 2015 for m, d, y in days}
    times = {f"{h:02}:{m:02}:{s:02}": h < 24 and m < 60 and s < 60 for h in range(26) for m in (0, 59, 60) for s in (0, 9, 59, 60, 99)}
    for values, check in ((dates, lambda c: verdicts.check_date(c, 1965, 2015)), (times, verdicts.check_time)):
        found = spark.createDataFrame([(v,) for v in values], "v string").select("v", check("v").alias("verdict")).collect()
        assert {r.v: r.verdict == "VALID" for r in found} == values
