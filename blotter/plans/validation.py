"""Validity verdicts of complaint cells and the one-pass column profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions import verdicts as V
from blotter.operators.codes import code_pair_counts, prune_code_pairs
from blotter.operators.validation import (
    annotate_cells, code_pair_flags, complaint_rules, precinct_ranges, profile_columns, verdict_rows,
)
from blotter.plans.sql import CLEAN, sql_fixed_parts, sql_int, sql_real_date
from blotter.session import stage
from blotter.sources.complaints import complaints, table


def _rules_for(df: DataFrame, columns: list[str]):
    return [r for r in complaint_rules() if r.column in columns]


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint rows with the code-pair and precinct-range columns the rules need."""
    df = complaints(spark, data_dir)
    pairs = stage(prune_code_pairs(code_pair_counts(df)), "code_pairs")
    df = code_pair_flags(df, pairs)
    return precinct_ranges(df, table(spark, data_dir, "area_bounds"))


def id_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every complaint id: a 9-character integer; blank ids are invalid."""
    df = complaints(spark, data_dir)
    return df.select(
        "cmplnt_num", F.lit("cmplnt_num").alias("column_name"), F.col("cmplnt_num").alias("value"),
        V.check_id("cmplnt_num").alias("verdict"),
    )


def _sql_verdict(value: str, ok: str) -> str:
    return f"CASE WHEN {value} IS NULL OR {value} = '' THEN 'NULL' WHEN coalesce({ok}, false) THEN 'VALID' ELSE 'INVALID/OUTLIER' END"


ID_VERDICTS_SQL = f"""WITH {CLEAN}
SELECT cmplnt_num, 'cmplnt_num' AS column_name, cmplnt_num AS value,
CASE WHEN coalesce(regexp_full_match(cmplnt_num, '\\s*[+-]?[0-9]+\\s*') AND length(cmplnt_num) = 9, false)
THEN 'VALID' ELSE 'INVALID/OUTLIER' END AS verdict FROM c"""


def _rows_for(spark, data_dir, columns):
    df = complaints(spark, data_dir)
    return verdict_rows(df, _rules_for(df, columns))


def date_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of the start, end and report dates (three rows per complaint)."""
    return _rows_for(spark, data_dir, ["cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt"])


def _sql_date_ok(col: str, lo: int, hi: int) -> str:
    m, d, y = sql_fixed_parts(col)
    return f"({sql_real_date(m, d, y)} IS NOT NULL AND {y} BETWEEN {lo} AND {hi})"


DATE_VERDICTS_SQL = f"""WITH {CLEAN}
SELECT cmplnt_num, 'cmplnt_fr_dt' AS column_name, cmplnt_fr_dt AS value,
{_sql_verdict('cmplnt_fr_dt', _sql_date_ok('cmplnt_fr_dt', 1965, 2015))} AS verdict FROM c
UNION ALL SELECT cmplnt_num, 'cmplnt_to_dt', cmplnt_to_dt, {_sql_verdict('cmplnt_to_dt', _sql_date_ok('cmplnt_to_dt', 1965, 2015))} FROM c
UNION ALL SELECT cmplnt_num, 'rpt_dt', rpt_dt, {_sql_verdict('rpt_dt', _sql_date_ok('rpt_dt', 2006, 2015))} FROM c"""


def time_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of the start and end times; hour 24 is invalid."""
    return _rows_for(spark, data_dir, ["cmplnt_fr_tm", "cmplnt_to_tm"])


def _sql_time_ok(col: str) -> str:
    h, mi, s = (sql_int(f"substring({col}, {p}, 2)") for p in (1, 4, 7))
    return f"({h} BETWEEN 0 AND 23 AND {mi} BETWEEN 0 AND 59 AND {s} BETWEEN 0 AND 59)"


TIME_VERDICTS_SQL = f"""WITH {CLEAN}
SELECT cmplnt_num, 'cmplnt_fr_tm' AS column_name, cmplnt_fr_tm AS value,
{_sql_verdict('cmplnt_fr_tm', _sql_time_ok('cmplnt_fr_tm'))} AS verdict FROM c
UNION ALL SELECT cmplnt_num, 'cmplnt_to_tm', cmplnt_to_tm, {_sql_verdict('cmplnt_to_tm', _sql_time_ok('cmplnt_to_tm'))} FROM c"""


def domain_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of the attempt indicator, offense level and borough against their fixed sets."""
    return _rows_for(spark, data_dir, ["crm_atpt_cptd_cd", "law_cat_cd", "boro_nm"])


def _sql_in(values: list[str]) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


DOMAIN_VERDICTS_SQL = f"""WITH {CLEAN}
SELECT cmplnt_num, 'crm_atpt_cptd_cd' AS column_name, crm_atpt_cptd_cd AS value,
{_sql_verdict('crm_atpt_cptd_cd', 'crm_atpt_cptd_cd IN ' + _sql_in(presets.ATTEMPT_VALUES))} AS verdict FROM c
UNION ALL SELECT cmplnt_num, 'law_cat_cd', law_cat_cd, {_sql_verdict('law_cat_cd', 'law_cat_cd IN ' + _sql_in(presets.LEVELS))} FROM c
UNION ALL SELECT cmplnt_num, 'boro_nm', boro_nm, {_sql_verdict('boro_nm', 'boro_nm IN ' + _sql_in(presets.BOROUGHS))} FROM c"""


def precinct_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of each precinct against its borough's inclusive precinct range."""
    df = precinct_ranges(complaints(spark, data_dir), table(spark, data_dir, "area_bounds"))
    return verdict_rows(df, _rules_for(df, ["addr_pct_cd"]))


PRECINCT_VERDICTS_SQL = f"""WITH {CLEAN}
SELECT c.cmplnt_num, 'addr_pct_cd' AS column_name, c.addr_pct_cd AS value,
{_sql_verdict('c.addr_pct_cd', sql_int('c.addr_pct_cd') + ' BETWEEN b.pct_min AND b.pct_max')} AS verdict
FROM c LEFT JOIN (SELECT * FROM area_bounds WHERE pct_min IS NOT NULL) b ON c.boro_nm = b.area"""


def offense_code_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of offense and detail codes against the pruned code pairs of the same input."""
    df = complaints(spark, data_dir)
    pairs = stage(prune_code_pairs(code_pair_counts(df)), "code_pairs")
    df = code_pair_flags(df, pairs)
    return verdict_rows(df, _rules_for(df, ["ky_cd", "pd_cd"]))


def cell_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per complaint cell of all 24 columns: value, base type, semantic type and verdict."""
    return annotate_cells(_prepared(spark, data_dir), complaint_rules())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of cells per base type, semantic type and verdict for all 24 columns, in one pass."""
    return profile_columns(_prepared(spark, data_dir), complaint_rules())
