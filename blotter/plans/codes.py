"""Offense-code reports: lookups, ambiguous detail codes, pruned pairs and their coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.codes import (
    ambiguous_codes, code_lookups, code_pair_counts, lookup_json, prune_code_pairs,
)
from blotter.functions.parse import to_int
from blotter.plans.sql import CLEAN, sql_int
from blotter.session import output_path, stage
from blotter.sources.complaints import complaints


def offense_code_lookups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Detail codes per offense code and offense codes per detail code; also written as JSON objects."""
    lookups = stage(code_lookups(code_pair_counts(complaints(spark, data_dir))), "code_lookups")
    target = out_dir or output_path(spark, "offense_code_lookups")
    lookup_json(lookups).write.mode("overwrite").partitionBy("direction").text(target)
    return lookups


def ambiguous_detail_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail codes found under two or more offense codes."""
    return ambiguous_codes(code_pair_counts(complaints(spark, data_dir)))


def pruned_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code pairs kept after dropping pairs of ambiguous detail codes with fewer than 5 rows."""
    return prune_code_pairs(code_pair_counts(complaints(spark, data_dir)))


def code_pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose code pair survives pruning, of all rows.

    Rows are counted once per distinct (ky_cd, pd_cd) text pair; the pruned pairs are learnt from
    those counts and joined back to them, so the facts are read once.
    """
    df = complaints(spark, data_dir)
    raw = stage(df.groupBy(
        to_int("ky_cd").alias("offense_code"), to_int("pd_cd").alias("detail_code")
    ).agg(F.count(F.lit(1)).cast("long").alias("n")), "code_pair_rows")
    pairs = raw.filter(F.col("offense_code").isNotNull() & F.col("detail_code").isNotNull())
    kept = prune_code_pairs(pairs).select("offense_code", "detail_code", F.lit(True).alias("_kept"))
    marked = raw.join(kept, ["offense_code", "detail_code"], "left")
    out = marked.agg(
        F.sum("n").cast("long").alias("total"),
        F.coalesce(F.sum(F.when(F.col("_kept"), F.col("n"))), F.lit(0)).cast("long").alias("covered"),
    )
    return out.select("total", "covered", (F.col("covered") / F.col("total")).alias("share"))


_KY, _PD = sql_int("ky_cd"), sql_int("pd_cd")
_PAIRS = f"""p AS (SELECT {_KY} AS offense_code, {_PD} AS detail_code, count(*) AS n FROM c
WHERE {_KY} IS NOT NULL AND {_PD} IS NOT NULL GROUP BY 1, 2)"""

AMBIGUOUS_DETAIL_CODES_SQL = f"""WITH {CLEAN}, {_PAIRS}
SELECT detail_code, count(DISTINCT offense_code) AS n_parents, list_sort(list(DISTINCT offense_code)) AS parents
FROM p GROUP BY 1 HAVING count(DISTINCT offense_code) >= 2"""

PRUNED_CODE_PAIRS_SQL = f"""WITH {CLEAN}, {_PAIRS}, a AS (SELECT detail_code, count(*) AS k FROM p GROUP BY 1)
SELECT p.offense_code, p.detail_code, p.n FROM p JOIN a USING (detail_code) WHERE a.k < 2 OR p.n >= 5"""

CODE_PAIR_COVERAGE_SQL = f"""WITH {CLEAN}, {_PAIRS}, a AS (SELECT detail_code, count(*) AS k FROM p GROUP BY 1),
kept AS (SELECT p.* FROM p JOIN a USING (detail_code) WHERE a.k < 2 OR p.n >= 5)
SELECT (SELECT count(*) FROM c) AS total, (SELECT coalesce(sum(n), 0) FROM kept)::BIGINT AS covered,
(SELECT coalesce(sum(n), 0) FROM kept) / (SELECT count(*) FROM c) AS share"""

OFFENSE_CODE_LOOKUPS_SQL = f"""WITH {CLEAN}, {_PAIRS}
SELECT 'parent_to_child' AS direction, offense_code AS code, list_sort(list(DISTINCT detail_code)) AS codes FROM p GROUP BY 2
UNION ALL SELECT 'child_to_parent', detail_code, list_sort(list(DISTINCT offense_code)) FROM p GROUP BY 2"""
