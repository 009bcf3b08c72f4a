"""Per-cell validation of the 24 complaint columns and the column profile.

A rule binds a column to its base type, its semantic label and a validator. ``verdict_columns``
evaluates every rule on a row at once, so labelling and profiling need one scan of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions import parse as P
from blotter.functions import verdicts as V
from blotter.schema import INVALID, NULL, VALID


@dataclass(frozen=True)
class Rule:
    column: str
    base_type: str
    semantic_type: str
    verdict: Column


def code_pair_flags(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Adds ``_parent_listed`` and ``_child_listed``: whether the row's integer code pair is kept.

    The pair table has one row per distinct code pair, so it is broadcast when small.
    """
    keyed = df.withColumn("_ky", P.to_int("ky_cd")).withColumn("_pd", P.to_int("pd_cd"))
    listed = pairs.select(
        F.col("offense_code").alias("_ky"), F.col("detail_code").alias("_pd"), F.lit(True).alias("_listed")
    )
    joined = keyed.join(listed, ["_ky", "_pd"], "left")
    flag = F.coalesce(F.col("_listed"), F.lit(False))
    return joined.withColumn("_parent_listed", flag).withColumn("_child_listed", flag).drop("_listed")


def precinct_ranges(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Adds ``_pct_min`` and ``_pct_max`` of the row's borough (NULL for blank or unknown)."""
    ranges = bounds.filter(F.col("pct_min").isNotNull()).select(
        F.col("area").alias("_boro"), F.col("pct_min").alias("_pct_min"), F.col("pct_max").alias("_pct_max")
    )
    return df.join(ranges, df["boro_nm"] == ranges["_boro"], "left").drop("_boro")


def complaint_rules() -> list[Rule]:
    """The 24 column rules; needs the columns added by ``code_pair_flags`` and ``precinct_ranges``."""
    occ, rep = presets.OCCURRENCE_YEARS, presets.REPORT_YEARS
    return [
        Rule("cmplnt_num", "INT", "COMPLAINT NUMBER", V.check_id("cmplnt_num")),
        Rule("cmplnt_fr_dt", "DATETIME", "MM/DD/YYYY", V.check_date("cmplnt_fr_dt", *occ)),
        Rule("cmplnt_fr_tm", "DATETIME", "HH:MM:SS", V.check_time("cmplnt_fr_tm")),
        Rule("cmplnt_to_dt", "DATETIME", "MM/DD/YYYY", V.check_date("cmplnt_to_dt", *occ)),
        Rule("cmplnt_to_tm", "DATETIME", "HH:MM:SS", V.check_time("cmplnt_to_tm")),
        Rule("rpt_dt", "DATETIME", "MM/DD/YYYY", V.check_date("rpt_dt", *rep)),
        Rule("ky_cd", "INT", "KEY CODE",
             V.check_code("ky_cd", F.col("_parent_listed"), exempt=presets.EXEMPT_OFFENSE_CODE)),
        Rule("ofns_desc", "STR", "OFFENSE DESCRIPTION", V.check_present("ofns_desc")),
        Rule("pd_cd", "INT", "CLASSIFICATION CODE", V.check_code("pd_cd", F.col("_child_listed"))),
        Rule("pd_desc", "STR", "CLASSIFICATION", V.check_present("pd_desc")),
        Rule("crm_atpt_cptd_cd", "STR", "COMPLETED/ATTEMPTED INDICATOR",
             V.check_domain("crm_atpt_cptd_cd", presets.ATTEMPT_VALUES)),
        Rule("law_cat_cd", "STR", "CRIME CATEGORY", V.check_domain("law_cat_cd", presets.LEVELS)),
        Rule("juris_desc", "STR", "JURISDICTION", V.check_present("juris_desc")),
        Rule("boro_nm", "STR", "BOROUGH", V.check_domain("boro_nm", presets.BOROUGHS)),
        Rule("addr_pct_cd", "INT", "PRECINCT",
             V.check_range("addr_pct_cd", F.col("_pct_min"), F.col("_pct_max"))),
        Rule("loc_of_occur_desc", "STR", "LOCATION", V.check_present("loc_of_occur_desc", ("", " "))),
        Rule("prem_typ_desc", "STR", "PREMISES", V.check_present("prem_typ_desc")),
        Rule("parks_nm", "STR", "NYC PARK NAME", V.check_present("parks_nm")),
        Rule("hadevelopt", "STR", "NYCHA NAME", V.check_present("hadevelopt")),
        Rule("x_coord_cd", "INT", "X COORDINATE", V.check_integer("x_coord_cd")),
        Rule("y_coord_cd", "INT", "Y COORDINATE", V.check_integer("y_coord_cd")),
        Rule("latitude", "FLOAT", "LATITUDE", V.check_float("latitude")),
        Rule("longitude", "FLOAT", "LONGITUDE", V.check_float("longitude")),
        Rule("lat_lon", "STR", "LAT-LON", V.check_present("lat_lon")),
    ]


def annotate_cells(df: DataFrame, rules: Sequence[Rule], id_col: str = "cmplnt_num") -> DataFrame:
    """One row per cell: id, column_name, value, base_type, semantic_type, verdict.

    All cells of a row are computed first, each as a column of its own, and only then become rows. Computed inside
    the step that makes the rows, 24 rules are one piece of code too long for the JVM to compile.
    """
    cells = [
        F.struct(
            F.lit(r.column).alias("column_name"),
            F.col(r.column).alias("value"),
            F.lit(r.base_type).alias("base_type"),
            F.lit(r.semantic_type).alias("semantic_type"),
            r.verdict.alias("verdict"),
        ).alias(f"_cell{i}")
        for i, r in enumerate(rules)
    ]
    wide = df.select(F.col(id_col).alias(id_col), *cells)
    return wide.select(id_col, F.inline(F.array(*(f"_cell{i}" for i in range(len(rules))))))


def verdict_rows(df: DataFrame, rules: Sequence[Rule], id_col: str = "cmplnt_num") -> DataFrame:
    """Like ``annotate_cells`` without the type labels."""
    return annotate_cells(df, rules, id_col).select(id_col, "column_name", "value", "verdict")


def profile_columns(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Counts per column of each base type, semantic type and verdict, from one aggregation.

    Every verdict becomes three conditional counts in a single global aggregate, so the table is
    read once and only one partial row per task is shuffled.
    """
    # Each verdict is projected once, then counted three ways from the projected column.
    verdicts = df.select(*[r.verdict.alias(f"_v{i}") for i, r in enumerate(rules)])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, _ in enumerate(rules):
        for j, v in enumerate((VALID, NULL, INVALID)):
            aggs.append(F.count_if(F.col(f"_v{i}") == F.lit(v)).alias(f"_c{i}_{j}"))
    wide = verdicts.agg(*aggs)
    entries = []
    for i, r in enumerate(rules):
        entries.append(F.struct(F.lit(r.column), F.lit("data_type"), F.lit(r.base_type), F.col("_rows")))
        entries.append(F.struct(F.lit(r.column), F.lit("semantic_type"), F.lit(r.semantic_type), F.col("_rows")))
        for j, v in enumerate((VALID, NULL, INVALID)):
            entries.append(F.struct(F.lit(r.column), F.lit("valid_ind"), F.lit(v), F.col(f"_c{i}_{j}")))
    long = wide.select(F.inline(F.array(*[
        e.cast("struct<column_name:string,facet:string,label:string,n:bigint>") for e in entries
    ])))
    return long.filter(F.col("n") > 0)
