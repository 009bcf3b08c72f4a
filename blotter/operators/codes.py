"""Offense and detail code pairs: counts, ambiguity, pruning and lookups.

Detail (child) codes belong under offense (parent) codes. The pair table learnt from the data
feeds the code validators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import parse as P


def code_pair_counts(df: DataFrame, parent: str = "ky_cd", child: str = "pd_cd") -> DataFrame:
    """Rows per (offense_code, detail_code) integer pair; blank or non-integer codes are left out."""
    pairs = df.groupBy(
        P.to_int(parent).alias("offense_code"), P.to_int(child).alias("detail_code")
    ).agg(F.count(F.lit(1)).cast("long").alias("n"))
    return pairs.filter(F.col("offense_code").isNotNull() & F.col("detail_code").isNotNull())


def ambiguous_codes(pairs: DataFrame) -> DataFrame:
    """Detail codes found under two or more offense codes, with those codes ascending."""
    per_child = pairs.groupBy("detail_code").agg(
        F.count_distinct("offense_code").cast("long").alias("n_parents"),
        F.sort_array(F.collect_set("offense_code")).alias("parents"),
    )
    return per_child.filter(F.col("n_parents") >= 2)


def prune_code_pairs(pairs: DataFrame, min_support: int = 5) -> DataFrame:
    """Drops a pair when its detail code is ambiguous and the pair has under ``min_support`` rows.

    One pass: a detail code can lose every pair.
    """
    parents = F.count(F.lit(1)).over(Window.partitionBy("detail_code"))
    flagged = pairs.withColumn("_parents", parents)
    keep = (F.col("_parents") < 2) | (F.col("n") >= min_support)
    return flagged.filter(keep).drop("_parents")


def code_lookups(pairs: DataFrame) -> DataFrame:
    """Both directions of the pair table as (direction, code, codes ascending)."""
    down = pairs.groupBy(F.col("offense_code").alias("code")).agg(
        F.sort_array(F.collect_set("detail_code")).alias("codes")
    ).select(F.lit("parent_to_child").alias("direction"), "code", "codes")
    up = pairs.groupBy(F.col("detail_code").alias("code")).agg(
        F.sort_array(F.collect_set("offense_code")).alias("codes")
    ).select(F.lit("child_to_parent").alias("direction"), "code", "codes")
    return down.unionByName(up)


def lookup_json(lookups: DataFrame) -> DataFrame:
    """One JSON object per direction mapping code text to its code list.

    The object holds one entry per distinct code, so its size is bounded by the code space.
    """
    return lookups.groupBy("direction").agg(
        F.to_json(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct(F.col("code").cast("string"), F.col("codes"))))
            )
        ).alias("json")
    )
