"""Joining names that are spelled a little differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_name(name: Column) -> Column:
    """Lower-cased, with single spaces between words and none around them."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def near_names(left: DataFrame, right: DataFrame, edits: int = 2) -> DataFrame:
    """All pairs of distinct names at most ``edits`` insertions, deletions or replacements apart: ``left``, ``right`` and ``edits``.

    Both tables have one column ``name``. A name of ``right`` is cut into one piece more than there are edits, so one
    piece is in the other name as it was, moved by no more places than there are edits. Names that share such a
    piece are compared, and no others.
    """
    pieces, moves = F.sequence(F.lit(0), F.lit(edits)), F.sequence(F.lit(-edits), F.lit(edits))
    begin = lambda length, piece: F.floor(piece * length / (edits + 1)).cast("int")
    key = lambda length, piece, text: F.struct(length.alias("length"), piece.alias("piece"), text.alias("text"))

    size = F.length("right")
    own = F.transform(pieces, lambda p: key(size, p, F.substring("right", begin(size, p) + 1, begin(size, p + 1) - begin(size, p))))

    def found_at(length: Column, piece: Column, move: Column) -> Column:
        start, width = begin(length, piece) + move, begin(length, piece + 1) - begin(length, piece)
        return F.when((start >= 0) & (start + width <= F.length("left")), key(length, piece, F.substring("left", start + 1, width)))

    sought = F.flatten(F.transform(moves, lambda d: F.flatten(F.transform(pieces, lambda p: F.transform(
        moves, lambda m: found_at(F.length("left") + d, p, m))))))
    asked = left.select(F.col("name").alias("left")).distinct().select("left", F.explode(F.array_distinct(sought)).alias("key"))
    held = right.select(F.col("name").alias("right")).distinct().select("right", F.explode(own).alias("key"))
    pairs = asked.join(held, "key").select("left", "right").distinct()
    return pairs.withColumn("edits", F.levenshtein("left", "right", edits)).filter("edits >= 0")
