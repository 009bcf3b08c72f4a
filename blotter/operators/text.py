"""Text extraction: numbers from stored web pages and pasted table lines."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import parse as P

NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?)"


def value_after_label(html: Column, label: str, element: str = "wx-value") -> Column:
    """Number inside the first element of class ``element`` after the span whose text is ``label``."""
    pattern = (
        r"(?s)<span[^>]*>" + re.escape(label) + r"</span>.*?class=\"" + re.escape(element) + r"\"[^>]*>([^<]*)<"
    )
    inner = F.regexp_extract(html, pattern, 1)
    return P.to_double(F.regexp_extract(inner, NUMBER, 1))


def cell_after_label(html: Column, label: str) -> Column:
    """Number inside the first ``td`` after the span whose text is ``label``."""
    pattern = r"(?s)<span[^>]*>" + re.escape(label) + r"</span>.*?<td[^>]*>(.*?)</td>"
    inner = F.regexp_replace(F.regexp_extract(html, pattern, 1), "<[^>]*>", "")
    return P.to_double(F.regexp_extract(inner, NUMBER, 1))


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the largest ``order`` for each ``key``."""
    others = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    return best.select(key, "_row.*")


def fold_row_pairs(df: DataFrame, line_col: str, label_col: str, value_cols: list[str]) -> DataFrame:
    """Merges even label lines and the odd value lines below them into one record per pair.

    Returns (pair_no, label, value columns) with pair_no = line // 2.
    """
    even = F.col(line_col) % 2 == 0
    return df.groupBy((F.col(line_col) / 2).cast("long").alias("pair_no")).agg(
        F.max(F.when(even, F.col(label_col))).alias("label"),
        *[F.max(F.when(~even, F.col(c))).alias(c) for c in value_cols],
    )


def split_station_label(label: Column, pad_to: int = 11, marker: str = "subway") -> tuple[Column, Column]:
    """(station, routes) of a label like 'Granite Rd F subway Q subway'.

    Each token directly before a ``marker`` token is a route; the station is the tokens before the
    first route, joined by single spaces, or the whole label when no marker occurs. Routes are
    padded with '0' to ``pad_to`` entries.
    """
    tokens = F.split(F.trim(label), r"\s+")
    idx = F.filter(F.sequence(F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(1))),
                   lambda i: (i < F.size(tokens)) & (tokens[i] == marker))
    routes = F.transform(idx, lambda i: tokens[i - 1])
    first = F.array_min(idx) - 1
    before_first = F.slice(tokens, 1, F.greatest(first, F.lit(0)))
    station = F.when(F.size(idx) == 0, label).otherwise(F.array_join(before_first, " "))
    padded = F.concat(routes, F.array_repeat(F.lit("0"), F.greatest(F.lit(pad_to) - F.size(routes), F.lit(0))))
    return station, padded


def clean_count(c: Column | str) -> Column:
    """'1,234' text to a bigint; empty, blank or non-numeric text is NULL."""
    return P.to_long(F.regexp_replace(P.col_of(c), ",", ""))
