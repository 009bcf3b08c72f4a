"""Connected components of a graph that lives in a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import stage


def _least_neighbour(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with ``least``, the smallest of a and all its b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least.select("a", F.least("a", "least").alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a long, b long): ``node`` and ``component``, the smallest node it reaches.

    Large-star and small-star rounds: each node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows. The links stay at most as many as at first and become stars around each
    component's smallest node, after which a round changes nothing and the loop ends. An empty table
    gives an empty one.
    """
    stars = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.filter("a != b").distinct()
        small = _least_neighbour(down).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        stars = stage(small.filter("a != b").distinct(), "stars")
    centres = stars.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def stars(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For nodes ``left`` and ``right`` with a matrix of links between them, the smallest node that each reaches.

    A task that compares many nodes can so return one link for each node instead of all it found.
    """
    from_left, from_right, far = left.copy(), right.copy(), np.iinfo(np.int64).max
    while True:
        one = np.minimum(from_left, np.where(linked, from_right[None, :], far).min(1))
        two = np.minimum(from_right, np.where(linked, one[:, None], far).min(0))
        if (one == from_left).all() and (two == from_right).all():
            return one, two
        from_left, from_right = one, two
