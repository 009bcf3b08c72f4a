"""Links between similar embeddings, found through a pivot-permutation index.

Reference vectors, the pivots, are drawn from the table. Each vector is described by its nearest pivots
in order and listed under each of them. Vectors with the same label that share enough pivots are compared
exactly, at the first pivot they share, so no pair counts twice. Long lists are cut into shares, and a
task compares two shares; it returns counts and small stars instead of pairs. Equal vectors are compared
as one with a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import components, stars
from blotter.llm.vectors import matrix, numbered
from blotter.llm.workers import ship_package
from blotter.session import stage

COSINE = 0.93
#: Pivots a vector is listed under, and how many of them a candidate pair shares.
NEAREST = 4
SHARED = 1
MOST_PIVOTS = 4096
#: No two pivots are more similar than this.
APART = 0.8
SHARE_ROWS = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1. Scaling by the largest component first keeps huge and tiny ones exact."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spread_out(pivots: np.ndarray, apart: float = APART) -> np.ndarray:
    """The unit vectors that are no closer than the cosine ``apart`` to an earlier one that stays.

    A large group of similar vectors so has one pivot or few, which all its members are listed under. With
    many pivots inside the group, two members could each have others as their nearest.
    """
    waiting, kept = np.ones(len(pivots), bool), []
    for k, pivot in enumerate(pivots):
        if waiting[k]:
            kept.append(k)
            waiting &= pivots @ pivot <= apart
    return pivots[kept]


def _compare(cosine: float, shared: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        pivot, low, high = (int(rows[c].iloc[0]) for c in ("pivot", "low", "high"))
        one, two = rows[rows["share"] == low], rows[rows["share"] == high]
        n, m = len(one), len(two)
        if not n or not m:
            return pd.DataFrame({"key": [], "links": [], "star": []}, dtype="int64")
        a, b = np.stack(one["nearest"].to_numpy()), np.stack(two["nearest"].to_numpy())
        none = np.iinfo(np.int32).max
        common, first = np.zeros((n, m), np.int8), np.full((n, m), none, np.int32)
        for i in range(a.shape[1]):
            for j in range(b.shape[1]):
                same = a[:, i, None] == b[None, :, j]
                common += same
                np.minimum(first, np.where(same, a[:, i, None], none), out=first)
        linked = (common >= shared) & (first == pivot) & (unit(matrix(one["vector"])) @ unit(matrix(two["vector"])).T >= cosine)
        left, right = one["key"].to_numpy(), two["key"].to_numpy()
        if low == high:
            linked &= left[:, None] != right[None, :]
        star, other = stars(linked, left, right)
        found = pd.DataFrame({"key": left, "links": linked @ two["copies"].to_numpy(), "star": star})
        if low != high:
            found = pd.concat([found, pd.DataFrame({"key": right, "links": one["copies"].to_numpy() @ linked, "star": other})])
        return found[found["links"] > 0]

    return compare


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, nearest: int = NEAREST, shared: int = SHARED,
                    share_rows: int = SHARE_ROWS, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label") -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels and lengths are equal and their cosine, in double precision, is at least
    ``cosine``. ``n_links`` counts the other rows a vector links with, ``component_id`` is the smallest id
    that links lead to, and ``kept`` tells whether that is the vector's own. Vectors with a null label, and
    those that are null, zero or not finite, link with nothing.

    The pivots of each length are a random sample of about half the square root of the number of its
    vectors, at most ``MOST_PIVOTS``, without those similar to others; all vectors are listed. Pairs that
    share fewer than ``shared`` of their ``nearest`` pivots are missed, which is rare for similar ones; no
    link is wrong.
    """
    ship_package(vectors.sparkSession)
    held = numbered(vectors, id_column, vector_column, F.col(label_column).alias("label"))
    listed = F.col("vector").isNotNull() & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
    held = held.withColumn("listed", F.coalesce(listed, F.lit(False)))
    # Equal vectors of a label share a key. Others keep a key of their own, which spreads them over the joins.
    held = held.withColumn("key", F.when(F.col("listed"), F.xxhash64("label", "vector")).otherwise(F.col("row")))
    listed = stage(held.filter("listed").groupBy("key").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies")), "distinct_vectors")
    # Pivots of all lengths are numbered on, so a list holds vectors of one length.
    pivots, numbers = {}, 0
    for length, n in listed.groupBy(F.size("vector")).count().collect():
        wanted = int(min(MOST_PIVOTS, max(nearest, round(n ** 0.5 / 2))))
        sample = listed.filter(F.size("vector") == length).orderBy(F.xxhash64("key")).limit(wanted).select("vector").toPandas()
        pivots[length] = numbers, spread_out(unit(matrix(sample["vector"])))
        numbers += len(pivots[length][1])
    found = held.select(F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("links"), F.lit(0).cast("long").alias("star")).limit(0)
    if pivots:
        def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for length, rows in frame.groupby(frame["vector"].map(len)):
                    before, own = pivots[length]
                    order = np.argsort(-(unit(matrix(rows["vector"])) @ own.T), 1, kind="stable")
                    yield rows.assign(nearest=list((order[:, :nearest] + before).astype(np.int32)))

        schema = listed.withColumn("nearest", F.array(F.lit(0))).schema
        described = stage(listed.mapInPandas(describe, schema), "described")
        lists = described.select("*", F.explode("nearest").alias("pivot"))
        shares = lists.groupBy("label", "pivot").agg(F.ceil(F.count("*") / share_rows).alias("shares"))
        lists = lists.join(shares, ["label", "pivot"]).withColumn("share", F.pmod(F.xxhash64("key"), "shares"))
        lists = lists.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
        lists = lists.withColumn("low", F.least("share", "with")).withColumn("high", F.greatest("share", "with"))
        found = stage(lists.groupBy("label", "pivot", "low", "high").applyInPandas(
            _compare(cosine, shared), "key long, links long, star long"), "found")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = stage(components(found.select(F.col("key").alias("a"), F.col("star").alias("b"))), "groups")
    linked = listed.select("key", "copies").join(links, "key", "left").join(groups, F.col("key") == F.col("node"), "left")
    linked = linked.filter("copies > 1 OR links > 0").select(
        F.col("key").alias("node"), F.coalesce("component", "key").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    rows = held.join(linked, F.col("listed") & (F.col("key") == F.col("node")), "left").select("row", "id", "component", "n_links")
    least = rows.filter("n_links > 0").groupBy("component").agg(F.min("id").alias("least"))
    rows = rows.withColumn("component", F.coalesce("component", "row"))
    return rows.join(least, "component", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_links") > 0, F.coalesce("least", "id")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among the ``embeddings`` of each label."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
