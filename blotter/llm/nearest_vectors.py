"""Exact search for the vectors with the highest inner products, in k-d trees.

Rows are dealt to cells by their nearest reference vector, and large cells are cut into shards. A task builds
the tree of a shard by median splits, each node with the tight box around its vectors, and answers queries
best-first: it opens the node whose box allows the highest product until no box can beat the k-th score
found. Each query is first answered in its own shard; the k-th score from there goes along to the cells
whose box can still beat it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.vectors import matrix, numbered
from blotter.llm.workers import ship_package
from blotter.session import stage

SHARD_ROWS = 20_000
LEAF_ROWS = 128
#: Cells for the vectors of one length. Their boxes go to every task; larger tables have more shards a cell.
MOST_CELLS = 1024
FOUND = "query long, row long, id long, named boolean, score long"


def box_bounds(queries: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """For each query and box, the highest inner product that the box allows."""
    return np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T


class Tree:
    """A k-d tree over the rows of ``points``; ties in a median split go by position."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.order = np.arange(len(points))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        lows, highs = [], []
        waiting = [(0, len(points), None)]
        while waiting:
            begin, end, parent = waiting.pop()
            own = points[self.order[begin:end]]
            low, high = own.min(0), own.max(0)
            node = len(self.spans)
            if parent is not None:
                self.children[parent] = (*(self.children[parent] or ()), node)
            self.spans.append((begin, end))
            self.children.append(None)
            lows.append(low)
            highs.append(high)
            if end - begin > leaf_rows:
                middle = (end - begin) // 2
                self.order[begin:end] = self.order[begin:end][np.argpartition(own[:, np.argmax(high - low)], middle)]
                waiting += [(begin, begin + middle, node), (begin + middle, end, node)]
        self.lows, self.highs = np.array(lows), np.array(highs)
        self.points = points[self.order]

    def best(self, query: np.ndarray, bounds: np.ndarray, k: int, ids: np.ndarray, own: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best rows that score ``least`` or more; ties go to the smaller of ``ids``.

        ``own`` marks the query's own row, which takes no part.
        """
        at, scores = np.zeros(0, np.int64), np.zeros(0)
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= least:
            _, node = heapq.heappop(waiting)
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= least:
                        heapq.heappush(waiting, (-bounds[child], child))
                continue
            begin, end = self.spans[node]
            found = self.points[begin:end] @ query
            rows = self.order[begin:end]
            good = (found >= least) & ~own[rows]
            if good.any():
                at, scores = np.concatenate([at, rows[good]]), np.concatenate([scores, found[good]])
                first = np.lexsort((ids[at], -scores))[:k]
                at, scores = at[first], scores[first]
                if len(at) == k:
                    least = max(least, scores[-1])
        return at, scores


def _search(rows: DataFrame, k: int, scale: int, tasks: int) -> DataFrame:
    """The ``k`` best rows of each shard for every query sent there.

    A shard's own rows come first and become a tree; its queries follow in batches, however many they are.
    """
    place = ["length", "cell", "shard"]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held, tree = None, [], None
        for frame in frames:
            for key, rows in frame.groupby(place):
                if key != shard:
                    shard, held, tree = key, [], None
                if not rows["asks"].all():
                    held.append(rows[~rows["asks"]])
                queries = rows[rows["asks"]]
                if not len(queries) or not held:
                    continue
                if tree is None:
                    own = pd.concat(held).sort_values("row")
                    tree = Tree(np.floor(matrix(own["vector"]) * scale))
                    ids, numbers, named = (own[c].to_numpy() for c in ("id", "row", "named"))
                    # Rows without an id lose ties.
                    last = np.where(named, ids, np.iinfo(np.int64).max)
                asked = np.floor(matrix(queries["vector"]) * scale)
                bounds = box_bounds(asked, tree.lows, tree.highs)
                for i, (number, least) in enumerate(zip(queries["row"], queries["least"].fillna(-np.inf))):
                    at, scores = tree.best(asked[i], bounds[i], k, last, numbers == number, least)
                    yield pd.DataFrame({"query": number, "row": numbers[at], "id": ids[at], "named": named[at],
                                        "score": scores.astype(np.int64)})

    return rows.repartition(tasks, *place).sortWithinPartitions(*place, "asks").mapInPandas(search, FOUND)


def _deal(held: DataFrame, shard_rows: int) -> DataFrame:
    """``held`` with the ``length`` of each vector and its ``cell``, that of the nearest reference vector.

    References are a random sample of the vectors of each length, one for ``shard_rows`` rows and at most
    ``MOST_CELLS``.
    """
    references = {}
    for length, n in held.groupBy(F.size("vector")).count().collect():
        wanted = min(MOST_CELLS, -(-n // shard_rows))
        sample = held.filter(F.size("vector") == length).orderBy(F.xxhash64("row")).limit(wanted).select("vector").toPandas()
        references[length] = matrix(sample["vector"])

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, rows in frame.groupby(frame["vector"].map(len)):
                near = references[length]
                cell = np.argmax(matrix(rows["vector"]) @ near.T - (near * near).sum(1) / 2, 1)
                yield rows.assign(length=length, cell=cell)

    schema = held.withColumns({"length": F.lit(0), "cell": F.lit(0)}).schema
    return stage(held.mapInPandas(deal, schema), "cells")


def _reachable_cells(queries: DataFrame, rows: DataFrame, scale: int) -> DataFrame:
    """``queries`` with the ``cells`` whose box allows a product of ``least`` or more."""
    sides = rows.select("length", "cell", F.posexplode("vector").alias("at", "x")).groupBy("length", "cell", "at").agg(
        F.min("x").alias("low"), F.max("x").alias("high"))
    boxes = {}
    for length, sides in sides.toPandas().sort_values(["cell", "at"]).groupby("length"):
        side = lambda name: np.floor(sides[name].to_numpy(np.float64).reshape(-1, length) * scale)
        boxes[length] = sides["cell"].unique(), side("low"), side("high")

    def reach(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, asked in frame.groupby("length"):
                cells, lows, highs = boxes[length]
                bounds = box_bounds(np.floor(matrix(asked["vector"]) * scale), lows, highs)
                open_ = bounds >= asked["least"].fillna(-np.inf).to_numpy()[:, None]
                yield asked.assign(cells=[cells[x] for x in open_])

    return queries.mapInPandas(reach, queries.withColumn("cells", F.array(F.lit(0))).schema)


def highest_products(vectors: DataFrame, queries: str, k: int = 5, scale: int = 256, shard_rows: int = SHARD_ROWS,
                     id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` other vectors with the highest inner product for every row that the condition ``queries`` selects.

    Components count as ``floor(scale * x)``, so scores are whole numbers, exact up to 2**53. Columns:
    ``query_id``, ``rank`` from 1, the id found and ``score``; ties go to the smaller id. Only a query's
    own row is left out, so a repeated row finds its copies. Vectors that are null or have null or
    non-finite components take no part; vectors of different lengths are not compared.
    """
    ship_package(vectors.sparkSession)
    held = numbered(vectors, id_column, vector_column).filter("vector IS NOT NULL").withColumnRenamed("id", id_column)
    # Ids stay whole numbers in pandas only where none is null.
    rows = _deal(held.select(
        "row", F.coalesce(id_column, F.lit(0)).cast("long").alias("id"), F.col(id_column).isNotNull().alias("named"),
        F.coalesce(F.expr(queries), F.lit(False)).alias("asks"), "vector"), shard_rows)
    sizes = stage(rows.groupBy("length", "cell").agg(F.ceil(F.count("*") / shard_rows).alias("shards")), "cell_sizes")
    tasks = sizes.agg(F.sum("shards")).first()[0] or 1
    rows = rows.join(F.broadcast(sizes), ["length", "cell"]).withColumn("shard", F.pmod(F.xxhash64("row"), "shards"))
    columns = ["length", "cell", "shard", "row", "id", "named", "vector"]
    asking = rows.filter("asks").select(*columns)
    everything = rows.select(*columns, F.lit(False).alias("asks"), F.lit(None).cast("double").alias("least"))
    found = stage(_search(everything.union(asking.select("*", F.lit(True), F.lit(None))), k, scale, tasks), "own_shard")
    if tasks > 1:
        reached = found.groupBy("query").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
        known = asking.withColumnsRenamed({"cell": "own_cell", "shard": "own_shard"}).join(
            reached, F.col("row") == F.col("query"), "left").drop("query")
        sent = _reachable_cells(known, rows, scale).withColumn("cell", F.explode("cells")).join(F.broadcast(sizes), ["length", "cell"])
        sent = sent.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
        sent = sent.filter("cell != own_cell OR shard != own_shard").select(*columns, F.lit(True), "least")
        found = found.union(_search(everything.union(sent), k, scale, tasks))
    found = found.withColumn("id", F.when(F.col("named"), F.col("id")))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = asking.select(F.col("row").alias("query"), F.when(F.col("named"), F.col("id")).alias("query_id"))
    return best.join(names, "query").select("query_id", "rank", F.col("id").alias(id_column), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth of the ``embeddings``."""
    return highest_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 50 = 0")
