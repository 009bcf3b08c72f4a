"""Mines hard negatives: for each anchor and positive, the rows of other labels that score just below the positive.

Scores are inner products of whole numbers. The angles of all vectors to a few reference directions are stored. By
the triangle inequality, the angle between two vectors is at least the difference of their angles to a reference,
and at most their sum. With the norms, that bounds a score from both sides. Rows come to a task in order of these
angles, so that a run of them has narrow bounds, and only runs whose bounds overlap a score window are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.vectors import numbered
from blotter.llm.workers import ship_package
from blotter.session import stage

REFERENCES = 16
#: Anchors that a task holds together, rows whose bounds are taken together, and rows that a task reads at least and at most.
ANCHORS = 4096
RUN_ROWS = 256
LEAST_ROWS, MOST_ROWS = 20_000, 2_000_000
#: Hits that a task holds before it drops all but the best of each window.
HELD_HITS = 2_000_000

_NO_ID = (1 << 63) - 1
_ROW = "of long, part long, slice long, asks boolean, row long, id long, label long, vector array<double>, norm double, angles array<double>, lows array<long>, highs array<long>"


def directions(drawn: list[list[float]], length: int) -> np.ndarray:
    """Reference directions for vectors of ``length``, as columns: those ``drawn`` that have it, then random ones at right angles.

    Vectors near a reference get narrow bounds, so references are drawn from the rows; any give right results.
    """
    own = [np.array(x) / np.linalg.norm(x) for x in drawn if len(x) == length and np.any(x)]
    others = np.linalg.qr(np.random.Generator(np.random.PCG64(length)).normal(size=(length, min(length, REFERENCES))))[0]
    return np.stack([*own, *others.T], 1)[:, :REFERENCES]


def score_bounds(angles: np.ndarray, norms: np.ndarray, run_angles: np.ndarray, run_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and highest score of each anchor with any row of a run, rounded outwards.

    An anchor has angles to the references and a norm; a run has its rows' least and largest of both.
    """
    low, high = run_angles
    apart = np.maximum(0, np.maximum(angles - high, low - angles)).max(1)
    summed = lambda other: np.minimum(angles + other, 2 * np.pi - angles - other)
    opposite = (low <= np.pi - angles) & (np.pi - angles <= high)
    together = np.where(opposite, np.pi, np.maximum(summed(low), summed(high))).min(1)
    most, least = np.cos(apart), np.cos(np.minimum(together, np.pi))
    slack = 1 + 1e-6 * norms * run_norms[1]
    return (norms * np.where(least > 0, run_norms[0], run_norms[1]) * least - slack,
            norms * np.where(most > 0, run_norms[1], run_norms[0]) * most + slack)


class Windows:
    """Anchors with their score windows, and the best hits found in each so far."""

    def __init__(self, batches: list[pa.RecordBatch], k: int, same_label: bool):
        rows = pa.Table.from_batches(batches)
        self.k, self.same_label = k, same_label
        self.row, self.label = rows["row"].to_numpy(), rows["label"].to_numpy()
        self.vectors, self.angles, self.norms = _matrix(rows["vector"]), _matrix(rows["angles"]), rows["norm"].to_numpy()
        self.lows, self.highs = _matrix(rows["lows"], np.inf), _matrix(rows["highs"], -np.inf)
        self.hits = np.zeros((0, 4), np.int64)
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def add(self, batch: pa.RecordBatch) -> None:
        """Scores the rows of a batch, run by run."""
        row, ids, label, norms = (batch[name].to_numpy() for name in ("row", "id", "label", "norm"))
        vectors, angles = _matrix(batch["vector"]), _matrix(batch["angles"])
        for begin in range(0, len(row), RUN_ROWS):
            run = slice(begin, begin + RUN_ROWS)
            least, most = score_bounds(self.angles, self.norms, np.stack([angles[run].min(0), angles[run].max(0)]),
                                       np.array([norms[run].min(), norms[run].max()]))
            overlaps = (self.lows <= most[:, None]) & (self.highs >= least[:, None])
            asked = np.flatnonzero(overlaps.any(1))
            if not len(asked):
                continue
            scores = self.vectors[asked] @ vectors[run].T
            fits = (self.label[asked, None] == label[run]) == self.same_label
            fits &= self.row[asked, None] != row[run]
            for window in range(self.lows.shape[1]):
                inside = fits & (scores >= self.lows[asked, window, None]) & (scores <= self.highs[asked, window, None])
                anchor, at = np.nonzero(inside)
                if len(at):
                    self.waiting.append(np.stack([asked[anchor] * self.lows.shape[1] + window, scores[anchor, at].astype(np.int64), ids[run][at], row[run][at]], 1))
                    self.held += len(at)
            if self.held > HELD_HITS:
                self.settle()
        self.settle()

    def settle(self) -> None:
        """Keeps the best ``k`` hits of each window; from then on, only scores as high as the last of them count."""
        if not self.waiting:
            return
        hits = np.concatenate([self.hits, *self.waiting])
        hits = hits[np.lexsort((hits[:, 3], hits[:, 2], -hits[:, 1], hits[:, 0]))]
        opens = np.searchsorted(hits[:, 0], hits[:, 0])
        nth = np.arange(len(hits)) - opens
        self.hits, full = hits[nth < self.k], hits[nth == self.k - 1]
        self.lows.flat[full[:, 0]] = np.maximum(self.lows.flat[full[:, 0]], full[:, 1])
        self.waiting, self.held = [], 0

    def found(self) -> pa.RecordBatch:
        anchor, window = np.divmod(self.hits[:, 0], self.lows.shape[1])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.row[anchor], window, self.hits[:, 3], self.hits[:, 2], self.hits[:, 1])],
                                          names=["anchor", "window", "row", "id", "score"])


def _matrix(column: pa.Array, missing: float = 0.0) -> np.ndarray:
    """An array column as a matrix of numbers; shorter arrays end in ``missing``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    out = np.full((len(column), max(1, sizes.max(initial=0))), missing, np.float64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best ``rows`` in each window of each anchor: ``anchor``, ``window``, ``row``, ``id`` and ``score``.

    Anchors are dealt to parts and rows to slices; a task holds one part at a time and reads a slice row by
    row. With ``same_label``, each label has parts and slices of its own.
    """
    of = F.struct("length", F.when(F.lit(same_label), F.col("label")).alias("label"))
    rows, anchors = (x.withColumn("of", F.xxhash64(of)) for x in (rows, anchors))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    slices = F.least(F.ceil(F.count("*") / LEAST_ROWS), F.greatest(F.lit(cores), F.ceil(F.count("*") / MOST_ROWS)))
    sizes = anchors.groupBy("of").agg(F.ceil(F.count("*") / ANCHORS).alias("parts")).join(
        rows.groupBy("of").agg(slices.alias("slices")), "of")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("row"), F.col(n))
    names = [x.split()[0] for x in _ROW.split(", ")]
    none = F.lit(None).cast("array<long>")
    held = anchors.join(sizes, "of").withColumn("part", own("parts")).withColumn("slice", every("slices")).withColumn("asks", F.lit(True))
    read = rows.join(sizes, "of").withColumn("part", every("parts")).withColumn("slice", own("slices")).withColumn("asks", F.lit(False))
    both = held.select(names).union(read.withColumns({"lows": none, "highs": none}).select(names))
    order = F.array_position("angles", F.array_min("angles"))
    dealt = both.repartition("of", "part", "slice").sortWithinPartitions("of", "part", "slice", F.desc("asks"), order, F.array_min("angles"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, windows = None, [], None
        for batch in batches:
            keys = np.stack([batch[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in ("of", "part", "slice", "asks")], 1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for begin, end in zip(edges, edges[1:]):
                if begin == end:
                    continue
                if cell != tuple(keys[begin, :3]):
                    if windows:
                        yield windows.found()
                    cell, waiting, windows = tuple(keys[begin, :3]), [], None
                some = batch.slice(begin, end - begin)
                if keys[begin, 3]:
                    waiting.append(some)
                elif windows or waiting:
                    windows = windows or Windows(waiting, k, same_label)
                    waiting = []
                    windows.add(some)
        if windows:
            yield windows.found()

    found = dealt.mapInArrow(search, "anchor long, window long, row long, id long, score long")
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def _measured(vectors: DataFrame) -> DataFrame:
    """Adds each vector's norm and its angles to the references; a zero vector is at right angles to all."""
    drawn = [row["vector"] for row in vectors.select("vector").orderBy(F.xxhash64("row")).limit(REFERENCES).collect()]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            norms, angles = np.zeros(len(lengths)), np.zeros(len(lengths), object)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                values = _matrix(batch["vector"].take(pa.array(own)))
                norms[own] = np.linalg.norm(values, axis=1)
                cosines = values @ directions(drawn, length) / np.maximum(norms[own], 1)[:, None]
                angles[own] = list(np.arccos(np.clip(cosines, -1, 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norms), pa.array(list(angles), pa.list_(pa.float64()))],
                                             names=[*batch.schema.names, "norm", "angles"])

    return vectors.mapInArrow(measure, "row long, id long, label long, vector array<double>, length int, norm double, angles array<double>")


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256,
                   id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """Hard negatives for every row that the condition ``anchors`` on ids selects.

    An anchor's positives are the other rows of its label with the highest scores. For each, the result has the
    rows of other labels with the highest scores from ``least`` to ``most`` percent of the positive's score. Columns:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.
    Ties go to the smaller id, null ids last. Components count as ``floor(scale * x)``; ids and labels are whole
    numbers, and scores are exact up to 2**53. Rows without a label or with a null vector or component, or one that is not finite, take no part; only an
    anchor's own row is left out, so a repeated row finds its copies; vectors of different lengths are not compared.
    """
    ship_package(vectors.sparkSession)
    usable = numbered(vectors, id_column, vector_column, F.col(label_column).cast("long").alias("label")).filter("vector IS NOT NULL AND label IS NOT NULL")
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = stage(_measured(usable.select("row", F.coalesce(F.col("id").cast("long"), F.lit(_NO_ID)).alias("id"), "label", whole.alias("vector"), F.size("vector").alias("length"))), "measured")
    named = F.when(F.col("id") != _NO_ID, F.col("id"))
    asking = rows.join(rows.select("row", named.alias(id_column)).filter(anchors).select("row"), "row", "left_semi")

    limits = np.iinfo(np.int64)
    every = {"lows": F.array(F.lit(limits.min)), "highs": F.array(F.lit(limits.max))}
    found = stage(_best(rows, asking.withColumns(every), positives, True).select(
        "anchor", (F.col("rank") - 1).cast("long").alias("window"), named.alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Whole-number limits: least * positive <= 100 * negative <= most * positive.
    windows = found.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("window", "positive_score"))).alias("positives"))
    limit = lambda rule: F.transform("positives", lambda p: rule(p["positive_score"]))
    windows = windows.select(F.col("anchor").alias("row"), limit(lambda s: F.ceil(s * least / 100)).alias("lows"), limit(lambda s: F.floor(s * most / 100)).alias("highs"))
    best = _best(rows, asking.join(windows, "row"), negatives, False)
    return best.join(found, ["anchor", "window"]).join(asking.select(F.col("row").alias("anchor"), named.alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), named.alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
