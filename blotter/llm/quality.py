"""Text quality by quadratic discriminant analysis of document statistics.

Each class, good and poor, is a normal distribution over transformed statistics of a text. Its covariance
is shrunk towards that of all labelled texts and towards a diagonal, so rare classes stay stable. A score
is the probability that follows from the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.labelled import crc_remainder, labelled_sample
from blotter.llm.words import Block, split_words, text_blocks
from blotter.llm.workers import ship_package

#: Shares of the pooled and the diagonal covariance in that of a class.
POOLED, DIAGONAL = 0.1, 0.02

_CLASSES = {
    "upper": [*range(ord("A"), ord("Z") + 1)],
    "digit": [*range(ord("0"), ord("9") + 1)],
    "stop": [ord(c) for c in ".,;:?'\"()-"],
    "symbol": [ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"],
    "line": [0x0A],
}


def statistics(block: Block) -> np.ndarray:
    """Transformed statistics of each text: a row of numbers, zeros for an empty text.

    Length and mean word length as logarithms; square roots of the shares of capitals, digits, punctuation,
    symbols and line ends among the bytes, of words that repeat the one before, and of words seen before.
    """
    words = split_words(block)
    size, count = np.diff(block.offsets), words.counts
    least = np.maximum(size, 1), np.maximum(count, 1)
    columns = [np.log1p(count), np.log1p(size / least[1])]
    for members in _CLASSES.values():
        table = np.zeros(256, np.int32)
        table[members] = 1
        total = np.concatenate([[0], np.cumsum(table[block.data])])
        columns.append(np.sqrt(np.diff(total[block.offsets]) / least[0]))
    row = np.repeat(np.arange(len(block)), count)
    same = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1]))
    columns.append(np.sqrt(np.bincount(row[same], minlength=len(block)) / least[1]))
    distinct = np.sort(row.astype(np.uint64) << np.uint64(40) | words.hashes >> np.uint64(24))
    again = np.flatnonzero(distinct[1:] == distinct[:-1])
    seen = np.bincount((distinct[again] >> np.uint64(40)).astype(np.int64), minlength=len(block))
    columns.append(np.sqrt(seen / least[1]))
    return np.stack(columns, 1)


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log constants of both classes."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    constants: list[float]

    @staticmethod
    def fit(x: np.ndarray, label: np.ndarray, pooled: float = POOLED, diagonal: float = DIAGONAL) -> Discriminant | None:
        """None when a class has no labelled text."""
        if len(np.unique(label)) < 2:
            return None
        common = np.cov(x, rowvar=False) + 1e-6 * np.eye(x.shape[1])
        means, factors, constants = [], [], []
        for value in (0, 1):
            own = x[label == value]
            mean = own.mean(0)
            # A class of few texts leans on the pooled covariance more.
            weight = pooled + (1 - pooled) * x.shape[1] / (x.shape[1] + len(own))
            spread = (1 - weight) * (own - mean).T @ (own - mean) / len(own) + weight * common
            spread = (1 - diagonal) * spread + diagonal * np.diag(np.diag(common))
            lower = np.linalg.cholesky(spread)
            means.append(mean)
            factors.append(np.linalg.inv(lower))
            constants.append(float(np.log(len(own) / len(x)) - np.log(np.diag(lower)).sum()))
        return Discriminant(means, factors, constants)

    def score(self, x: np.ndarray) -> np.ndarray:
        poor, good = (c - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, c in zip(self.means, self.factors, self.constants))
        return 1 / (1 + np.exp(np.clip(poor - good, -500, 500)))


def fit_quality(labelled: DataFrame) -> tuple[Discriminant | None, float]:
    """A model from ``labelled`` (text, label 0 or 1), which has few rows, and the share of label 1."""
    ship_package(labelled.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                yield pa.RecordBatch.from_arrays([
                    pa.array(list(statistics(block)), pa.list_(pa.float64())),
                    batch.column(1).slice(block.first_row, len(block))], names=["x", "label"])

    rows: pd.DataFrame = labelled.select("text", "label").mapInArrow(measure, "x array<double>, label int").toPandas()
    if not len(rows):
        return None, 0.5
    label = (rows["label"].to_numpy() > 0).astype(int)
    return Discriminant.fit(np.stack(rows["x"].to_numpy()), label), float(label.mean())


def score_quality(docs: DataFrame, model: tuple[Discriminant | None, float], id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The id and ``score`` of each document, from 0 to 1, higher for better texts.

    Null and empty texts are scored as texts without words. Without labels of both kinds, every score is
    the share of label 1. Repeated rows and null ids are kept; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    discriminant, share = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                scores = discriminant.score(statistics(block)) if discriminant else np.full(len(block), share)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, len(block)), pa.array(scores)], names=["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(score, schema).withColumnRenamed("id", id_column)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``; a third of the ids is held out from fitting."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = crc_remainder("doc_id", 3) == 1
    model = fit_quality(labelled_sample(docs, labels.filter(~held_out), "quality"))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
