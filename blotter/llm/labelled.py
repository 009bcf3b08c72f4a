"""Labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import stage

#: Classifiers are fitted on at most this many labelled documents.
SAMPLE_DOCUMENTS = 20_000


def crc_remainder(id_column: str, parts: int) -> Column:
    """The part of a fixed split that an id falls in; null counts as the empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label_column: str, documents: int = SAMPLE_DOCUMENTS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts and labels (``text``, ``label``) of a random sample of at most ``documents`` labelled ids.

    The sample's ids are few enough to be sent to all tasks, so only their texts are shuffled. An id with several
    labels counts with the highest, and one with several texts with the smallest, so rows are as bounded as ids. Null
    labels and ids do not count.
    """
    rows = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna()
    chosen = rows.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(documents)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return stage(texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text")).select("text", "label"), "labelled")
