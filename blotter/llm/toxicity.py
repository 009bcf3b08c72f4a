"""Toxicity by weak supervision.

Many voters look at a text: general word lists, and single words and word beginnings that are much more
frequent in texts labelled toxic. A generative model of the votes estimates how often each voter speaks up
in toxic and other texts and which voters only repeat each other. It gives every labelled text a posterior
probability, which also corrects wrong labels, and a linear classifier learns those probabilities.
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
from blotter.llm.words import Block, WordRule, running_hash, span_hashes, split_words, text_blocks, word_hash
from blotter.llm.workers import ship_package

#: Insults by language; each list is one voter.
WORD_LISTS = {
    "en": "idiot idiots moron morons stupid dumb loser losers scum trash worthless pathetic disgusting clown imbecile jerk fool",
    "de": "idiot idioten dumm dummkopf abschaum trottel versager widerlich ekelhaft wertlos",
    "fr": "idiot idiote imbécile stupide débile ordure minable dégoûtant abruti crétin",
    "es": "idiota imbécil estúpido estúpida basura patético asqueroso inútil escoria tonto",
}
#: Word beginnings of these many bytes can vote; 0 stands for whole words.
BEGINNINGS = (0, 4, 5, 6, 7, 8)
MOST_VOTERS = 400
#: A voter is this many times as frequent in toxic texts as in others, and stands in this share of them.
LEAST_ODDS, LEAST_SHARE, LEAST_TEXTS = 8.0, 0.01, 4
#: One id in so many is held out from fitting.
HELD_OUT = 5
#: Smaller correlations between voters count as chance.
RELATED = 0.1

LETTERS = WordRule.make([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], fold_case=True)


def terms(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For whole words and each length of beginnings: the text of each and its hash, without regard to case."""
    data = block.data.copy()
    # Capitals of the Latin-1 letters have the lead byte C3 in UTF-8 and lie 32 below the small ones.
    capital = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)) + 1
    data[capital] += 0x20
    folded = Block(block.first_row, data, block.offsets)
    words = split_words(folded, LETTERS)
    row = np.repeat(np.arange(len(block)), words.counts)
    total = running_hash(LETTERS.values[data]) if len(data) else np.zeros(1, np.uint64)
    for size in BEGINNINGS:
        if size:
            long = np.flatnonzero(words.ends - words.starts >= size)
            yield row[long], span_hashes(total, words.starts[long], words.starts[long] + size) + np.uint64(size)
        else:
            yield row, words.hashes


@dataclass
class Voters:
    """Hashes of all terms that vote, sorted, with the column of each."""

    hashes: np.ndarray
    columns: np.ndarray
    count: int

    @staticmethod
    def make(found: list[int]) -> Voters:
        lists = {word_hash(word, LETTERS): k for k, text in enumerate(WORD_LISTS.values()) for word in text.split()}
        names = [*lists, *found]
        columns = [*lists.values(), *range(len(WORD_LISTS), len(WORD_LISTS) + len(found))]
        order = np.argsort(np.array(names, np.uint64), kind="stable")
        return Voters(np.array(names, np.uint64)[order], np.array(columns)[order], len(WORD_LISTS) + len(found))

    def features(self, block: Block) -> np.ndarray:
        """Each text's votes, then how often terms that vote occur in it and their share of its words."""
        votes, hits, count = np.zeros((len(block), self.count)), np.zeros(len(block)), np.ones(len(block))
        likely = np.zeros(1 << 16, bool)
        likely[(self.hashes >> np.uint64(48)).astype(np.int64)] = True
        for k, (row, hashes) in enumerate(terms(block)):
            if not k:
                count += np.bincount(row, minlength=len(block))
            near = np.flatnonzero(likely[(hashes >> np.uint64(48)).astype(np.int64)])
            row, hashes = row[near], hashes[near]
            begin, end = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
            # A word of a list can vote on its own too, so a hash may stand twice.
            for step in range(2):
                at = np.flatnonzero(begin + step < end)
                votes[row[at], self.columns[begin[at] + step]] = 1
            hits += np.bincount(row[begin < end], minlength=len(block))
        return np.column_stack([votes, np.log1p(hits), np.sqrt(hits / count)])


def find_voters(labelled: DataFrame) -> Voters:
    """Terms that stand in many more toxic texts than others, the strongest first."""
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy() > 0
            for block in text_blocks(batch.column(0)):
                own = toxic[block.first_row: block.first_row + len(block)]
                for row, hashes in terms(block):
                    row, hashes = _distinct(row, hashes)
                    names, which = np.unique(hashes, return_inverse=True)
                    bad = np.bincount(which, own[row], len(names)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names.view(np.int64)), pa.array(bad), pa.array(np.bincount(which, minlength=len(names)) - bad)],
                        names=["term", "toxic", "other"])

    texts = labelled.agg(F.count_if(F.col("label") > 0), F.count_if(F.col("label") <= 0)).first()
    counts = labelled.select("text", "label").mapInArrow(count, "term long, toxic long, other long")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    odds = (F.col("toxic") + 0.5) / (texts[0] + 1) / ((F.col("other") + 0.5) / (texts[1] + 1))
    strong = counts.filter((F.col("toxic") >= max(LEAST_TEXTS, LEAST_SHARE * texts[0])) & (odds >= LEAST_ODDS))
    best = strong.orderBy(F.desc(F.col("toxic") * F.log(odds)), "term").limit(MOST_VOTERS).collect()
    return Voters.make([row["term"] % (1 << 64) for row in best])


def _distinct(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each term once for each text that has it."""
    order = np.lexsort((row, hashes))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def _parts(columns: list[np.ndarray], rows: int = 2048) -> Iterator[tuple[slice, np.ndarray]]:
    """The matrix of ``columns`` as numbers, some rows at a time, so that the whole never stands in memory."""
    for begin in range(0, len(columns[0]), rows):
        part = slice(begin, begin + rows)
        yield part, np.column_stack([c[part] for c in columns]).astype(np.float32)


def label_posteriors(votes: np.ndarray, label: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each labelled text is toxic, from a generative model of votes and label.

    A voter that stays silent abstains, as most speak up for one language or topic only; that all are
    silent is a vote of its own, and so is the label, with either value. Voters that agree beyond what the
    class explains share one voice: each one's say is divided by the sum of its correlations within classes.
    The label does not follow from the text, so it keeps its whole say.
    """
    everything = [votes, ~votes.any(1), label > 0, label <= 0]
    together = sum(x.T @ x for _, x in _parts(everything)).astype(float) / len(votes)
    belief = np.where(label > 0, 0.95, 0.05)
    for _ in range(rounds):
        classes = np.stack([1 - belief, belief], 1)
        spoken = sum(classes[part].T @ x for part, x in _parts(everything))
        speaks = (spoken + 0.1) / (classes.sum(0)[:, None] + 1)
        # Covariance of what the classes leave unexplained, without building the residuals.
        explained = (spoken.T / len(votes)) @ speaks
        spread = together - explained - explained.T + speaks.T @ (classes.T @ classes / len(votes)) @ speaks
        spread += 1e-9 * np.eye(len(spread))
        deviation = np.sqrt(np.maximum(np.diag(spread), 1e-9))
        related = spread / np.outer(deviation, deviation)
        say = 1 / np.maximum(np.where(related >= RELATED, related, 0).sum(1), 1)
        say[-3:] = 1
        prior = np.clip(belief.mean(), 1e-4, 1 - 1e-4)
        evidence = say * np.log(speaks[1] / speaks[0])
        logit = np.log(prior / (1 - prior)) + np.concatenate([x @ evidence for _, x in _parts(everything)])
        belief = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return belief


def fit_linear(columns: list[np.ndarray], target: np.ndarray, penalty: float = 1.0, rounds: int = 15) -> np.ndarray:
    """Weights of a logistic regression on probabilities, with a constant last, by Newton's method."""
    columns = [*columns, np.ones(len(target), bool)]
    ridge = np.full(sum(c.shape[1] if c.ndim > 1 else 1 for c in columns), penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(len(ridge))
    for _ in range(rounds):
        slope, bend = ridge * weights, np.diag(ridge)
        for part, x in _parts(columns):
            guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            certain = np.maximum(guess * (1 - guess), 1e-6).astype(x.dtype)
            slope = slope + x.T @ (guess - target[part])
            bend = bend + (x * certain[:, None]).T @ x
        weights = weights - np.linalg.solve(bend, slope)
    return weights


def fit_toxicity(labelled: DataFrame) -> tuple[Voters, np.ndarray]:
    """Voters and classifier weights from ``labelled`` (text, label 0 or 1), which has few rows.

    Without labels of both kinds, the word lists alone decide.
    """
    voters = find_voters(labelled)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                x = voters.features(block)
                votes = np.packbits(x[:, : voters.count] > 0, axis=1)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row.tobytes() for row in votes], pa.binary()), pa.array(x[:, -2]), pa.array(x[:, -1]),
                    batch.column(1).slice(block.first_row, len(block))], names=["votes", "hits", "share", "label"])

    rows: pd.DataFrame = labelled.select("text", "label").mapInArrow(
        measure, "votes binary, hits double, share double, label int").toPandas()
    label = (rows["label"].to_numpy() > 0).astype(float)
    if len(np.unique(label)) < 2:
        return voters, np.append(np.full(voters.count, 3.0), [0, 0, -2.0])
    packed = np.frombuffer(b"".join(rows["votes"]), np.uint8).reshape(len(rows), -1)
    votes = np.unpackbits(packed, axis=1, count=voters.count).astype(bool)
    return voters, fit_linear([votes, rows[["hits", "share"]].to_numpy()], label_posteriors(votes, label))


def score_toxicity(docs: DataFrame, model: tuple[Voters, np.ndarray], text_column: str = "text",
                   score_column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1, higher for texts more likely toxic, in place of a column of that name.

    Null and empty texts are scored as texts in which no voter speaks up. All rows are kept.
    """
    ship_package(docs.sparkSession)
    voters, weights = model
    kept = [c for c in docs.columns if c != score_column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                logit = voters.features(block) @ weights[:-1] + weights[-1]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first_row, len(block)),
                    pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))], names=["kept", "score"])

    rows = docs.select(F.struct(*kept).alias("kept"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([T.StructField("kept", rows.schema["kept"].dataType), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(score, schema).select(
        *[F.col("kept").getField(c).alias(c) for c in kept], F.col("score").alias(score_column))


def fit_documents(docs: DataFrame, labels: DataFrame) -> tuple[Voters, np.ndarray]:
    """A model from the ``toxic`` labels of four fifths of the ids; the rest is held out."""
    return fit_toxicity(labelled_sample(docs, labels.filter(crc_remainder("doc_id", HELD_OUT) != 0), "toxic"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all ``documents``; a fifth of the ids is held out from fitting."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return score_toxicity(docs.select("doc_id", "text"), fit_documents(docs, labels)).select(
        "doc_id", (crc_remainder("doc_id", HELD_OUT) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
