"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into a more frequent word.

Near words are found with pivotal bigrams. All bigrams have one order, rare ones first. A word's prefix is its
three rarest bigrams; two of them that do not overlap are its pivots, chosen for the least total frequency. One
edit leaves a pivot whole, and of two near words the one whose prefix ends earlier has that pivot in the other's
prefix. So each word looks up its pivots in an index of prefixes, where the pivot's place is limited: the text on
one side of it is the same in both words, and the edit, on the other side, leaves the first or the second half of
that side as it was. The exact edit distance decides about the few pairs that agree in all this. Very long
words are found by their halves alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import SPACED, mix, running_hash, span_hashes
from blotter.llm.workers import ship_package
from blotter.session import stage

#: Distinct words that a task counts before it hands their counts on.
TASK_WORDS = 50_000
SHORTEST_WORD = 4
#: From this length on, half a word is rare enough to be found by itself, and a prefix could have too many bigrams.
LONG_WORD = 64

#: Letters A-Z, a-z and U+00C0 to U+00FF as one lower-cased byte each, all other characters as a space.
_LETTERS = bytes(c if 0x61 <= c <= 0x7A or c >= 0xC0 else c + 0x20 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2, text_column: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences, of all words of ``least_length`` letters that occur ``least_count`` times.

    A word is a run of letters A-Z, a-z and U+00C0 to U+00FF with A-Z in lower case. A null text has none.
    """
    runs = re.compile(b"[^ ]{%d,}" % least_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([word.decode("latin-1") for word in seen], pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(runs.findall((text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS)))
                if len(seen) > TASK_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    counts = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words, a byte each, and where each word begins and the last one ends."""
    texts = words.to_pylist()
    return (np.frombuffer("".join(texts).encode("latin-1"), np.uint8),
            np.cumsum([0, *map(len, texts)]))


def _bigrams(letters: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each bigram of each word begins, its word, and its number."""
    inside = np.ones(len(letters), bool)
    inside[edges[1:] - 1] = False
    at = np.flatnonzero(inside)
    return at, np.repeat(np.arange(len(edges) - 1), np.diff(edges) - 1), letters[at].astype(np.int64) << 8 | letters[at + 1]


def bigram_frequencies(words: DataFrame) -> np.ndarray:
    """How often each pair of letters occurs in ``words``; the table's size is that of the alphabet, squared."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << 16, np.int64)
        for batch in batches:
            seen += np.bincount(_bigrams(*_letters(batch.column(0)))[2], minlength=len(seen))
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], names=["bigram", "n"])

    frequencies = np.zeros(1 << 16, np.int64)
    for row in words.select("word").mapInArrow(count, "bigram long, n long").groupBy("bigram").agg(F.sum("n").alias("n")).collect():
        frequencies[row["bigram"]] = row["n"]
    return frequencies


def choose_pivots(at: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """For each row of bigrams, in text order, the two that do not overlap and cost least together.

    The best pair that ends with a bigram joins it to the cheapest of those that end before it begins.
    """
    rows = np.arange(len(at))
    least, pivots = np.full(len(at), np.inf), np.zeros((len(at), 2), np.int64)
    for last in range(1, at.shape[1]):
        before = np.where(at[:, :last] + 2 <= at[:, last, None], cost[:, :last], np.inf)
        first = before.argmin(1)
        total = before[rows, first] + cost[:, last]
        better = total < least
        least[better] = total[better]
        pivots[better] = np.stack([at[rows, first], at[:, last]], 1)[better]
    return pivots


def _side_keys(total: np.ndarray, side: int, kept: tuple, edited: tuple, others: tuple[int, ...]) -> np.ndarray:
    """Keys for a bigram with the side ``kept`` whole and the edit in ``edited``, one row a key.

    The word looked up has an edited side longer by one of ``others``. It is cut in halves, of which one
    stays whole: a key names the kept side, the length of the edited one, and one half. Keys that the
    word is too short for are 0.
    """
    whole = span_hashes(total, *kept)
    begin, end = edited
    keys = []
    for more in others:
        length = end - begin + more
        first = length // 2
        for half, size, start in ((0, first, begin), (1, length - first, end - (length - first))):
            fits = (length >= 0) & (size <= end - begin)
            start = np.where(fits, start, begin)
            part = span_hashes(total, start, np.where(fits, start + size, begin))
            name = whole * np.uint64(3) + part * np.uint64(5) + (length * 8 + side * 2 + half).astype(np.uint64)
            keys.append(np.where(fits, mix(name), np.uint64(0)))
    return np.stack(keys)


def _index_keys(words: DataFrame, frequencies: np.ndarray, pivots: bool) -> DataFrame:
    """``word`` and ``key``: what its pivots look up, or what the bigrams of its prefix are found by."""
    rank = np.empty(1 << 16, np.int32)
    rank[np.argsort(frequencies, kind="stable")] = np.arange(1 << 16)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            letters, edges = _letters(batch.column(0))
            at, word, bigram = _bigrams(letters, edges)
            order = np.lexsort((at, rank[bigram], word))
            rarest = order[(edges[:-1] - np.arange(len(edges) - 1))[:, None] + np.arange(3)]
            if pivots:
                rarest.sort(1)
                at = choose_pivots(at[rarest], frequencies[bigram[rarest]].astype(float)).ravel()
                word = np.repeat(np.arange(len(edges) - 1), 2)
            else:
                inside = rank[bigram] <= rank[bigram[rarest[:, 2]]][word]
                at, word = at[inside], word[inside]
            lengths = np.diff(edges)
            short, long = lengths[word] <= LONG_WORD, np.flatnonzero(lengths >= LONG_WORD)
            at, word = at[short], word[short]
            total, others = running_hash(SPACED.values[letters]), (-1, 0, 1) if pivots else (0,)
            begin, end = edges[word], edges[word + 1]
            keys = np.concatenate([_side_keys(total, 0, (begin, at + 2), (at + 2, end), others),
                                   _side_keys(total, 1, (at, end), (begin, at), others)])
            halves = _side_keys(total, 2, (edges[long], edges[long]), (edges[long], edges[long + 1]), others)
            which = np.concatenate([np.broadcast_to(word, keys.shape)[keys != 0], np.broadcast_to(long, halves.shape)[halves != 0]])
            keys = np.concatenate([keys[keys != 0], halves[halves != 0]])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(which)), pa.array(keys.view(np.int64))], names=["word", "key"])

    return words.select("word").mapInArrow(name, "word string, key long")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, b) of distinct ``words`` that exactly one inserted, deleted or replaced letter tells apart, both ways round.

    Words have ``SHORTEST_WORD`` letters or more, none beyond U+00FF.
    """
    ship_package(words.sparkSession)
    frequencies = bigram_frequencies(words)
    asking = _index_keys(words, frequencies, True).withColumnRenamed("word", "a")
    prefixes = _index_keys(words, frequencies, False).withColumnRenamed("word", "b")
    found = asking.join(prefixes, "key").filter((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    return found.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).select("col.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for all ``forms`` (word, form), each step twice as far along the chain as the one before."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10, text_column: str = "text") -> DataFrame:
    """Words of ``docs`` with the more usual form of each.

    Columns: ``word``; ``form``, the most frequent near word if it occurs at least ``times`` as often (ties: the
    smallest by code point), else null; ``root``, the last form that forms lead to, or the word itself; ``n``;
    ``n_near``, the number of near words; and ``form_n``. Words are as in ``count_words``. Null and empty texts
    have no words, repeated rows count each time, and an empty table gives an empty one.
    """
    if least_length < SHORTEST_WORD or times < 2:
        raise ValueError(f"words need {SHORTEST_WORD} letters or more, and a form twice the occurrences or more")
    words = stage(count_words(docs, least_length, least_count, text_column), "words")
    near = near_words(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "b")).alias("best"))
    usual = -F.col("best.col1") >= times * F.col("n")
    found = stage(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.col1")).alias("form_n")), "forms")
    roots = _roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
