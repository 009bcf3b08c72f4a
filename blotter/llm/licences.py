"""Licence notices in documents, found with a suffix automaton of licence wording.

One automaton holds all passages, and a text streams through it. At every word it knows the longest run
of words ending there that occurs in some passage. Long runs that follow each other in a text as in a
passage are chained into a span; a span that covers enough of its passage labels the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.licence_texts import PHRASES, TEMPLATES
from blotter.llm.words import LETTERS_AND_DIGITS, split_words, text_blocks, word_hash
from blotter.llm.workers import ship_package

#: Shortest run that enters a chain, widest gap within a chain, and least share of a passage that a span covers.
RUN_WORDS = 4
GAP_WORDS = 8
COVERED = 0.6
#: A span of this many covered words counts whatever its share.
LONG_RUN_WORDS = 25


class SuffixAutomaton:
    """Generalised suffix automaton of word-number lists.

    ``places[state]`` maps a passage to where the state's words end in it first.
    """

    def __init__(self, passages: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[dict[int, int]] = [{}]
        self.ends: list[int] = []
        for number, words in enumerate(passages):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self.places[last].setdefault(number, at)
            self.ends.append(last)
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            above = self.places[self.link[state]]
            for number, at in self.places[state].items():
                above[number] = min(at, above.get(number, at))

    def _add(self, length: int, link: int, follows: dict[int, int]) -> int:
        self.next.append(follows)
        self.link.append(link)
        self.length.append(length)
        self.places.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``word`` after ``state``, with no longer words of its own."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        shorter = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = shorter
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = shorter
            state = self.link[state]
        return shorter

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest run ending there that some passage holds."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class Scanner:
    """Finds phrases and passages in the words of texts."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]):
        texts = [*phrases, *(text for _, text in templates)]
        split = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()) for text in texts]
        hashes = {word: word_hash(word, LETTERS_AND_DIGITS) for words in split for word in words}
        self.known = np.array(sorted(set(hashes.values())), np.uint64)
        numbered = [[int(np.searchsorted(self.known, np.uint64(hashes[w]))) for w in words] for words in split]
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        self.sizes, self.phrases = [len(x) for x in numbered], len(phrases)
        self.automaton = SuffixAutomaton(numbered)
        self.pairs = np.zeros((len(self.known) + 1,) * 2, bool)
        for words in numbered:
            self.pairs[words[:-1], words[1:]] = True
        # For each state, the phrases that its words end with, from the state itself and those it links to.
        ends = {state: number for number, state in enumerate(self.automaton.ends[: self.phrases])}
        self.endings: list[list[int]] = []
        for state in range(len(self.automaton.next)):
            found, at = [], state
            while at > 0:
                if at in ends:
                    found.append(ends[at])
                at = self.automaton.link[at]
            self.endings.append(found)

    def runs(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers, and where runs begin and end in which each two neighbours are neighbours in a passage."""
        at = np.searchsorted(self.known, hashes)
        at[at == len(self.known)] = 0
        numbers = np.where(self.known[at] == hashes, at, len(self.known))
        joined = np.zeros(len(hashes) + 1, bool)
        joined[1:-1] = self.pairs[numbers[:-1], numbers[1:]]
        joined[first] = False
        return numbers, np.flatnonzero(~joined[:-1] & joined[1:]), np.flatnonzero(joined[:-1] & ~joined[1:]) + 1

    def scan(self, words: list[int], begin: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """Phrases (number, start) and long runs (passage, start, end, end in the passage) of a run of words."""
        places, runs, before = [], [], (0, 0)
        for at, now in enumerate([*self.automaton.statistics(words), (0, 0)]):
            if before[1] >= RUN_WORDS and now[1] <= before[1]:
                end = begin + at
                runs += [(number, end - before[1], end, place + 1) for number, place in self.automaton.places[before[0]].items()
                         if number >= self.phrases]
            places += [(number, begin + at + 1 - self.sizes[number]) for number in self.endings[now[0]] if self.sizes[number] <= now[1]]
            before = now
        return places, runs

    def spans(self, runs: list[tuple[int, int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chains of runs as (label, first word, end, share of the passage covered)."""
        chains: dict[int, list[int]] = {}
        done = []
        for number, begin, end, place in sorted(runs, key=lambda run: run[1]):
            chain = chains.get(number)
            if chain and begin - chain[1] <= GAP_WORDS and place > chain[2] and end > chain[1]:
                chain[3] += min(end - max(begin, chain[1]), place - chain[2])
                chain[1], chain[2] = end, place
            else:
                if chain:
                    done.append((number, chain))
                chains[number] = [begin, end, place, end - begin]
        done += chains.items()
        return sorted({(self.labels[number], begin, end, min(1.0, covered / self.sizes[number])) for number, (begin, end, _, covered) in done
                       if covered >= min(LONG_RUN_WORDS, COVERED * self.sizes[number])})


@lru_cache(maxsize=4)
def _scanner(phrases: tuple, templates: tuple) -> Scanner:
    return Scanner(dict(phrases), list(templates))


_SPAN = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()), T.StructField("first", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("covered", T.DoubleType())]))


def find_licences(docs: DataFrame, phrases: dict[str, str] | None = None, templates: list[tuple[str, str]] | None = None,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence wording in each document.

    Columns: the id, ``n_words``, ``phrases`` and ``spans``. Both hold label, first word, end and the share
    of the wording that is covered; ``phrases`` has every place where a phrase of two words or more stands,
    ``spans`` the chains that cover enough of a passage. Words are runs of letters and digits without regard
    to ASCII case. A null text counts as an empty one; repeated rows and null ids are kept.
    """
    ship_package(docs.sparkSession)
    wording = tuple((phrases or PHRASES).items()), tuple(map(tuple, templates or TEMPLATES))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("phrases", _SPAN), T.StructField("spans", _SPAN)])
    kind = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(*wording)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = split_words(block, LETTERS_AND_DIGITS)
                found: list[list] = [[] for _ in range(len(block))]
                runs: list[list] = [[] for _ in range(len(block))]
                numbers, begins, ends = scanner.runs(words.hashes, words.first)
                texts = np.searchsorted(words.first, begins, "right") - 1
                for text, begin, end, first in zip(texts.tolist(), begins.tolist(), ends.tolist(), words.first[texts].tolist()):
                    places, long = scanner.scan(numbers[begin:end].tolist(), begin - first)
                    found[text] += [(scanner.labels[n], at, at + scanner.sizes[n], 1.0) for n, at in places]
                    runs[text] += long
                entry = lambda x: dict(zip(("label", "first", "end", "covered"), x))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first_row, len(block)), pa.array(words.counts.astype(np.int64)),
                    pa.array([[entry(x) for x in row] for row in found], kind),
                    pa.array([[entry(x) for x in scanner.spans(row)] if row else [] for row in runs], kind),
                ], names=["id", "n_words", "phrases", "spans"])

    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_column)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each of the ``documents`` names or quotes, and how completely."""
    found = find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    both = F.concat("phrases", "spans")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
        names(F.col("phrases.label")).alias("base_labels"), names(both["label"]).alias("labels"),
        F.coalesce(F.array_max(both["covered"]), F.lit(0.0)).alias("score"),
    )
