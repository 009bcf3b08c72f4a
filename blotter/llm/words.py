"""Words of many texts at once, as positions and 64-bit hashes.

Arrow hands a task the UTF-8 bytes of a whole column. Words are found there with array operations:
a word is a maximal run of bytes that ``WordRule.inside`` accepts, and its hash is a polynomial over
random byte values, so equal words have equal hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITESPACE = (0x20, *range(0x09, 0x0E))
BLOCK_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all their bits can be used."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def word_hash(word: str, rule: WordRule) -> int:
    """Hash of one word, as ``split_words`` gives it."""
    values = rule.values[np.frombuffer(word.encode(), np.uint8)]
    return int(run_hashes(values, np.array([0]), np.array([len(values)]))[0])


def running_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` gets the hash of any run of ``values``."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values) + 1)[0][: len(values)], out=total[1:])
    return total


def span_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((total[ends] - total[starts]) * powers(len(total))[1][starts])


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[start:end]``; equal runs get equal hashes wherever they stand."""
    return span_hashes(running_hash(values), starts, ends)


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    inside: np.ndarray
    values: np.ndarray

    @staticmethod
    def make(outside: Iterable[int], fold_case: bool = False) -> WordRule:
        inside = np.ones(256, bool)
        inside[list(outside)] = False
        values = _BYTE_VALUES.copy()
        if fold_case:
            values[ord("A"): ord("Z") + 1] = values[ord("a"): ord("z") + 1]
        return WordRule(inside, values)


SPACED = WordRule.make(WHITESPACE)
#: Everything but ASCII punctuation, white space and control characters, without regard to ASCII case.
LETTERS_AND_DIGITS = WordRule.make([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], fold_case=True)


@dataclass
class Block:
    """Some consecutive rows of a text column: their bytes and where each text starts."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]: self.offsets[row + 1]].tobytes()


@dataclass
class Words:
    """Words of a block in order: byte positions, hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cuts a text column into blocks of about ``block_bytes``; a longer text is a block of its own.

    A null text counts as an empty one.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Block(row, data[offsets[row]: offsets[stop]], offsets[row: stop + 1] - offsets[row])
        row = stop


def split_words(block: Block, rule: WordRule = SPACED, cut_after: np.ndarray | None = None,
                cut_before: np.ndarray | None = None) -> Words:
    """Words of every text of a block.

    With ``cut_after`` and ``cut_before`` (a flag per byte value), a word also ends between a byte of
    the first set and a byte of the second.
    """
    data, n = block.data, len(block.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(block) + 1, np.int64))
    inside = rule.inside[data]
    joined = np.zeros(n + 1, bool)
    joined[1:n] = inside[1:] & inside[:-1]
    joined[block.offsets] = False
    if cut_after is not None:
        joined[1:n] &= ~(cut_after[data[:-1]] & cut_before[data[1:]])
    starts = np.flatnonzero(inside & ~joined[:n])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return Words(starts, ends, run_hashes(rule.values[data], starts, ends), np.searchsorted(starts, block.offsets))
