"""Removal of passages that occur more than once anywhere in a corpus.

A window is a fixed number of consecutive words. A word goes when a window that covers it also
starts somewhere else, in another document or the same one.

Comparing every window would shuffle more bytes than the texts hold, so a recompression parse finds
the places worth comparing. Each round names words or symbols by fingerprint, splits the names into
left and right ones by a hash bit, and joins every left symbol with a right one after it under a new
name. Names depend on content alone, so equal passages get equal symbols in all tasks, but for a few
at their ends. Each window picks one symbol boundary in its interior as its anchor. Only around
anchors whose surroundings occur twice are the windows themselves compared.

A run of one repeated word stays a row of single symbols: named as one symbol, a run cut by a
window's end would get another name than the whole run and hide the match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import Block, Words, mix, run_hashes, split_words, text_blocks
from blotter.llm.workers import ship_package
from blotter.session import stage

WINDOW_WORDS = 35
#: Text bytes whose fingerprints one task compares.
BUCKET_TEXT_BYTES = 48 << 20

_FIND = "bucket long, block long, hashes binary, positions binary, decided binary, keys binary, first binary"
_FOUND = "block long, positions binary, keys binary, first binary"
_NOWHERE = np.uint32(0xFFFFFFFF)


def symbol_starts(words: Words, rounds: int) -> np.ndarray:
    """First words of the symbols that ``rounds`` rounds of pair naming leave; none has over ``2**rounds`` words."""
    names, starts = words.hashes, np.arange(len(words.hashes))
    opens = np.zeros(len(names) + 1, bool)
    opens[words.first] = True
    opens = opens[:-1]
    for level in range(rounds):
        right = mix(names + np.uint64(level + 1)) >> np.uint64(63) == 1
        left_of_pair = np.flatnonzero(~right[:-1] & right[1:] & ~opens[1:])
        kept = np.ones(len(names), bool)
        kept[left_of_pair + 1] = False
        names = names.copy()
        names[left_of_pair] = mix(names[left_of_pair] * np.uint64(3) + mix(names[left_of_pair + 1]))
        names, starts, opens = names[kept], starts[kept], opens[kept]
    return starts


def window_starts(words: Words, window: int) -> np.ndarray:
    """Starts of all windows that lie in one text."""
    last = np.repeat(words.first[1:], words.counts) - window
    return np.flatnonzero(np.arange(len(last)) <= last)


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that stand for all windows around them, and fingerprints of the words beside them.

    After k rounds a boundary depends on at most ``2**k - 1`` words on either side, and boundaries are
    at most ``2**k`` words apart, so k is the largest number for which every window has one that its
    own words settle. Of those, it takes the one with the smallest fingerprint.
    """
    starts = window_starts(words, window)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rounds = max(0, ((window + 3) // 3).bit_length() - 1)
    reach = max(1, (1 << rounds) - 1)
    places = symbol_starts(words, rounds)
    places = places[(places >= reach) & (places <= len(words.hashes) - reach)]
    prints = run_hashes(words.hashes, places - reach, places + reach)
    index_bits = np.uint64(int(len(words.hashes)).bit_length())
    least = np.full(len(words.hashes) + 1, np.iinfo(np.uint64).max)
    least[places] = prints >> index_bits << index_bits | places.astype(np.uint64)
    span, have = window - 2 * reach + 1, 1
    while have < span:
        step = min(have, span - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    chosen = np.unique(least[starts + reach] & ((np.uint64(1) << index_bits) - np.uint64(1))).astype(np.int64)
    return chosen, prints[np.searchsorted(places, chosen)]


def _to_compare(block: int, words: Words, keys: np.ndarray, hashes: np.ndarray, positions: np.ndarray,
                buckets: int) -> pa.RecordBatch:
    """Rows that carry a block's fingerprints to the tasks that compare them.

    What repeats within the block is decided here, and only one copy of it travels on, so a passage
    found in a third of all documents sends each task one fingerprint a block.
    """
    order = np.argsort(hashes, kind="stable")
    hashes, positions = hashes[order], positions[order].astype(np.uint32)
    again = np.zeros(len(hashes) + 1, bool)
    again[1:-1] = hashes[1:] == hashes[:-1]
    repeated = again[1:] | again[:-1]
    decided = positions[repeated]
    sent = ~again[:-1]
    where = np.where(repeated, _NOWHERE, positions)[sent]
    hashes = hashes[sent]
    shift = np.uint64(64 - (buckets.bit_length() - 1))
    bucket = hashes >> shift if buckets > 1 else np.zeros(len(hashes), np.uint64)
    names, cuts = np.unique(bucket, return_index=True)
    ends = [*cuts[1:], len(hashes)]
    n = len(names)
    return pa.RecordBatch.from_arrays([
        pa.array([*names.tolist(), (block + (block >> 32)) % buckets], pa.int64()), pa.array([block] * (n + 1), pa.int64()),
        pa.array([*(hashes[a:b].tobytes() for a, b in zip(cuts, ends)), b""], pa.binary()),
        pa.array([*(where[a:b].tobytes() for a, b in zip(cuts, ends)), b""], pa.binary()),
        pa.array([*[None] * n, decided.tobytes()], pa.binary()),
        pa.array([*[None] * n, keys.astype(np.int64).tobytes()], pa.binary()),
        pa.array([*[None] * n, words.first.astype(np.int64).tobytes()], pa.binary()),
    ], names=["bucket", "block", "hashes", "positions", "decided", "keys", "first"])


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Positions whose fingerprint occurs in more than one place, by block."""
    layout = rows[rows["keys"].notna()]
    sent = rows[rows["keys"].isna()]
    out = [pd.DataFrame({"block": layout["block"], "positions": layout["decided"], "keys": layout["keys"],
                         "first": layout["first"]})]
    if len(sent):
        hashes = np.frombuffer(b"".join(sent["hashes"]), np.uint64)
        positions = np.frombuffer(b"".join(sent["positions"]), np.uint32)
        source = np.repeat(np.arange(len(sent)), [len(x) // 8 for x in sent["hashes"]])
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        same = ranked[1:] == ranked[:-1]
        repeated = np.zeros(len(hashes), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        repeated &= positions != _NOWHERE
        found, source = positions[repeated], source[repeated]
        cuts = np.searchsorted(source, np.arange(len(sent) + 1))
        out.append(pd.DataFrame({
            "block": sent["block"].to_numpy(), "positions": [found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
            "keys": None, "first": None,
        })[np.diff(cuts) > 0])
    return pd.concat(out, ignore_index=True)


def _ranges_by_text(before: int, after: int):
    """Gathers a block's repeated positions p as ranges [p - before, p - after] of word numbers in each text."""

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        layout = rows[rows["keys"].notna()].iloc[0]
        keys, first = np.frombuffer(layout["keys"], np.int64), np.frombuffer(layout["first"], np.int64)
        found = np.unique(np.frombuffer(b"".join(rows["positions"]), np.uint32)).astype(np.int64)
        text = np.searchsorted(first, found, "right") - 1
        found -= first[text]
        begins, ends = np.maximum(found - before, 0), found - after + 1
        opens = np.ones(len(found), bool)
        opens[1:] = (text[1:] != text[:-1]) | (begins[1:] > ends[:-1])
        starts = np.flatnonzero(opens)
        stops = np.append(starts[1:], len(found))[: len(starts)] - 1
        pairs = np.stack([begins[starts], ends[stops]], 1).astype(np.int32)
        texts, cuts = np.unique(text[starts], return_index=True)
        return pd.DataFrame({"key": keys[texts], "ranges": [x.tobytes() for x in np.split(pairs, cuts[1:])][: len(texts)]})

    return gather


def _repeated(found: DataFrame, before: int, after: int, name: str) -> DataFrame:
    compared = found.groupBy("bucket").applyInPandas(_compare, _FOUND)
    ranges = compared.groupBy("block").applyInPandas(_ranges_by_text(before, after), "key long, ranges binary")
    # Copies of a text have the same ranges.
    return stage(ranges.groupBy("key").agg(F.first("ranges").alias("ranges")), name)


def _in_ranges(words: Words, ranges: list[bytes | None]) -> np.ndarray:
    """A flag for every word number of a block that some range holds."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    held = [(first, last, np.frombuffer(x, np.int32).reshape(-1, 2)) for first, last, x in
            zip(words.first[:-1], words.first[1:], ranges) if x]
    if held:
        begins = np.concatenate([np.minimum(first + r[:, 0], last) for first, last, r in held])
        ends = np.concatenate([np.minimum(first + r[:, 1], last) for first, last, r in held])
        np.add.at(change, begins, 1)
        np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def _keep(block: Block, words: Words, starts: np.ndarray, window: int) -> tuple[list[bytes], np.ndarray]:
    """Texts of a block without the words that windows at ``starts`` cover, and how many words go."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    at = np.flatnonzero(starts)
    change[at] += 1
    np.subtract.at(change, np.minimum(at + window, len(words.hashes)), 1)
    gone = np.cumsum(change[:-1]) > 0
    total = np.concatenate([[0], np.cumsum(gone)])
    removed = np.diff(total[words.first])
    texts = []
    for row, n in enumerate(removed.tolist()):
        if not n:
            texts.append(block.text(row))
            continue
        kept = np.flatnonzero(~gone[words.first[row]: words.first[row + 1]]) + words.first[row]
        if not len(kept):
            texts.append(b"")
            continue
        breaks = np.flatnonzero(np.diff(kept) > 1)
        begins = words.starts[kept[np.concatenate([[0], breaks + 1])]]
        ends = words.ends[kept[np.append(breaks, len(kept) - 1)]]
        texts.append(b" ".join(block.data[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist())))
    return texts, removed


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, text_column: str = "text",
                             bucket_text_bytes: int = BUCKET_TEXT_BYTES) -> DataFrame:
    """``docs`` without the words of repeated windows, with ``n_words`` and ``n_removed`` added.

    Words are runs of characters other than ASCII white space, compared unchanged. Windows are judged
    on the input. What stays of a text keeps its white space; a space stands where words went. Texts
    that lose nothing stay as they are, null ones included; columns already named ``n_words`` or
    ``n_removed`` are replaced. Words and windows are compared by 64-bit fingerprints.
    A window has two words at least.
    """
    if window < 2:
        raise ValueError("a window has two words at least")
    ship_package(docs.sparkSession)
    others = [c for c in docs.columns if c not in (text_column, "n_words", "n_removed")]
    texts = docs.select(F.struct(*others, F.lit(0)).alias("others"), F.col(text_column).cast("string").alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 << max(4, (size // bucket_text_bytes).bit_length())
    reach = max(1, (1 << max(0, ((window + 3) // 3).bit_length() - 1)) - 1)

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for block in text_blocks(batch.column("text")):
                words = split_words(block)
                positions, hashes = anchors(words, window)
                if len(positions):
                    yield _to_compare(number, words, keys[block.first_row:][: len(block)], hashes, positions, buckets)
                    number += 1

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys, ranges = batch.column("key").to_numpy(), batch.column("ranges").to_pylist()
            for block in text_blocks(batch.column("text")):
                words, rows = split_words(block), slice(block.first_row, block.first_row + len(block))
                starts = window_starts(words, window)
                starts = starts[_in_ranges(words, ranges[rows])[starts]]
                if len(starts):
                    hashes = run_hashes(words.hashes, starts, starts + window)
                    yield _to_compare(number, words, keys[rows], hashes, starts, buckets)
                    number += 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges, kept, counts, removed = batch.column("ranges").to_pylist(), [], [], []
            for block in text_blocks(batch.column("text")):
                words, rows = split_words(block), slice(block.first_row, block.first_row + len(block))
                left, gone = _keep(block, words, _in_ranges(words, ranges[rows]), window)
                kept += left
                counts.append(words.counts)
                removed.append(gone)
            none = [np.zeros(0, np.int64)]
            text = pa.array(kept, pa.binary()).cast(pa.string())
            if batch.column("text").null_count:
                text = pa.compute.if_else(batch.column("text").is_null(), pa.scalar(None, pa.string()), text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("others"), text, pa.array(np.concatenate(counts or none)),
                 pa.array(np.concatenate(removed or none))], names=["others", "text", "n_words", "n_removed"])

    marks = texts.select("key", "text").mapInArrow(find_anchors, _FIND)
    near = _repeated(marks, window - reach, reach, "anchors")
    # In order of the key, a task that runs again forms the same blocks.
    suspects = texts.select("key", "text").join(near, "key").sortWithinPartitions("key")
    windows = suspects.mapInArrow(find_windows, _FIND)
    starts = _repeated(windows, 0, 0, "windows")
    schema = texts.select("others", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    for field in schema:
        field.nullable = True
    result = texts.join(starts, "key", "left").select("others", "text", "ranges").mapInArrow(cut, schema)
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return result.select(
        *[F.col("text").alias(c) if c == text_column else F.col("others").getField(c).alias(c) for c in names],
        "n_words", "n_removed",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages does to each of the ``documents``, with a digest of the words kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    spaces = r"[\x20\x09-\x0D]+"
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), spaces, " ")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256"),
    )
