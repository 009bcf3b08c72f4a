"""Near duplicates among documents, by weighted similarity of their word shingles.

A document is a weighted set of five-word shingles: how often each occurs, times its inverse document
frequency among distinct texts. Improved consistent weighted sampling draws a signature from each set, in which two
documents agree as often as they are similar. Documents that agree on a whole band of a signature are
compared by exact weighted Jaccard similarity, first with one document of the band's bucket; then
those still outside the bucket's main group are compared with all others of the bucket. Groups are the connected
components of the links found.

A large group of texts that all differ a little makes the shingles they share common, and so light. Pairs
therefore also link when the plain Jaccard similarity of their distinct shingles suffices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.components import components, stars
from blotter.llm.words import LETTERS_AND_DIGITS, Block, mix, run_hashes, split_words, text_blocks
from blotter.llm.workers import ship_package
from blotter.session import stage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 12
BAND_ROWS = 4
#: Document frequencies are counted in this many classes of shingles, so their table never grows.
FREQUENCY_BITS = 18
#: Comparisons with one document that a task makes together.
GROUP_MEMBERS = 256
#: Members of a bucket in one share, and shared shingles that a task multiplies at a time.
SHARE_MEMBERS = 512
FEATURES = 4096

_CHUNKS = 64
_TABLE = 1 << 16


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: its row in the block, the shingle's 32-bit name, and how often it occurs.

    A text with fewer words than a shingle is one shingle; a text without words has none.
    """
    words = split_words(block, LETTERS_AND_DIGITS)
    row = np.repeat(np.arange(len(block)), words.counts)
    last = words.first[1:][row]
    starts = np.arange(len(row))
    whole = (starts + size <= last) | (starts == words.first[:-1][row])
    starts, last, row = starts[whole], last[whole], row[whole]
    names = run_hashes(words.hashes, starts, np.minimum(starts + size, last)) >> np.uint64(32)
    packed = np.sort(row.astype(np.uint64) << np.uint64(32) | names)
    opens = np.ones(len(packed), bool)
    opens[1:] = packed[1:] != packed[:-1]
    at = np.flatnonzero(opens)
    packed = packed[at]
    return (packed >> np.uint64(32)).astype(np.int64), packed.astype(np.uint32), np.diff(np.append(at, len(opens)))


def frequency_class(names: np.ndarray) -> np.ndarray:
    return names >> np.uint32(32 - FREQUENCY_BITS)


def inverse_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """Inverse document frequency of each class of shingles, over the distinct ``texts`` (key, text).

    Copies do not count, or a text with many would lose the weight that tells it from others.

    Tasks send fixed-size counters, which are summed by part of the table; only the sums, whose number
    does not depend on the data, reach the driver.
    """
    part = (1 << FREQUENCY_BITS) // _CHUNKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents = np.zeros(1 << FREQUENCY_BITS, np.int64), 0
        for batch in batches:
            documents += batch.num_rows
            for block in text_blocks(batch.column(0)):
                seen += np.bincount(frequency_class(shingles(block, size)[1]), minlength=len(seen))
        if documents:
            yield pa.RecordBatch.from_arrays([
                pa.array(range(_CHUNKS), pa.int32()), pa.array([documents] * _CHUNKS, pa.int64()),
                pa.array([x.tobytes() for x in seen.reshape(_CHUNKS, part)], pa.binary()),
            ], names=["part", "documents", "seen"])

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, list] = {}
        for frame in frames:
            for k, documents, seen in zip(frame["part"], frame["documents"], frame["seen"]):
                total = sums.setdefault(k, [0, np.zeros(part, np.int64)])
                total[0] += documents
                total[1] += np.frombuffer(seen, np.int64)
        if sums:
            yield pd.DataFrame({"part": list(sums), "documents": [x[0] for x in sums.values()],
                                "seen": [x[1].tobytes() for x in sums.values()]})

    schema = "part int, documents long, seen binary"
    sums = texts.dropDuplicates(["key"]).select("text").mapInArrow(count, schema).repartition("part").mapInPandas(add, schema).collect()
    seen, documents = np.zeros((_CHUNKS, part)), 1
    for row in sums:
        seen[row["part"]], documents = np.frombuffer(row["seen"], np.int64), row["documents"]
    return np.log1p(documents / np.maximum(seen.ravel(), 1)).astype(np.float32)


def _gamma_table(seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).gamma(2.0, 1.0, _TABLE).astype(np.float32)


_STEP, _SCALE = _gamma_table(1), np.log(_gamma_table(2))
_SHIFT = np.random.Generator(np.random.PCG64(3)).random(_TABLE, np.float32)
_ODD = np.random.Generator(np.random.PCG64(4)).integers(1, 1 << 63, 512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(names: np.ndarray, weights: np.ndarray, first: np.ndarray, samples: int) -> np.ndarray:
    """Improved consistent weighted samples of the sets that start at ``first``; none may be empty.

    Each sample is the shingle with the smallest hash value for its weight, with the weight's step. The
    random numbers of a shingle come from tables, indexed by bits of its hash.
    """
    out = np.zeros((len(first), samples), np.uint32)
    hashes, logs, low = mix(names.astype(np.uint64)), np.log(weights).astype(np.float32), names.astype(np.uint64)
    for k in range(samples):
        bits = hashes * _ODD[k]
        step = _STEP[(bits >> np.uint64(48)).astype(np.int64)]
        shift = _SHIFT[(bits >> np.uint64(32)).astype(np.int64) & (_TABLE - 1)]
        level = np.floor(logs / step + shift)
        value = _SCALE[(bits >> np.uint64(16)).astype(np.int64) & (_TABLE - 1)] - step * (level - shift + 1) + np.float32(64)
        ranked = value.view(np.uint32).astype(np.uint64) << np.uint64(32)
        ranked |= low ^ (level.astype(np.int64).astype(np.uint64) & np.uint64(0xFFFF))
        out[:, k] = np.minimum.reduceat(ranked, first).astype(np.uint32)
    return out


def _compare(idf: np.ndarray, similarity: float):
    """Links between a group's centre and its members whose weighted or plain Jaccard similarity suffices."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        centre = int(rows["centre"].iloc[0])
        own = np.frombuffer(rows.loc[rows["key"] == centre, "names"].iloc[0], np.uint32)
        others = rows[rows["key"] != centre]
        sets = [np.frombuffer(x, np.uint32) for x in others["names"]]
        if not sets:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        own, own_count = np.unique(own, return_counts=True)
        member = np.repeat(np.arange(len(sets), dtype=np.uint64), [len(x) for x in sets])
        packed, count = np.unique(member << np.uint64(32) | np.concatenate(sets), return_counts=True)
        member, names = (packed >> np.uint64(32)).astype(np.int64), packed.astype(np.uint32)
        weight = idf[frequency_class(names)].astype(np.float64)
        at = np.minimum(np.searchsorted(own, names), len(own) - 1)
        common = np.where(own[at] == names, np.minimum(own_count[at], count), 0)
        shared = np.bincount(member, common * weight, len(sets))
        total = np.bincount(member, count * weight, len(sets)) + (own_count * idf[frequency_class(own)].astype(np.float64)).sum()
        alike = shared >= similarity * (total - shared)
        shared = np.bincount(member, common > 0, len(sets))
        alike |= shared >= similarity * (np.bincount(member, minlength=len(sets)) + len(own) - shared)
        return pd.DataFrame({"a": np.full(int(alike.sum()), centre), "b": others["key"].to_numpy()[alike]})

    return compare


def _shingle_sets(texts: DataFrame, keys: DataFrame, size: int) -> DataFrame:
    """The shingles of the texts with one of ``keys``, sorted, each as often as it occurs."""

    def name_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                row, names, count = shingles(block, size)
                edges = np.searchsorted(np.repeat(row, count), np.arange(len(block) + 1)).astype(np.int32) * 4
                data = pa.py_buffer(np.repeat(names, count))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first_row, len(block)),
                    pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(edges), data]),
                ], names=["key", "names"])

    # The keys grow with the corpus, so they are merged and never broadcast.
    wanted = texts.select("key", "text").join(keys.distinct().hint("merge"), "key").dropDuplicates(["key"])
    return stage(wanted.mapInArrow(name_shingles, "key long, names binary"), "sets")


def _links_to_centres(pairs: DataFrame, sets: DataFrame, idf, similarity: float) -> DataFrame:
    """Those of ``pairs`` (centre, key) that are similar enough, as links (a, b)."""
    pairs = stage(pairs.distinct(), "pairs")
    members = pairs.groupBy("centre").count()
    salted = pairs.join(members, "centre").select(
        "centre", "key", F.pmod(F.xxhash64("key"), F.ceil(F.col("count") / GROUP_MEMBERS)).alias("share"))
    salted = salted.union(salted.select("centre", F.col("centre").alias("key"), "share").distinct())

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _compare(idf.value, similarity)(rows)

    return salted.join(sets, "key").groupBy("centre", "share").applyInPandas(compare, "a long, b long")


def _features(names: np.ndarray) -> np.ndarray:
    """Sorted shingles, each occurrence numbered, so that common features count the smaller of two counts."""
    opens = np.ones(len(names), bool)
    opens[1:] = names[1:] != names[:-1]
    begins = np.flatnonzero(opens)
    nth = np.arange(len(names)) - np.repeat(begins, np.diff(np.append(begins, len(names))))
    return names.astype(np.uint64) << np.uint64(32) | nth.astype(np.uint64)


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], idf: np.ndarray, similarity: float) -> np.ndarray:
    """Which sets of ``left`` and ``right`` (sorted shingles) are similar enough, as a matrix of flags."""
    both = [_features(x) for x in (*left, *right)]
    names, column = np.unique(np.concatenate(both), return_inverse=True)
    row = np.repeat(np.arange(len(both)), [len(x) for x in both])
    weight = idf[frequency_class((names >> np.uint64(32)).astype(np.uint32))]
    total = np.bincount(row, weight[column], len(both))
    shared = np.zeros((len(left), len(right)), np.float32)
    # Only features of several sets matter; they are multiplied in groups of columns, to bound memory.
    common = np.flatnonzero(np.bincount(column) > 1)
    place = np.full(len(names), -1)
    place[common] = np.arange(len(common))
    at = place[column]
    order = np.argsort(at, kind="stable")
    cuts = np.searchsorted(at[order], np.arange(0, len(common) + FEATURES, FEATURES))
    for k, (begin, end) in enumerate(zip(cuts, cuts[1:])):
        own = order[begin:end]
        has = np.zeros((len(both), FEATURES), np.float32)
        has[row[own], at[own] - k * FEATURES] = np.sqrt(weight[column[own]])
        shared += has[: len(left)] @ has[len(left):].T
    return shared * (1 + similarity) >= similarity * (total[: len(left), None] + total[None, len(left):]) * (1 - 1e-6)


def _links_apart(apart: DataFrame, sets: DataFrame, idf, similarity: float) -> DataFrame:
    """Links within buckets whose members are in several groups yet.

    Members outside a bucket's main group are compared with all its members. Both are dealt to shares, and
    a task compares two shares; it returns one link a member at most.
    """
    sizes = apart.groupBy("band", "bucket").agg(
        F.ceil(F.count_if(F.col("component") != F.col("main")) / SHARE_MEMBERS).alias("few"),
        F.ceil(F.count("*") / SHARE_MEMBERS).alias("all"))
    rows = apart.join(sizes, ["band", "bucket"])
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("key"), F.col(n))
    few = rows.filter("component != main").select("band", "bucket", "key", "component", F.lit(True).alias("few_side"), own("few").alias("one"), every("all").alias("two"))
    most = rows.select("band", "bucket", "key", "component", F.lit(False), every("few").alias("one"), own("all").alias("two"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["few_side"]], rows[~rows["few_side"]]
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        read = lambda frame: [np.frombuffer(x, np.uint32) for x in frame["names"]]
        one, two = read(left), read(right)
        linked = similar_pairs(one, two, idf.value, similarity)
        linked |= similar_pairs([np.unique(x) for x in one], [np.unique(x) for x in two], np.ones_like(idf.value), similarity)
        linked &= left["component"].to_numpy()[:, None] != right["component"].to_numpy()[None, :]
        nodes = np.concatenate([left["key"].to_numpy(), right["key"].to_numpy()])
        reached = np.concatenate(stars(linked, left["key"].to_numpy(), right["key"].to_numpy()))
        return pd.DataFrame({"a": nodes, "b": reached})[nodes != reached]

    return few.union(most).join(sets, "key").groupBy("band", "bucket", "one", "two").applyInPandas(compare, "a long, b long")


def similar_texts(texts: DataFrame, size: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of similar texts: ``node`` and ``component`` for every text that has a similar one.

    ``texts`` has a ``text`` and its ``key``, a number that equal texts share.
    """
    ship_package(texts.sparkSession)
    idf = texts.sparkSession.sparkContext.broadcast(inverse_frequencies(texts, size))
    samples = BANDS * BAND_ROWS

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                row, names, count = shingles(block, size)
                if not len(row):
                    continue
                rows, first = np.unique(row, return_index=True)
                drawn = signatures(names, idf.value[frequency_class(names)] * count, first, samples)
                bands = run_hashes(drawn.ravel().astype(np.uint64) + np.uint64(1), np.arange(0, drawn.size, BAND_ROWS),
                                   np.arange(BAND_ROWS, drawn.size + 1, BAND_ROWS))
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[block.first_row + rows]),
                    pa.array(list(bands.view(np.int64).reshape(len(rows), BANDS)), pa.list_(pa.int64())),
                ], names=["key", "bands"])

    signed = stage(texts.select("key", "text").mapInArrow(sign, "key long, bands array<long>"), "signatures")
    signed = signed.dropDuplicates(["key"])
    members = signed.select("key", F.posexplode("bands").alias("band", "bucket"))
    # Each band has its own order of texts, so a group's texts meet several centres.
    order = F.struct(F.xxhash64("key", "band").alias("rank"), "key")
    buckets = members.groupBy("band", "bucket").agg(F.count("*").alias("n"), F.min(order)["key"].alias("centre")).filter("n > 1")
    members = stage(members.join(buckets, ["band", "bucket"]), "members")
    sets = _shingle_sets(texts, members.select("key"), size)
    links = stage(_links_to_centres(members.filter("key != centre").select("centre", "key"), sets, idf, similarity), "links")

    group = F.coalesce("component", "key").alias("component")
    grouped = members.join(components(links), F.col("key") == F.col("node"), "left").select("band", "bucket", "key", group)
    parts = grouped.groupBy("band", "bucket", "component").count()
    main = parts.groupBy("band", "bucket").agg(
        F.count("*").alias("parts"), F.max(F.struct("count", "component"))["component"].alias("main")).filter("parts > 1")
    apart = stage(grouped.join(main, ["band", "bucket"]), "apart")
    return components(links.union(_links_apart(apart, sets, idf, similarity)))


def _keyed(docs: DataFrame, text_column: str) -> DataFrame:
    return docs.withColumn("text", F.col(text_column).cast("string")).withColumn("key", F.xxhash64("text"))


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: float = SIMILARITY,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``key`` (equal for equal texts), ``component`` and ``group_id``.

    ``component`` tells groups apart even where documents share an id or have none. ``group_id`` is the smallest id among the documents that links of at least ``similarity``, weighted or
    plain, connect, itself included. Words are runs of letters and digits, without regard to case. Equal texts always
    share a group; null texts and texts without words are in a group of their own kind only if equal.
    """
    texts = _keyed(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), "text")
    groups = stage(similar_texts(texts.select("key", "text"), size, similarity), "groups")
    ids = texts.select("id", "key").join(groups, F.col("key") == F.col("node"), "left")
    ids = stage(ids.select("id", "key", F.coalesce("component", "key").alias("component")), "ids")
    least = ids.groupBy("component").agg(F.min("id").alias("group_id"))
    return ids.join(least, "component").select(F.col("id").alias(id_column), "key", "component", "group_id")


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: float = SIMILARITY,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Documents without an id come last, and of repeated rows with that id one stays. Documents of different groups stay
    even if they share an id. Columns are those of ``docs``.
    """
    groups = near_duplicate_groups(docs, size, similarity, id_column, text_column)
    first = F.min(F.struct(F.col(id_column).isNull(), F.col(id_column).alias("kept_id"), F.col("key").alias("kept_key")))
    kept = groups.groupBy("component").agg(first.alias("first")).select("first.kept_id", "first.kept_key")
    whole = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(F.col(text_column).cast("string")).alias("key"))
    joined = whole.join(kept, whole["id"].eqNullSafe(kept["kept_id"]) & (whole["key"] == kept["kept_key"]))
    first = Window.partitionBy("id", "key").orderBy("id", "key")
    return joined.withColumn("nth", F.row_number().over(first)).filter("nth = 1").select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of each of the ``documents``, and whether it is the one to keep."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", "group_id", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"))
