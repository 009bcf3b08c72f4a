"""Token counts of whole texts.

Texts are cut into parts that a tokenizer encodes independently of each other. Each distinct part of the
corpus is encoded once; the numbers of its pieces are joined to how often each document has the part. No
text's ids are built.

Documents are kept in blocks of a few megabytes of text. A block names each of its distinct parts once, so
a frequent part meets the join once a block, not once a document. Parts travel in lists, one for each bucket
of their hashes, and their numbers of pieces return in lists of the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.pieces import default_tokenizer, piece_table, read_tokenizer, split_parts
from blotter.llm.words import Block, text_blocks
from blotter.llm.workers import ship_package
from blotter.session import stage


#: Lists that the distinct parts of a block are dealt to. Equal parts of all blocks are in the same bucket.
BUCKETS = 512


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below 2**28 in one to four bytes each, and where each ends. Only a number's last byte is below 128."""
    sizes = 1 + sum((values >= 1 << bits).astype(np.int64) for bits in (7, 14, 21))
    ends = np.cumsum(sizes)
    data = np.zeros(sizes.sum(), np.uint8)
    for k in range(4):
        has = sizes > k
        data[ends[has] - 1 - k] = (values[has] >> 7 * k) & 127 | (128 if k else 0)
    return data, ends


def unpack_numbers(data: np.ndarray) -> np.ndarray:
    last = np.flatnonzero(data < 128)
    sizes = np.diff(last, prepend=-1)
    values = np.zeros(len(last), np.int64)
    for k in range(4):
        has = sizes > k
        values[has] |= (data[last[has] - k].astype(np.int64) & 127) << 7 * k
    return values


def part_frequencies(block: Block) -> tuple[pa.Array, pa.Array]:
    """The distinct parts of a block by bucket, and the sorted places in these lists of each text's parts.

    Places count on from one bucket to the next, and stand as often as the text has the part. They are written
    as steps from one to the next, which are mostly small.
    """
    words = split_parts(block)
    encoded = pc.dictionary_encode(pa.array(words.hashes))
    which = encoded.indices.to_numpy().astype(np.int64)
    bucket = (encoded.dictionary.to_numpy() % np.uint64(BUCKETS)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    place, sample = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    place[order] = np.arange(len(order))
    sample[place[which]] = np.arange(len(which))
    cuts = np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
    data = block.data.tobytes()
    parts = [data[a:b] for a, b in zip(words.starts[sample].tolist(), words.ends[sample].tolist())]
    text = np.repeat(np.arange(len(block)), words.counts)
    places = np.sort(text << 32 | place[which]) & 0xFFFFFFFF
    steps = np.diff(places, prepend=0)
    opens = words.first[:-1][words.counts > 0]
    steps[opens] = places[opens]
    packed, ends = pack_numbers(steps)
    edges = np.concatenate([[0], ends])[words.first].astype(np.int32)
    # No part holds a space.
    lists = pa.array([b" ".join(parts[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())
    return lists, pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(edges), pa.py_buffer(packed)])


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of documents with their block and part frequencies; the first row of a block holds its parts."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = pc.fill_null(pc.cast(pc.binary_length(batch.column(1)), pa.int64()), 0)
        for block in text_blocks(batch.column(1)):
            parts, places = part_frequencies(block)
            n, own = len(block), slice(block.first_row, block.first_row + len(block))
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[own], sizes[own], pa.array([number] * n, pa.int64()), places,
                pa.ListArray.from_arrays(pa.array([0] + [BUCKETS] * n, pa.int32()), parts),
            ], names=["id", "n_bytes", "block", "places", "parts"])
            number += 1


def _add_up(docs: pa.Table, parts: pa.Table) -> pa.Table:
    """Token counts of a block's documents, from the pieces of its parts."""
    pieces = parts.sort_by("bucket")["pieces"].combine_chunks().flatten().to_numpy().astype(np.int64)
    packed = docs["places"].to_pylist()
    data = np.frombuffer(b"".join(packed), np.uint8)
    edges = np.cumsum([0, *map(len, packed)])
    first = np.concatenate([[0], np.cumsum(data < 128)])[edges]
    reached = np.concatenate([[0], np.cumsum(unpack_numbers(data))])
    places = reached[1:] - np.repeat(reached[first[:-1]], np.diff(first))
    total = np.concatenate([[0], np.cumsum(pieces[places])])[first]
    return pa.table({"id": docs["id"], "n_bytes": docs["n_bytes"], "n_tokens": np.diff(total)})


def token_counts(docs: DataFrame, tokenizer_path: str | None = None, limit: int = 2048,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``tokenizer_path`` names a tokenizers JSON file that drops white space. A null text counts as an
    empty one; repeated rows and null ids are kept; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    definition = read_tokenizer(tokenizer_path or default_tokenizer())

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_table(definition).tokenizer
        for batch in batches:
            lists = [parts.split(b" ") for parts in batch.column(2).to_pylist()]
            distinct = pc.dictionary_encode(pa.array(chain.from_iterable(lists), pa.binary()))
            parts = [part.decode("utf-8", "replace") for part in distinct.dictionary.to_pylist()]
            counts = np.array([len(x.ids) for x in tokenizer.encode_batch_fast(parts, add_special_tokens=False)], np.int32)
            edges = np.concatenate([[0], np.cumsum([len(parts) for parts in lists])])
            pieces = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(counts[distinct.indices.to_numpy()]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pieces], names=["block", "bucket", "pieces"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    counted = T.StructType([
        T.StructField("id", rows.schema["id"].dataType), T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
    ])
    split = T.StructType([
        *counted.fields[:2], T.StructField("block", T.LongType()), T.StructField("places", T.BinaryType()),
        T.StructField("parts", T.ArrayType(T.BinaryType())),
    ])
    blocks = stage(rows.mapInArrow(_split, split), "part_frequencies")
    parts = blocks.select("block", F.posexplode("parts").alias("bucket", "parts")).filter(F.length("parts") > 0)
    # Equal parts of all blocks meet side by side, and are encoded together.
    pieces = parts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        count_pieces, "block long, bucket int, pieces array<int>")
    totals = blocks.drop("parts").groupBy("block").cogroup(pieces.groupBy("block")).applyInArrow(_add_up, counted)
    return totals.select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table, for budgets and context limits."""
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"))
