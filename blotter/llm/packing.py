"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into pieces. Pieces are dealt to partitions, and each packs
its share by best-fit decreasing. Lower bounds from dual feasible functions show which partitions
use as few sequences as any packing could. Partitions with a gap put the contents of their unfilled
sequences back, the others only that of their emptiest one; these pieces are dealt anew to fewer
partitions, until one partition holds what is left or dealing no longer helps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.pieces import default_tokenizer, encode_texts, piece_table, read_tokenizer
from blotter.llm.words import text_blocks
from blotter.llm.workers import ship_package
from blotter.session import stage

SEQUENCE_TOKENS = 4096
END_ID = 1
#: What one partition packs at most, in full sequences and in pieces.
PARTITION_SEQUENCES = 8192
PARTITION_PIECES = 500_000


def cut_pieces(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS,
               end_id: int = END_ID, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity`` ids.

    Each document's ids end with ``end_id``; a null or empty text has only that. Columns: the
    document's id, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit numbers). Only a document's last piece may be shorter.
    Repeated rows and null ids are kept; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    definition = read_tokenizer(tokenizer_path or default_tokenizer())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(definition)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, bounds = encode_texts(block, table)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                counts = -(-sizes // capacity)
                row = np.repeat(np.arange(len(block)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                edges = np.append(bounds[row] + start, len(ids)).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row + block.first_row)), pa.array(piece.astype(np.int32)),
                    pa.array(start), pa.array(length),
                    pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(edges), pa.py_buffer(ids)]),
                ], names=["id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([
        T.StructField("id", rows.schema["id"].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ])
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that any packing of ``lengths`` needs.

    The largest bound over two families of dual feasible functions: one raises lengths above
    ``capacity - t`` to a full sequence and drops those below ``t``; the other rounds lengths to
    multiples of ``capacity / k``.
    """
    if not len(lengths):
        return 0
    n = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    count, tokens = np.cumsum(n), np.cumsum(n * sizes)
    t = np.arange(1, capacity // 2 + 1)
    best = int((capacity * (count[-1] - count[capacity - t]) + tokens[capacity - t] - tokens[t - 1]).max())
    bounds = [-(-best // capacity)]
    for k in range(1, 32):
        scaled = (k + 1) * sizes
        exact = scaled % capacity == 0
        bounds.append(-(-int((n * np.where(exact, k * sizes, scaled // capacity * capacity)).sum()) // (k * capacity)))
    return max(bounds)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there; longest pieces first, each in the fullest sequence that takes it."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, used
            used += 1
        sequence[i], offset[i] = target, capacity - room
        left = room - length
        if left:
            open_by_room[left].append(target)
            rooms |= 1 << left
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, partition_sequences: int = PARTITION_SEQUENCES,
         partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """Places pieces in as few sequences as it can.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and any other columns but ``sequence_id`` and
    ``offset``, which are added: the sequence of the piece and its place there, without gaps from 0.
    No piece is cut or left out. An empty table gives an empty one.
    """
    ship_package(pieces.sparkSession)
    held = stage(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row", ignore_index=True)
        lengths = group["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(sequence, lengths).astype(np.int64)
        if len(filled) > fewest_sequences(lengths, capacity):
            loose = filled < capacity
        else:
            loose = np.arange(len(filled)) == filled.argmin()
        names = group["_part"].to_numpy() + sequence
        return pd.DataFrame({"_row": group["_row"], "length": lengths, "sequence_id": names, "offset": offset,
                             "_loose": loose[sequence]})

    waiting, done, base, before = held.select("_row", "length"), [], 0, None
    while True:
        n, tokens = waiting.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        parts = max(1, -(-tokens // (capacity * partition_sequences)), -(-n // partition_pieces))
        # Sequence numbers of different partitions and dealings do not meet: a partition has at most n.
        part = F.pmod(F.xxhash64("_row", F.lit(len(done))), F.lit(parts)) * (n + 1) + base
        placed = stage(
            waiting.withColumn("_part", part).groupBy("_part").applyInPandas(
                place, "_row long, length long, sequence_id long, offset long, _loose boolean"),
            "placed",
        )
        base += parts * (n + 1)
        if parts == 1 or (before is not None and n > before // 2):
            done.append(placed)
            break
        done.append(placed.filter(~F.col("_loose")))
        waiting, before = placed.filter("_loose").select("_row", "length"), n
    places = done[0]
    for more in done[1:]:
        places = places.unionByName(more)
    return held.join(places.select("_row", "sequence_id", "offset"), "_row").drop("_row")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all pieces of the ``documents`` table, each with a checksum of its ids."""
    pieces = cut_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
