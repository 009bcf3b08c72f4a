"""Records of comma-separated files, read in parts so that one large file keeps many tasks busy.

Quoted values can hold line breaks, so whether a part of a file starts inside such a value depends on all text before it.
A first pass finds how each part ends, both if it starts inside a quoted value and if it does not. These few rows, one
for each part, tell how every part starts. A second pass then joins the lines of each record. Records that
reach over the end of a part come in pieces, and only those are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import ship_package

#: The rest of a quoted value, to its closing quote; quotes are doubled inside.
_QUOTED = rb'[^"]*+(?:""[^"]*+)*+"'
#: Only a quote at the start of a value opens it; elsewhere it stands for itself.
_VALUES = rb'[^"]*+(?:(?:(?<![^,])"' + _QUOTED + rb'|(?<=[^,])")[^"]*+)*+'
#: Whether a line ends its record, if it starts outside and if it starts inside a quoted value.
_ENDS_RECORD = re.compile(_VALUES).fullmatch, re.compile(_QUOTED + _VALUES).fullmatch


class _Part(NamedTuple):
    index: int
    inside: bool  # starts inside a quoted value
    reaches: bool  # its last record goes on in the next part
    records: int  # that start before this part, in all files
    header: int  # the record, from 1, that is the header line of its file, or 0
    headers: int  # header lines so far, its own file's among them


def _lines_by_part(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[list[bytes]]]]:
    """Each part with its lines, in lists of limited length."""
    def runs() -> Iterator[tuple[str, list[bytes]]]:
        for batch in batches:
            parts, start = pc.run_end_encode(batch.column(0)), 0
            for part, end in zip(parts.values.to_pylist(), parts.run_ends.to_pylist()):
                yield part, batch.column(1).slice(start, end - start).to_pylist()
                start = end

    for part, lines in groupby(runs(), itemgetter(0)):
        yield part, map(itemgetter(1), lines)


def _part_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many records start in a part and whether it ends inside a quoted value, for either way to start."""
    for part, runs in _lines_by_part(batches):
        inside, other = False, True
        records = [0, 0]
        for lines in runs:
            for line in lines:
                if line:
                    records[0] += not inside
                    records[1] += not other
                same = inside == other
                inside = not _ENDS_RECORD[inside](line)
                other = inside if same else not _ENDS_RECORD[other](line)
        yield pa.RecordBatch.from_pylist([{"part": part, "records": records, "inside": [inside, other]}])


def _part_starts(ends: list[tuple[str, list[int], list[bool]]], header: bool) -> dict[str, _Part]:
    """How each part starts, from the ends of those before it."""
    parts: dict[str, _Part] = {}
    file = last = None
    inside, records, first, headers = False, 0, 0, 0
    for part, started, ends_inside in sorted(ends):
        if part[:-20] != file:
            file, inside = part[:-20], False
            first, headers = (records + 1, headers + 1) if header else (0, 0)
        elif inside:
            parts[last] = parts[last]._replace(reaches=True)
        parts[part] = _Part(len(parts), inside, False, records, first, headers)
        records += started[inside]
        inside, last = ends_inside[inside], part
    return parts


def _part_records(parts: dict[str, _Part], batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each part. Those that lie in several parts come in pieces, which bear the index of their part."""
    for name, runs in _lines_by_part(batches):
        part = parts[name]
        inside, record = part.inside, part.records
        piece = part.index if inside else None
        held: list[bytes] = []
        for lines in runs:
            found = []
            for line in lines:
                if inside:
                    held.append(line)
                    if _ENDS_RECORD[True](line):
                        found.append((record, piece, b"\n".join(held)))
                        inside, held, piece = False, [], None
                elif line:
                    record += 1
                    if _ENDS_RECORD[False](line):
                        found.append((record, None, line))
                    else:
                        inside, held = True, [line]
            yield _batch(found, part)
        if held:
            yield _batch([(record, part.index if part.reaches else piece, b"\n".join(held))], part)


def _batch(found: list[tuple[int, int | None, bytes]], part: _Part) -> pa.RecordBatch:
    kept = [(record - part.headers, piece, text) for record, piece, text in found if record != part.header]
    columns = zip(*kept) if kept else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary()))], names=["record_no", "piece", "record"])


def read_records(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The text of each record of comma-separated files (``record``) and its place from 1 through all files by name (``record_no``).

    Values are quoted by double quotes, which are doubled inside. Empty lines between records are passed over, as is the
    first record of each file with ``header``.
    """
    ship_package(spark)
    # The start has 19 digits, so that parts sort by file and place.
    part = F.format_string("%s %019d", "_metadata.file_path", "_metadata.file_block_start")
    lines = spark.read.text(path, lineSep="\n").select(part.alias("part"), F.col("value").cast("binary").alias("line"))
    ends = lines.mapInArrow(_part_ends, "part string, records array<long>, inside array<boolean>").collect()
    parts = _part_starts([tuple(row) for row in ends], header)
    pieces_of = lambda df: df.mapInArrow(partial(_part_records, parts), "record_no long, piece int, record binary")
    records = pieces_of(lines).filter("piece IS NULL").select("record_no", F.col("record").cast("string"))
    shared = [name for name, p in parts.items() if p.inside or p.reaches]
    if not shared:
        return records
    pieces = pieces_of(lines.filter(F.col("part").isin(shared))).filter("piece IS NOT NULL").groupBy("record_no").agg(
        F.array_sort(F.collect_list(F.struct("piece", F.col("record").cast("string").alias("text")))).alias("pieces"))
    return records.union(pieces.select("record_no", F.array_join("pieces.text", "\n")))
