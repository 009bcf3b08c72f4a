"""Delimited text and Parquet tables: writing results, reading side tables and exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources.text_records import read_records


def write_table(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False,
                partition_by: Sequence[str] = ()) -> None:
    """Writes a result as Parquet or delimited text (with a header), replacing earlier output.

    ``single_file`` coalesces to one task, for small report tables only.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"fmt must be 'csv' or 'parquet', not {fmt!r}")


#: Fields are quoted by double quotes, which are doubled inside; all else stands for itself.
QUOTING = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _values_of(record: str, schema: T.StructType, **options: object) -> Column:
    """The values of a record's text, one column each. As a generator, it parses a record once, whatever a query does with them."""
    return F.inline(F.array(F.from_csv(record, schema.toDDL(), {"multiLine": "true", "lineSep": "\n", **{k: str(v) for k, v in (QUOTING | options).items()}})))


def read_side_table(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True,
                    keep: Sequence[str] | None = None, broken: str | None = None) -> DataFrame:
    """Reads delimited text (covariates, saved counts, exports) with an explicit schema.

    ``keep`` names the columns to return, dropping junk columns such as an exported row index. Values can hold
    line breaks. Large files are read in parts by several tasks. With ``broken``, a record with too few or too many fields, or with
    a value of another type than its column, has its whole text in that column and nulls in all others; the column is null for the rest.
    """
    schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    names = schema.names
    records = read_records(spark, path, header)
    if not broken:
        df = records.select(_values_of("record", schema))
        return df.select(*keep) if keep else df
    schema = T.StructType([*schema.fields, T.StructField(broken, T.StringType())])
    df = records.select(_values_of("record", schema, columnNameOfCorruptRecord=broken))
    df = df.select(*(F.when(F.col(broken).isNull(), F.col(name)).alias(name) for name in names), broken)
    return df.select(*keep, broken) if keep else df


def _sortable(names: Sequence[str]) -> Column:
    """All text columns in one text, which sorts as they do one after another, by code point and with null and empty text first.

    Each ends in character 0. Characters 0 and 1 inside values are written as 1, 2 and 1, 3.
    """
    inside = lambda c: F.replace(F.replace(c, F.lit("\x01"), F.lit("\x01\x03")), F.lit("\x00"), F.lit("\x01\x02"))
    return F.concat_ws("\x00", *(F.coalesce(inside(F.col(name)), F.lit("")) for name in names))


def _values(row: Column, names: Sequence[str]) -> list[Column]:
    """The columns that ``_sortable`` put together; empty text is null."""
    inside = lambda c: F.replace(F.replace(c, F.lit("\x01\x02"), F.lit("\x00")), F.lit("\x01\x03"), F.lit("\x01"))
    return [F.nullif(inside(F.get(row, i)), F.lit("")).alias(name) for i, name in enumerate(names)]


def write_in_order(df: DataFrame, path: str, first: Column) -> None:
    """Writes text columns as delimited files that follow one another by name, replacing earlier files. Empty text becomes null.

    Rows are in order of ``first``, then of their columns from left to right, null first. Each task sorts and writes one
    range of the rows. Where many rows are equal, their position among the input spreads them over several ranges.
    Rows travel as one text each, which takes less room than their columns.
    """
    names = df.columns
    rows = df.select(first.alias("first"), _sortable(names).alias("row"), F.monotonically_increasing_id().alias("place"))
    ordered = rows.orderBy(F.col("first").asc_nulls_first(), "row", "place").select(F.split("row", "\x00").alias("row"))
    # A lone null would be an empty line, which readers pass over.
    ordered.select(*_values(F.col("row"), names)).write.mode("overwrite").options(header=True, quoteAll=len(names) == 1, **QUOTING).csv(path, lineSep="\n")


def read_in_order(spark: SparkSession, path: str, schema: T.StructType, number: str = "line_no") -> DataFrame:
    """The rows of files written by ``write_in_order``, numbered from 1 through all files by name. Empty text is null."""
    rows = read_records(spark, path).select(F.col("record_no").alias(number), _values_of("record", schema))
    return rows.select(number, *(F.nullif(name, F.lit("")).alias(name) for name in schema.names))
