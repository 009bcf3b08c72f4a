"""Reading raw complaint exports.

Raw exports carry every field as text. Files that were concatenated repeat their header line
in the middle of the data, so a row whose every value equals its own column name is dropped
wherever it occurs. All other rows, including exact repeats, are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.session import stage
from blotter.schema import COMPLAINT_COLUMNS

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in COMPLAINT_COLUMNS])


def is_header_row(columns: list[str]) -> Column:
    """True for a row whose every value equals its column name; never NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(c)) for c in columns])


def drop_header_rows(df: DataFrame) -> DataFrame:
    return df.filter(~is_header_row(df.columns))


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw complaint rows as 24 text columns, repeated headers removed.

    ``fmt`` is ``parquet`` for staged exports or ``csv`` for the quoted text export; CSV is read
    with an explicit all-text schema, so nothing is inferred.

    For Parquet, header rows are located by a separate filtered scan and removed with an anti-join
    on their file position (``_metadata.file_path``, ``_metadata.row_index``). The equality filters
    reach the Parquet reader, whose statistics skip every row group without a header line (lowercase
    names sort after the stored values), and the main scan then reads only the columns a report
    uses. They are few, so their join needs no shuffle of the rows.
    """
    if fmt == "csv":
        df = (
            spark.read.schema(RAW_SCHEMA)
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", False)
            .csv(path)
        )
        return drop_header_rows(df.select(*COMPLAINT_COLUMNS))
    base = spark.read.parquet(path).select(
        *COMPLAINT_COLUMNS,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    # Written first, so the planner knows how small the table is.
    headers = stage(base.filter(is_header_row(COMPLAINT_COLUMNS)).select("_file", "_row"), "header_lines")
    return base.join(headers, ["_file", "_row"], "left_anti").drop("_file", "_row")


def complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``complaints`` table of a data folder, repeated headers removed."""
    return read_raw(spark, f"{data_dir.rstrip('/')}/complaints.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A side table of a data folder by name."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
