"""Incremental jobs over complaint export files, with Structured Streaming.

Both jobs read new export files as they land, keep their progress in a checkpoint folder and
write each micro-batch under its batch id, so a restart after a failure replays a batch into the
same folder instead of appending it twice.

Tables written per batch form a merge-on-read log: readers take, per key, the row from the highest
batch id (``read_upserted``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions import verdicts as V
from blotter.plans.records import mdy_date, typed_complaints
from blotter.sources.complaints import RAW_SCHEMA, drop_header_rows
from blotter.schema import VALID


def raw_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files: int = 1000,
               file_pattern: str | None = None) -> DataFrame:
    """Raw complaint rows from export files arriving in the folder ``path``, repeated headers dropped.

    ``file_pattern`` (a glob on file names) picks the export files when the folder holds others.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", max_files)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    return drop_header_rows(reader.format(fmt).load(path))


def _write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_upserted(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current table of an upsert log: per key, the row of the highest batch id."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, "_row.*")


def borough_day_counts_stream(source: DataFrame) -> DataFrame:
    """Running complaint counts per borough and report date.

    State holds one row per (borough, report date), so it is bounded by the calendar, not by the
    number of complaints. No watermark: late files must still count.
    """
    return source.groupBy(
        F.nullif(F.col("boro_nm"), F.lit("")).alias("borough"), mdy_date("rpt_dt").alias("report_date")
    ).agg(F.count(F.lit(1)).cast("long").alias("n"))


def run_borough_day_counts(spark: SparkSession, source_path: str, table_path: str, checkpoint: str,
                           fmt: str = "parquet", file_pattern: str | None = None) -> DataFrame:
    """Processes every file available now, upserting changed counts; returns the current table."""
    counts = borough_day_counts_stream(raw_stream(spark, source_path, fmt, file_pattern=file_pattern))
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: _write_batch(df, bid, table_path))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_upserted(spark, table_path, ["borough", "report_date"])


def quarantine_reason() -> F.Column:
    """Comma-joined names of the failing columns among id, start date and report date; NULL if none."""
    occ, rep = presets.OCCURRENCE_YEARS, presets.REPORT_YEARS
    checks = [
        ("cmplnt_num", V.check_id("cmplnt_num")),
        ("cmplnt_fr_dt", V.check_date("cmplnt_fr_dt", *occ)),
        ("rpt_dt", V.check_date("rpt_dt", *rep)),
    ]
    failing = F.array(*[F.when(v != F.lit(VALID), F.lit(name)) for name, v in checks])
    joined = F.array_join(F.filter(failing, lambda x: x.isNotNull()), ",")
    return F.nullif(joined, F.lit(""))


def run_quarantine(spark: SparkSession, source_path: str, valid_path: str, quarantine_path: str,
                   checkpoint: str, fmt: str = "parquet", file_pattern: str | None = None) -> DataFrame:
    """Routes rows with an invalid id, start date or report date to a quarantine table with the
    reason, and valid rows to the typed table; returns the quarantine table."""
    rows = raw_stream(spark, source_path, fmt, file_pattern=file_pattern).withColumn("reason", quarantine_reason())

    def route(batch: DataFrame, batch_id: int) -> None:
        bad = batch.filter(F.col("reason").isNotNull()).select("cmplnt_num", "cmplnt_fr_dt", "rpt_dt", "reason")
        good = typed_complaints(batch.filter(F.col("reason").isNull()))
        _write_batch(bad, batch_id, quarantine_path)
        _write_batch(good, batch_id, valid_path)

    query = (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(route)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(quarantine_path).drop("batch_id")
