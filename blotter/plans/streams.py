"""Named streaming reports: each runs its stream over the files available now and returns the table.

Checkpoints and tables live under the output root, keyed by the source folder, so running a report
again resumes from its checkpoint and never counts a file twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from blotter.session import output_path
from blotter.streaming.jobs import run_borough_day_counts, run_quarantine


# The complaint table inside a data folder: single export files, or folders of part files.
EXPORT_FILES = "complaints*.parquet"


def _root(spark: SparkSession, name: str, data_dir: str) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, f"streams/{name}/{key}")


def streaming_borough_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running complaint counts per borough and report date as export files arrive."""
    root = _root(spark, "borough_day_counts", data_dir)
    return run_borough_day_counts(
        spark, f"{data_dir.rstrip('/')}/{EXPORT_FILES}", f"{root}/table", f"{root}/checkpoint"
    )


def streaming_invalid_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an invalid id, start date or report date, routed to quarantine as files arrive."""
    root = _root(spark, "quarantine", data_dir)
    return run_quarantine(
        spark, f"{data_dir.rstrip('/')}/{EXPORT_FILES}", f"{root}/valid", f"{root}/quarantine", f"{root}/checkpoint"
    )
