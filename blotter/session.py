"""Session settings the jobs read, checkpoint folder and output folder, and the package's own code in Python workers."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "blotter.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir() or value
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; when none is named, a folder under the output root.

    Raises RuntimeError on a cluster that names neither a checkpoint folder nor ``blotter.output.dir``,
    as the default warehouse folder may be one that other machines cannot see.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    if not re.match(r"local(\[|$)", spark.sparkContext.master) and not spark.conf.get(OUTPUT_DIR_KEY, None):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    folder = f"{output_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Folder for tables the reports write: ``blotter.output.dir``, else the SQL warehouse."""
    value = spark.conf.get(OUTPUT_DIR_KEY, None)
    if value:
        return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/blotter"


def output_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes a small intermediate table once and reads it back.

    Reports that join one aggregate several times would otherwise recompute it (and rescan the
    facts) for every reference. The table goes to a new folder in the shared checkpoint folder, which
    also cuts the lineage: a lost executor re-reads it instead of recomputing it. The folder goes when
    the application ends.
    """
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{root}/staged/{name}-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    df.write.parquet(path)
    return spark.read.parquet(path)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Adds the package to the session's Python files, once per application.

    Code that runs in workers then keeps module-level caches between tasks, which functions sent by
    value cannot.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    if os.path.isdir(package):
        target = os.path.join(tempfile.mkdtemp(prefix="package-"), os.path.basename(package))
        context.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package)))
    _shipped.add(context.applicationId)
