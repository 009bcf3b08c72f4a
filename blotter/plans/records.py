"""Record-level jobs: typed ingest, repeated and revised records, and distribution summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import parse as P
from blotter.operators.quantiles import counted_quantiles, value_counts
from blotter.schema import COMPLAINT_COLUMNS
from blotter.session import output_path, stage
from blotter.sources.complaints import RAW_SCHEMA, complaints, is_header_row
from blotter.sources.sinks import read_in_order, read_side_table, write_in_order

INTEGER_COLUMNS = ["cmplnt_num", "ky_cd", "pd_cd", "addr_pct_cd", "x_coord_cd", "y_coord_cd"]
DECIMAL_COLUMNS = ["latitude", "longitude"]
DATE_COLUMNS = ["cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt"]
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def mdy_date(c) -> F.Column:
    """Date of MM/DD/YYYY text (month and day of 1-2 digits) that forms a real day, else NULL."""
    c = P.col_of(c)
    return F.when(c.rlike(MDY_PATTERN), P.split_real_date(c))


def typed_complaints(df: DataFrame, *more: F.Column) -> DataFrame:
    """Raw text rows with ids, codes and coordinates as numbers and dates as dates.

    Times stay text (hour 24 occurs); other text is kept byte for byte, empty strings as NULL. ``more``
    are further columns to put first.
    """
    cols = []
    for c in COMPLAINT_COLUMNS:
        if c in INTEGER_COLUMNS:
            cols.append(P.to_long(c).alias(c))
        elif c in DECIMAL_COLUMNS:
            cols.append(P.to_double(c).alias(c))
        elif c in DATE_COLUMNS:
            cols.append(mdy_date(c).alias(c))
        else:
            cols.append(P.blank_to_null(c).alias(c))
    return df.select(*more, *cols)


def ingest_complaints(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reads the raw export, drops repeated headers, types every column and writes the typed table
    partitioned by report year. Each run replaces the whole table, so it holds the rows of its own input.

    Rows are first dealt by year into tasks of even size, as each task sorts its rows to write them.
    """
    target = out_dir or output_path(spark, "complaints_typed")
    typed = typed_complaints(complaints(spark, data_dir)).withColumn("report_year", F.year("rpt_dt"))
    (
        typed.hint("rebalance", "report_year").write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("report_year")
        .parquet(target)
    )
    return spark.read.parquet(target).select(*COMPLAINT_COLUMNS)


def _content() -> F.Column:
    """128 bits that tell the versions of one id apart: two hashes of all columns, in either order.

    Hashes pass over NULL, so which columns have none is hashed too.
    """
    missing = F.concat(*(F.when(F.col(c).isNull(), "-").otherwise("+") for c in COMPLAINT_COLUMNS))
    return F.struct(F.xxhash64(missing, *COMPLAINT_COLUMNS).alias("one"), F.xxhash64(*reversed(COMPLAINT_COLUMNS), missing).alias("two"))


def _with_id(df: DataFrame) -> DataFrame:
    return df.filter(P.blank_to_null("cmplnt_num").isNotNull())


def _versions(df: DataFrame) -> DataFrame:
    """Distinct whole rows per non-blank id with how often each occurs (NULLs compare equal).

    Rows travel once, to the place of their id, where later groups by id find them too.
    """
    others = [c for c in COMPLAINT_COLUMNS if c != "cmplnt_num"]
    each = _with_id(df).repartition("cmplnt_num").groupBy("cmplnt_num", _content().alias("_content")).agg(
        F.first(F.struct(*others)).alias("_row"), F.count(F.lit(1)).alias("_rows"))
    return each.select("cmplnt_num", "_row.*", "_rows")


def complaint_id_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on two or more rows, with their row count and number of distinct versions."""
    versions = _with_id(complaints(spark, data_dir)).groupBy("cmplnt_num", _content().alias("_content")).agg(F.count(F.lit(1)).alias("_rows"))
    per_id = versions.groupBy("cmplnt_num").agg(
        F.sum("_rows").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_versions")
    )
    return per_id.filter(F.col("n_rows") >= 2)


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per id: the version with the latest report date (unparseable dates are oldest).

    Versions of equal date are ordered by their values, so a rerun picks the same one.
    """
    newest = F.max(F.struct(mdy_date("rpt_dt").alias("_reported"), F.struct(*COMPLAINT_COLUMNS).alias("row")))
    per_id = versions.groupBy("cmplnt_num").agg(newest["row"].alias("_latest"), F.count(F.lit(1)).cast("long").alias("n_versions"))
    return per_id.select("_latest.*", "n_versions")


def _by_report_date() -> F.Column:
    return F.struct("rpt_dt", *(c for c in COMPLAINT_COLUMNS if c != "rpt_dt"))


def _newest_typed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.max(_by_report_date()).alias("_row"))


def current_complaints(spark: SparkSession, path: str) -> DataFrame:
    """Current rows of a table that ``upsert_complaints`` keeps: the latest version of each id."""
    return _newest_typed(spark.read.parquet(path)).select("id", "_row.*").select("id", *COMPLAINT_COLUMNS)


def upsert_complaints(raw: DataFrame, path: str) -> None:
    """Merges raw rows, typed, into the table at ``path`` by id; the later report date wins.

    Only rows that are new or newer than the table's are appended, and readers take the latest of each id,
    so a merge rewrites nothing and repeating it adds nothing. ``id`` is the id's exact text, as some are no
    numbers; rows without one are left out.
    """
    _merge(_newest_typed(_typed_by_id(raw)), path)


def _typed_by_id(raw: DataFrame) -> DataFrame:
    return typed_complaints(raw, P.blank_to_null("cmplnt_num").alias("id")).filter("id IS NOT NULL")


def _merge(new: DataFrame, path: str) -> None:
    """Appends those of ``new`` (``id``, ``_row``; each id once) that the table at ``path`` lacks or has an older version of."""
    spark = new.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        known = _newest_typed(spark.read.parquet(path)).withColumnRenamed("_row", "_known")
        new = new.join(known, "id", "left").filter("_known IS NULL OR _row > _known").drop("_known")
        new = stage(new, "changed_complaints")
    new.select("id", "_row.*").select("id", *COMPLAINT_COLUMNS).write.mode("append").parquet(path)


def complaint_latest_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merges repeated and revised records into one current row per complaint id.

    The current rows are merged by id into the typed table of all complaints loaded so far.
    """
    latest = stage(latest_versions(_versions(complaints(spark, data_dir))), "latest_versions")
    _merge(_typed_by_id(latest).select("id", _by_report_date().alias("_row")), out_dir or output_path(spark, "complaints_current"))
    return latest.select("cmplnt_num", "rpt_dt", "n_versions")


def describe_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of the parsed coordinate columns."""
    names = ["latitude", "longitude", "x_coord_cd", "y_coord_cd"]
    df = complaints(spark, data_dir)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), P.to_double(c).alias("value")) for c in names
    ])).alias("s")).select("s.*")
    counts = value_counts(long, "column_name", "value")
    mean = F.sum(F.col("v") * F.col("c")) / F.sum("c")
    means = counts.groupBy("g").agg(mean.alias("mean"))
    squares = F.sum(F.col("c") * (F.col("v") - F.col("mean")) ** 2)
    moments = counts.join(means, "g").groupBy(F.col("g").alias("column_name")).agg(
        F.sum("c").alias("count"), F.first("mean").alias("mean"), F.sqrt(F.try_divide(squares, F.sum("c") - 1)).alias("sd"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    )
    q = counted_quantiles(counts, "column_name", [0.25, 0.5, 0.75])
    wide = q.groupBy("column_name").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("q"))
    wide = wide.select("column_name", F.col("`0.25`").alias("q25"), F.col("`0.5`").alias("median"),
                       F.col("`0.75`").alias("q75"))
    out = moments.join(wide, "column_name", "left")
    return out.select("column_name", "count", "mean", "sd", "min", "q25", "median", "q75", "max")


def ordered_complaint_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publishes all complaints as delimited text files in order of report date, and reads them back in order."""
    target = out_dir or output_path(spark, "complaints_by_report_date")
    write_in_order(complaints(spark, data_dir).select(*COMPLAINT_COLUMNS), target, mdy_date("rpt_dt"))
    return read_in_order(spark, target, RAW_SCHEMA)


def import_complaint_files(spark: SparkSession, path: str) -> DataFrame:
    """Complaints from comma-separated files; records without 24 fields are whole in ``broken_record``. Repeated header lines go."""
    rows = read_side_table(spark, path, RAW_SCHEMA, broken="broken_record")
    return rows.filter(~is_header_row(COMPLAINT_COLUMNS))


def approx_distinct_points_by_precinct(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct point texts per precinct (HyperLogLog++, relative error ``rsd``)."""
    df = complaints(spark, data_dir)
    return df.groupBy(P.blank_to_null("addr_pct_cd").alias("precinct")).agg(
        F.approx_count_distinct(P.blank_to_null("lat_lon"), rsd).cast("long").alias("approx_points")
    )


def approx_report_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of report delay in days per borough; n is exact."""
    df = complaints(spark, data_dir)
    delay = F.datediff(mdy_date("rpt_dt"), mdy_date("cmplnt_fr_dt"))
    rows = df.select(P.blank_to_null("boro_nm").alias("borough"), delay.alias("delay")).filter(
        F.col("delay").isNotNull()
    )
    q = F.percentile_approx("delay", [0.25, 0.5, 0.75, 0.99], accuracy)
    out = rows.groupBy("borough").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
    return out.select(
        "borough", "n", *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(["q25", "q50", "q75", "q99"])]
    )
