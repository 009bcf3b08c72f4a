import shutil

from pyspark.sql import functions as F

from blotter.sources.complaints import complaints
from blotter.streaming.jobs import run_borough_day_counts, run_quarantine


def _batch_counts(df):
    from blotter.plans.records import mdy_date

    return sorted(
        (tuple(r) for r in df.groupBy(F.nullif("boro_nm", F.lit("")).alias("b"), mdy_date("rpt_dt").alias("d"))
         .count().collect()),
        key=repr,
    )


def test_stream_restarts_without_recounting(spark, odd, scratch_dir):
    rows = complaints(spark, odd)
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    land = f"{scratch_dir}/landing"
    first.write.parquet(f"{land}/part1")
    src = f"{scratch_dir}/src"
    import glob
    import os

    os.makedirs(src)
    for i, f in enumerate(sorted(glob.glob(f"{land}/part1/*.parquet"))):
        shutil.copy(f, f"{src}/complaints_{i:03d}.parquet")
    out, ck = f"{scratch_dir}/table", f"{scratch_dir}/ck"
    run_borough_day_counts(spark, src, out, ck, file_pattern="complaints_*.parquet")
    second.write.parquet(f"{land}/part2")
    for i, f in enumerate(sorted(glob.glob(f"{land}/part2/*.parquet"))):
        shutil.copy(f, f"{src}/complaints_1{i:03d}.parquet")
    table = run_borough_day_counts(spark, src, out, ck, file_pattern="complaints_*.parquet")
    table = run_borough_day_counts(spark, src, out, ck, file_pattern="complaints_*.parquet")
    got = sorted(((r.borough, r.report_date, r.n) for r in table.collect()), key=repr)
    assert got == _batch_counts(rows)


def test_quarantine_matches_verdicts(spark, odd, scratch_dir):
    from blotter.plans.validation import date_verdicts, id_verdicts

    src = f"{scratch_dir}/src"
    complaints(spark, odd).write.parquet(src)
    q = run_quarantine(spark, src, f"{scratch_dir}/valid", f"{scratch_dir}/q", f"{scratch_dir}/ck")
    again = run_quarantine(spark, src, f"{scratch_dir}/valid", f"{scratch_dir}/q", f"{scratch_dir}/ck")
    bad_ids = id_verdicts(spark, odd).filter(F.col("verdict") != "VALID").count()
    assert q.filter(F.col("reason").contains("cmplnt_num")).count() == bad_ids
    bad_rpt = date_verdicts(spark, odd).filter((F.col("column_name") == "rpt_dt") & (F.col("verdict") != "VALID")).count()
    assert again.filter(F.col("reason").contains("rpt_dt")).count() == bad_rpt
    valid = spark.read.parquet(f"{scratch_dir}/valid").count()
    assert valid + again.count() == complaints(spark, odd).count()
