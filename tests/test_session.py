from pyspark.sql import functions as F

from blotter.session import output_root, stage


def test_stage_writes_once_and_reads_back(spark):
    df = spark.range(100).withColumn("sq", F.col("id") * F.col("id"))
    staged = stage(df, "squares")
    assert sorted(tuple(r) for r in staged.collect()) == sorted(tuple(r) for r in df.collect())
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "Range" not in plan  # the lineage is cut: the staged table is read, not recomputed


def test_output_root_prefers_session_setting(spark, scratch_dir):
    spark.conf.set("blotter.output.dir", f"{scratch_dir}/out/")
    try:
        assert output_root(spark) == f"{scratch_dir}/out"
    finally:
        spark.conf.unset("blotter.output.dir")
    assert output_root(spark).endswith("/blotter")
