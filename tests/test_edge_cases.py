"""Cases at the edges of the reports: odd dates, flat statistics, long chains and partitioned inputs."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.functions.parse import dst_flag
from blotter.operators import quantiles
from blotter.operators.quantiles import exact_quantiles
from blotter.operators.spatial import connected_components, global_moran, local_moran
from blotter.operators.stats import linear_fit
from blotter.plans.records import ingest_complaints
from blotter.plans.streams import streaming_borough_day_counts


def test_daylight_flag_of_old_and_new_dates(spark):
    days = {"1008-07-01": 0, "1883-11-01": 0, "1970-01-15": 0, "1970-07-15": 1, "2015-03-08": 0, "2015-03-09": 1, "2015-11-01": 1,
            "2015-11-02": 0}
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "d date")
    found = df.select(F.col("d").cast("string"), dst_flag("d", "America/New_York", -300)).collect()
    assert dict(map(tuple, found)) == days


def test_long_chain_is_one_component(spark):
    nodes = spark.range(700).select(F.lit("postal").alias("zoning"), F.col("id").alias("node"))
    edges = nodes.filter("node > 0").select("zoning", F.col("node").alias("src"), (F.col("node") - 1).alias("dst"))
    assert {r.label for r in connected_components(nodes, edges).collect()} == {0}


def test_fit_of_an_exact_line_and_a_constant(spark):
    df = spark.createDataFrame([("line", float(x), 2.0 * x + 1) for x in range(5)] + [("flat", 3.0, float(y)) for y in range(4)],
                               "g string, x double, y double")
    found = {r.g: r for r in linear_fit(df, "y", "x", ["g"]).collect()}
    assert found["line"].slope == 2 and found["line"].t_slope is None
    assert found["flat"].slope is None and found["flat"].n == 4


def test_equal_totals_have_no_moran_statistic(spark):
    units = spark.createDataFrame([("postal", k, 5.0) for k in range(3)], "zoning string, feature_no int, total double")
    weights = spark.createDataFrame([("postal", a, b, 1.0) for a, b in ((0, 1), (1, 0), (1, 2), (2, 1))],
                                    "zoning string, src int, dst int, w double")
    assert [r.moran_i for r in global_moran(units, weights, "total").collect()] == [None]
    assert {r.local_i for r in local_moran(units, weights, "total").collect()} == {None}


def test_quantiles_do_not_depend_on_exchange_reuse(spark):
    df = spark.range(200_001).select(F.lit("a").alias("g"), (F.col("id") / 2).alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert {r.p: r.q for r in found} == {0.25: 25_000.0, 0.5: 50_000.0, 0.75: 75_000.0}


def test_ingest_holds_its_own_input_only(spark, odd, scratch_dir):
    complaints = spark.read.parquet(f"{odd}/complaints.parquet")
    first, second, target = f"{scratch_dir}/one", f"{scratch_dir}/two", f"{scratch_dir}/typed"
    complaints.limit(500).write.parquet(f"{first}/complaints.parquet")
    complaints.filter("rpt_dt LIKE '%2010'").limit(20).write.parquet(f"{second}/complaints.parquet")
    ingest_complaints(spark, first, target)
    for _ in range(2):
        assert ingest_complaints(spark, second, target).count() == 20


def test_stream_reads_a_folder_of_part_files(spark, odd, scratch_dir):
    complaints = spark.read.parquet(f"{odd}/complaints.parquet").limit(900)
    complaints.repartition(3).write.parquet(f"{scratch_dir}/complaints.parquet")
    written = spark.read.parquet(f"{scratch_dir}/complaints.parquet")
    headers = written.filter("cmplnt_num = 'cmplnt_num'").count()
    assert streaming_borough_day_counts(spark, scratch_dir).agg(F.sum("n")).first()[0] == written.count() - headers


def test_quantiles_narrow_down_to_the_rank(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "ORDERED_VALUES", 3)
    monkeypatch.setattr(quantiles, "BUCKETS", 4)
    rng = np.random.default_rng(5)
    groups = {"spread": np.append(rng.normal(size=300), [1e308, -1e308, 1e-300]), "equal": np.full(50, 2.5), "few": np.array([3.0, 1.0]),
              "copies": np.append(np.repeat(7.0, 200), np.arange(90.0))}
    df = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values] + [("none", None)], "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 0.99]
    found = {(r.g, r.p): r.q for r in quantiles.exact_quantiles(df, "g", "v", probs).collect()}
    assert len(found) == len(groups) * len(probs)
    for (g, p), q in found.items():
        assert q == pytest.approx(np.quantile(groups[g], p), rel=1e-12, abs=1e-12)
