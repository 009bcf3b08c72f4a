"""Physical-plan properties: no Cartesian products, no Python over fact rows, partial aggregation."""

import pytest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_assignment_has_no_cartesian_join(spark, sf001):
    from blotter.plans.geo import zone_assignment

    plan = _plan(zone_assignment(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["borough_level_counts", "joint_datetime_counts", "level_weekday_dst_hour_counts"])
def test_count_plans_stay_in_the_jvm_with_partial_aggregation(spark, sf001, name):
    from blotter.plans import counts

    plan = _plan(getattr(counts, name)(spark, sf001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_count" in plan


def test_t_test_python_runs_on_aggregated_rows_only(spark, sf001):
    from blotter.plans.cohorts import paired_t_tests

    plan = _plan(paired_t_tests(spark, sf001))
    python_at = plan.find("ArrowEvalPython")
    assert python_at >= 0
    # The Python step sits above the aggregate of the t test, not beside the complaint scan.
    assert "HashAggregate" in plan[python_at:]
    assert "complaints.parquet" not in plan


def test_profile_reads_the_complaints_once(spark, sf001):
    from blotter.plans.validation import column_profile

    plan = _plan(column_profile(spark, sf001))
    # Header-line positions come from a staged table, so the plan scans the export once.
    assert plan.count("complaints.parquet") == 1


def test_count_scan_reads_only_needed_columns(spark, sf001):
    from blotter.plans.counts import borough_level_counts

    plan = borough_level_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.split("\n") if "complaints.parquet" in line]
    main = [line for line in schemas if "cmplnt_fr_tm" not in line]
    assert main, "the row scan should not read every column"
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_parquet_header_lines_removed_by_position(spark, scratch_dir):
    from blotter.schema import COMPLAINT_COLUMNS
    from blotter.sources.complaints import read_raw

    header = tuple(COMPLAINT_COLUMNS)
    data = tuple("x" for _ in COMPLAINT_COLUMNS)
    # Made-up rows: a header line, two identical data rows, and a row that only starts like a header.
    partial = ("cmplnt_num",) + tuple("y" for _ in COMPLAINT_COLUMNS[1:])
    rows = [data, header, data, partial, header]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COMPLAINT_COLUMNS)).coalesce(1).write.parquet(
        f"{scratch_dir}/c.parquet")
    out = read_raw(spark, f"{scratch_dir}/c.parquet")
    assert out.count() == 3
    assert out.filter("cmplnt_num = 'cmplnt_num'").count() == 1
