"""Plan shapes the jobs rely on: pruned and filtered scans, JVM-only expressions, no
cross joins, and aggregations (not windows over raw rows) where groups may be hot."""

from __future__ import annotations

import re

import pytest

from feedgate import jobs, store_jobs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["scan_feed", "new_records", "flag_existing", "dedupe_within_batch",
                                  "store_internal_duplicates", "landing_validation", "approx_distinct_keys_per_day",
                                  "approx_top_callers", "count_records", "duplicate_report"])
def test_no_python_and_no_cross_joins(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_scan_reads_only_needed_columns_and_pushes_the_name_filter(spark, sf001):
    plan = plan_of(jobs.scan_feed(spark, sf001))
    assert "ReadSchema: struct<file_id:bigint,line_no:int,line:string>" in plan
    assert "StringEndsWith(file_name,.dat)" in plan


def test_store_side_reads_key_columns_only(spark, sf001):
    plan = plan_of(jobs.new_records(spark, sf001))
    store_scans = [line for line in plan.splitlines() if "cdr_store.parquet" in line]
    assert store_scans and all("_c12" not in s and "_c13" not in s for s in store_scans)


def test_hot_groups_use_aggregation_not_windows(spark, sf001):
    for name in ["dedupe_within_batch", "store_internal_duplicates", "approx_top_callers"]:
        assert "Window" not in plan_of(getattr(jobs, name)(spark, sf001)), name


def test_distinct_key_estimate_uses_a_sketch(spark, sf001):
    assert "approx_count_distinct" in plan_of(jobs.approx_distinct_keys_per_day(spark, sf001)).lower() or \
        "hyperloglog" in plan_of(jobs.approx_distinct_keys_per_day(spark, sf001)).lower()


@pytest.mark.parametrize("name", ["new_records", "flag_existing", "duplicate_report", "rows_in_new_partitions",
                                  "new_records_concat_key", "concat_key_collisions", "duplicate_rate_by_day"])
def test_store_is_cut_to_touched_days_before_any_shuffle(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001)).splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line and "cdr_store.parquet" in line)
    filters = next(line for line in reversed(plan[:scan]) if "Project" not in line and "ColumnarToRow" not in line)
    assert "Filter" in filters and "202603" in filters


def test_touched_partitions_are_read_by_partition_filter(spark, sf001):
    plan = plan_of(store_jobs.scan_touched_partitions(spark, sf001))
    assert re.search(r"PartitionFilters: \[[^\]]*part_day", plan)
