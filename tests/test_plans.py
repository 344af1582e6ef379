"""Test physical plan properties that affect performance at scale."""

from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter

from clicktide.plans.catalog import QUERIES
from tests.support import get_physical_plan

MAX_SHUFFLES = {
    "click_events": 0,
    "decode_events": 0,
    "tumbling_user_counts": 1,
    "sliding_click_counts": 1,
    "click_burst_flags": 1,
    "session_timeouts": 1,
    "user_rate_spikes": 2,
    "topic_quality_report": 2,
    "shared_events_session_timeouts": 2,
}


@pytest.mark.parametrize(("name", "shuffles"), MAX_SHUFFLES.items())
def test_core_queries_avoid_python_udfs_and_stay_within_shuffle_limit(
    spark, sample_dir, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))

    assert plan.count("Exchange ") <= shuffles
    assert "Python" not in plan


def test_click_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(QUERIES["click_burst_flags"](spark, sample_dir))

    assert "EqualTo(event_type,click)" in plan
    assert (
        "ReadSchema: struct<user_id:string,event_type:string,event_time_ms:bigint>"
        in plan
    )


def test_payload_is_parsed_once(spark, sample_dir):
    plan = get_physical_plan(QUERIES["decode_events"](spark, sample_dir))

    (parse_node,) = [node for node in plan.splitlines() if "from_json(" in node]
    assert "Generate explode(CASE WHEN" in parse_node
    # One parser for simple payloads and one for the rest, in separate CASE branches.
    assert parse_node.count("from_json(") == 2


@pytest.mark.parametrize(
    "name", ["running_event_count", "late_event_audit", "page_transitions"]
)
def test_ordered_scans_shuffle_only_slice_aggregates_to_single_partition(
    spark, sample_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))

    single_partition_inputs = [
        child
        for line, child in pairwise(plan.splitlines())
        if "SinglePartition" in line
    ]
    assert all("Aggregate(keys=[_slice#" in child for child in single_partition_inputs)
    assert "_slice" in plan
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    ("name", "scans"), [("top_page_paths", 2), ("user_sessions", 1)]
)
def test_multi_stage_queries_limit_archive_scans(
    spark, sample_dir, monkeypatch, name, scans
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(QUERIES[name](spark, sample_dir)))

    assert sum(plan.count("activity_archive") for plan in plans) == scans
    assert max(plan.count("FileScan") for plan in plans) <= 2
