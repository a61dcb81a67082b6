"""Tests for scans, shuffles and join strategies in physical plans."""

import re

import pytest

from tests.builders import make_snapshot, write_tables
from timepoint.config import TRIP_UPDATES
from timepoint.plans import operations, reports
from timepoint.plans.network_data import NetworkData
from timepoint.sources.tables import size_in_memory


@pytest.fixture
def final_plan(settings, capsys):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) plan."""
    settings({"spark.sql.maxMetadataStringLength": "10000"})

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_scoring_uses_one_pruned_scan_and_shuffles_only_partial_aggregates(
    spark, sample_dir, final_plan
):
    plan = final_plan(NetworkData(spark, sample_dir).route_scores())
    [feed_scan] = [line for line in plan.splitlines() if "trip_snapshots" in line]
    assert not re.search(
        "source_file|start_time|schedule_relationship|vehicle", feed_scan
    )
    assert plan.count("EqualTo(schedule_version") == 3
    assert all(
        "partial_" in shuffle_input
        for shuffle_input in re.findall(r"- Exchange .*\n(.*)", plan)
    )
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_events_are_shuffled_only_for_large_table_join(
    spark, sample_dir, final_plan, settings, monkeypatch
):
    data = NetworkData(spark, sample_dir)
    monkeypatch.setattr(
        "timepoint.sources.tables.COMPRESSION_ALLOWANCE",
        size_in_memory(data.current("trips")),
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    plan = final_plan(data.events())
    assert (
        plan.count("BroadcastHashJoin") == 2
        and len(re.findall(r"- Exchange ", plan)) == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        operations.vehicle_stalls,
        operations.headway_regularity,
        operations.knock_on_delays,
    ],
)
def test_window_queries_scan_feed_once_and_avoid_single_partition(
    spark, sample_dir, final_plan, query
):
    plan = final_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "SinglePartition" not in plan


def test_feed_health_does_not_read_payloads(spark, sample_dir, final_plan):
    assert not re.search(
        "stop_time_update|latitude", final_plan(reports.feed_health(spark, sample_dir))
    )


def test_inactive_source_does_not_widen_live_snapshot_scan(spark, tmp_path, final_plan):
    snapshots = [make_snapshot(polled=day * 86400) for day in range(1, 6)] + [
        make_snapshot(polled=7, source_id=2)
    ]
    plan = final_plan(
        NetworkData(spark, write_tables(tmp_path, trip_snapshots=snapshots)).live(
            TRIP_UPDATES
        )
    )
    scan_ranges = re.findall(
        r"GreaterThanOrEqual\(run_timestamp,(\d+)\),LessThanOrEqual\(run_timestamp,(\d+)\)",
        plan,
    )
    assert scan_ranges == [("7", "7"), ("432000", "432000")]
