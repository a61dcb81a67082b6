"""Tests for partitioned tables, scratch storage and incremental jobs."""

from pathlib import Path

import pytest

from tests.builders import (
    append_rows,
    make_stop_time,
    create_df,
    moment,
    make_snapshot,
    make_trip_entity,
    make_stop_update,
    write_tables,
)
from tests.compare import collect_sorted_rows
from timepoint.jobs.incremental import IncrementalRouteScores
from timepoint.jobs.layout import DataFolder
from timepoint.jobs.timetables import StopHistory
from timepoint.plans.scoring import incremental_route_scores
from timepoint.sources.partitioned import PartitionedTable
from timepoint.sources.scratch import materialize, scratch_block
from timepoint.sources.tables import CachedTableReader, broadcast_if_small, write_table

TABLE_SCHEMA = "key string, day int"


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    df = create_df(spark, TABLE_SCHEMA, [("a", 1), ("b", 2)])
    PartitionedTable.shaped_like(df, str(tmp_path / "table"), "day").overwrite(df)
    return PartitionedTable.shaped_like(df, str(tmp_path / "table"), "day")


def read_parquet_rows(table: PartitionedTable) -> list[tuple]:
    """Read the table as plain Parquet, assert that it matches ``table.read()``, and return the rows."""
    rows = collect_sorted_rows(table.spark.read.parquet(table.path))
    assert rows == collect_sorted_rows(table.read())
    return rows


def test_replace_and_overwrite_add_and_drop_partitions(spark, table):
    table.replace(create_df(spark, TABLE_SCHEMA, [("c", 3)]), [2])
    assert read_parquet_rows(table) == [("a", 1), ("c", 3)]
    assert collect_sorted_rows(table.read([2, 3])) == [("c", 3)]
    table.overwrite(create_df(spark, TABLE_SCHEMA, [("d", 2)]))
    assert read_parquet_rows(table) == [("d", 2)]
    table.overwrite(create_df(spark, TABLE_SCHEMA, []))
    assert read_parquet_rows(table) == []


def test_upsert_and_revise_do_not_rewrite_other_partitions(spark, table):
    original_files = table.read([2]).inputFiles()
    table.upsert(create_df(spark, TABLE_SCHEMA, [("a", 1), ("c", 1)]), ["key"])
    table.revise(create_df(spark, "key string", [("a",)]), lambda df: df.replace(1, 3))
    assert read_parquet_rows(table) == [("a", 3), ("b", 2), ("c", 1)]
    assert table.read([2]).inputFiles() == original_files


def test_failed_overwrite_preserves_existing_table(spark, table, tmp_path):
    failing_df = (
        create_df(spark, TABLE_SCHEMA, [("c", 1)])
        .repartition(1)
        .filter("raise_error('simulated crash') IS NULL OR rand() < 0")
    )
    unpartitioned_path = str(tmp_path / "whole")
    write_table(table.read(), unpartitioned_path)
    for overwrite in (table.overwrite, lambda df: write_table(df, unpartitioned_path)):
        with pytest.raises(Exception, match="simulated crash"):
            overwrite(failing_df)
    assert (
        read_parquet_rows(table)
        == collect_sorted_rows(spark.read.parquet(unpartitioned_path))
        == [("a", 1), ("b", 2)]
    )


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_replace_once_is_idempotent_on_retry(table, crash, writes):
    def increment_day() -> None:
        table.replace_once(
            7, table.read().selectExpr("key", "day + 1 AS day"), table.partitions()
        )

    with crash(after_writes=writes):
        increment_day()
    increment_day()
    assert read_parquet_rows(table) == [("a", 2), ("b", 3)]
    with pytest.raises(RuntimeError, match="ahead of step 0"):
        table.replace_once(0, table.read())


def test_wide_rows_are_not_broadcast_despite_low_row_count(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    narrow_df, wide_df = (
        create_df(spark, "key string", [("x" * width,)] * 10) for width in (10, 1000)
    )
    assert (
        broadcast_if_small(narrow_df) is not narrow_df
        and broadcast_if_small(wide_df) is wide_df
    )


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with scratch_block(spark):
        scratch_file = Path(
            materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists()


def test_cached_reader_keeps_previous_data_after_failed_overwrite(spark, tmp_path):
    path = str(tmp_path / "scores")
    reader = CachedTableReader(spark, path, stand_in=lambda: spark.range(1))
    assert collect_sorted_rows(reader.latest()) == [(0,)]
    write_table(spark.range(1, 2), path)
    with scratch_block(spark):
        cached_df = reader.latest()
    with pytest.raises(Exception, match="simulated crash"):
        write_table(
            spark.range(1).filter("raise_error('simulated crash') IS NULL"), path
        )
    assert reader.latest() is cached_df and collect_sorted_rows(cached_df) == [(1,)]
    write_table(spark.range(2, 3), path)
    assert collect_sorted_rows(reader.latest()) == [(2,)]


def test_incremental_loads_resume_and_reject_inconsistent_history(
    spark, tmp_path, crash
):
    def run_loads(*cutoffs: int) -> list[tuple]:
        scores_df = incremental_route_scores(
            spark, tmp_path, cutoffs=list(map(moment, cutoffs)), out_dir=tmp_path
        )
        return collect_sorted_rows(
            scores_df, "load_number", "new_events", "sample_size", "score_1_to_5"
        )

    write_tables(
        tmp_path,
        trip_snapshots=[
            make_snapshot(make_trip_entity(*[make_stop_update()] * 29), polled=100)
        ],
        stop_times=[make_stop_time()],
    )
    with crash(after_writes=1):
        run_loads(200)
    assert run_loads(200) == run_loads(200) == [(1, 29, 29, None), (2, 0, 29, None)]
    append_rows(
        tmp_path,
        "trip_snapshots",
        [make_snapshot(make_trip_entity(make_stop_update()), polled=300)],
    )
    assert run_loads(200)[1:] == [(2, 0, 29, None), (3, 1, 30, 4.5)]
    assert collect_sorted_rows(
        IncrementalRouteScores(DataFolder(spark, tmp_path)).current(), "sample_size"
    ) == [(30,)]

    with pytest.raises(ValueError, match="cutoff lies inside"):
        run_loads(200, 250)
    append_rows(
        tmp_path,
        "trip_snapshots",
        [make_snapshot(make_trip_entity(make_stop_update()), polled=150)],
    )
    with pytest.raises(ValueError, match="come or gone"):
        run_loads(200)


def test_nightly_loads_defer_data_after_cutoff_to_next_load(spark, tmp_path):
    def run_loads(*cutoffs: int) -> list[tuple]:
        cutoff_times = list(map(moment, cutoffs))
        scores_df = incremental_route_scores(
            spark, tmp_path, cutoffs=cutoff_times, is_final=False, out_dir=tmp_path
        )
        return collect_sorted_rows(
            scores_df, "load_number", "new_events", "sample_size"
        )

    snapshots = [
        make_snapshot(make_trip_entity(make_stop_update()), polled=poll_time)
        for poll_time in (100, 300, 400)
    ]
    write_tables(tmp_path, trip_snapshots=snapshots[:2], stop_times=[make_stop_time()])
    assert run_loads(200) == [(1, 1, 1)]
    append_rows(tmp_path, "trip_snapshots", snapshots[2:])
    assert run_loads(200, 500) == [(1, 1, 1), (2, 2, 3)]


def test_stop_history_merge_is_idempotent_and_rejects_out_of_order_versions(
    spark, tmp_path, crash
):
    def make_stops_df(*names):
        schema = "stop_id string, stop_name string, stop_lat double, stop_lon double"
        return create_df(spark, schema, [("1", name, None, None) for name in names])

    history = StopHistory(DataFolder(spark, tmp_path))
    with crash(after_writes=2):
        history.merge(10, make_stops_df("Mill"))
        history.merge(20, make_stops_df())
    for version, stops_df in [
        (10, make_stops_df("Mill")),
        (20, make_stops_df()),
        (30, make_stops_df("Mill")),
        (40, make_stops_df(None, "Mill")),
    ]:
        history.merge(version, stops_df)
    assert collect_sorted_rows(history.periods(), "valid_from", "valid_to") == [
        (10, 20),
        (30, None),
    ]
    with pytest.raises(ValueError, match="older"):
        history.merge(25, make_stops_df())
