"""Tests that the large jobs avoid unnecessary shuffles, sorts and recomputation."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.builders import (
    MONDAY_MIDNIGHT,
    make_stop_time,
    make_delivery,
    create_df,
    make_snapshot,
    make_trip_entity,
    make_stop_update,
    write_tables,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from timepoint.config import TRIP_UPDATES
from timepoint.functions.times import DAY, HOUR
from timepoint.jobs.layout import DataFolder
from timepoint.jobs.nightly import write_stop_events
from timepoint.operators import events
from timepoint.operators.scoring import (
    ROUTE_KEY,
    aggregate_delay_totals,
    aggregate_feed_totals,
)
from timepoint.plans import ingest, operations
from timepoint.plans.network_data import NetworkData
from timepoint.session import default_setting
from timepoint.sources import partitioned, sieve
from timepoint.sources.snapshots import (
    partition_by_poll_date,
    read_snapshots,
    write_snapshots,
)


def test_timed_updates_are_preaggregated_by_trip_unless_stop_time_is_duplicated(
    spark, tmp_path, monkeypatch
):
    updates = [
        make_stop_update(sequence, time=MONDAY_MIDNIGHT + 8 * HOUR + sequence)
        for sequence in range(20)
    ]
    stop_times = [make_stop_time(sequence=sequence) for sequence in (*range(20), 7, 7)]
    data = NetworkData(
        spark,
        write_tables(
            tmp_path,
            trip_snapshots=[make_snapshot(make_trip_entity(*updates))],
            stop_times=stop_times,
        ),
    )
    captured_dfs = []
    original_with_timetable = events.with_timetable

    def spy_with_timetable(df: DataFrame, *args, **kwargs) -> DataFrame:
        captured_dfs.append(df)
        return original_with_timetable(df, *args, **kwargs)

    monkeypatch.setattr(events, "with_timetable", spy_with_timetable)
    totals_df = aggregate_feed_totals(
        data.trip_entities(),
        data.timetable()._replace(small_tables=frozenset()),
        ROUTE_KEY,
    )
    assert collect_sorted_rows(totals_df, "hour_bucket", "sample_size") == [
        ("am_peak", 22)
    ]
    assert collect_sorted_rows(captured_dfs[-1], "stop_sequence", "sample_size") == [
        (7, 1),
        (None, 19),
    ]


def test_stop_time_slot_collisions_do_not_change_totals(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(events, "_CALL_SLOTS", 7)
    data = NetworkData(spark, messy_dir)
    totals_df = aggregate_feed_totals(
        data.trip_entities(),
        data.timetable()._replace(small_tables=frozenset()),
        ROUTE_KEY,
    )
    assert_rows_equal(totals_df, aggregate_delay_totals(data.events(), ROUTE_KEY))


@pytest.fixture
def plan_of(capsys):
    """Provide a function that returns a DataFrame's physical plan as text."""

    def get_physical_plan(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def writes(monkeypatch) -> dict[str, list[DataFrame]]:
    """Capture the DataFrames written to each partitioned table, keyed by directory name."""
    writes_by_table = {}
    original_save = partitioned.save

    def spy_save(df: DataFrame, path: str, *args, **kwargs) -> None:
        writes_by_table.setdefault(path.rpartition("/")[2], []).append(df)
        original_save(df, path, *args, **kwargs)

    monkeypatch.setattr(partitioned, "save", spy_save)
    return writes_by_table


def shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\), [A-Z]", plan)
    ]


def make_daily_snapshots(num_days: int) -> list[dict]:
    return [
        make_snapshot(
            make_trip_entity(make_stop_update()), polled=MONDAY_MIDNIGHT + day * DAY
        )
        for day in range(num_days)
    ]


def test_polls_are_repartitioned_by_date_only_when_dates_exceed_concurrent_writers(
    spark, tmp_path, writes, plan_of
):
    polls_df = NetworkData(
        spark, write_tables(tmp_path, trip_snapshots=make_daily_snapshots(60))
    ).snapshots(TRIP_UPDATES)
    assert shuffle_keys(plan_of(partition_by_poll_date(polls_df))) == ["poll_date"]
    first_week_df = polls_df.filter(polls_df.run_timestamp < MONDAY_MIDNIGHT + 7 * DAY)
    write_snapshots(first_week_df, str(tmp_path / "raw"), TRIP_UPDATES)
    assert shuffle_keys(plan_of(writes[TRIP_UPDATES][0])) == []
    assert_rows_equal(
        read_snapshots(spark, str(tmp_path / "raw"), TRIP_UPDATES), first_week_df
    )


def test_events_are_shuffled_once_for_large_timetable(
    spark, messy_dir, tmp_path, settings, writes, plan_of
):
    data = NetworkData(spark, messy_dir)
    expected = collect_sorted_rows(data.events())
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    large_timetable = data.timetable()._replace(small_tables=frozenset({"calendar"}))
    assert (
        collect_sorted_rows(
            write_stop_events(
                DataFolder(spark, tmp_path), data.trip_entities(), large_timetable
            )
        )
        == expected
    )
    assert shuffle_keys(plan_of(writes["stop_events"][0])) == [
        "trip_id",
        "_trip_id",
        "trip_id",
    ]


def test_events_spanning_many_dates_are_repartitioned_by_date(
    spark, tmp_path, settings, writes, plan_of
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    trips = [
        make_trip_entity(make_stop_update(), start_date=f"{year}0101")
        for year in range(1980, 2020)
    ]
    data = NetworkData(
        spark,
        write_tables(
            tmp_path,
            trip_snapshots=[make_snapshot(*trips)],
            stop_times=[make_stop_time()],
        ),
    )
    assert (
        write_stop_events(
            DataFolder(spark, tmp_path), data.trip_entities(), data.timetable()
        ).count()
        == 40
    )
    assert shuffle_keys(plan_of(writes["stop_events"][0]))[0] == "service_date"


def test_default_setting_is_unset_after_outermost_block_and_does_not_override_session_conf(
    spark, settings
):
    key = "spark.sql.files.maxRecordsPerFile"
    with default_setting(spark, key, "5"):
        with default_setting(spark, key, "5"):
            assert spark.conf.get(key) == "5"
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None
    settings({key: "9"})
    with default_setting(spark, key, "5"):
        assert spark.conf.get(key) == "9"
    assert spark.conf.get(key) == "9"


def test_backfill_shuffles_only_new_events(spark, tmp_path, writes, plan_of):
    polls = make_daily_snapshots(2)
    write_tables(
        tmp_path,
        trip_snapshots=polls,
        landed_files=[make_delivery(1, polls[0])],
        stop_times=[make_stop_time()],
    )
    assert collect_sorted_rows(ingest.backfill_stop_events(spark, tmp_path)) == [
        ("20240101", 2, 1, 1, 2, 0)
    ]
    post_union_plan, union_inputs_plan = plan_of(writes["stop_events"][-1]).split(
        "Union"
    )
    assert shuffle_keys(post_union_plan) == [] and shuffle_keys(union_inputs_plan) == [
        "service_date"
    ]


def test_expensive_position_fit_expressions_are_computed_once(
    spark, messy_dir, settings, plan_of
):
    settings({"spark.sql.debug.maxToStringFields": "1000"})
    plan = plan_of(operations.arrivals_from_positions(spark, messy_dir))
    assert (plan.count("COS("), plan.count("HYPOT(")) == (1, 1)


def test_merge_shuffles_only_delivered_entities(spark, tmp_path, writes, plan_of):
    polls = make_daily_snapshots(7)
    write_tables(
        tmp_path, trip_snapshots=polls, landed_files=[make_delivery(1, polls[0])]
    )
    assert (
        collect_sorted_rows(
            ingest.merge_landed_entities(spark, tmp_path), "delivery_id"
        )
        == [(1,)] + [(None,)] * 6
    )
    initial_load_plan, merge_plan = map(plan_of, writes[TRIP_UPDATES])
    assert shuffle_keys(initial_load_plan) == []
    post_union_plan, union_inputs_plan = merge_plan.split("Union")
    assert shuffle_keys(post_union_plan) == [] and shuffle_keys(union_inputs_plan) == [
        "poll_date"
    ]


def test_merge_above_broadcast_threshold_rewrites_unaffected_rows_without_shuffle(
    spark, tmp_path, settings, writes, plan_of
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    polls = make_daily_snapshots(7)
    write_tables(
        tmp_path, trip_snapshots=polls, landed_files=[make_delivery(1, polls[0])]
    )
    assert (
        collect_sorted_rows(
            ingest.merge_landed_entities(spark, tmp_path), "delivery_id"
        )
        == [(1,)] + [(None,)] * 6
    )
    post_union_plan, passthrough_plan, *shuffled_plans = plan_of(
        writes[TRIP_UPDATES][-1]
    ).split("Union")
    assert shuffle_keys(post_union_plan) == [] and "source_file" not in shuffle_keys(
        passthrough_plan
    )
    assert list(map(shuffle_keys, shuffled_plans)) == [
        ["source_file", "_groupingexpression", "source_file"]
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    bloom_filter = sieve.KeyBloomFilter(
        df.filter("id % 20 = 0").selectExpr("int(id) AS id"), df.schema
    )
    candidates_df = bloom_filter.suspects(df)
    assert candidates_df.filter("id % 20 = 0").count() == 5_000
    assert candidates_df.count() == 100_000 - bloom_filter.cleared(df).count() < 6_000


@pytest.mark.parametrize("max_words, step", [(1, None), (1, 3), (100, None)])
def test_revise_is_exact_regardless_of_bloom_filter_saturation(
    spark, tmp_path, spread_out, monkeypatch, max_words, step
):
    monkeypatch.setattr(sieve, "_MAX_WORDS", max_words)
    existing_rows = [
        (key, day) for key in (*range(300), None, 0, 1) for day in (1, 2)
    ] + [(4, 3)]
    df = create_df(spark, "key bigint, day int", existing_rows)
    table = partitioned.PartitionedTable.shaped_like(df, str(tmp_path / "table"), "day")
    table.overwrite(df)
    keys_to_update = range(0, 400, 2)
    keys_df = create_df(
        spark, "key int", [(key,) for key in (*keys_to_update, None, 0)]
    )
    table.revise(
        keys_df, lambda removed_df: removed_df.selectExpr("key", "9 AS day"), step=step
    )
    assert_rows_equal(
        table.read(),
        [(key, 9 if key in keys_to_update else day) for key, day in existing_rows],
    )
