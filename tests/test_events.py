"""Tests for transforming stop updates into stop events."""

import pytest

from tests.builders import (
    MONDAY_MIDNIGHT,
    make_stop_time,
    make_snapshot,
    make_trip_entity,
    make_stop_update,
    write_tables,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from timepoint.operators.scoring import (
    ROUTE_KEY,
    STOP_KEY,
    aggregate_delay_totals,
    aggregate_feed_totals,
)
from timepoint.plans import reports, scoring
from timepoint.plans.network_data import NetworkData
from timepoint.sources.schedule import MissingTimetableError


def epoch_at_hour(hour: float) -> int:
    return MONDAY_MIDNIGHT + round(hour * 3600)


def test_derives_arrival_times_day_types_and_hour_buckets(spark, tmp_path):
    mixed_update = make_stop_update(4, delay=0) | {
        "departure": {"delay": 500, "time": str(epoch_at_hour(16))}
    }
    unparseable_update = make_stop_update(5, delay=0, time="soon") | {
        "departure": {"time": str(epoch_at_hour(16))}
    }
    updates = [
        make_stop_update(1, 120),
        make_stop_update(2, 60, event="departure"),
        make_stop_update(3),
        mixed_update,
        unparseable_update,
        make_stop_update(6, time=0),
    ]
    scheduled_times = [
        "08:00:00",
        "09:59:00",
        "25:30:00",
        "08:00:00",
        "08:00:00",
        "08:00:00",
    ]
    data_dir = write_tables(
        tmp_path,
        trip_snapshots=[
            make_snapshot(
                make_trip_entity(*updates),
                make_trip_entity(make_stop_update(7), trip_id="daily"),
                make_trip_entity(make_stop_update(8), trip_id="new"),
            )
        ],
        stop_times=[
            *(
                make_stop_time("T1", stop_sequence, time)
                for stop_sequence, time in enumerate(scheduled_times, 1)
            ),
            make_stop_time("daily", 7, "19:00:00"),
        ],
        trips=[{"schedule_version": 1, "trip_id": "daily", "service_id": "all"}],
        calendar=[
            {"schedule_version": 1, "service_id": "all", "saturday": 1, "sunday": 1}
        ],
    )
    columns = [
        "stop_sequence",
        "scheduled_arrival_unix",
        "observed_arrival_unix",
        "day_type",
        "hour_bucket",
    ]
    assert collect_sorted_rows(scoring.stop_events(spark, data_dir), *columns) == [
        (1, epoch_at_hour(8), epoch_at_hour(8) + 120, "weekday", "am_peak"),
        (2, epoch_at_hour(10) - 60, epoch_at_hour(10), "weekday", "midday"),
        (3, epoch_at_hour(25.5), epoch_at_hour(25.5), "weekday", "night"),
        (4, epoch_at_hour(8), epoch_at_hour(16), "weekday", "pm_peak"),
        (5, epoch_at_hour(8), epoch_at_hour(8), "weekday", "am_peak"),
        (6, epoch_at_hour(8), 0, "weekday", "night"),
        (7, epoch_at_hour(19), epoch_at_hour(19), "saturday", "evening"),
        (8, None, None, "weekday", "night"),
    ]


def test_events_in_another_time_zone(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        trip_snapshots=[make_snapshot(make_trip_entity(make_stop_update()))],
        stop_times=[make_stop_time()],
    )
    events_df = scoring.stop_events(spark, data_dir, zone="Asia/Tokyo")
    assert collect_sorted_rows(events_df, "scheduled_arrival_unix", "hour_bucket") == [
        (epoch_at_hour(-1), "am_peak")
    ]


def test_times_at_int64_limits_do_not_fail_the_job(spark, tmp_path):
    snapshots = [
        make_snapshot(
            make_trip_entity(make_stop_update(1, 5), make_stop_update(2, time=-(2**63)))
        )
    ]
    data_dir = write_tables(
        tmp_path,
        trip_snapshots=snapshots,
        stop_times=[make_stop_time(time=f"0:0:{2**63 - 1}")],
    )
    events_df = scoring.stop_events(spark, data_dir)
    assert collect_sorted_rows(events_df, "stop_sequence", "observed_arrival_unix") == [
        (1, None),
        (2, -(2**63)),
    ]


def test_scoring_raises_when_timetable_is_missing(spark, tmp_path):
    with pytest.raises(MissingTimetableError):
        scoring.route_scores(
            spark,
            write_tables(
                tmp_path,
                trip_snapshots=[make_snapshot(make_trip_entity(make_stop_update()))],
            ),
        )


def test_stage_row_counts_are_zero_for_empty_input(spark, tmp_path):
    assert (
        collect_sorted_rows(
            reports.stage_row_counts(spark, write_tables(tmp_path)), "row_count"
        )
        == [(0,)] * 9
    )


def test_delay_distribution_without_events_returns_one_row_with_null_stats(
    spark, tmp_path
):
    distribution_df = reports.delay_distribution(
        spark, write_tables(tmp_path, stop_times=[make_stop_time()])
    )
    assert collect_sorted_rows(distribution_df) == [(0, None, None, None, None, None)]


@pytest.mark.parametrize(
    "keys",
    [ROUTE_KEY, (*STOP_KEY, "trip_id", "service_date"), ("delay_seconds",)],
    ids=str,
)
def test_preaggregated_totals_match_event_level_totals(spark, messy_dir, keys):
    data = NetworkData(spark, messy_dir)
    feed_totals_df = aggregate_feed_totals(
        data.trip_entities(), data.timetable()._replace(small_tables=frozenset()), keys
    )
    event_totals_df = aggregate_delay_totals(data.events(), keys)
    assert feed_totals_df.dtypes == event_totals_df.dtypes
    assert_rows_equal(feed_totals_df, event_totals_df)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_duplicate_join_keys_are_counted_without_row_explosion(
    spark, tmp_path, settings, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    duplicate_count = 3000
    data_dir = write_tables(
        tmp_path,
        trip_snapshots=[
            make_snapshot(
                *[make_trip_entity(make_stop_update(delay=60))] * duplicate_count
            )
        ],
        stop_times=[make_stop_time()] * duplicate_count,
        trips=[{"schedule_version": 1, "trip_id": "T1"}] * duplicate_count,
    )
    scores_df = scoring.route_scores(spark, data_dir)
    assert collect_sorted_rows(
        scores_df, "sample_size", "avg_delay_minutes", "score_1_to_5"
    ) == [(duplicate_count**3, 1.0, 4.5)]


def test_timetable_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "30"})
    data_dir = write_tables(
        tmp_path,
        stop_times=[make_stop_time(version=1)] * 3 + [make_stop_time(version=2)] * 2,
    )
    assert NetworkData(spark, data_dir).timetable().is_small
    write_tables(tmp_path, stop_times=[make_stop_time(version=2)])
    larger_timetable = NetworkData(spark, data_dir).timetable()
    assert not larger_timetable.is_small and larger_timetable.small_tables == {
        "trips",
        "calendar",
    }
