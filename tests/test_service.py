"""Tests for counting scheduled runs and detecting runs missing from the feed."""

from datetime import date

from tests.builders import (
    MONDAY_MIDNIGHT,
    make_stop_time,
    make_snapshot,
    make_trip_entity,
    write_tables,
)
from tests.compare import collect_sorted_rows
from timepoint.plans import timetables
from timepoint.schemas import WEEKDAYS

NOON = MONDAY_MIDNIGHT + 12 * 3600


def make_calendar_row(service_id: str, end_date: str) -> dict:
    day_flags = dict.fromkeys(WEEKDAYS, 1)
    return {
        "schedule_version": 1,
        "service_id": service_id,
        "start_date": "20231231",
        "end_date": end_date,
        **day_flags,
    }


def planned(trip_id: str, service_id="daily", route_id="R1") -> dict:
    return {
        "schedule_version": 1,
        "trip_id": trip_id,
        "route_id": route_id,
        "service_id": service_id,
    }


def test_missing_runs_include_only_unreported_runs_within_feed_coverage(
    spark, tmp_path
):
    start_times = {
        "at_the_limit": "11:57:00",
        "past_the_limit": "12:03:01",
        "from_yesterday": "36:03:00",
        "seen_elsewhere": "12:00:00",
        "untimed": "noon",
        "absurd": f"0:0:{2**63 - 1}",
        "remote": f"0:0:{10**13}",
    }
    data_dir = write_tables(
        tmp_path,
        trip_snapshots=[
            make_snapshot(
                make_trip_entity(trip_id=None),
                make_trip_entity(trip_id="seen_elsewhere", route_id=None),
                polled=NOON,
            )
        ],
        stop_times=[
            make_stop_time(trip_id, time=time) for trip_id, time in start_times.items()
        ]
        + [make_stop_time("unwatched", time="12:0:0")],
        trips=[
            *map(planned, start_times),
            planned("at_the_limit", "also"),
            planned("unwatched", route_id="R2"),
        ],
        calendar=[
            make_calendar_row("daily", "20991231"),
            make_calendar_row("also", "20240101"),
        ],
    )
    assert collect_sorted_rows(timetables.missing_runs(spark, data_dir)) == [
        ("R1", "at_the_limit", date(2024, 1, 1), NOON - 180),
        ("R1", "from_yesterday", date(2023, 12, 31), NOON + 180),
    ]


def test_scheduled_runs_deduplicate_trips_across_services(spark, tmp_path):
    exceptions = [
        ("daily", "20240101", 2),
        ("daily", "20240101", 1),
        ("also", "20240105", 1),
    ]
    data_dir = write_tables(
        tmp_path,
        trips=[
            planned("both"),
            planned("both", "also"),
            planned("one"),
            planned("one"),
        ],
        calendar=[
            make_calendar_row("daily", "20240102"),
            make_calendar_row("also", "20240101"),
        ],
        calendar_dates=[
            {
                "schedule_version": 1,
                "service_id": service_id,
                "date": service_date,
                "exception_type": exception_type,
            }
            for service_id, service_date, exception_type in exceptions
        ],
    )
    assert collect_sorted_rows(
        timetables.scheduled_runs(spark, data_dir),
        "service_date",
        "run_count",
        "service_count",
    ) == [
        (date(2023, 12, 31), 2, 2),
        (date(2024, 1, 1), 1, 1),
        (date(2024, 1, 2), 2, 1),
        (date(2024, 1, 5), 1, 1),
    ]
