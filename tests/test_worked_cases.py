"""Tests for reports on small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from tests.builders import (
    MONDAY,
    MONDAY_MIDNIGHT,
    make_stop_time,
    make_snapshot,
    make_trip_entity,
    make_stop_update,
    write_tables,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from timepoint.config import VEHICLE_POSITIONS
from timepoint.functions.buckets import TimeBucket
from timepoint.plans import ingest, operations, reports, scoring, serving, timetables

EIGHT_AM = MONDAY_MIDNIGHT + 8 * 3600


def vehicle(
    trip_id="T1", vehicle_id="V1", latitude=53.0, time=EIGHT_AM, route_id="R1"
) -> dict:
    position = {
        "trip": {"trip_id": trip_id, "route_id": route_id, "start_date": MONDAY},
        "vehicle": {"id": vehicle_id},
        "position": {"latitude": latitude, "longitude": -8.0},
        "timestamp": str(time),
    }
    return {"id": "P", "vehicle": position}


def make_vehicle_snapshots(*vehicles) -> list[dict]:
    return [make_snapshot(*vehicles, polled=EIGHT_AM, feed=VEHICLE_POSITIONS)]


def stop(stop_id: str, latitude: float | None) -> dict:
    return {
        "schedule_version": 1,
        "stop_id": stop_id,
        "stop_name": "Mill",
        "stop_lat": latitude,
        "stop_lon": -8.0,
    }


def test_entities_preserve_payloads_and_observations_require_route_id(spark, tmp_path):
    snapshots = [
        make_snapshot(
            make_trip_entity(make_stop_update(), route_id=None),
            None,
            make_trip_entity(make_stop_update(4, 99_999, time=5)),
        ),
        make_snapshot(polled=1),
    ]
    write_tables(
        tmp_path,
        trip_snapshots=snapshots,
        vehicle_snapshots=make_vehicle_snapshots(vehicle(), {"id": "bare"}),
    )
    trips = ingest.trip_update_entities(spark, tmp_path)
    assert collect_sorted_rows(
        trips,
        "entity_position",
        "entity_id",
        "trip_update.stop_time_update.stop_sequence",
    ) == [
        (1, "E", (1,)),
        (2, None, None),
        (3, "E", (4,)),
    ]
    vehicles = collect_sorted_rows(
        ingest.vehicle_entities(spark, tmp_path),
        "feed_timestamp",
        "entity_id",
        "vehicle.position.latitude",
    )
    assert vehicles == [(EIGHT_AM, "P", 53.0), (EIGHT_AM, "bare", None)]
    [observation] = collect_sorted_rows(ingest.stop_observations(spark, tmp_path))
    assert observation[1:] == (
        3,
        1,
        MONDAY_MIDNIGHT,
        "R1",
        "T1",
        MONDAY,
        "S1",
        4,
        99_999,
        5,
    )


def test_running_time_advice_requires_consistent_deviation_direction(spark, tmp_path):
    def make_trip(index: int) -> dict:
        delays = {"A": 0, "B": 70, "C": 70 + 100 * (index % 2)}
        updates = (
            make_stop_update(sequence, delay, stop_id, EIGHT_AM + delay)
            for sequence, (stop_id, delay) in enumerate(delays.items())
        )
        return make_trip_entity(*updates, trip_id=str(index))

    write_tables(tmp_path, trip_snapshots=[make_snapshot(*map(make_trip, range(10)))])
    assert collect_sorted_rows(operations.running_time_advice(spark, tmp_path)) == [
        ("R1", "A", "B", "weekday", "am_peak", 10, 70, 60)
    ]


def test_transfer_requires_one_minute_buffer(spark, tmp_path):
    arrivals = [
        make_trip_entity(
            make_stop_update(delay=delay, time=EIGHT_AM + delay), trip_id=str(delay)
        )
        for delay in (0, 240, 241, 900)
    ]
    connecting_trip = make_trip_entity(
        make_stop_update(time=EIGHT_AM + 300), trip_id="onward", route_id="R2"
    )
    write_tables(tmp_path, trip_snapshots=[make_snapshot(*arrivals, connecting_trip)])
    assert collect_sorted_rows(operations.transfer_reliability(spark, tmp_path)) == [
        ("S1", "R1", 4, 2, 0.5)
    ]


def test_skipped_stop_rates_use_latest_update(spark, tmp_path):
    skipped = make_stop_update() | {"schedule_relationship": "SKIPPED"}
    snapshots = [
        make_snapshot(
            make_trip_entity(skipped), make_trip_entity(skipped, trip_id="T2")
        ),
        make_snapshot(make_trip_entity(make_stop_update()), polled=EIGHT_AM),
    ]
    assert collect_sorted_rows(
        timetables.skipped_stop_rates(
            spark, write_tables(tmp_path, trip_snapshots=snapshots)
        )
    ) == [("R1", "S1", 2, 1, 0.5)]


def test_reconciles_feeds_and_timetable_versions(spark, tmp_path):
    conflicting_trip = make_trip_entity(trip_id="disputed")
    conflicting_trip["trip_update"]["vehicle"] = {"id": "V2"}
    scheduled_trips = [
        (1, "T1"),
        (1, "disputed"),
        (1, "disputed"),
        (2, "T1"),
        (2, "unreported"),
    ]
    write_tables(
        tmp_path,
        trip_snapshots=[
            make_snapshot(
                make_trip_entity(),
                conflicting_trip,
                make_trip_entity(trip_id="unlocated"),
                make_trip_entity(trip_id="also unlocated"),
            )
        ],
        vehicle_snapshots=make_vehicle_snapshots(
            vehicle(), vehicle("disputed"), vehicle("unforecast")
        ),
        trips=[
            {"schedule_version": version, "trip_id": trip_id}
            for version, trip_id in scheduled_trips
        ],
    )
    monday = date(2024, 1, 1)
    assert collect_sorted_rows(reports.feed_agreement(spark, tmp_path)) == [
        (1, monday, 5, 2, 1, 1)
    ]
    assert collect_sorted_rows(reports.timetable_version_fit(spark, tmp_path)) == [
        (monday, 1, 4, 2, 0.5, True),
        (monday, 2, 4, 1, 0.25, False),
    ]


def test_flags_stop_one_kilometre_from_vehicle_positions(spark, tmp_path):
    write_tables(
        tmp_path,
        trip_snapshots=[
            make_snapshot(
                *(
                    make_trip_entity(make_stop_update(time=EIGHT_AM), trip_id=trip_id)
                    for trip_id in "abc"
                )
            )
        ],
        vehicle_snapshots=make_vehicle_snapshots(
            *map(vehicle, "abc", "abc", (53.009, 53.01, 54.0))
        ),
        stops=[stop("S1", 53.0)],
    )
    audit = collect_sorted_rows(
        reports.stop_position_audit(spark, tmp_path),
        "fix_count",
        "offset_metres",
        "needs_review",
    )
    assert audit == [(3, pytest.approx(1112, abs=10), True)]


def test_scores_in_summaries_profiles_backtests_and_filtered_map(spark, tmp_path):
    def make_scorable_trip(route_id: str, delay: int, start_date: str = MONDAY) -> dict:
        return make_trip_entity(
            *[make_stop_update(delay=delay)] * 30,
            route_id=route_id,
            start_date=start_date,
        )

    write_tables(
        tmp_path,
        trip_snapshots=[
            make_snapshot(
                make_scorable_trip("R1", 0),
                make_scorable_trip("R1", 0, "20240102"),
                make_scorable_trip("X2", 0),
                make_scorable_trip("X2", 600, "20240102"),
            )
        ],
        vehicle_snapshots=make_vehicle_snapshots(vehicle(), vehicle(route_id="X2")),
        stop_times=[make_stop_time()],
    )
    assert collect_sorted_rows(
        reports.top_route_summary(spark, tmp_path, count=1), "route_id", "score_1_to_5"
    ) == [("R1", 4.5)]
    profiles = serving.stop_profiles(spark, tmp_path)
    assert collect_sorted_rows(profiles, "stop_id", "reliability") == [
        ("S1", (("weekday", "am_peak", 3.5, 75.0, 2.5, 4.35, 120),))
    ]
    assert_rows_equal(
        scoring.score_backtest(spark, tmp_path, first_test_date=date(2024, 1, 2)),
        [(4.5, 2, 60, 0.5, 2.75, 0.5)],
    )
    filtered_map = serving.live_vehicle_map(
        spark, tmp_path, now=0, bucket=TimeBucket("weekday", "am_peak"), route_text=" x"
    )
    assert collect_sorted_rows(filtered_map, "route_id", "score_1_to_5") == [
        ("X2", 1.0)
    ]


def test_interpolates_arrivals_between_gps_fixes(spark, tmp_path):
    scheduled_stops = [
        ("A", "08:00:00"),
        ("B", "08:02:00"),
        ("unplaced", "08:03:00"),
        ("C", "08:04:00"),
        ("A", "08:30:00"),
    ]
    positions = [
        vehicle(latitude=53.005, time=EIGHT_AM + 100),
        vehicle(latitude=53.0175, time=EIGHT_AM + 400),
    ]
    write_tables(
        tmp_path,
        vehicle_snapshots=make_vehicle_snapshots(
            *positions,
            vehicle(latitude=54.0, time=EIGHT_AM + 200),
            vehicle("unplanned", "V2"),
        ),
        trip_snapshots=[
            make_snapshot(
                make_trip_entity(
                    make_stop_update(1, time=EIGHT_AM + 230),
                    make_stop_update(3, time=EIGHT_AM + 500),
                ),
                polled=EIGHT_AM + 300,
            )
        ],
        stop_times=[
            make_stop_time("T1", sequence, time, stop_id)
            for sequence, (stop_id, time) in enumerate(scheduled_stops)
        ],
        stops=[
            stop("A", 53.0),
            stop("B", 53.01),
            stop("C", 53.02),
            stop("unplaced", None),
        ],
    )
    arrivals = operations.arrivals_from_positions(spark, tmp_path)
    time_offsets = arrivals.select(
        "stop_sequence",
        arrivals.inferred_time - EIGHT_AM,
        arrivals.reported_time - EIGHT_AM,
    )
    assert collect_sorted_rows(time_offsets) == [
        (0, 40, None),
        (1, 220, 230),
        (2, 340, None),
        (3, 430, None),
        (4, None, None),
    ]
