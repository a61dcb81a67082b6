"""Tests for rider experience metrics that scores do not capture: bunching, early running and dwell time."""

from tests.builders import (
    MONDAY_MIDNIGHT,
    make_snapshot,
    make_trip_entity,
    make_stop_update,
    write_tables,
)
from tests.compare import collect_sorted_rows
from timepoint.plans import operations


def test_bunching_causes_excess_wait_but_uniform_delay_does_not(spark, tmp_path):
    delays_by_route = {
        "all_late": [900] * 7,
        "in_pairs": [0, 600, 0, 600, 0, 600, 0],
        "rare": [0] * 5,
    }
    start_time = MONDAY_MIDNIGHT - 1800
    trips = [
        make_trip_entity(
            make_stop_update(delay=delay, time=start_time + 600 * index + delay),
            trip_id=f"{route}{index}",
            route_id=route,
        )
        for route, delays in delays_by_route.items()
        for index, delay in enumerate(delays)
    ]
    waits = operations.excess_wait_times(
        spark, write_tables(tmp_path, trip_snapshots=[make_snapshot(*trips)])
    )
    assert collect_sorted_rows(waits) == [
        ("all_late", None, "S1", 6, 300, 300, 0),
        ("in_pairs", None, "S1", 6, 300, 600, 300),
    ]


def test_early_visits_are_on_time_but_not_punctual(spark, tmp_path):
    updates = [
        make_stop_update(sequence, delay)
        for sequence, delay in enumerate([-61, -60, 300])
    ]
    snapshots = [
        make_snapshot(
            make_trip_entity(*updates),
            make_trip_entity(make_stop_update(delay=301), trip_id="T2"),
        )
    ]
    rates = operations.early_running_rates(
        spark, write_tables(tmp_path, trip_snapshots=snapshots)
    )
    assert collect_sorted_rows(rates) == [("R1", "weekday", 2, 1, 4, 1, 0.75, 0.5)]


def test_dwell_time_requires_valid_arrival_and_departure_in_latest_update(
    spark, tmp_path
):
    def make_dwell(
        sequence: int, dwell_seconds: int, arrival_time: int = MONDAY_MIDNIGHT
    ) -> dict:
        return make_stop_update(sequence, time=arrival_time) | make_stop_update(
            sequence, time=arrival_time + dwell_seconds, event="departure"
        )

    forecast = make_snapshot(make_trip_entity(make_dwell(1, 500), make_dwell(2, 500)))
    latest_updates = [
        make_dwell(1, 10),
        make_stop_update(2),
        make_dwell(3, 30),
        make_dwell(4, -1),
        make_dwell(5, 3601),
        make_dwell(6, 5, arrival_time=0),
    ]
    snapshots = [
        forecast,
        make_snapshot(make_trip_entity(*latest_updates), polled=MONDAY_MIDNIGHT + 180),
    ]
    dwells = operations.dwell_times(
        spark, write_tables(tmp_path, trip_snapshots=snapshots)
    )
    assert collect_sorted_rows(dwells) == [("R1", "S1", 2, 20.0, 10, 30)]
