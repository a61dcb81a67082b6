"""Incident detection finds injected incidents and ignores routine delays."""

from tests.builders import create_df
from tests.compare import collect_sorted_rows
from timepoint.operators.disruptions import detect_incidents, build_trip_observations
from timepoint.plans import network

NOON = 43200
STOP_COORDINATES = {
    "depot": (53.0, -8.02),
    "bridge": (53.0, -7.98),
    "town": (53.2, -7.5),
    "coast": (53.4, -7.0),
}
VISIT_SCHEMA = (
    "source_id bigint, trip_id string, route_id string, stop_sequence bigint, stop_id string, "
    "delay_seconds int, observed_time bigint, reported_at bigint, service_date date"
)


def run(trip_id: str, start_time: int, delays=(0, 0, 0, 0), source_id=1) -> list[tuple]:
    """Build the stop visits for one depot-to-coast run, using the first letter of ``trip_id`` as the route ID."""
    return [
        (
            source_id,
            trip_id,
            trip_id[0],
            stop_sequence,
            stop_id,
            delay,
            start_time + 300 * stop_sequence + delay,
        )
        for stop_sequence, (stop_id, delay) in enumerate(zip(STOP_COORDINATES, delays))
    ]


def collect_incidents(spark, *runs: list[tuple], stalls=(), states=()) -> list[tuple]:
    baseline_runs = [run(f"O{i}", 10 * NOON + 3600 * i) for i in range(20)]
    stops = [
        (stop_id, *coordinates) for stop_id, coordinates in STOP_COORDINATES.items()
    ]
    observations_df = build_trip_observations(
        create_df(
            spark,
            VISIT_SCHEMA,
            [visit for run_visits in (*baseline_runs, *runs) for visit in run_visits],
        ),
        create_df(
            spark,
            "source_id bigint, trip_id string, latitude double, longitude double, stall_start bigint",
            stalls,
        ),
        create_df(
            spark,
            "source_id bigint, trip_id string, route_id string, state string, cancelled_at bigint",
            states,
        ),
        create_df(
            spark,
            "stop_id string, stop_lat double, stop_lon double, stop_name string",
            stops,
        ),
    )
    return collect_sorted_rows(detect_incidents(observations_df).drop("incident_id"))


def test_detects_injected_incident_where_delay_increased(spark):
    bridge_delays = (0, 900, 900, 900)
    other_source_runs = [run(f"X{i}", NOON + 60 * i, source_id=2) for i in range(40)]
    incidents = collect_incidents(
        spark,
        run("A1", NOON, bridge_delays),
        run("B1", NOON + 900, bridge_delays),
        run("A2", NOON + 1500),
        *other_source_runs,
        stalls=[
            (1, "A2", *STOP_COORDINATES["bridge"], NOON + 1900),
            (1, None, *STOP_COORDINATES["bridge"], NOON),
        ],
        states=[
            (1, "B2", "B", "CANCELED", NOON + 100),
            (1, "B3", "B", "SCHEDULED", NOON),
        ],
    )
    incident_summary = (1, NOON + 100, NOON + 1900, 53.0, -7.99, 4, 2, 1, 1, 1800)
    assert incidents == [(*incident_summary, "A", 2), (*incident_summary, "B", 2)]


def test_detects_gradually_accumulating_delay(spark):
    slow_runs = [run(f"C{i}", NOON, (0, 70, 140, 210)) for i in range(3)]
    assert collect_incidents(spark, *slow_runs) == [
        (
            1,
            NOON + 1040,
            NOON + 1040,
            *STOP_COORDINATES["coast"],
            3,
            3,
            0,
            0,
            210,
            "C",
            3,
        )
    ]


def test_ignores_routine_delays_and_noise(spark):
    single_delayed_run = run("A", NOON, (0, 900, 1800, 2700))
    constant_delay_runs = [run(f"L{n}", 2 * NOON, (1500,) * 4) for n in range(4)]
    outlier_runs = [
        run(f"G{n}", 3 * NOON, (0, 3000 * (-1) ** n, 0, 0)) for n in range(8)
    ]
    mostly_on_time_runs = [
        run(f"M{n}", 4 * NOON, (0, *[900 * (n < 5)] * 3)) for n in range(30)
    ]
    layover_runs = [run(f"W{n}", 5 * NOON) for n in range(4)]
    layovers = [
        (1, f"W{n}", *STOP_COORDINATES["depot"], 5 * NOON - 600) for n in range(4)
    ]
    assert not collect_incidents(
        spark,
        single_delayed_run,
        *constant_delay_runs,
        *outlier_runs,
        *mostly_on_time_runs,
        *layover_runs,
        stalls=layovers,
    )


def test_ignores_consistently_slow_segment(spark):
    assert not collect_incidents(
        spark, *(run(f"S{i}", NOON, (0, 0, 600, 600)) for i in range(21))
    )


def test_route_trip_counts_sum_to_incident_total_on_messy_data(spark, messy_dir):
    incidents_df = network.disruption_detection(spark, messy_dir)
    totals = collect_sorted_rows(
        incidents_df.groupBy("incident_id", "trip_count").sum("route_trip_count")
    )
    assert totals and all(
        trip_count == route_total >= 3 for _, trip_count, route_total in totals
    )
