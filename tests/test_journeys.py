"""Compare journey searches with brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import date
from itertools import combinations, count

import pytest

from tests.builders import create_df
from tests.compare import assert_rows_equal, collect_sorted_rows
from timepoint.operators import journeys
from timepoint.plans import examples
from timepoint.plans.sql import prepend_dependencies

STOP_TIME_SCHEMA = "trip_id string, stop_sequence int, stop_id string, arrival_seconds bigint, departure_seconds bigint"
DEPARTURE = journeys.Departure("0", date(2024, 1, 1), seconds=600)


def enumerate_rides(stop_times: list[tuple]) -> list[tuple]:
    by_trip = defaultdict(list)
    for stop_time in sorted(stop_times):
        by_trip[stop_time[0]].append(stop_time)
    return [
        (board, alight)
        for trip in by_trip.values()
        for board, alight in combinations(trip, 2)
        if alight[3] >= board[4]
    ]


def reference_earliest_arrivals(
    stop_times: list[tuple], origin: str, start_time: int
) -> list[tuple]:
    rides = enumerate_rides(stop_times)
    ready_times = {origin: start_time}
    best_arrivals = {}
    for ride_count in count(1):
        previous_arrivals = dict(best_arrivals)
        for board, alight in rides:
            if (
                board[2] in ready_times
                and board[4] >= ready_times[board[2]]
                and alight[2] != origin
            ):
                best_arrivals[alight[2]] = min(
                    best_arrivals.get(alight[2], (alight[3], ride_count)),
                    (alight[3], ride_count),
                )
        if best_arrivals == previous_arrivals:
            return [(stop, *journey) for stop, journey in best_arrivals.items()]
        ready_times |= {
            stop: arrival + 120 for stop, (arrival, _) in best_arrivals.items()
        }


def random_stop_times(
    rng: random.Random, trip_count: int, time_steps: list[int]
) -> list[tuple]:
    stop_times = []
    for trip in range(trip_count):
        arrival_seconds = 60 * rng.randrange(5, 40)
        for sequence in range(3):
            arrival_seconds += rng.choice(time_steps)
            stop_times.append(
                (
                    f"T{trip}",
                    sequence,
                    str(rng.randrange(14)),
                    arrival_seconds,
                    arrival_seconds + rng.choice([0, 60]),
                )
            )
    return stop_times


def test_earliest_arrivals_with_loops_and_non_monotonic_times(spark):
    stop_times = random_stop_times(random.Random(5), 40, [-120, 0, 60, 120, 240])
    expected = reference_earliest_arrivals(
        stop_times, DEPARTURE.stop_id, DEPARTURE.seconds
    )
    assert max(ride_count for *_, ride_count in expected) > 2
    assert_rows_equal(
        journeys.earliest_arrivals(
            create_df(spark, STOP_TIME_SCHEMA, stop_times), DEPARTURE
        ),
        expected,
    )


def test_earliest_arrivals_match_reference_on_sample_data(
    spark, sample_dir, sample_sql
):
    stop_times_query = prepend_dependencies(
        """SELECT * EXCLUDE (row_count) FROM current_timetable
        WHERE COLUMNS(*) IS NOT NULL
          AND trip_id IN (SELECT trip_id FROM planned_runs WHERE service_date = '2026-04-01')"""
    )
    expected = reference_earliest_arrivals(
        sample_sql.execute(stop_times_query).fetchall(), "0001", 57600
    )
    assert_rows_equal(examples.earliest_arrivals(spark, sample_dir), expected)


def reference_arrival_probabilities(
    stop_times: list[tuple], deadline: int
) -> dict[str, float]:
    rides = enumerate_rides(stop_times)
    best_probabilities = defaultdict(float)

    def arrival_cdf(stop_time: tuple, time: int) -> float:
        return max(
            (
                level
                for level, delay in zip(journeys.CONFIDENCE_LEVELS, stop_time[5])
                if stop_time[3] + delay <= time
            ),
            default=0,
        )

    def search_from(stop_time: tuple, probability: float) -> None:
        best_probabilities[stop_time[2]] = max(
            best_probabilities[stop_time[2]],
            probability * arrival_cdf(stop_time, deadline),
        )
        for board, alight in rides:
            if board[2] == stop_time[2] and (
                transfer_probability := arrival_cdf(stop_time, board[4] - 120)
            ):
                search_from(alight, probability * transfer_probability * board[6])

    for board, alight in rides:
        if board[2] == DEPARTURE.stop_id and board[4] >= DEPARTURE.seconds:
            search_from(alight, board[6])
    return {
        stop: probability
        for stop, probability in best_probabilities.items()
        if probability and stop != DEPARTURE.stop_id
    }


def create_stochastic_stop_times(spark, stop_times: list[tuple]):
    return create_df(
        spark, f"{STOP_TIME_SCHEMA}, delays array<int>, run_chance double", stop_times
    )


def test_reliable_journeys_maximize_arrival_probability(spark):
    rng = random.Random(8)
    run_probabilities = defaultdict(lambda: rng.uniform(0.5, 0.99))
    stop_times = [
        (
            *stop_time,
            sorted(rng.randrange(400) for _ in journeys.CONFIDENCE_LEVELS),
            run_probabilities[stop_time[0]],
        )
        for stop_time in random_stop_times(rng, 30, [60, 120, 240])
    ]
    journeys_df = journeys.find_reliable_journeys(
        create_stochastic_stop_times(spark, stop_times), DEPARTURE, 2400
    )
    assert_rows_equal(
        journeys_df.select("stop_id", "arrival_probability"),
        reference_arrival_probabilities(stop_times, 2400).items(),
    )
    assert max(collect_sorted_rows(journeys_df, "ride_count")) > (1,)


def test_prefers_safe_connection_over_tight_connection(spark):
    often_late = [0, 0, 0, 300, 300, 300, 300, 300]
    punctual = [0] * 8
    stop_times = [
        ("feeder", 1, "0", 600, 600, punctual, 1.0),
        ("feeder", 2, "hub", 1000, 1000, often_late, 1.0),
        ("tight", 1, "hub", 1120, 1120, punctual, 1.0),
        ("tight", 2, "end", 1500, 1500, punctual, 1.0),
        ("safe", 1, "hub", 1500, 1500, punctual, 0.9),
        ("safe", 2, "end", 1900, 1900, punctual, 0.9),
    ]
    [journey] = (
        journeys.find_reliable_journeys(
            create_stochastic_stop_times(spark, stop_times), DEPARTURE, 2000
        )
        .filter("stop_id = 'end'")
        .collect()
    )
    assert journey.itinerary == "feeder from 0 to hub, then safe from hub to end"
    assert (journey.departure_seconds, journey.arrival_seconds, journey.ride_count) == (
        600,
        1900,
        2,
    )
    assert journey.arrival_probability == pytest.approx(0.99 * 0.9 * 0.99)


def test_reliability_estimates_fall_back_from_stop_to_route_to_network(spark):
    key_schema = "route_id string, direction_id int, stop_id string"
    stop_times_df = create_df(
        spark, key_schema, [("R", 0, "seen"), ("R", 0, "rare"), ("new", 0, "seen")]
    )
    delays = (
        [("R", 0, "seen", -30)] * 20
        + [("R", 1, "other", 200)] * 21
        + [("Q", 0, "far", 500)] * 50
    )
    runs_df = create_df(
        spark,
        "route_id string, state string",
        [("R", "CANCELED")] * 24 + [("R", None)] * 26,
    )
    estimates_df = journeys.with_reliability_estimates(
        stop_times_df,
        create_df(spark, f"{key_schema}, delay_seconds int", delays),
        runs_df,
    )
    medians_df = estimates_df.selectExpr(
        "route_id", "stop_id", "delays[2]", "run_chance"
    )
    assert_rows_equal(
        medians_df,
        [("R", "seen", 0, 0.75), ("R", "rare", 200, 0.75), ("new", "seen", 500, 0.98)],
    )
