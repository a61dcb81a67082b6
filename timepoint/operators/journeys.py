"""Find the fastest scheduled and the most reliable journeys from one stop to all others.

Both searches add one ride per round, following Delling, Pajor and Werneck's RAPTOR. Each round joins
the frontier of newly reached stops to the day's calls and scans the trips that serve them, avoiding a
pairwise join of arrivals and departures. Times are timetable seconds relative to the service date.
"""

from dataclasses import dataclass
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from timepoint.operators.ordering import min_row_per_key
from timepoint.operators.spreading import look_up
from timepoint.sources.scratch import IterationCheckpointer, materialize

# Quantile levels used to approximate the delay distribution of an arrival.
CONFIDENCE_LEVELS = (0.1, 0.25, 0.5, 0.7, 0.8, 0.9, 0.95, 0.99)

# Minimum sample size for stop- or route-level delays; smaller samples fall back to a coarser level.
MIN_VISITS = 20

# Smooth each route's cancellation rate with a prior of one cancellation in fifty runs.
PRIOR_RUNS = 50
PRIOR_CANCELLED = 1


@dataclass(frozen=True)
class Departure:
    """A rider's origin stop, departure date and time, and minimum transfer time."""

    stop_id: str
    service_date: date
    seconds: int
    change_seconds: int = 120


def _preceding_calls_window() -> WindowSpec:
    return (
        Window.partitionBy("trip_id")
        .orderBy("stop_sequence")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def get_valid_calls(
    calls: DataFrame, trips: DataFrame, services: DataFrame, start: Departure
) -> DataFrame:
    """Return complete calls at or after ``start`` for trips running that day, with route and direction."""
    active_services = services.filter(F.col("service_date") == start.service_date)
    active_trips = trips.filter(F.isnotnull("route_id")).join(
        active_services, "service_id", "left_semi"
    )
    complete_calls = calls.select(
        "trip_id", "stop_sequence", "stop_id", "arrival_seconds", "departure_seconds"
    ).dropna()
    upcoming_calls = complete_calls.filter(
        F.greatest("arrival_seconds", "departure_seconds") >= start.seconds
    )
    return upcoming_calls.join(
        min_row_per_key(active_trips, ["trip_id"], ["route_id", "direction_id"]),
        "trip_id",
    )


def _build_origin_state(
    calls: DataFrame, start: Departure, *columns: Column
) -> DataFrame:
    """Build the initial search state, backdated by the transfer time to allow boarding at the start time."""
    arrival = (
        F.lit(start.seconds - start.change_seconds).cast("bigint").alias("arrived")
    )
    one_row = calls.sparkSession.range(1, numPartitions=1)
    return one_row.select(F.lit(start.stop_id).alias("stop_id"), arrival, *columns)


def _filter_trips_serving_stops(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """Return all calls of the trips that serve any of the ``stops``."""
    return calls.join(
        calls.join(stops, "stop_id", "left_semi").select("trip_id"),
        "trip_id",
        "left_semi",
    )


def earliest_arrivals(calls: DataFrame, start: Departure) -> DataFrame:
    """Compute each stop's earliest arrival from ``get_valid_calls`` output, breaking ties by fewest rides."""
    calls = materialize(calls.drop("route_id", "direction_id"))
    departure = F.col("departure_seconds")
    arrival = F.col("arrival_seconds")
    can_board = departure >= F.col("arrived") + start.change_seconds
    boarded_at = F.min(F.when(can_board, departure)).over(_preceding_calls_window())
    best_arrival = F.min(F.struct("arrived", "ride_count")).alias("best")

    state = frontier = _build_origin_state(calls, start, F.lit(0).alias("ride_count"))
    checkpointer = IterationCheckpointer(calls.sparkSession)
    for ride_count in count(1):
        trip_calls = (
            _filter_trips_serving_stops(calls, frontier)
            .join(frontier, "stop_id", "left")
            .withColumn("boarded_at", boarded_at)
        )
        candidates = trip_calls.filter(arrival >= F.col("boarded_at")).select(
            "stop_id", arrival, F.lit(ride_count)
        )
        state = checkpointer.keep(
            state.union(candidates)
            .groupBy("stop_id")
            .agg(best_arrival)
            .select("stop_id", "best.*")
        )
        frontier = state.filter(F.col("ride_count") == ride_count)
        if frontier.isEmpty():
            return state.filter(F.col("ride_count") > 0).withColumnRenamed(
                "arrived", "arrival_seconds"
            )


def with_reliability_estimates(
    calls: DataFrame, visits: DataFrame, runs: DataFrame
) -> DataFrame:
    """Add ``delays`` (quantiles at ``CONFIDENCE_LEVELS``) and ``run_chance`` to ``get_valid_calls`` output.

    Delays are estimated per route, direction and stop, falling back to the route and then the network
    when there are too few visits. Negative delays are clamped to zero so no journey relies on early running.
    """
    stop_key = ["route_id", "direction_id", "stop_id"]
    quantiles = F.percentile(
        F.greatest("delay_seconds", F.lit(0)), list(CONFIDENCE_LEVELS)
    ).cast("array<int>")
    delay_stats = materialize(
        visits.groupingSets([stop_key, ["route_id"], []], *stop_key)
        .agg(
            F.bit_count(F.grouping_id()).alias("widened"),
            quantiles.alias("delays"),
            F.count("*").alias("visits"),
        )
        .filter((F.col("visits") >= MIN_VISITS) | (F.col("widened") == len(stop_key)))
    )

    def get_delays_by(keys: list[str], alias: str) -> DataFrame:
        return delay_stats.filter(F.col("widened") == len(stop_key) - len(keys)).select(
            *keys, F.col("delays").alias(alias)
        )

    smoothed_rate = (F.count_if(F.col("state") == "CANCELED") + PRIOR_CANCELLED) / (
        F.count("*") + PRIOR_RUNS
    )
    cancellation_rates = runs.groupBy("route_id").agg(smoothed_rate.alias("cancelled"))
    route_stats = cancellation_rates.join(
        get_delays_by(["route_id"], "on_route"), "route_id", "full"
    )
    zero_delays = F.lit([0] * len(CONFIDENCE_LEVELS))
    return (
        calls.join(get_delays_by(stop_key, "here"), stop_key, "left")
        .transform(look_up, route_stats, ["route_id"], "left")
        .select(
            *calls.columns,
            F.coalesce(
                "here", "on_route", get_delays_by([], "anywhere").scalar(), zero_delays
            ).alias("delays"),
            (1 - F.coalesce("cancelled", F.lit(PRIOR_CANCELLED / PRIOR_RUNS))).alias(
                "run_chance"
            ),
        )
    )


def _extend_journeys(
    calls: DataFrame, frontier: DataFrame, start: Departure
) -> DataFrame:
    """Extend the ``frontier`` journeys by one ride, with one ``arrived`` time per delay quantile."""
    boarding_key = ["stop_id", "departure_seconds"]
    ready_to_board = frontier.select(
        "stop_id",
        (F.col("arrived") + start.change_seconds).alias("departure_seconds"),
        "journey",
    )
    timeline = ready_to_board.unionByName(
        calls.select(boarding_key), allowMissingColumns=True
    )
    stop_window = Window.partitionBy("stop_id").orderBy("departure_seconds")
    running_best = timeline.groupBy(boarding_key).agg(
        F.max(F.max("journey")).over(stop_window).alias("journey")
    )

    leg = F.struct("journey", F.col("stop_id").alias("from_stop"), "departure_seconds")
    calls_with_leg = calls.join(running_best.dropna(), boarding_key, "left").withColumn(
        "leg",
        F.max(F.when(F.isnotnull("journey"), leg)).over(_preceding_calls_window()),
    )
    delay_scenarios = calls_with_leg.filter(F.isnotnull("leg")).select(
        "*", F.posexplode("delays").alias("step", "delay")
    )
    previous_journey = F.col("leg.journey")
    ride_description = F.format_string(
        "%s from %s to %s", "trip_id", "leg.from_stop", "stop_id"
    )
    journey = _journey_struct(
        chance=previous_journey["chance"]
        * F.col("run_chance")
        * F.get(F.lit(list(CONFIDENCE_LEVELS)), "step"),
        rides=previous_journey["rides"] + 1,
        leaves=F.coalesce(previous_journey["leaves"], "leg.departure_seconds"),
        arrives=F.col("arrival_seconds"),
        itinerary=F.concat_ws(
            ", then ", previous_journey["itinerary"], ride_description
        ),
    )
    return delay_scenarios.select(
        "stop_id", (F.col("arrival_seconds") + F.col("delay")).alias("arrived"), journey
    )


def _journey_struct(
    chance: Column, rides: Column, leaves: Column, arrives: Column, itinerary: Column
) -> Column:
    """Build a journey struct whose maximum is the best: highest probability, fewest rides, latest departure."""
    return F.struct(
        chance.alias("chance"),
        (-rides).alias("directness"),
        leaves.cast("bigint").alias("leaves"),
        rides.alias("rides"),
        arrives.cast("bigint").alias("arrives"),
        itinerary.cast("string").alias("itinerary"),
    ).alias("journey")


def _prune_dominated_journeys(candidates: DataFrame) -> DataFrame:
    """Keep each stop's Pareto-optimal journeys by arrival time and probability, at most one per second."""
    earlier_window = (
        Window.partitionBy("stop_id")
        .orderBy("arrived")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    best_per_arrival = candidates.groupBy("stop_id", "arrived").agg(
        F.max("journey").alias("journey")
    )
    with_running_max = best_per_arrival.withColumn(
        "to_beat", F.coalesce(F.max("journey.chance").over(earlier_window), F.lit(0))
    )
    return with_running_max.filter(F.col("journey.chance") > F.col("to_beat")).drop(
        "to_beat"
    )


def find_reliable_journeys(
    calls: DataFrame, start: Departure, deadline_seconds: int
) -> DataFrame:
    """Find each stop's journey most likely to meet the deadline, given ``with_reliability_estimates`` output.

    A journey succeeds if all its trips run, each arrives in time for the next one's scheduled
    departure, and the last arrives by the deadline. These events are assumed independent, and a missed
    connection counts as a failure even if a later trip would work, so the estimate is conservative.
    """
    arrival = F.col("arrival_seconds")
    is_chronological = F.coalesce(
        arrival >= F.max("departure_seconds").over(_preceding_calls_window()),
        F.lit(True),
    )
    calls_within_deadline = calls.filter(
        F.least(arrival, "departure_seconds") <= deadline_seconds
    )
    calls = materialize(
        calls_within_deadline.withColumn("in_order", is_chronological).filter(
            "in_order"
        )
    )

    null = F.lit(None)
    state = frontier = _build_origin_state(
        calls, start, _journey_struct(F.lit(1.0), F.lit(0), null, null, null)
    )
    checkpointer = IterationCheckpointer(calls.sparkSession)
    for ride_count in count(1):
        candidates = _extend_journeys(
            _filter_trips_serving_stops(calls, frontier), frontier, start
        ).filter(F.col("arrived") <= deadline_seconds)
        state = checkpointer.keep(_prune_dominated_journeys(state.union(candidates)))
        frontier = state.filter(F.col("journey.rides") == ride_count)
        if frontier.isEmpty():
            break
    best_journey = F.max(F.struct("journey", "arrived")).alias("best")
    return (
        state.filter(F.col("journey.rides") > 0)
        .groupBy("stop_id")
        .agg(best_journey)
        .select(
            "stop_id",
            F.lit(deadline_seconds).cast("bigint").alias("deadline_seconds"),
            F.col("best.journey.chance").alias("arrival_probability"),
            F.col("best.journey.rides").alias("ride_count"),
            F.col("best.journey.leaves").alias("departure_seconds"),
            F.col("best.journey.arrives").alias("arrival_seconds"),
            F.col("best.arrived").alias("cautious_arrival_seconds"),
            "best.journey.itinerary",
        )
    )
