"""Network-wide queries: nearby stops, delay corridors, journey planning and incident detection."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.operators import disruptions, journeys, nearby, network
from timepoint.operators.vehicles import detect_vehicle_stalls, compute_vehicle_steps
from timepoint.plans.network_data import NetworkData


def better_nearby_stops(
    spark: SparkSession, data_dir: str, *, walk_metres: float = 400.0
) -> DataFrame:
    """For each scored stop, find a more reliable stop within walking distance at the same time of day."""
    return nearby.better_nearby_stops(
        NetworkData(spark, data_dir).published_stop_scores(), walk_metres
    )


def delay_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent segments where delay increases into connected corridors."""
    return network.delay_corridors(NetworkData(spark, data_dir).segments())


def travel_times_from_hub(
    spark: SparkSession, data_dir: str, *, origin: str
) -> DataFrame:
    """Compute typical and conservative travel times from ``origin`` to every stop, using observed segment times."""
    return network.compute_travel_times(NetworkData(spark, data_dir).segments(), origin)


def earliest_arrivals(
    spark: SparkSession, data_dir: str, *, start: journeys.Departure
) -> DataFrame:
    """Compute the earliest scheduled arrival at every stop, allowing any number of transfers."""
    data = NetworkData(spark, data_dir)
    calls = journeys.get_valid_calls(data.calls(), *data.planned(), start)
    return journeys.earliest_arrivals(calls, start)


def reliable_journey_planning(
    spark: SparkSession,
    data_dir: str,
    *,
    start: journeys.Departure,
    deadline_seconds: int
) -> DataFrame:
    """For each stop, find the journey most likely to arrive by the deadline, based on historical performance."""
    data = NetworkData(spark, data_dir)
    calls = journeys.get_valid_calls(data.calls(), *data.planned(), start)
    calls_with_reliability = journeys.with_reliability_estimates(
        calls, data.visits("route_id", "direction_id", "stop_id"), data.run_states()
    )
    return journeys.find_reliable_journeys(
        calls_with_reliability, start, deadline_seconds
    )


def disruption_detection(
    spark: SparkSession, data_dir: str, *, min_trips: int = 3
) -> DataFrame:
    """Detect incidents from unusual delays, stalls and cancellations, and list the affected routes."""
    data = NetworkData(spark, data_dir)
    stalls = detect_vehicle_stalls(compute_vehicle_steps(data.fixes()))
    visits = data.visits(
        "route_id", "stop_id", "source_id", "observed_time", "reported_at"
    )
    observations = disruptions.build_trip_observations(
        visits, stalls, data.run_states(), data.current("stops")
    )
    return disruptions.detect_incidents(observations, min_trips)
