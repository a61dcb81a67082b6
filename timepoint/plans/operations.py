"""Queries on observed service performance, based on stop visits and vehicle tracks."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.jobs.incremental import StopRunSketches
from timepoint.jobs.layout import DataFolder
from timepoint.operators import connections, passages, punctuality, vehicles
from timepoint.plans.network_data import NetworkData


def stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stop visit, deduplicated to its latest forecast."""
    return NetworkData(spark, data_dir).visits()


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each trip run: its start delay, its end delay and where it first became late."""
    return NetworkData(spark, data_dir).runs()


def segment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the added delay and travel time between each pair of consecutive stops."""
    return NetworkData(spark, data_dir).segments().drop("source_id")


def running_time_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend changes to scheduled running times by route, segment and time of day."""
    return punctuality.running_time_advice(
        NetworkData(spark, data_dir).visits("route_id", "stop_id", "observed_time")
    )


def dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time (time spent stationary at a stop) per route and stop."""
    return punctuality.compute_dwell_times(NetworkData(spark, data_dir).reports())


def early_running_rates(
    spark: SparkSession, data_dir: str, *, early_seconds: int = 60
) -> DataFrame:
    """Compute how often each route runs ahead of schedule, which the scores count as on time."""
    return punctuality.compute_early_running_rates(
        NetworkData(spark, data_dir).visits("route_id"), early_seconds
    )


def on_time_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's on-time rate, with error margins that account for correlated delays within a run."""
    return punctuality.compute_on_time_confidence(
        NetworkData(spark, data_dir).visits("route_id")
    )


def route_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's punctuality per day and over a trailing seven-day window."""
    return punctuality.compute_route_daily_trend(
        NetworkData(spark, data_dir).visits("route_id")
    )


def unusual_route_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per route and day, flagging outliers with much higher delay than is usual for the route."""
    return punctuality.unusual_route_days(
        NetworkData(spark, data_dir).visits("route_id")
    )


def route_delay_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per route and direction to separate initial delay from delay added en route."""
    return punctuality.fit_route_delay_growth(
        NetworkData(spark, data_dir).visits("route_id", "direction_id")
    )


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of the feed's forecasts by source and forecast horizon."""
    return punctuality.compute_prediction_accuracy(
        NetworkData(spark, data_dir).reports()
    )


def stop_distinct_runs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct runs in each stop's sample from stored daily sketches."""
    sketches = StopRunSketches(DataFolder(spark, out_dir))
    sketches.summarise(NetworkData(spark, data_dir).reports())
    return sketches.distinct_runs()


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure bunching and expected wait time at each stop of a route."""
    visits = NetworkData(spark, data_dir).visits(
        "route_id", "direction_id", "stop_id", "observed_time"
    )
    return connections.compute_headway_regularity(visits)


def excess_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much irregular headways add to the scheduled wait at each stop of a route."""
    visits = NetworkData(spark, data_dir).visits(
        "route_id", "direction_id", "stop_id", "observed_time"
    )
    return connections.excess_wait_times(visits)


def transfer_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate of the next scheduled transfer to another route at the same stop."""
    return connections.compute_transfer_reliability(
        NetworkData(spark, data_dir).visits("route_id", "stop_id", "observed_time")
    )


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a vehicle that ends one run late starts its next run late."""
    return connections.compute_knock_on_delays(run_summaries(spark, data_dir))


def vehicle_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered vehicle tracks with stale duplicates and invalid positions removed."""
    return vehicles.compute_vehicle_steps(NetworkData(spark, data_dir).fixes()).drop(
        "previous"
    )


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, tracked time and mean speed per vehicle and day."""
    return vehicles.compute_vehicle_daily_distance(vehicle_tracks(spark, data_dir))


def vehicle_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect where and when vehicles were stationary for at least five minutes."""
    return vehicles.detect_vehicle_stalls(
        vehicles.compute_vehicle_steps(NetworkData(spark, data_dir).fixes())
    )


def arrivals_from_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each tracked run's stop arrival times from vehicle positions and join the trip feed's reported times."""
    data = NetworkData(spark, data_dir)
    arrivals = passages.infer_arrivals(
        data.fixes(), data.calls(), data.current("stops")
    )
    return passages.with_reported_times(
        arrivals, data.visits("observed_time", "reported_at")
    )


def delay_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vehicle positions into a delay grid, using the delay at the run's most recent stop."""
    data = NetworkData(spark, data_dir)
    return vehicles.build_delay_heat_map(data.fixes(), data.visits("observed_time"))
