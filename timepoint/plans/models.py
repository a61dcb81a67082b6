"""Queries that fit models to historical data. Each forecast logs its holdout error and that of its baselines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from timepoint.models import trip_matching
from timepoint.models.end_delay import forecast_end_delays
from timepoint.models.late_runs import forecast_late_runs
from timepoint.models.route_profiles import (
    PROFILE_KEY,
    cluster_profiles,
    build_route_profiles,
)
from timepoint.models.sparse_buckets import RUN_TOTALS_KEY, estimate_sparse_buckets
from timepoint.operators.vehicles import compute_vehicle_steps
from timepoint.plans.network_data import NetworkData


def end_delay_model(
    spark: SparkSession, data_dir: str, *, first_test_date: date
) -> DataFrame:
    """Forecast the last-stop delay of each run in the test period from its first three stops."""
    return forecast_end_delays(
        NetworkData(spark, data_dir).visits("route_id", "stop_id"), first_test_date
    ).rows


def late_run_model(
    spark: SparkSession, data_dir: str, *, first_test_date: date
) -> DataFrame:
    """Predict the probability that each run in the test period ends late, using pre-departure features."""
    data = NetworkData(spark, data_dir)
    return forecast_late_runs(data.runs(), data.calls(), first_test_date).rows


def sparse_bucket_estimates(
    spark: SparkSession, data_dir: str, *, first_test_date: date
) -> DataFrame:
    """Estimate punctuality for stop buckets that have too few events to score."""
    return estimate_sparse_buckets(
        NetworkData(spark, data_dir).totals(*RUN_TOTALS_KEY), first_test_date
    ).rows


def route_profile_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster routes by how their punctuality varies over the day, e.g. poor only at peak times."""
    return cluster_profiles(
        build_route_profiles(NetworkData(spark, data_dir).totals(*PROFILE_KEY)),
        clusters,
    )


def match_vehicles_to_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each vehicle position that has no trip ID to the most likely scheduled trip."""
    data = NetworkData(spark, data_dir)
    steps = compute_vehicle_steps(data.fixes())
    return trip_matching.match_vehicles_to_trips(
        steps, data.calls(), *data.planned(), data.current("stops")
    )
