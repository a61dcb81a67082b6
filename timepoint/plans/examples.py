"""Example invocations of every query that requires a time, location or request parameter.

The examples replay one afternoon on one network with fixed parameters, so their output is
deterministic. None of these values are hardcoded in the queries themselves.
"""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from timepoint.functions.buckets import TimeBucket
from timepoint.operators.journeys import Departure
from timepoint.operators.lookups import ScoreFilter
from timepoint.plans import models, network, scoring, serving, streams

# Reference time for live views and score timestamps: Friday 3 April 2026, 15:30 UTC.
NOW = 1775230200
AS_OF = datetime.fromtimestamp(NOW, timezone.utc)

# File arrival cutoffs that split the input into incremental loads.
LOAD_CUTOFFS = (
    datetime(2026, 3, 22, 2, tzinfo=timezone.utc),
    datetime(2026, 3, 29, 2, tzinfo=timezone.utc),
)

# Train/test split: models are trained on earlier service dates and evaluated on the rest.
FIRST_TEST_DATE = date(2026, 3, 30)

# Journeys depart from the central stop at 16:00 on this date, with an arrival deadline of 18:00.
CENTRAL_STOP = "0001"
DEPARTURE = Departure(CENTRAL_STOP, date(2026, 4, 1), seconds=16 * 3600)
DEADLINE_SECONDS = 18 * 3600

# Sample rider requests.
SCORE_FILTERS = (
    ScoreFilter(route_id="1000_X1"),
    ScoreFilter(day_type="saturday", confident_only=True),
    ScoreFilter(route_id="", day_type="weekday", hour_bucket="am_peak"),
    ScoreFilter(day_type="Weekday"),
)
ROUTE_SEARCHES = (" X ", "_1", "")
STOP_SEARCHES = (" CROSS ", "Ó", "%", "")
TABLE_BUCKET = TimeBucket("weekday", "pm_peak")
TABLE_ROUTE_SEARCH = " X "


def route_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route scores, timestamped with ``AS_OF``."""
    return scoring.route_scores(spark, data_dir, as_of=AS_OF)


def stop_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop scores, timestamped with ``AS_OF``."""
    return scoring.stop_scores(spark, data_dir, as_of=AS_OF)


def incremental_route_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route scores after each of three weekly incremental loads."""
    return scoring.incremental_route_scores(spark, data_dir, cutoffs=LOAD_CUTOFFS)


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the scores against the final week."""
    return scoring.score_backtest(spark, data_dir, first_test_date=FIRST_TEST_DATE)


def live_vehicle_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live vehicle map as of ``NOW``."""
    return serving.live_vehicle_map(spark, data_dir, now=NOW)


def upcoming_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upcoming arrivals as of ``NOW``."""
    return serving.upcoming_arrivals(spark, data_dir, now=NOW)


def stop_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop boards as of ``NOW``."""
    return serving.stop_boards(spark, data_dir, now=NOW)


def stop_reliability_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop's historical reliability for the time bucket containing ``NOW``."""
    return serving.stop_reliability_now(spark, data_dir, now=NOW)


def filter_route_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route scores matching each filter in ``SCORE_FILTERS``."""
    return serving.filter_route_scores(spark, data_dir, requests=SCORE_FILTERS)


def match_live_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live vehicles matching each search term in ``ROUTE_SEARCHES``."""
    return serving.match_live_vehicles(spark, data_dir, texts=ROUTE_SEARCHES)


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday evening peak reliability table for routes matching ``TABLE_ROUTE_SEARCH``."""
    return serving.reliability_table(
        spark, data_dir, bucket=TABLE_BUCKET, route_text=TABLE_ROUTE_SEARCH
    )


def search_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops matching each search term in ``STOP_SEARCHES``."""
    return serving.search_stops(spark, data_dir, texts=STOP_SEARCHES)


def travel_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the travel times from the central stop."""
    return network.travel_times_from_hub(spark, data_dir, origin=CENTRAL_STOP)


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival times for journeys from the central stop."""
    return network.earliest_arrivals(spark, data_dir, start=DEPARTURE)


def reliable_journey_planning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most reliable journeys from the central stop."""
    return network.reliable_journey_planning(
        spark, data_dir, start=DEPARTURE, deadline_seconds=DEADLINE_SECONDS
    )


def end_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict end-of-run delays for the final week."""
    return models.end_delay_model(spark, data_dir, first_test_date=FIRST_TEST_DATE)


def late_run_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late-run probabilities for the final week."""
    return models.late_run_model(spark, data_dir, first_test_date=FIRST_TEST_DATE)


def sparse_bucket_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimates for stops with few samples, evaluated on the final week."""
    return models.sparse_bucket_estimates(
        spark, data_dir, first_test_date=FIRST_TEST_DATE
    )


def stream_vehicle_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the streaming vehicle map query with the current time fixed at ``NOW``."""
    return streams.stream_vehicle_map(spark, data_dir, now=NOW, out_dir=out_dir)


def stream_stop_boards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the streaming stop boards query with the current time fixed at ``NOW``."""
    return streams.stream_stop_boards(spark, data_dir, now=NOW, out_dir=out_dir)
