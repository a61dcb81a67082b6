"""Rider-facing queries: the live feed, vehicle map, stop boards and score lookups.

Queries read the latest scores published to ``data_dir``, and compute them from the full history
only if none exist. Stop queries return all stops unless a ``stop_id`` is given.
Live views use the current time unless ``now`` is given in epoch seconds.
"""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from timepoint.config import TRIP_UPDATES, VEHICLE_POSITIONS
from timepoint.functions.buckets import TimeBucket, get_time_bucket
from timepoint.functions.labels import contains_text
from timepoint.operators import boards, live, lookups
from timepoint.plans.network_data import NetworkData
from timepoint.session import run_concurrently


def _resolve_now(now: int | None) -> int:
    return int(time.time()) if now is None else now


def live_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles in each source's latest snapshot."""
    return live.build_vehicle_view(NetworkData(spark, data_dir).live(VEHICLE_POSITIONS))


def live_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips in each source's latest snapshot, with their stop updates."""
    return live.build_trip_update_view(NetworkData(spark, data_dir).live(TRIP_UPDATES))


def live_vehicle_map(
    spark: SparkSession,
    data_dir: str,
    *,
    now: int | None = None,
    bucket: TimeBucket | None = None,
    route_text: str = "",
) -> DataFrame:
    """Return the live vehicles, coloured by their route's reliability in the current time bucket.

    ``bucket`` overrides the time bucket, and ``route_text`` filters to routes whose ID contains that text.
    """
    data = NetworkData(spark, data_dir)
    scores, latest_snapshots = run_concurrently(
        spark, data.published_route_scores, lambda: data.live(VEHICLE_POSITIONS)
    )
    vehicles = live.build_vehicle_view(latest_snapshots)
    matching_vehicles = vehicles.filter(contains_text(vehicles["route_id"], route_text))
    return boards.build_vehicle_map(
        matching_vehicles, scores, bucket or get_time_bucket(_resolve_now(now))
    )


def upcoming_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    now: int | None = None,
    stop_id: str | None = None,
) -> DataFrame:
    """Return each stop's upcoming arrivals in display order, with countdown and delay labels."""
    return boards.get_upcoming_arrivals(
        NetworkData(spark, data_dir).live(TRIP_UPDATES), _resolve_now(now), stop_id
    )


def propagated_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live arrivals with delays propagated to scheduled stops that are missing from the feed."""
    data = NetworkData(spark, data_dir)
    return live.propagate_arrival_delays(data.live(TRIP_UPDATES), data.calls())


def stop_profiles(
    spark: SparkSession, data_dir: str, *, stop_id: str | None = None
) -> DataFrame:
    """Return each stop with its reliability in every time bucket, without reading the live feed."""
    return boards.stop_profiles(
        boards.filter_by_stop(
            NetworkData(spark, data_dir).published_stop_scores(), stop_id
        )
    )


def stop_boards(
    spark: SparkSession,
    data_dir: str,
    *,
    now: int | None = None,
    stop_id: str | None = None,
) -> DataFrame:
    """Build one document per stop with its details, reliability in every time bucket and live arrivals."""
    data = NetworkData(spark, data_dir)
    scores, latest_snapshots = run_concurrently(
        spark, data.published_stop_scores, lambda: data.live(TRIP_UPDATES)
    )
    return boards.stop_boards(
        boards.filter_by_stop(scores, stop_id), latest_snapshots, _resolve_now(now)
    )


def stop_reliability_now(
    spark: SparkSession,
    data_dir: str,
    *,
    now: int | None = None,
    stop_id: str | None = None,
) -> DataFrame:
    """Return each stop's historical reliability for the local day type and time of day of ``now``."""
    scores = boards.filter_by_stop(
        NetworkData(spark, data_dir).published_stop_scores(), stop_id
    )
    return boards.get_stop_reliability(scores, get_time_bucket(_resolve_now(now)))


def filter_route_scores(
    spark: SparkSession, data_dir: str, *, requests: Sequence[lookups.ScoreFilter]
) -> DataFrame:
    """Filter the route scores by route, day type, time of day or confidence for each request."""
    scores = (
        NetworkData(spark, data_dir)
        .published_route_scores()
        .drop("cancellation_rate", "last_updated")
    )
    return lookups.filter_scores(scores, requests)


def match_live_vehicles(
    spark: SparkSession, data_dir: str, *, texts: Sequence[str]
) -> DataFrame:
    """For each search string, return the live vehicles whose route ID contains it and the match count."""
    vehicles = live_vehicles(spark, data_dir).select(
        "source_id", "entity_position", "vehicle_id", "route_id"
    )
    return lookups.match_routes(vehicles, texts)


def reliability_table(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: TimeBucket | None = None,
    route_text: str = "",
    orders: Sequence[tuple[str, bool]] = lookups.ALL_SORT_ORDERS,
) -> DataFrame:
    """Build the route reliability table for ``bucket`` (default: the current one) in each requested sort order."""
    scores = NetworkData(spark, data_dir).published_route_scores()
    return lookups.reliability_table(
        scores, bucket or get_time_bucket(_resolve_now(None)), route_text, orders
    )


def search_stops(
    spark: SparkSession, data_dir: str, *, texts: Sequence[str], limit: int = 20
) -> DataFrame:
    """Search scored stops by name substring."""
    return lookups.search_stops(
        NetworkData(spark, data_dir).published_stop_scores(), texts, limit
    )
