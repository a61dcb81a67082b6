"""Streaming queries over the feed snapshots.

Each query processes the available files and returns its result. When rerun with the same ``out_dir``, it
resumes from its checkpoint and reads only new files. With a trigger ``interval`` such as ``"30 seconds"``, it
runs continuously instead, and the vehicle map and stop boards reload the scores whenever new ones are published
to ``data_dir``. If a poll is redelivered with different content, the stream restarts from scratch in a new folder.
"""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from timepoint.config import FEEDS, TRIP_UPDATES, VEHICLE_POSITIONS
from timepoint.functions.times import HOUR
from timepoint.jobs.layout import DataFolder
from timepoint.operators.entities import entity_outline, union_feeds
from timepoint.operators.events import EVENT_FIELDS
from timepoint.operators.live import LIVE_FIELDS
from timepoint.operators.vehicles import TRACK_FIELDS
from timepoint.operators.visits import VISIT_FIELDS
from timepoint.plans.network_data import NetworkData
from timepoint.streaming import boards, delays, feeds, scores, vehicle_delays
from timepoint.streaming.runner import StreamJob


def _make_clock(now: int | None) -> Callable[[], float]:
    return time.time if now is None else lambda: now


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    start: Callable[[NetworkData, str], StreamJob],
) -> DataFrame:
    folder = DataFolder(spark, out_dir)
    while True:
        data = NetworkData(spark, data_dir)
        revision = data.revision()
        result = start(data, folder.stream(name, revision)).wait(
            give_up=lambda: data.revision() != revision
        )
        if data.revision() == revision:
            return result


def _combine_feed_jobs(
    start: Callable[[DataFrame, str, str | None], StreamJob],
    transform: Callable[[DataFrame, str], DataFrame],
    interval: str | None,
) -> Callable[[NetworkData, str], StreamJob]:
    def start_feed_jobs(data: NetworkData, folder: str) -> StreamJob:
        jobs = {
            feed: start(data.snapshot_stream(feed), f"{folder}/{feed}", interval)
            for feed in FEEDS
        }
        queries = [query for job in jobs.values() for query in job.queries]
        return StreamJob(
            queries,
            lambda: union_feeds(
                {feed: job.read() for feed, job in jobs.items()}, transform
            ),
        )

    return start_feed_jobs


def stream_entities(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each new snapshot to its feed's entity table exactly once."""
    return _run_stream_job(
        spark,
        data_dir,
        out_dir,
        "entities",
        _combine_feed_jobs(feeds.stream_entities, entity_outline, interval),
    )


def stream_latest_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest snapshot per feed and source, fully replacing the previous one."""
    start = _combine_feed_jobs(
        feeds.stream_live_snapshots, feeds.describe_live, interval
    )
    return _run_stream_job(spark, data_dir, out_dir, "live", start)


def stream_feed_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track collection outages per feed and source, retracting those filled by late-arriving files."""

    def start(data: NetworkData, folder: str) -> StreamJob:
        polls = {feed: data.snapshot_stream(feed, fields=()) for feed in FEEDS}
        return feeds.stream_feed_outages(polls, folder, interval)

    return _run_stream_job(spark, data_dir, out_dir, "outages", start)


def stream_vehicle_map(
    spark: SparkSession,
    data_dir: str,
    *,
    now: int | None = None,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Refresh the scored vehicle map whenever vehicle snapshots arrive."""

    def start(data: NetworkData, folder: str) -> StreamJob:
        snapshots = data.snapshot_stream(VEHICLE_POSITIONS, LIVE_FIELDS)
        return boards.stream_vehicle_map(
            snapshots, data.followed_route_scores(), folder, interval, _make_clock(now)
        )

    return _run_stream_job(spark, data_dir, out_dir, "vehicle_map", start)


def stream_stop_boards(
    spark: SparkSession,
    data_dir: str,
    *,
    now: int | None = None,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Refresh each stop's arrivals and historical reliability whenever trip snapshots arrive."""

    def start(data: NetworkData, folder: str) -> StreamJob:
        snapshots = data.snapshot_stream(TRIP_UPDATES, EVENT_FIELDS)
        return boards.stream_stop_boards(
            snapshots, data.followed_stop_scores(), folder, interval, _make_clock(now)
        )

    return _run_stream_job(spark, data_dir, out_dir, "stop_boards", start)


def stream_route_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the full-history route scores as snapshots arrive."""

    def start(data: NetworkData, folder: str) -> StreamJob:
        snapshots = data.snapshot_stream(TRIP_UPDATES, EVENT_FIELDS)
        return scores.stream_route_scores(snapshots, data.timetable(), folder, interval)

    return _run_stream_job(spark, data_dir, out_dir, "route_scores", start).drop(
        "last_updated"
    )


def stream_stop_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the full-history stop scores as snapshots arrive."""

    def start(data: NetworkData, folder: str) -> StreamJob:
        snapshots = data.snapshot_stream(TRIP_UPDATES, EVENT_FIELDS)
        return scores.stream_stop_scores(
            snapshots, data.timetable(), data.current("stops"), folder, interval
        )

    return _run_stream_job(spark, data_dir, out_dir, "stop_scores", start).drop(
        "last_updated"
    )


def stream_stop_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    period_seconds: int = HOUR,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert one row per stop visit, replacing earlier forecasts with the latest report."""

    def start(data: NetworkData, folder: str) -> StreamJob:
        snapshots = data.snapshot_stream(TRIP_UPDATES, VISIT_FIELDS)
        return delays.stream_stop_visits(snapshots, folder, interval, period_seconds)

    return _run_stream_job(spark, data_dir, out_dir, "stop_visits", start)


def stream_route_delay_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    window_seconds: int = 900,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate route punctuality in time windows (15 minutes by default), quarantining files that land too late."""

    def start(data: NetworkData, folder: str) -> StreamJob:
        snapshots = data.snapshot_stream(TRIP_UPDATES, EVENT_FIELDS)
        windows_job = delays.stream_route_delay_windows(
            snapshots, folder, interval, window_seconds
        )
        late_snapshots_job = delays.stream_late_snapshots(
            data.snapshot_stream(TRIP_UPDATES), folder, interval
        )
        return StreamJob(
            windows_job.queries + late_snapshots_job.queries, windows_job.read
        )

    return _run_stream_job(spark, data_dir, out_dir, "delay_windows", start)


def stream_delay_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    period_seconds: int = HOUR,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Raise one alert per continuous period of late running on a route, extending it while delays persist."""

    def start(data: NetworkData, folder: str) -> StreamJob:
        snapshots = data.snapshot_stream(TRIP_UPDATES, EVENT_FIELDS)
        return delays.stream_delay_alerts(
            snapshots, folder, interval, period_seconds=period_seconds
        )

    return _run_stream_job(spark, data_dir, out_dir, "delay_alerts", start)


def stream_vehicle_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the two feeds to enrich each vehicle position with the delay its trip reported at that time."""

    def start(data: NetworkData, folder: str) -> StreamJob:
        vehicle_snapshots = data.snapshot_stream(VEHICLE_POSITIONS, TRACK_FIELDS)
        trip_snapshots = data.snapshot_stream(TRIP_UPDATES, EVENT_FIELDS)
        return vehicle_delays.stream_vehicle_delays(
            vehicle_snapshots, trip_snapshots, folder, interval
        )

    return _run_stream_job(spark, data_dir, out_dir, "vehicle_delays", start)
