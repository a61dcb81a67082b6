"""Punctuality metrics over tumbling windows of poll time, and sessionized delay alerts.

Both report distinct trip counts, which are not additive. They are therefore built from per-trip
*partial aggregates*, which can be unioned with newer partials and merged incrementally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.scores import is_on_time
from timepoint.functions.times import floor_to
from timepoint.operators.events import get_valid_updates
from timepoint.operators.ordering import sessionize_intervals

_WINDOW_KEY = ["route_id", "window_start"]
_ALERT_KEY = ["route_id", "alert_start", "alert_end"]


def _to_partials(updates: DataFrame) -> DataFrame:
    delay = F.col("delay_seconds")
    return updates.withColumns(
        {
            "update_count": F.lit(1),
            "on_time_count": is_on_time().cast("int"),
            "delay_sum": delay,
            "max_delay_seconds": delay,
        }
    )


def _merge_partials(
    partials: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return partials.groupBy(*keys).agg(
        F.sum("update_count").alias("update_count"),
        F.sum("on_time_count").alias("on_time_count"),
        F.sum("delay_sum").alias("delay_sum"),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
        *extra_aggs,
    )


def compute_window_partials(trip_entities: DataFrame, window_seconds: int) -> DataFrame:
    """Aggregate valid stop updates per route, trip and tumbling window."""
    windowed = trip_entities.withColumn(
        "window_start", floor_to(F.col("run_timestamp"), window_seconds)
    )
    return merge_window_partials(_to_partials(get_valid_updates(windowed)))


def merge_window_partials(partials: DataFrame) -> DataFrame:
    """Merge unioned ``compute_window_partials`` outputs into one row per route, trip and window."""
    return _merge_partials(partials, [*_WINDOW_KEY, "trip_id"])


def finalize_delay_windows(partials: DataFrame) -> DataFrame:
    """Aggregate merged partials into one row per route and window."""
    return _merge_partials(
        partials, _WINDOW_KEY, F.count("*").alias("trip_count")
    ).select(
        *_WINDOW_KEY,
        "update_count",
        "on_time_count",
        "trip_count",
        (F.col("delay_sum") / F.col("update_count")).alias("avg_delay_seconds"),
        "max_delay_seconds",
    )


def compute_alert_partials(trip_entities: DataFrame) -> DataFrame:
    """Aggregate late stop updates into one zero-duration alert per route, trip and poll."""
    poll_time = F.col("run_timestamp")
    late_partials = _to_partials(get_valid_updates(trip_entities).filter(~is_on_time()))
    return _merge_partials(
        late_partials.withColumns({"alert_start": poll_time, "alert_end": poll_time}),
        [*_ALERT_KEY, "trip_id"],
    )


def merge_alert_partials(partials: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each route's alerts that are less than ``gap_seconds`` apart.

    Only distinct intervals are sorted: at most one per second, regardless of how many trips are late.
    """
    sessionized = sessionize_intervals(
        partials.select(_ALERT_KEY).distinct(),
        ["route_id"],
        "alert_start",
        "alert_end",
        gap_seconds - 1,
    )
    session_window = Window.partitionBy("route_id", "chain")
    session_bounds = sessionized.select(
        *_ALERT_KEY,
        F.min("alert_start").over(session_window).alias("first"),
        F.max("alert_end").over(session_window).alias("last"),
    )
    rekeyed = partials.join(session_bounds, _ALERT_KEY).withColumns(
        {"alert_start": F.col("first"), "alert_end": F.col("last")}
    )
    return _merge_partials(rekeyed, [*_ALERT_KEY, "trip_id"])


def finalize_delay_alerts(partials: DataFrame) -> DataFrame:
    """Aggregate merged partials into one row per alert."""
    return _merge_partials(
        partials, _ALERT_KEY, F.count("*").alias("trip_count")
    ).select(
        *_ALERT_KEY,
        F.col("update_count").alias("sightings"),
        "trip_count",
        "max_delay_seconds",
    )
