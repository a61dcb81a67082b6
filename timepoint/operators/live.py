"""Views of the live feed, built from each source's latest snapshot, which supersedes all earlier ones."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.config import LOCAL_TIMEZONE
from timepoint.functions import labels
from timepoint.functions.feeds import first_stop_update, poll_date, stop_update_delay
from timepoint.functions.times import day_origin, positive_epoch, valid_date
from timepoint.operators.entities import (
    explode_feed_entities,
    extract_stop_observations,
    flatten_trip_reports,
    flatten_vehicle_reports,
)
from timepoint.operators.events import EVENT_FIELDS, is_plausible_delay
from timepoint.sources.scratch import materialize

# An arrival stays on the arrivals board for this long after its predicted time.
GRACE_SECONDS = 60

# Entity fields used by the live views. All others can be pruned from the scan.
LIVE_FIELDS = (
    *EVENT_FIELDS,
    "id",
    "latitude",
    "longitude",
    "bearing",
    "speed",
    "timestamp",
)


def _poll_range_predicate(polls_df: DataFrame, max_ranges: int = 64) -> Column:
    """Build a predicate of a few narrow time ranges covering ``polls_df``, so Parquet can skip other row groups."""
    poll_time = F.col("run_timestamp")
    ranges = sorted(
        polls_df.groupBy(poll_date())
        .agg(F.min(poll_time), F.max(poll_time))
        .drop("poll_date")
        .collect()
    )
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = (
        [0, *sorted(indices_by_gap[: max_ranges - 1]), len(ranges)] if ranges else []
    )
    groups = (
        ranges[lower:upper] for lower, upper in zip(split_points, split_points[1:])
    )
    return reduce(
        or_,
        (
            poll_time.between(group[0][0], max(end for _, end in group))
            for group in groups
        ),
        F.lit(False),
    )


def get_latest_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return each source's latest snapshot by poll time, even if it is stale or empty.

    The latest polls are identified from three narrow columns, and payloads are read only around those times.
    A source retired years ago therefore adds only its final poll to the scan, not the years since.
    """
    latest_poll = F.max(F.struct("run_timestamp", "source_file")).alias("poll")
    latest_polls_df = materialize(
        snapshots_df.groupBy("source_id").agg(latest_poll).select("poll.*")
    )
    return snapshots_df.filter(_poll_range_predicate(latest_polls_df)).join(
        latest_polls_df, "source_file", "left_semi"
    )


def _explode_live_entities(live_df: DataFrame) -> DataFrame:
    return explode_feed_entities(live_df).withColumn(
        "feed_timestamp", positive_epoch(F.col("feed_timestamp"))
    )


def build_vehicle_view(live_df: DataFrame) -> DataFrame:
    """Return one flattened row per vehicle position. Missing values are null, never 0 or an empty string."""
    return flatten_vehicle_reports(_explode_live_entities(live_df)).select(
        "source_id",
        "entity_position",
        "feed_timestamp",
        "entity_id",
        "vehicle_id",
        "trip_id",
        "route_id",
        "latitude",
        "longitude",
        "bearing",
        "speed",
        positive_epoch(F.col("fix_time")).alias("fix_time"),
    )


def build_trip_update_view(live_df: DataFrame) -> DataFrame:
    """Return one row per trip update, with an array of its flattened stop updates in feed order."""

    def flatten_stop_update(update: Column) -> Column:
        return F.struct(
            update["stop_id"].alias("stop_id"),
            update["stop_sequence"].alias("stop_sequence"),
            update["arrival"]["delay"].alias("arrival_delay_sec"),
            positive_epoch(update["arrival"]["time"]).alias("arrival_time"),
            update["departure"]["delay"].alias("departure_delay_sec"),
            positive_epoch(update["departure"]["time"]).alias("departure_time"),
        )

    return flatten_trip_reports(
        _explode_live_entities(live_df).filter(F.isnotnull("trip_update"))
    ).select(
        "source_id",
        "entity_position",
        "feed_timestamp",
        "entity_id",
        "trip_id",
        "route_id",
        F.transform(
            F.coalesce("stop_time_update", F.array()), flatten_stop_update
        ).alias("stop_time_updates"),
    )


def get_pending_arrivals(
    live_df: DataFrame, now: int, grace_seconds: int = GRACE_SECONDS
) -> DataFrame:
    """Return the unexpired stop updates for all stops.

    Expiry is relative to the feed timestamp, so a stale feed does not empty the arrivals boards. ``now``
    is the fallback when that timestamp is missing. Updates without a predicted time are kept.
    """
    predicted_time = F.coalesce(
        positive_epoch(F.col("update.arrival.time")),
        positive_epoch(F.col("update.departure.time")),
    )
    reference_time = F.coalesce("feed_timestamp", F.lit(now))
    is_pending = F.isnotnull("stop_id") & F.coalesce(
        predicted_time >= reference_time - grace_seconds, F.lit(True)
    )
    return (
        extract_stop_observations(_explode_live_entities(live_df))
        .filter(is_pending)
        .select(
            "stop_id",
            "source_id",
            "entity_position",
            "update_position",
            "trip_id",
            "route_id",
            predicted_time.alias("predicted_time"),
            F.col("delay_seconds").alias("delay_sec"),
        )
    )


def propagate_arrival_delays(
    live_df: DataFrame, stop_times_df: DataFrame, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Predict arrivals for live trips by forward-filling each reported delay to the downstream stops."""

    def to_delay_anchor(update: Column, index: Column) -> Column:
        delay = stop_update_delay(update)
        fields = F.struct(
            update["stop_sequence"].alias("sequence"),
            index.alias("index"),
            delay.alias("delay"),
        )
        return F.when(is_plausible_delay(delay), fields)

    trips_df = flatten_trip_reports(explode_feed_entities(live_df)).select(
        "source_id",
        "entity_position",
        "trip_id",
        day_origin(valid_date(F.col("start_date")), timezone).alias("origin"),
        F.transform("stop_time_update", to_delay_anchor).alias("anchors"),
    )
    last_anchor = F.array_max(
        F.filter("anchors", lambda anchor: anchor["sequence"] <= F.col("stop_sequence"))
    )
    filled_df = (
        trips_df.filter(F.isnotnull("origin"))
        .join(stop_times_df, "trip_id")
        .withColumn("anchor", last_anchor)
    )
    return filled_df.filter(F.isnotnull("anchor")).select(
        "source_id",
        "entity_position",
        "stop_sequence",
        "trip_id",
        "stop_id",
        F.col("anchor.delay").alias("delay_seconds"),
        (F.col("anchor.sequence") == F.col("stop_sequence")).alias("is_reported"),
        F.try_add(F.col("origin") + F.col("anchor.delay"), "arrival_seconds").alias(
            "predicted_time"
        ),
    )


def build_next_stop_report(entities_df: DataFrame) -> DataFrame:
    """Build a status line for each trip update, showing its first listed stop and the delay there."""
    first_update = first_stop_update()
    delay = stop_update_delay(first_update)
    trip_label = F.concat(
        F.lit("route="),
        labels.default_if_empty(F.col("trip_update.trip.route_id"), "UNKNOWN_ROUTE"),
        F.lit(" trip="),
        labels.default_if_empty(F.col("trip_update.trip.trip_id"), "UNKNOWN_TRIP"),
    )
    stop_label = F.concat(
        F.lit(" next_stop="),
        labels.default_if_empty(first_update["stop_id"], "UNKNOWN_STOP"),
        F.lit(" delay="),
        labels.duration_label(delay),
    )
    suffix = F.when(F.size("trip_update.stop_time_update") > 0, stop_label).otherwise(
        ": no stop-level updates"
    )
    return entities_df.filter(F.isnotnull("trip_update")).select(
        "source_file",
        "entity_position",
        delay.alias("delay_seconds"),
        F.concat(trip_label, suffix).alias("summary"),
    )
