"""Flatten feed snapshots into entities, and entities into stop updates. No data cleaning is applied."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.config import TRIP_UPDATES
from timepoint.functions.feeds import (
    header_epoch,
    array_size_or_zero,
    stop_update_delay,
)
from timepoint.functions.times import parse_epoch
from timepoint.schemas import PAYLOAD_FIELD


def explode_feed_entities(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots of either feed into one row per entity, leaving the payload nested.

    Other snapshot columns are preserved, and ``entity_position`` is 1-based.
    """
    passthrough_columns = [
        *snapshots.drop("header", "entity").columns,
        "feed_timestamp",
    ]
    timestamped = snapshots.withColumn("feed_timestamp", header_epoch())
    exploded = timestamped.select(
        *passthrough_columns, F.posexplode("entity").alias("index", "item")
    )
    flattened = exploded.select(
        *passthrough_columns, (F.col("index") + 1).alias("entity_position"), "item.*"
    )
    return flattened.withColumnRenamed("id", "entity_id")


def flatten_trip_reports(entities: DataFrame) -> DataFrame:
    """Flatten the ``trip_update`` struct and its nested ``trip`` into top-level columns."""
    payloads = entities.select("*", "trip_update.*").drop("trip_update")
    return payloads.select("*", "trip.*").drop("trip")


def explode_stop_updates(trip_reports: DataFrame) -> DataFrame:
    """Explode ``flatten_trip_reports`` output into one row per stop update; ``update_position`` is 1-based.

    ``delay_seconds`` and ``reported_time`` use the arrival and independently fall back to the departure.
    """
    passthrough_columns = trip_reports.drop("stop_time_update").columns
    exploded = trip_reports.select(
        *passthrough_columns, F.posexplode("stop_time_update").alias("index", "update")
    )
    return exploded.select(
        *passthrough_columns,
        (F.col("index") + 1).alias("update_position"),
        "update",
        "update.stop_sequence",
        "update.stop_id",
        stop_update_delay(F.col("update")).alias("delay_seconds"),
        parse_epoch(F.coalesce("update.arrival.time", "update.departure.time")).alias(
            "reported_time"
        ),
    )


def extract_stop_observations(entities: DataFrame) -> DataFrame:
    """Return one row per stop update in the trip entities."""
    return explode_stop_updates(flatten_trip_reports(entities))


def flatten_vehicle_reports(entities: DataFrame) -> DataFrame:
    """Flatten the entities that have a vehicle position; ``fix_time`` is the position's timestamp."""
    return entities.filter(F.col("vehicle").isNotNull()).select(
        *entities.drop("vehicle").columns,
        F.col("vehicle.vehicle.id").alias("vehicle_id"),
        "vehicle.trip.*",
        "vehicle.position.*",
        parse_epoch(F.col("vehicle.timestamp")).alias("fix_time"),
    )


def entity_outline(entities: DataFrame, feed: str, *more: str) -> DataFrame:
    """Project entities onto a schema common to both feeds, plus the extra columns in ``more``."""
    payload_field = PAYLOAD_FIELD[feed]
    stop_updates = "trip_update.stop_time_update" if feed == TRIP_UPDATES else F.array()
    return entities.select(
        "source_file",
        "entity_position",
        "feed_timestamp",
        "entity_id",
        f"{payload_field}.trip.trip_id",
        F.col(f"{payload_field}.vehicle.id").alias("vehicle_id"),
        array_size_or_zero(stop_updates).alias("stop_update_count"),
        *more,
    )


def union_feeds(
    dfs_by_feed: Mapping[str, DataFrame],
    transform: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, feed)`` to each feed and union the results with a leading ``feed`` column."""
    transformed_dfs = (
        transform(df, feed).select(F.lit(feed).alias("feed"), "*")
        for feed, df in dfs_by_feed.items()
    )
    return reduce(DataFrame.unionByName, transformed_dfs)
