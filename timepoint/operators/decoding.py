"""Decode and flatten archived binary messages. Messages that fail to decode are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint import schemas
from timepoint.config import FEEDS, TRIP_UPDATES, VEHICLE_POSITIONS
from timepoint.functions.times import parse_epoch
from timepoint.operators import entities
from timepoint.sources.messages import decode_messages

# Maximum depth of nested objects and arrays in the public feed format.
MAX_NESTING_DEPTH = 8


def _decode_entities(messages: DataFrame, feed: str) -> DataFrame:
    feed_messages = messages.filter(F.col("feed") == feed).select(
        "message_id", "payload"
    )
    return entities.explode_feed_entities(decode_messages(feed_messages, feed))


def decode_stop_updates(messages: DataFrame) -> DataFrame:
    """Decode trip update messages into one row per stop update. Retries are not deduplicated."""
    return entities.extract_stop_observations(
        _decode_entities(messages, TRIP_UPDATES)
    ).select(
        "message_id",
        "entity_position",
        "update_position",
        "feed_timestamp",
        "entity_id",
        "trip_id",
        "route_id",
        "start_date",
        "stop_sequence",
        "stop_id",
        F.col("update.arrival.delay").alias("arrival_delay"),
        parse_epoch(F.col("update.arrival.time")).alias("arrival_time"),
        F.col("update.departure.delay").alias("departure_delay"),
        parse_epoch(F.col("update.departure.time")).alias("departure_time"),
        "update.schedule_relationship",
    )


def decode_vehicle_positions(messages: DataFrame) -> DataFrame:
    """Decode vehicle messages into one row per vehicle position. Retries are not deduplicated."""
    return entities.flatten_vehicle_reports(
        _decode_entities(messages, VEHICLE_POSITIONS)
    ).select(
        "message_id",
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
        "fix_time",
    )


def profile_json_fields(
    documents: DataFrame, max_nesting: int = MAX_NESTING_DEPTH
) -> DataFrame:
    """Compute usage statistics for every leaf field path in the JSON ``body``, per feed and source.

    Parsing needs no schema: objects and arrays are exploded one level at a time, and scalars pass through.
    """
    poll_key = ["feed", "source_id", "run_timestamp"]
    nodes = documents.select(
        *poll_key,
        F.lit(None).cast("string").alias("field_path"),
        F.parse_json("body").alias("node")
    )
    for _ in range(max_nesting):
        children = documents.sparkSession.tvf.variant_explode_outer(
            F.col("node").outer()
        )
        path = F.concat_ws(".", "field_path", "key")
        node = F.coalesce("value", "node")
        nodes = nodes.lateralJoin(children).select(
            *poll_key, path.alias("field_path"), node.alias("node")
        )
    is_empty_object = F.schema_of_variant("node") == "OBJECT<>"
    field_stats = (
        nodes.filter(~is_empty_object)
        .groupBy("feed", "source_id", "field_path")
        .agg(
            F.count("*").alias("value_count"),
            F.count_distinct(F.col("node").cast("string")).alias("distinct_count"),
            F.count_distinct("run_timestamp").alias("snapshot_count"),
            F.min("run_timestamp").alias("first_poll"),
            F.max("run_timestamp").alias("last_poll"),
        )
    )
    in_schema_conditions = (
        (F.col("feed") == feed)
        & F.col("field_path").isin(schemas.leaf_paths(schemas.document_schema(feed)))
        for feed in FEEDS
    )
    return field_stats.select(
        *field_stats.columns[:3],
        F.greatest(*in_schema_conditions).alias("is_declared"),
        *field_stats.columns[3:]
    )
