"""Queries that ingest feeds and backfill stored tables from late-arriving files."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.config import FEEDS, TRIP_UPDATES, VEHICLE_POSITIONS
from timepoint.jobs import ingest, repair
from timepoint.jobs.layout import DataFolder, stored_entities
from timepoint.jobs.nightly import write_stop_events
from timepoint.operators import decoding
from timepoint.operators.entities import (
    entity_outline,
    explode_feed_entities,
    union_feeds,
)
from timepoint.operators.events import get_updates_with_trip_keys
from timepoint.plans.network_data import NetworkData
from timepoint.session import map_concurrently
from timepoint.sources.snapshots import partition_by_poll_date

_ENTITY_COLUMNS = ("source_file", "entity_position", "feed_timestamp", "entity_id")


def trip_update_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw entities of the trip updates feed with their full payloads."""
    snapshots = NetworkData(spark, data_dir).snapshots(TRIP_UPDATES)
    return explode_feed_entities(snapshots).select(*_ENTITY_COLUMNS, "trip_update")


def vehicle_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw entities of the vehicle positions feed with their full payloads."""
    snapshots = NetworkData(spark, data_dir).snapshots(VEHICLE_POSITIONS)
    return explode_feed_entities(snapshots).select(*_ENTITY_COLUMNS, "vehicle")


def stop_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stop updates that have route and trip IDs, before any timetable join or delay filter."""
    return get_updates_with_trip_keys(NetworkData(spark, data_dir).trip_entities())


def land_feed_snapshots(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Decode the fetched messages of both feeds and write one JSON snapshot per poll."""
    messages = NetworkData(spark, data_dir).read("feed_messages")
    return ingest.land_messages(DataFolder(spark, out_dir), messages).report()


def feed_field_inventory(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Land the fetched messages and list the fields each source sends, including any not in the schema."""
    messages = NetworkData(spark, data_dir).read("feed_messages")
    return decoding.profile_json_fields(
        ingest.land_messages(DataFolder(spark, out_dir), messages).documents
    )


def decode_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode stop updates from the binary trip messages."""
    return decoding.decode_stop_updates(
        NetworkData(spark, data_dir).read("feed_messages")
    )


def decode_vehicle_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode positions from the binary vehicle messages."""
    return decoding.decode_vehicle_positions(
        NetworkData(spark, data_dir).read("feed_messages")
    )


def validate_landed_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate the delivered JSON files, quarantine invalid ones and deduplicate to one delivery per file."""
    return ingest.validate_deliveries(
        DataFolder(spark, out_dir), NetworkData(spark, data_dir).read("landed_files")
    )


def merge_landed_entities(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge the delivered files into both entity tables, building them first if missing, and return their union."""
    data = NetworkData(spark, data_dir)
    folder = DataFolder(spark, out_dir)

    def merge_feed(feed: str) -> DataFrame:
        table = folder.entity_table(feed)
        if not table.exists():
            table.overwrite(
                stored_entities(partition_by_poll_date(data.snapshots(feed))),
                clustered=True,
            )
        return repair.merge_entities(folder, data.read("landed_files"), feed)

    entities_by_feed = dict(zip(FEEDS, map_concurrently(spark, merge_feed, FEEDS)))
    return union_feeds(
        entities_by_feed, lambda df, feed: entity_outline(df, feed, "delivery_id")
    )


def backfill_stop_events(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill the event table, building it first if missing, and report the changes per service date."""
    data = NetworkData(spark, data_dir)
    folder = DataFolder(spark, out_dir)
    timetable = data.timetable()
    if not folder.event_table().exists():
        write_stop_events(folder, data.trip_entities(), timetable)
    return repair.backfill_events(folder, data.read("landed_files"), timetable)
