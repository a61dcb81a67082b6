"""Column expressions over feed snapshots, entities and stop updates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from timepoint.functions.times import to_local_date, parse_epoch
from timepoint.schemas import PAYLOAD_FIELD


def poll_date() -> Column:
    """Return the UTC date on which a snapshot was polled, the partition column of the feed tables."""
    return to_local_date(F.col("run_timestamp")).alias("poll_date")


def file_epoch() -> Column:
    """Parse the epoch from the ``source_file`` name, or return null. Unlike the path, it sorts chronologically."""
    return parse_epoch(
        F.substring_index(F.substring_index("source_file", "/", -1), ".", 1)
    ).alias("file_epoch")


def landed_later_than(seconds: int) -> Column:
    """Return whether a snapshot's file landed more than ``seconds`` after it was polled."""
    return F.unix_micros("landed_at") > (F.col("run_timestamp") + seconds) * 1_000_000


def header_epoch() -> Column:
    """Return the publisher's creation time from the snapshot header, in epoch seconds."""
    return parse_epoch(F.col("header.timestamp"))


def array_size_or_zero(array_col: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(array_col), F.lit(0)).cast("bigint")


def entity_count() -> Column:
    """Count the entities in a snapshot."""
    return array_size_or_zero("entity")


def payload_count(feed: str) -> Column:
    """Count the entities in a snapshot that have a non-null payload for ``feed``."""
    return array_size_or_zero(F.array_compact(f"entity.{PAYLOAD_FIELD[feed]}"))


def stop_update_count() -> Column:
    """Count the stop updates across all entities in a snapshot."""
    zero = F.lit(0).cast("bigint")
    updates_col = "entity.trip_update.stop_time_update"
    return F.coalesce(
        F.aggregate(
            updates_col, zero, lambda acc, updates: acc + array_size_or_zero(updates)
        ),
        zero,
    )


def stop_update_delay(update: Column) -> Column:
    """Return a stop update's arrival delay, falling back to its departure delay."""
    return F.coalesce(update["arrival"]["delay"], update["departure"]["delay"])


def first_stop_update() -> Column:
    """Return the first stop update of a trip entity, which corresponds to the trip's next stop."""
    return F.get("trip_update.stop_time_update", 0)
