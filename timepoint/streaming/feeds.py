"""Streaming jobs for feed entities, live feed state and outage detection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.feeds import array_size_or_zero, payload_count, poll_date
from timepoint.functions.times import positive_epoch
from timepoint.operators import entities
from timepoint.schemas import PAYLOAD_FIELD
from timepoint.streaming.runner import StreamJob, publish_state, start

OUTAGE_SECONDS = 600


def stream_entities(
    snapshots: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Append the entities of every new snapshot of one feed to a table, exactly once."""
    entities_df = entities.explode_feed_entities(snapshots.select("*", poll_date()))
    path = f"{folder}/entities"
    writer = (
        entities_df.writeStream.format("parquet")
        .partitionBy("poll_date")
        .option("path", path)
    )
    query = start(writer, folder, interval)
    return StreamJob(
        [query],
        lambda: entities_df.sparkSession.read.schema(entities_df.schema).parquet(path),
    )


def aggregate_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each source's latest snapshot as a streaming aggregate with one state row per source."""
    latest_snapshot = F.max_by(
        F.struct(*snapshots.drop("source_id").columns),
        F.struct("run_timestamp", "source_file"),
    )
    return (
        snapshots.groupBy("source_id")
        .agg(latest_snapshot.alias("newest"))
        .select("source_id", "newest.*")
    )


def stream_live_snapshots(
    snapshots: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Publish each source's latest snapshot in full. Older polls that arrive out of order are ignored."""
    return publish_state(
        aggregate_latest_snapshots(snapshots), folder, interval, lambda df: df
    )


def describe_live(live: DataFrame, feed: str) -> DataFrame:
    """Summarize each live snapshot with its poll metadata, entity count and distinct trip count."""
    trip_ids = F.array_distinct(
        F.array_compact(f"entity.{PAYLOAD_FIELD[feed]}.trip.trip_id")
    )
    return live.select(
        "source_id",
        "source_file",
        "run_timestamp",
        positive_epoch(F.col("header.timestamp")).alias("feed_timestamp"),
        payload_count(feed).alias("live_entities"),
        array_size_or_zero(trip_ids).alias("live_trips"),
    )


def stream_feed_outages(
    snapshots_by_feed: Mapping[str, DataFrame],
    folder: str,
    interval: str | None = None,
    outage_seconds: int = OUTAGE_SECONDS,
) -> StreamJob:
    """Publish gaps longer than ``outage_seconds`` between consecutive polls of each feed and source.

    The state holds one session window per uninterrupted run of polls. A late file extends or merges
    sessions, which shortens or removes the outage between them.
    """
    polls_df = entities.union_feeds(
        snapshots_by_feed, lambda df, _: df.select("source_id", "run_timestamp")
    )
    # Poll times are whole seconds; the extra half second keeps a gap equal to the threshold within one session.
    session_window = F.session_window(
        F.timestamp_seconds("run_timestamp"), f"{outage_seconds}.5 seconds"
    )
    sessions_df = polls_df.groupBy("feed", "source_id", session_window).agg(
        F.min("run_timestamp").alias("first_poll"),
        F.max("run_timestamp").alias("last_poll"),
    )

    def find_outages(df: DataFrame) -> DataFrame:
        next_poll = F.lead("first_poll").over(
            Window.partitionBy("feed", "source_id").orderBy("first_poll")
        )
        gaps_df = df.select(
            "feed", "source_id", "last_poll", next_poll.alias("next_poll")
        ).dropna()
        return gaps_df.withColumn(
            "gap_seconds", F.col("next_poll") - F.col("last_poll")
        )

    return publish_state(
        sessions_df.drop("session_window"), folder, interval, find_outages
    )
