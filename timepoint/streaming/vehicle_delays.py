"""Join the two live feeds to enrich each vehicle position with the delay its trip reported at that time.

Spark's stream-stream outer join requires a watermark, which would drop late files and delay every
unmatched position. Instead, positions are published immediately and updated when their trip's poll arrives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.feeds import first_stop_update, stop_update_delay
from timepoint.functions.times import HOUR, MINUTE, floor_to, time_slots_between
from timepoint.operators.entities import explode_feed_entities, flatten_vehicle_reports
from timepoint.sources.partitioned import PartitionedTable
from timepoint.sources.scratch import materialize
from timepoint.sources.tables import broadcast_if_small
from timepoint.streaming.runner import StreamJob, start_foreach_batch

_OUTPUT_COLUMNS = [
    "source_file",
    "entity_position",
    "vehicle_id",
    "trip_id",
    "latitude",
    "longitude",
]
_POSITION_COLUMNS = [*_OUTPUT_COLUMNS, "source_id", "run_timestamp", "minute", "period"]


def _union_feeds(vehicle_snapshots: DataFrame, trip_snapshots: DataFrame) -> DataFrame:
    positions_df = flatten_vehicle_reports(
        explode_feed_entities(vehicle_snapshots)
    ).select(
        *_OUTPUT_COLUMNS, "source_id", "run_timestamp", F.lit(True).alias("is_position")
    )
    trips_df = explode_feed_entities(trip_snapshots).select(
        "source_id",
        "run_timestamp",
        "entity_position",
        "trip_update.trip.trip_id",
        stop_update_delay(first_stop_update()).alias("delay_seconds"),
        F.lit(False).alias("is_position"),
    )
    return positions_df.unionByName(trips_df, allowMissingColumns=True).filter(
        F.isnotnull("trip_id")
    )


def _get_trip_delays_per_poll(reports_df: DataFrame) -> DataFrame:
    """Return each trip's delay per poll, keeping the first entity when there are duplicates."""
    group_keys = [
        "period",
        "minute",
        "source_id",
        "trip_id",
        F.col("run_timestamp").alias("matched_at"),
    ]
    first_delay = F.min_by("delay_seconds", "entity_position").alias("delay_seconds")
    return (
        reports_df.filter(~F.col("is_position")).groupBy(*group_keys).agg(first_delay)
    )


def _join_trip_delays(
    positions_df: DataFrame, polls_df: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Left join each position to its trip's latest poll within ``tolerance_seconds``.

    Polls are given non-overlapping validity intervals, so a position matches at most one.
    """
    position_time = F.col("run_timestamp")
    poll_time = F.col("matched_at")
    valid_from = poll_time - tolerance_seconds
    next_valid_from = F.lead(valid_from).over(
        Window.partitionBy("key").orderBy(poll_time)
    )
    intervals_df = (
        polls_df.withColumn(
            "hour",
            F.explode(
                time_slots_between(valid_from, poll_time + tolerance_seconds, HOUR)
            ),
        )
        .select(
            F.struct("source_id", "trip_id", "hour").alias("key"),
            poll_time,
            "delay_seconds",
        )
        .withColumn(
            "until", F.least(poll_time + tolerance_seconds, next_valid_from - 1)
        )
    )
    join_key = F.struct(
        "source_id", "trip_id", floor_to(position_time, HOUR).alias("hour")
    )
    join_condition = (F.col("key") == join_key) & position_time.between(
        valid_from, F.col("until")
    )
    return (
        positions_df.select(_POSITION_COLUMNS)
        .join(intervals_df.hint("merge"), join_condition, "left")
        .drop("key", "until")
    )


def _with_time_buckets(df: DataFrame, minute: Column) -> DataFrame:
    return df.withColumn("minute", minute).withColumn(
        "period", floor_to(F.col("minute"), HOUR)
    )


def _get_minutes_near_polls(reports_df: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Return the minute buckets within ``tolerance_seconds`` of each source's polls."""
    poll_time = F.col("run_timestamp")
    minutes = F.explode(
        time_slots_between(
            poll_time - tolerance_seconds, poll_time + tolerance_seconds, MINUTE
        )
    )
    return _with_time_buckets(
        reports_df.select("source_id", poll_time).distinct(), minutes
    ).drop("run_timestamp")


def stream_vehicle_delays(
    vehicle_snapshots: DataFrame,
    trip_snapshots: DataFrame,
    folder: str,
    interval: str | None = None,
    tolerance_seconds: int = 90,
) -> StreamJob:
    """Enrich each position with the delay from its trip's latest poll within ``tolerance_seconds`` of its own poll.

    Each batch joins its new positions and recomputes the stored ones in the minutes around its trip polls.
    """
    reports_df = _with_time_buckets(
        _union_feeds(vehicle_snapshots, trip_snapshots),
        floor_to(F.col("run_timestamp"), MINUTE),
    )
    polls_table = PartitionedTable.shaped_like(
        _get_trip_delays_per_poll(reports_df), f"{folder}/trip_polls", "period"
    )
    template_df = _join_trip_delays(
        reports_df, _get_trip_delays_per_poll(reports_df), tolerance_seconds
    )
    delays_table = PartitionedTable.shaped_like(
        template_df, f"{folder}/vehicle_delays", "period"
    )

    def join_feeds(batch_df: DataFrame, batch_id: int) -> None:
        new_positions_df = batch_df.filter("is_position").select(_POSITION_COLUMNS)
        new_trips_df = batch_df.filter("NOT is_position")
        poll_keys_df = new_trips_df.select(
            "period", "source_id", F.col("run_timestamp").alias("matched_at")
        ).distinct()
        polls_table.revise(poll_keys_df, lambda _: _get_trip_delays_per_poll(batch_df))

        lookup_keys_df = materialize(
            _get_minutes_near_polls(batch_df, 2 * tolerance_seconds + MINUTE)
        )
        nearby_polls_df = polls_table.read(
            polls_table.partitions_of(lookup_keys_df)
        ).join(broadcast_if_small(lookup_keys_df), lookup_keys_df.columns, "left_semi")
        delays_table.revise(
            materialize(
                _get_minutes_near_polls(new_trips_df, tolerance_seconds).union(
                    _get_minutes_near_polls(new_positions_df, 0)
                )
            ),
            lambda existing_df: _join_trip_delays(
                existing_df.select(_POSITION_COLUMNS).union(new_positions_df),
                nearby_polls_df,
                tolerance_seconds,
            ),
            step=batch_id,
        )

    query = start_foreach_batch(reports_df, folder, interval, join_feeds)
    return StreamJob(
        [query],
        lambda: delays_table.read().select(
            *_OUTPUT_COLUMNS, "matched_at", "delay_seconds"
        ),
    )
