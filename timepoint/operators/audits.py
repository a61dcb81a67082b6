"""Operational data quality checks for the feeds and the scoring job."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.config import MIN_SAMPLES
from timepoint.functions.feeds import (
    entity_count,
    header_epoch,
    landed_later_than,
    array_size_or_zero,
    payload_count,
    poll_date,
)
from timepoint.functions.times import positive_epoch, timetable_seconds
from timepoint.operators import entities
from timepoint.operators.events import aggregate_event_totals, has_trip_keys
from timepoint.operators.ordering import top_n_rows, with_previous_row
from timepoint.operators.scoring import ROUTE_KEY, STOP_KEY
from timepoint.schemas import PAYLOAD_FIELD
from timepoint.sources.schedule import Timetable
from timepoint.sources.scratch import materialize

POLL_SECONDS = 180


def _stage_struct(
    name: str, row_count: Column, confident_count: Column | None = None
) -> Column:
    return F.struct(
        F.lit(name).alias("stage"),
        F.zeroifnull(row_count).alias("row_count"),
        F.lit(confident_count).cast("bigint").alias("confident_count"),
    )


def _aggregate_stages(df: DataFrame, *stages: Column) -> DataFrame:
    """Aggregate all ``stages`` in a single pass over ``df`` and return one row per stage."""
    return df.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def count_stage_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table and, for score tables, the rows with a non-null score."""
    scored_count = F.count("score_1_to_5")
    counts = (
        _aggregate_stages(
            df,
            _stage_struct(
                name,
                F.count("*"),
                scored_count if "score_1_to_5" in df.columns else None,
            ),
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def audit_scoring(
    trip_entities: DataFrame, vehicle_entities: DataFrame, timetable: Timetable
) -> DataFrame:
    """Compute the ``count_stage_rows`` output for the scoring job without building its tables.

    A group is scored if and only if it has enough events, so a single pass over the events yields
    the counts for events, route scores and stop scores.
    """
    inputs = {
        "vehicle_entities": vehicle_entities,
        "stop_times": timetable.stop_times,
        "trips": timetable.trips,
        "calendar": timetable.calendar,
    }
    row_count = F.count("*")
    event_count = F.sum("count").alias("events")
    scored_count = F.count_if(F.col("events") >= MIN_SAMPLES)
    keyed_update_count = F.sum(
        F.when(has_trip_keys(), array_size_or_zero("stop_time_update"))
    )
    trip_reports = entities.flatten_trip_reports(trip_entities)
    group_counts = materialize(
        aggregate_event_totals(
            trip_entities,
            timetable,
            ["route_id", *STOP_KEY],
            [row_count.alias("count")],
        )
    )
    return (
        count_stage_rows(inputs)
        .union(
            _aggregate_stages(
                trip_reports,
                _stage_struct("trip_update_entities", row_count),
                _stage_struct("raw_stop_events", keyed_update_count),
            )
        )
        .union(
            _aggregate_stages(group_counts, _stage_struct("stop_events", event_count))
        )
        .union(
            _aggregate_stages(
                group_counts.groupBy(*ROUTE_KEY).agg(event_count),
                _stage_struct("route_scores", row_count, scored_count),
            )
        )
        .union(
            _aggregate_stages(
                group_counts.groupBy(*STOP_KEY).agg(event_count),
                _stage_struct("stop_scores", row_count, scored_count),
            )
        )
    )


def snapshot_inventory(snapshots: DataFrame, feed: str) -> DataFrame:
    """List a feed's snapshots with their timestamps, entity and payload counts, and the total snapshot count."""
    return snapshots.select(
        "source_file",
        header_epoch().alias("feed_timestamp"),
        entity_count().alias("entity_count"),
        payload_count(feed).alias("payload_count"),
        snapshots.select(F.count("*")).scalar().alias("feed_snapshots"),
    )


def preview_entities(snapshots: DataFrame, feed: str, limit: int = 3) -> DataFrame:
    """Return a feed's first ``limit`` entities, ordered by source file and position."""
    trip_path = f"{PAYLOAD_FIELD[feed]}.trip"
    sort_columns = ["source_file", "entity_position"]
    feed_entities = entities.explode_feed_entities(snapshots).select(
        *sort_columns,
        "feed_timestamp",
        "entity_id",
        f"{trip_path}.trip_id",
        f"{trip_path}.route_id",
    )
    return top_n_rows(feed_entities, sort_columns, limit)


def feed_health(
    snapshots_by_feed: Mapping[str, DataFrame], late_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Report empty, undated, frozen and late poll counts and maximum staleness per feed, source and day."""
    polls = entities.union_feeds(
        snapshots_by_feed,
        lambda snapshots, feed: snapshots.select(
            "source_id",
            "run_timestamp",
            positive_epoch(F.col("header.timestamp")).alias("made_at"),
            (entity_count() == 0).alias("is_empty"),
            landed_later_than(late_seconds).alias("is_late"),
        ),
    )
    polled_at = F.col("run_timestamp")
    generated_at = F.col("made_at")
    polls_with_previous = with_previous_row(
        polls, ["feed", "source_id"], ["run_timestamp"], ["made_at"]
    )
    return polls_with_previous.groupBy("feed", "source_id", poll_date()).agg(
        F.count("*").alias("polls"),
        F.count_if("is_empty").alias("empty_polls"),
        F.count_if(generated_at.isNull()).alias("undated_polls"),
        F.count_if(generated_at == F.col("previous.made_at")).alias("frozen_polls"),
        F.count_if("is_late").alias("late_files"),
        F.max(polled_at - generated_at).alias("max_age_seconds"),
    )


def audit_timetable_matches(
    trip_entities: DataFrame, stop_times: DataFrame, trips: DataFrame
) -> DataFrame:
    """Count, per route, the stop updates with missing, duplicate or conflicting timetable matches.

    Both sides are reduced to distinct keys first to avoid join fan-out.
    """
    stop_time_key = ["trip_id", "stop_sequence"]
    updates = entities.extract_stop_observations(trip_entities).filter(has_trip_keys())
    stop_time_counts = stop_times.groupBy(*stop_time_key).agg(
        F.count("*").alias("call_rows"),
        F.count(timetable_seconds(F.col("arrival_time"))).alias("timed_rows"),
    )
    joined = (
        updates.groupBy("route_id", *stop_time_key, "stop_id")
        .count()
        .join(stop_time_counts, stop_time_key, "left")
    )
    lookups = {
        "same_stop": stop_times.select(*stop_time_key, "stop_id"),
        "known_trip": trips.select("trip_id"),
        "same_route": trips.select("trip_id", "route_id"),
    }
    for flag, lookup in lookups.items():
        joined = joined.join(
            lookup.distinct().withColumn(flag, F.lit(True)), lookup.columns, "left"
        )

    def count_updates_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    failure_conditions = {
        "unknown_trip": F.isnull("known_trip"),
        "other_route": F.col("known_trip") & F.isnull("same_route"),
        "unknown_call": F.isnull("call_rows"),
        "repeated_call": F.col("call_rows") > 1,
        "untimed_call": F.col("timed_rows") == 0,
        "other_stop": F.isnotnull("stop_id")
        & F.isnotnull("call_rows")
        & F.isnull("same_stop"),
    }
    return joined.groupBy("route_id").agg(
        F.sum("count").alias("update_count"),
        *(
            count_updates_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
