"""The nightly scoring job, which builds five tables and two exports from snapshots and timetables.

It runs a full refresh over all history, which picks up late files, corrections and timetable changes.
Each stage reads only the table written by its upstream stage, so any stage can be rerun independently.
"""

import logging
from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.config import (
    FEEDS,
    DEFAULT_SCORING_RULES,
    TRIP_UPDATES,
    UTC,
    ScoringRules,
)
from timepoint.functions.buckets import BUCKET_COLUMNS
from timepoint.functions.scores import METRIC_COLUMNS
from timepoint.jobs.layout import (
    DataFolder,
    event_partition_value,
    from_stored_events,
    stored_entities,
    to_stored_events,
)
from timepoint.jobs.repair import merge_entities, rebuild_table
from timepoint.operators import scoring
from timepoint.operators.audits import count_stage_rows
from timepoint.operators.entities import flatten_trip_reports
from timepoint.operators.events import stop_events
from timepoint.session import map_concurrently, run_concurrently
from timepoint.sources import schedule
from timepoint.sources.deliveries import read_delivered_files
from timepoint.sources.exports import export_scores_csv
from timepoint.sources.partitioned import MAX_OPEN_FILES, PartitionedTable
from timepoint.sources.schedule import Timetable
from timepoint.sources.snapshots import (
    read_malformed_polls,
    has_poll_files,
    read_snapshots,
)
from timepoint.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

# Stages are named after their output tables. Stages within a group are independent of each other.
_STAGE_GROUPS = (FEEDS, ("stop_events",), ("route_scores", "stop_scores"))
STAGES = tuple(stage for group in _STAGE_GROUPS for stage in group)


def _write_entities(folder: DataFolder, feed: str) -> DataFrame:
    """Overwrite a feed's entity table, quarantine malformed files, and reapply corrections so none are lost."""
    spark = folder.spark
    table = folder.entity_table(feed)
    rebuild_table(
        table,
        stored_entities(read_snapshots(spark, folder.raw, feed, by_date=True)),
        clustered=True,
    )
    if has_poll_files(spark, folder.raw, feed):
        write_table(
            read_malformed_polls(spark, folder.raw, feed), folder.quarantine(feed)
        )
    if has_poll_files(spark, folder.incoming, feed):
        return merge_entities(
            folder, read_delivered_files(spark, folder.incoming), feed
        )
    return table.read()


def _fits_concurrent_writers(trip_entities: DataFrame) -> bool:
    """Return whether a single task could keep a file open for every event partition of these entities."""
    partitions = flatten_trip_reports(trip_entities).select(
        event_partition_value(F.col("start_date"))
    )
    return partitions.distinct().count() <= MAX_OPEN_FILES


def write_stop_events(
    folder: DataFolder,
    trip_entities: DataFrame,
    timetable: Timetable,
    time_zone: str = UTC,
) -> DataFrame:
    """Overwrite the event table and return its stored events.

    Events already shuffled for the join with a large timetable are written without repartitioning,
    unless they span too many dates.
    """
    table = folder.event_table()
    events = to_stored_events(
        stop_events(trip_entities, timetable, time_zone, keep=["source_file"])
    )
    rebuild_table(
        table,
        events,
        clustered=not timetable.is_small and _fits_concurrent_writers(trip_entities),
    )
    return from_stored_events(table.read()).drop("source_file")


def publish_scores(folder: DataFolder, table_name: str, scores: DataFrame) -> DataFrame:
    """Overwrite a score table and its CSV export, and return the stored scores."""
    stored_scores = write_table(scores, folder.table(table_name))
    counts = stored_scores.agg(F.count("*"), F.count("score_1_to_5"))
    export_path = folder.export(table_name)
    (row_count, scored_count), _ = run_concurrently(
        folder.spark,
        counts.first,
        lambda: export_scores_csv(stored_scores, export_path),
    )
    log.info("%s: %d of %d rows have a score", table_name, scored_count, row_count)
    return stored_scores


def _read_upstream_table(table: PartitionedTable) -> DataFrame:
    if not table.exists():
        raise FileNotFoundError(
            f"{table.path} is missing; run the stage that writes it first"
        )
    return table.read()


def run_nightly(
    spark: SparkSession,
    root: str,
    stages: Collection[str] = STAGES,
    rules: ScoringRules = DEFAULT_SCORING_RULES,
    time_zone: str = UTC,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run ``stages`` on the data folder at ``root`` and return the stored audit of their row counts."""
    if not stages or not set(stages) <= set(STAGES):
        raise ValueError(f"Choose one or more stages from {STAGES}, not {stages}")
    folder = DataFolder(spark, root)
    as_of = as_of or datetime.now(timezone.utc)
    version = (
        None
        if set(stages) <= set(FEEDS)
        else schedule.require_latest_complete_version(spark, folder.static)
    )

    def run_stage(stage: str) -> DataFrame:
        if stage in FEEDS:
            return _write_entities(folder, stage)
        if stage == "stop_events":
            return write_stop_events(
                folder,
                _read_upstream_table(folder.entity_table(TRIP_UPDATES)),
                timetable,
                time_zone,
            )
        events = _read_upstream_table(folder.event_table())
        if stage == "route_scores":
            return publish_scores(
                folder, stage, scoring.route_scores(events, rules, as_of)
            )
        stops = schedule.read_schedule_table(spark, folder.static, version, "stops")
        return publish_scores(
            folder, stage, scoring.stop_scores(events, stops, rules, as_of)
        )

    def run_group(group: Collection[str]) -> dict[str, DataFrame]:
        selected_stages = [stage for stage in group if stage in stages]
        return dict(
            zip(selected_stages, map_concurrently(spark, run_stage, selected_stages))
        )

    def load_timetable() -> Timetable | None:
        return (
            schedule.read_timetable(spark, folder.static, version)
            if "stop_events" in stages
            else None
        )

    stage_outputs, timetable = run_concurrently(
        spark, lambda: run_group(FEEDS), load_timetable
    )
    for group in _STAGE_GROUPS[1:]:
        stage_outputs |= run_group(group)
    audit = write_table(count_stage_rows(stage_outputs), folder.table("stage_counts"))
    for stage, row_count, _ in audit.take(len(STAGES)):
        log.info("%s: %d rows", stage, row_count)
    return audit


def read_all_scores(folder: DataFolder) -> DataFrame:
    """Return the union of both score tables. ``subject_id`` is a route or stop ID, depending on ``score_level``."""
    route_scores, stop_scores = (
        read_table(folder.spark, folder.table(f"{level}_scores")).select(
            F.lit(level).alias("score_level"),
            F.col(f"{level}_id").alias("subject_id"),
            *BUCKET_COLUMNS,
            *METRIC_COLUMNS,
            "sample_size",
        )
        for level in ("route", "stop")
    )
    return route_scores.union(stop_scores)
