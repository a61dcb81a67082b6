"""Queries that load, validate and diff timetables, and compare the feed with the scheduled service."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.config import TRIP_UPDATES
from timepoint.jobs.layout import DataFolder
from timepoint.jobs.timetables import (
    StopHistory,
    load_schedules,
    profile_schedules,
    rescore_routes,
)
from timepoint.operators import service, timetable
from timepoint.operators.entities import explode_feed_entities
from timepoint.operators.scoring import compute_score_changes
from timepoint.plans.network_data import NetworkData
from timepoint.sources import schedule


def _list_schedule_versions(data: NetworkData) -> list[int]:
    if not (versions := data.downloads()):
        raise schedule.MissingTimetableError(
            f"There is no timetable download in {data.folder}"
        )
    return versions


def load_schedule_versions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the eight supported CSV files of every download as versioned tables, and profile them."""
    data = NetworkData(spark, data_dir)
    folder = DataFolder(spark, out_dir)
    versions = data.downloads()
    return profile_schedules(
        folder, load_schedules(folder, data.schedule_records(), versions), versions
    )


def weekly_timetable_rollover(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load each version in order, rescore all history against it, publish, and return the route score changes."""
    data = NetworkData(spark, data_dir)
    folder = DataFolder(spark, out_dir)
    previous_scores, change_dfs = None, []
    for version in _list_schedule_versions(data):
        load_schedules(folder, data.schedule_records(version), [version])
        scores = rescore_routes(folder, data.trip_entities(), version, as_of)
        version_col = F.lit(version).cast("bigint").alias(timetable.VERSION_COLUMN)
        change_dfs.append(
            compute_score_changes(scores, previous_scores).select(version_col, "*")
        )
        previous_scores = scores
    return reduce(DataFrame.union, change_dfs)


def read_newest_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest download's stop times, cast to their declared types, with stop names and coordinates."""
    data = NetworkData(spark, data_dir)
    records = data.schedule_records(_list_schedule_versions(data)[-1])
    stop_times, stops = (
        schedule.cast_to_declared_types(schedule.build_raw_table(records, name), name)
        for name in ("stop_times", "stops")
    )
    return timetable.join_calls_with_stops(stop_times, stops)


def current_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest timetable with one row per stop call. Times are in seconds and may exceed 24 hours."""
    return NetworkData(spark, data_dir).calls()


def timetable_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality issues that distort scoring, per timetable version and trip."""
    data = NetworkData(spark, data_dir)
    return timetable.find_timetable_faults(
        *map(data.read, ("stop_times", "trips", "stops", "calendar"))
    )


def timetable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips added, removed or modified in each timetable version."""
    data = NetworkData(spark, data_dir)
    trips = data.read("trips")
    return timetable.diff_timetable_versions(
        trips, data.read("stop_times"), timetable.list_versions(trips)
    )


def stop_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge each version's stops into a history of stop names and coordinates with validity periods."""
    stops = NetworkData(spark, data_dir).read("stops")
    history = StopHistory(DataFolder(spark, out_dir))
    for version in timetable.list_versions(stops):
        history.merge(version, stops.filter(stops.schedule_version == version))
    return history.periods()


def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled runs per route and date, based on the calendar and its exceptions."""
    return service.count_planned_runs(*NetworkData(spark, data_dir).planned())


def missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ghost trips: scheduled runs that never appeared in the feed while their route was being collected."""
    data = NetworkData(spark, data_dir)
    entities = explode_feed_entities(data.snapshots(TRIP_UPDATES, service.RUN_FIELDS))
    return service.missing_runs(entities, data.calls(), *data.planned())


def route_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of runs that the feed reports as cancelled, per route and day type."""
    return service.compute_route_cancellation_rates(
        NetworkData(spark, data_dir).run_states()
    )


def skipped_stop_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skip rate per route and stop. Delay scores do not capture skipped stops."""
    snapshots = NetworkData(spark, data_dir).snapshots(
        TRIP_UPDATES, service.SKIP_FIELDS
    )
    return service.compute_skipped_stop_rates(explode_feed_entities(snapshots))
