"""Timetable normalization, validation and version comparison."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.times import timetable_seconds
from timepoint.operators.ordering import min_row_per_key
from timepoint.operators.scoring import STOP_DETAIL_COLUMNS, deduplicate_stops
from timepoint.operators.spreading import look_up

CALL_KEY = ("trip_id", "stop_sequence")
VERSION_COLUMN = "schedule_version"


def list_versions(df: DataFrame) -> list[int]:
    """Return the distinct schedule versions, oldest first.

    Collecting is safe because there is only one version per download, regardless of table size.
    """
    return sorted(
        version for (version,) in df.select(VERSION_COLUMN).distinct().collect()
    )


def normalize_stop_times(stop_times: DataFrame) -> DataFrame:
    """Add the arrival and departure times in seconds. Invalid time strings yield null."""
    return stop_times.withColumns(
        {
            f"{event}_seconds": timetable_seconds(F.col(f"{event}_time"))
            for event in ("arrival", "departure")
        }
    )


def deduplicate_calls(stop_times: DataFrame) -> DataFrame:
    """Deduplicate a single version's stop times, keeping the earliest row per call.

    ``row_count`` is the number of input rows for the call.
    """
    normalized = normalize_stop_times(stop_times.dropna(subset=CALL_KEY))
    calls = min_row_per_key(
        normalized,
        CALL_KEY,
        ["arrival_seconds", "departure_seconds", "stop_id"],
        F.count("*").alias("row_count"),
    )
    return calls.select(
        *CALL_KEY, "stop_id", "arrival_seconds", "departure_seconds", "row_count"
    )


def join_calls_with_stops(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Enrich ``stop_times`` with the stop name and position from the same source."""
    stop_details = deduplicate_stops(stops, scope=["source_id"])
    enriched = look_up(
        normalize_stop_times(stop_times), stop_details, ["source_id", "stop_id"], "left"
    )
    return enriched.select(
        "source_id", *CALL_KEY, "stop_id", "arrival_seconds", *STOP_DETAIL_COLUMNS
    )


def _explode_faults(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    faults = F.array(
        *(F.when(condition, fault) for fault, condition in conditions.items())
    )
    return df.select(
        VERSION_COLUMN, "trip_id", F.explode(faults).alias("fault"), "count"
    ).dropna(subset="fault")


def _find_dangling_references(
    df: DataFrame, referenced_df: DataFrame, key: str, fault: str
) -> DataFrame:
    references = df.groupBy(VERSION_COLUMN, *dict.fromkeys(["trip_id", key])).count()
    unmatched = references.join(
        referenced_df.select(VERSION_COLUMN, key), [VERSION_COLUMN, key], "left_anti"
    )
    return _explode_faults(unmatched, {fault: F.lit(True)})


def find_timetable_faults(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count rows with data quality faults that would distort scores, per version, trip and fault type."""
    has_trip_id = F.isnotnull("trip_id")
    stop_sequence = F.col("stop_sequence")
    arrival_seconds = F.col("seconds")
    row_counts = stop_times.groupBy(VERSION_COLUMN, *CALL_KEY, "arrival_time").count()
    trip_window = Window.partitionBy(
        VERSION_COLUMN, "trip_id", stop_sequence.isNull()
    ).orderBy(stop_sequence.cast("bigint"))
    calls = row_counts.withColumn(
        "seconds", timetable_seconds(F.col("arrival_time"))
    ).withColumns(
        {
            "copies": F.sum("count").over(trip_window.rangeBetween(0, 0)),
            "latest_before": F.max(arrival_seconds).over(
                trip_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    call_checks = {
        "no_sequence": stop_sequence.isNull(),
        "repeated_call": has_trip_id
        & stop_sequence.isNotNull()
        & (F.col("copies") > 1),
        "bad_time": F.isnotnull("arrival_time") & arrival_seconds.isNull(),
        "time_backwards": has_trip_id
        & stop_sequence.isNotNull()
        & (arrival_seconds < F.col("latest_before")),
    }
    trip_checks = {"repeated_trip": has_trip_id & (F.col("count") > 1)}
    faults = (
        _explode_faults(calls, call_checks)
        .union(
            _explode_faults(
                trips.groupBy(VERSION_COLUMN, "trip_id").count(), trip_checks
            )
        )
        .union(_find_dangling_references(stop_times, trips, "trip_id", "unknown_trip"))
        .union(_find_dangling_references(stop_times, stops, "stop_id", "unknown_stop"))
        .union(
            _find_dangling_references(trips, calendar, "service_id", "unknown_service")
        )
    )
    return faults.groupBy(VERSION_COLUMN, "trip_id", "fault").agg(
        F.sum("count").alias("fault_count")
    )


def diff_timetable_versions(
    trips: DataFrame, stop_times: DataFrame, versions: Sequence[int]
) -> DataFrame:
    """Return the trips added, withdrawn or changed in each version relative to the previous one.

    Each trip and call record is emitted as "new" under its own version and as "old" under the next.
    A record present on only one side is a change, which gives an exact set comparison without
    collecting the sets.
    """
    assignments = trips.select(
        VERSION_COLUMN,
        "trip_id",
        F.lit(False).alias("is_call"),
        "route_id",
        "service_id",
    )
    calls = normalize_stop_times(stop_times).select(
        VERSION_COLUMN,
        "trip_id",
        F.lit(True).alias("is_call"),
        "stop_sequence",
        "stop_id",
        "arrival_seconds",
    )
    records = assignments.unionByName(calls, allowMissingColumns=True).filter(
        F.isnotnull("trip_id")
    )

    sorted_versions = F.lit(sorted(versions)).cast("array<bigint>")
    position = F.array_position(sorted_versions, F.col(VERSION_COLUMN)).cast("int")
    own_version = F.when(position > 1, F.col(VERSION_COLUMN))
    next_version = F.when(position > 0, F.get(sorted_versions, position))
    exploded = records.select(
        *records.drop(VERSION_COLUMN).columns,
        F.posexplode(F.array(next_version, own_version)).alias("side", VERSION_COLUMN),
    )
    record_presence = (
        exploded.dropna(subset=VERSION_COLUMN)
        .groupBy(*records.columns)
        .agg((F.min("side") == 0).alias("in_old"), (F.max("side") == 1).alias("in_new"))
    )

    is_call = F.col("is_call")
    in_old = F.col("in_old")
    in_new = F.col("in_new")
    trip_diffs = record_presence.groupBy(VERSION_COLUMN, "trip_id").agg(
        F.bool_or(~is_call & in_old).alias("existed"),
        F.bool_or(~is_call & in_new).alias("exists"),
        F.bool_or(~is_call & (in_old != in_new)).alias("assignment_changed"),
        F.bool_or(is_call & (in_old != in_new)).alias("calls_changed"),
    )
    existed = F.col("existed")
    exists = F.col("exists")
    change_type = (
        F.when(exists & ~existed, "added")
        .when(existed & ~exists, "withdrawn")
        .when(
            exists & (F.col("assignment_changed") | F.col("calls_changed")), "changed"
        )
    )
    return trip_diffs.filter(change_type.isNotNull()).select(
        VERSION_COLUMN,
        "trip_id",
        change_type.alias("change_type"),
        *(
            F.when(existed & exists, F.col(name)).alias(name)
            for name in ("assignment_changed", "calls_changed")
        ),
    )
