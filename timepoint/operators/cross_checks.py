"""Reconciliation checks between the two realtime feeds and the timetable."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.feeds import poll_date
from timepoint.functions.geo import distance_metres, is_valid_position
from timepoint.functions.scores import exact_percentile
from timepoint.functions.times import valid_date
from timepoint.operators.entities import flatten_trip_reports, flatten_vehicle_reports
from timepoint.operators.scoring import deduplicate_stops
from timepoint.operators.vehicles import with_recent_visit
from timepoint.sources.scratch import materialize

# Quantise positions to a grid of about ten metres to limit the memory used by the median at busy stops.
STEPS_PER_DEGREE = 8192


def compare_feeds(trip_entities: DataFrame, vehicle_entities: DataFrame) -> DataFrame:
    """Count runs that are missing from one feed or have conflicting vehicles, per source and service date.

    An ``unlocated`` run appears on the stop boards but not on the map; an ``unforecast`` run appears
    on the map but is not scored. Cancellation reports need no vehicle and are ignored.
    """
    run_key = ["source_id", "trip_id", "start_date"]
    active_trips = flatten_trip_reports(trip_entities).filter(
        ~F.col("schedule_relationship").eqNullSafe("CANCELED")
    )
    reports = active_trips.select(
        *run_key,
        F.col("vehicle.id").alias("vehicle_id"),
        F.lit(True).alias("is_forecast")
    ).union(
        flatten_vehicle_reports(vehicle_entities).select(
            *run_key, "vehicle_id", F.lit(False)
        )
    )
    vehicles = reports.groupBy(*run_key, "vehicle_id").agg(
        F.bool_or("is_forecast").alias("forecast"),
        F.bool_or(~F.col("is_forecast")).alias("located"),
    )
    has_forecast = F.col("forecast")
    has_position = F.col("located")
    has_vehicle_id = F.isnotnull("vehicle_id")
    has_conflict = (
        F.bool_or(has_vehicle_id & has_forecast)
        & F.bool_or(has_vehicle_id & has_position)
        & ~F.bool_or(has_vehicle_id & has_forecast & has_position)
    )
    runs = vehicles.groupBy(
        "source_id", "trip_id", valid_date(F.col("start_date")).alias("service_date")
    ).agg(
        F.bool_or(has_forecast).alias("in_trips"),
        F.bool_or(has_position).alias("in_positions"),
        has_conflict.alias("conflicts"),
    )
    return (
        runs.dropna()
        .groupBy("source_id", "service_date")
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(~F.col("in_positions")).alias("unlocated_runs"),
            F.count_if(~F.col("in_trips")).alias("unforecast_runs"),
            F.count_if("conflicts").alias("conflicting_runs"),
        )
    )


def compute_timetable_version_coverage(
    trip_entities: DataFrame, all_trips: DataFrame
) -> DataFrame:
    """Compute the share of reported trips found in each timetable version, per poll date.

    Versions with no matches are omitted. Scoring always uses the newest version, so if ``is_best`` is
    false for it, the scores are missing trips that an older version covers. If even the best coverage
    drops, the timetable is stale and needs to be downloaded again.
    """
    reported_trips = materialize(
        flatten_trip_reports(trip_entities)
        .select(poll_date(), "trip_id")
        .dropna()
        .distinct()
    )
    scheduled_trips = all_trips.select("schedule_version", "trip_id").distinct()
    match_counts = (
        reported_trips.join(scheduled_trips, "trip_id")
        .groupBy("poll_date", "schedule_version")
        .count()
    )
    return match_counts.join(
        reported_trips.groupBy("poll_date").agg(F.count("*").alias("trip_count")),
        "poll_date",
    ).select(
        "poll_date",
        "schedule_version",
        "trip_count",
        F.col("count").alias("known_trips"),
        (F.col("count") / F.col("trip_count")).alias("known_share"),
        (F.col("count") == F.max("count").over(Window.partitionBy("poll_date"))).alias(
            "is_best"
        ),
    )


def stop_position_audit(
    fixes: DataFrame,
    visits: DataFrame,
    stops: DataFrame,
    dwell_seconds: int = 20,
    min_fixes: int = 3,
    tolerance_metres: float = 200,
) -> DataFrame:
    """Compare each stop's timetable coordinates with the observed position of vehicles at that stop.

    The observed position is the median of the fixes up to ``dwell_seconds`` after a visit. A stop is
    flagged ``needs_review`` if its coordinates are missing, invalid or more than ``tolerance_metres`` away.
    """
    fixes_at_stops = with_recent_visit(
        fixes, visits, ["stop_id"], dwell_seconds
    ).filter(F.isnotnull("stop_id"))
    quantised_fixes = fixes_at_stops.withColumns(
        {
            axis: F.floor(F.col(axis) * STEPS_PER_DEGREE)
            for axis in ("latitude", "longitude")
        }
    )
    observed_positions = quantised_fixes.groupBy("stop_id").agg(
        F.count("*").alias("fix_count"),
        ((exact_percentile("latitude", 0.5) + 0.5) / STEPS_PER_DEGREE).alias(
            "seen_lat"
        ),
        ((exact_percentile("longitude", 0.5) + 0.5) / STEPS_PER_DEGREE).alias(
            "seen_lon"
        ),
    )
    stop_coords = F.col("stop_lat"), F.col("stop_lon")
    offset = F.when(
        is_valid_position(*stop_coords),
        distance_metres(*stop_coords, F.col("seen_lat"), F.col("seen_lon")),
    )
    return (
        observed_positions.filter(F.col("fix_count") >= min_fixes)
        .join(deduplicate_stops(stops), "stop_id", "left")
        .withColumns(
            {
                "offset_metres": offset,
                "needs_review": F.coalesce(offset > tolerance_metres, F.lit(True)),
            }
        )
    )
