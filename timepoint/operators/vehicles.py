"""Vehicle tracks and derived metrics: distance travelled, stalls and delays by location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.geo import distance_metres, is_valid_position
from timepoint.functions.scores import is_on_time
from timepoint.functions.times import (
    DAY,
    to_local_date,
    floor_to,
    time_slots_between,
    valid_date,
)
from timepoint.operators.entities import flatten_vehicle_reports
from timepoint.operators.ordering import sessionize_intervals, with_previous_row
from timepoint.operators.visits import RUN_KEY

VEHICLE_KEY = ("source_id", "vehicle_id")
FIX_KEY = (*VEHICLE_KEY, "fix_time")

# Entity fields required to build tracks. All others can be pruned from the scan.
TRACK_FIELDS = (
    "vehicle.id",
    "trip_id",
    "start_date",
    "latitude",
    "longitude",
    "timestamp",
)

# Longer steps are treated as tracking gaps, and faster steps as GPS jumps.
MAX_STEP_SECONDS = 600
MAX_METRES_PER_SECOND = 40

# Heat map cells per degree, giving cells about a kilometre wide at Irish latitudes.
CELLS_PER_LATITUDE = 128
CELLS_PER_LONGITUDE = 64


def extract_vehicle_fixes(vehicle_entities: DataFrame) -> DataFrame:
    """Return one valid GPS fix per vehicle and second, keeping the earliest report."""
    poll_time = F.col("run_timestamp")
    valid_reports = flatten_vehicle_reports(vehicle_entities).filter(
        F.isnotnull("vehicle_id")
        & F.col("fix_time").between(poll_time - DAY, poll_time + DAY)
        & is_valid_position(F.col("latitude"), F.col("longitude"))
    )
    report = F.struct(
        poll_time, "entity_position", "latitude", "longitude", "trip_id", "start_date"
    )
    fixes = (
        valid_reports.withColumn("report", report)
        .groupBy(*FIX_KEY)
        .agg(F.min("report").alias("first"))
    )
    return fixes.select(
        *FIX_KEY,
        "first.latitude",
        "first.longitude",
        "first.trip_id",
        valid_date(F.col("first.start_date")).alias("service_date"),
    )


def compute_vehicle_steps(fixes: DataFrame) -> DataFrame:
    """Add the vehicle's ``previous`` fix to each row, with the time elapsed and distance travelled since."""
    with_previous = with_previous_row(
        fixes,
        VEHICLE_KEY,
        ["fix_time"],
        ["fix_time", "latitude", "longitude", "trip_id"],
    )
    coordinates = map(
        F.col, ["previous.latitude", "previous.longitude", "latitude", "longitude"]
    )
    return with_previous.withColumns(
        {
            "step_seconds": F.col("fix_time") - F.col("previous.fix_time"),
            "step_metres": distance_metres(*coordinates),
        }
    )


def compute_vehicle_daily_distance(steps: DataFrame) -> DataFrame:
    """Compute distance, tracked time and mean speed per vehicle and UTC date, excluding gaps and GPS jumps."""
    seconds = F.col("step_seconds")
    metres = F.col("step_metres")
    is_tracked = seconds <= MAX_STEP_SECONDS
    is_jump = metres > seconds * MAX_METRES_PER_SECOND
    daily_totals = steps.groupBy(
        *VEHICLE_KEY, to_local_date(F.col("fix_time")).alias("fix_date")
    ).agg(
        F.count("*").alias("fix_count"),
        F.count_if(is_tracked & is_jump).alias("jump_count"),
        F.sum(F.when(is_tracked & ~is_jump, metres).otherwise(0)).alias(
            "distance_metres"
        ),
        F.sum(F.when(is_tracked & ~is_jump, seconds).otherwise(0)).alias(
            "tracked_seconds"
        ),
    )
    return daily_totals.withColumn(
        "avg_speed_kmh", F.try_divide(F.col("distance_metres") * 3.6, "tracked_seconds")
    )


def _merge_stall_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    return (
        sessionize_intervals(intervals, keys, "stall_start", "stall_end")
        .groupBy(*keys, "chain")
        .agg(
            F.min("stall_start").alias("stall_start"),
            F.max("stall_end").alias("stall_end"),
            F.sum("steps").alias("steps"),
            F.min("first_fix").alias("first_fix"),
        )
    )


def detect_vehicle_stalls(
    steps: DataFrame, max_step_metres: float = 30, min_seconds: int = 300
) -> DataFrame:
    """Detect where and when vehicles were stationary. Steps are sessionized within each day, then across days."""
    is_stationary = (F.col("step_metres") <= max_step_metres) & (
        F.col("step_seconds") <= MAX_STEP_SECONDS
    )
    stationary_steps = steps.filter(is_stationary).select(
        *VEHICLE_KEY,
        floor_to(F.col("fix_time"), DAY).alias("day"),
        F.col("previous.fix_time").alias("stall_start"),
        F.col("fix_time").alias("stall_end"),
        F.lit(1).alias("steps"),
        F.col("previous").alias("first_fix"),
    )
    stalls = _merge_stall_intervals(
        _merge_stall_intervals(stationary_steps, [*VEHICLE_KEY, "day"]),
        list(VEHICLE_KEY),
    )
    return stalls.filter(
        F.col("stall_end") - F.col("stall_start") >= min_seconds
    ).select(
        *VEHICLE_KEY,
        "stall_start",
        "stall_end",
        (F.col("steps") + 1).alias("fix_count"),
        "first_fix.latitude",
        "first_fix.longitude",
        "first_fix.trip_id",
    )


def with_recent_visit(
    fixes: DataFrame,
    visits: DataFrame,
    columns: Sequence[str],
    max_age_seconds: int = 900,
) -> DataFrame:
    """As-of join each fix to its run's latest visit, adding that visit's ``columns``.

    Fixes with no visit in the preceding ``max_age_seconds`` are dropped. Each visit is converted to a
    validity interval and matched by an equi-join on run and time slot. A run's intervals do not
    overlap, so each fix matches at most one.
    """
    valid_from = F.col("observed_time")
    visit_window = Window.partitionBy(*RUN_KEY).orderBy(valid_from, "stop_sequence")
    valid_to = F.least(
        valid_from + max_age_seconds, F.lead(valid_from).over(visit_window) - 1
    )
    intervals = visits.filter(valid_from.isNotNull()).select(
        *RUN_KEY, *columns, valid_from, valid_to.alias("until")
    )
    interval_slots = intervals.withColumn(
        "slot",
        F.explode(time_slots_between(valid_from, F.col("until"), max_age_seconds)),
    )
    return (
        fixes.withColumn("slot", floor_to(F.col("fix_time"), max_age_seconds))
        .join(interval_slots.hint("merge"), [*RUN_KEY, "slot"])
        .filter(F.col("fix_time").between(valid_from, F.col("until")))
        .select(*fixes.columns, *columns)
    )


def build_delay_heat_map(fixes: DataFrame, visits: DataFrame) -> DataFrame:
    """Aggregate vehicle delays by geographic grid cell."""
    return (
        with_recent_visit(fixes, visits, ["delay_seconds"])
        .groupBy(
            F.floor(F.col("latitude") * CELLS_PER_LATITUDE).cast("int").alias("cell_y"),
            F.floor(F.col("longitude") * CELLS_PER_LONGITUDE)
            .cast("int")
            .alias("cell_x"),
        )
        .agg(
            F.count("*").alias("fix_count"),
            F.count_if(~is_on_time()).alias("late_count"),
            F.count_distinct(*RUN_KEY).alias("run_count"),
            F.avg("delay_seconds").alias("avg_delay_seconds"),
        )
    )
