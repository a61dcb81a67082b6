"""Infer arrival times from vehicle GPS tracks, which unlike the trip feed are observations rather than forecasts.

A trip is modelled as a polyline of straight legs between its stops. Each GPS fix is map-matched to its best
leg, which gives its *progress*: the scheduled time at that point. A stop's arrival time is interpolated by
progress between the last fix before it and the first fix after it. Only the least and most advanced fixes on
a leg are needed, so each run is aggregated to two rows per leg before sorting.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.config import LOCAL_TIMEZONE
from timepoint.functions.geo import EARTH_RADIUS_METRES, is_valid_position
from timepoint.functions.times import day_origin
from timepoint.operators.scoring import deduplicate_stops
from timepoint.operators.spreading import look_up
from timepoint.operators.visits import RUN_KEY, VISIT_KEY
from timepoint.sources.scratch import materialize_all

# A fix farther than this from every leg is a GPS outlier or belongs to another trip.
MAX_OFFSET_METRES = 300

# Matching cost per hour of schedule deviation. Disambiguates legs when a trip passes the same place twice.
TIME_PENALTY_METRES_PER_HOUR = 100

# The delay at either end of a track is extrapolated for up to this many seconds of scheduled time.
MAX_EXTRAPOLATION_SECONDS = 180

_METRES_PER_DEGREE = math.radians(EARTH_RADIUS_METRES)


def _longitude_delta(longitude: Column, origin: Column) -> Column:
    return F.pmod(longitude - origin + 180, F.lit(360)) - 180


def _build_legs(stop_times_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Build each trip's ``legs`` between stops with a time and position, precomputing the fix-independent terms."""
    located_df = look_up(
        stop_times_df.dropna(subset="due"), deduplicate_stops(stops_df), ["stop_id"]
    )
    departure_time = F.greatest("due", F.col("departure_seconds").cast("double")).alias(
        "leaves"
    )
    stop_time = F.struct("stop_sequence", "stop_lat", "stop_lon", "due", departure_time)
    previous_stop = F.lag(stop_time).over(
        Window.partitionBy("trip_id").orderBy("stop_sequence")
    )
    stop_pairs_df = located_df.filter(
        is_valid_position(F.col("stop_lat"), F.col("stop_lon"))
    ).withColumn("start", previous_stop)
    leg = F.struct(
        "start.stop_sequence",
        "start.stop_lat",
        "start.stop_lon",
        _longitude_delta(F.col("stop_lon"), F.col("start.stop_lon")).alias(
            "degrees_east"
        ),
        ((F.col("stop_lat") - F.col("start.stop_lat")) * _METRES_PER_DEGREE).alias(
            "metres_north"
        ),
        F.least("start.leaves", "due").alias("leaves"),
        "due",
    )
    valid_legs_df = stop_pairs_df.filter(F.col("start.due") <= F.col("due")).select(
        "trip_id", leg.alias("leg")
    )
    return valid_legs_df.groupBy("trip_id").agg(F.collect_list("leg").alias("legs"))


def _best_matching_leg(legs: Column) -> Column:
    """Return the lowest-cost leg for a fix, with the fix's offset from it and its progress along it.

    Spark does not eliminate common subexpressions inside higher-order functions, so each step is a
    separate pass over the array that stores its intermediate results as struct fields.
    """

    def to_local_plane(leg: Column) -> Column:
        degrees_east = _longitude_delta(F.col("longitude"), leg["stop_lon"])
        scale = F.col("east_scale")
        return F.struct(
            (degrees_east * scale * _METRES_PER_DEGREE).alias("x"),
            ((F.col("latitude") - leg["stop_lat"]) * _METRES_PER_DEGREE).alias("y"),
            (leg["degrees_east"] * scale * _METRES_PER_DEGREE).alias("end_x"),
            leg["metres_north"].alias("end_y"),
        )

    def project_onto_leg(plane: Column) -> Column:
        x = plane["x"]
        y = plane["y"]
        end_x = plane["end_x"]
        end_y = plane["end_y"]
        fraction = F.try_divide(x * end_x + y * end_y, end_x * end_x + end_y * end_y)
        return F.struct(
            plane.alias("plane"),
            F.least(F.greatest(fraction, F.lit(0)), F.lit(1)).alias("share"),
        )

    def compute_offset(projection: Column, leg: Column) -> Column:
        plane = projection["plane"]
        fraction = projection["share"]
        offset = F.hypot(
            plane["x"] - fraction * plane["end_x"],
            plane["y"] - fraction * plane["end_y"],
        )
        return F.struct(
            leg.alias("leg"), fraction.alias("share"), offset.alias("offset")
        )

    def score_candidate(candidate: Column) -> Column:
        leg = candidate["leg"]
        offset = candidate["offset"]
        return F.struct(
            (
                offset
                + F.abs(F.col("clock") - leg["due"])
                * (TIME_PENALTY_METRES_PER_HOUR / 3600)
            ).alias("cost"),
            offset.alias("offset"),
            leg["stop_sequence"].alias("leg"),
            (leg["leaves"] + candidate["share"] * (leg["due"] - leg["leaves"])).alias(
                "progress"
            ),
        )

    projections = F.transform(F.transform(legs, to_local_plane), project_onto_leg)
    return F.array_min(
        F.transform(F.zip_with(projections, legs, compute_offset), score_candidate)
    )


def _get_boundary_fixes(
    fixes_df: DataFrame, legs_df: DataFrame, timezone: str
) -> DataFrame:
    """Return the fixes with the minimum and maximum progress per run and leg, in the ``seen`` column."""
    timed_df = fixes_df.withColumn(
        "clock", F.col("fix_time") - day_origin(F.col("service_date"), timezone)
    )
    with_legs_df = look_up(timed_df, legs_df, ["trip_id"]).withColumn(
        "east_scale", F.cos(F.radians("latitude"))
    )
    matched_df = with_legs_df.select(
        "*", F.inline(F.array(_best_matching_leg(F.col("legs"))))
    )
    on_route_df = matched_df.filter(F.col("offset") <= MAX_OFFSET_METRES)
    fix = F.struct("progress", "fix_time")
    boundary_df = on_route_df.groupBy(*RUN_KEY, "leg").agg(
        F.array(F.min(fix), F.max(fix)).alias("ends")
    )
    return boundary_df.select(*RUN_KEY, F.explode("ends").alias("seen"))


def infer_arrivals(
    fixes_df: DataFrame,
    stop_times_df: DataFrame,
    stops_df: DataFrame,
    timezone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Return each tracked run's scheduled stops with the arrival's ``inferred_time``, or null if it cannot be inferred.

    Inferred times are non-decreasing within a run.
    """
    scheduled_time = F.coalesce("arrival_seconds", "departure_seconds").cast("double")
    fixes_df, stop_times_df = materialize_all(
        fixes_df.dropna(subset=RUN_KEY), stop_times_df.withColumn("due", scheduled_time)
    )
    runs_df = fixes_df.select(*RUN_KEY).distinct()
    run_stops_df = runs_df.join(
        stop_times_df.select("trip_id", "stop_sequence", "stop_id", "due"), "trip_id"
    )
    combined_df = run_stops_df.unionByName(
        _get_boundary_fixes(fixes_df, _build_legs(stop_times_df, stops_df), timezone),
        allowMissingColumns=True,
    )

    progress_order = [F.coalesce("due", "seen.progress"), F.col("seen.fix_time")]
    forward_window = Window.partitionBy(*RUN_KEY).orderBy(*progress_order)
    backward_window = Window.partitionBy(*RUN_KEY).orderBy(*map(F.desc, progress_order))
    last_fix = F.last("seen", ignorenulls=True)
    filled_df = combined_df.withColumns(
        {
            "before": last_fix.over(forward_window),
            "after": last_fix.over(backward_window),
        }
    )

    def extrapolate_from(fix_column: str) -> Column:
        gap_seconds = F.col("due") - F.col(f"{fix_column}.progress")
        return F.when(
            F.abs(gap_seconds) <= MAX_EXTRAPOLATION_SECONDS,
            F.col(f"{fix_column}.fix_time") + gap_seconds,
        )

    fraction = F.try_divide(
        F.col("due") - F.col("before.progress"),
        F.col("after.progress") - F.col("before.progress"),
    )
    interpolated = F.col("before.fix_time") + fraction * (
        F.col("after.fix_time") - F.col("before.fix_time")
    )
    estimate = F.round(
        F.coalesce(interpolated, extrapolate_from("before"), extrapolate_from("after"))
    ).cast("bigint")
    running_max = F.max(estimate).over(
        Window.partitionBy(*RUN_KEY).orderBy("stop_sequence")
    )
    inferred_time = F.when(estimate.isNotNull(), running_max).alias("inferred_time")
    return filled_df.filter(F.isnull("seen")).select(
        *VISIT_KEY, "stop_id", inferred_time
    )


def with_reported_times(arrivals_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Add ``reported_time`` for visits that the trip feed reported at or after the time they occurred."""
    confirmed_df = visits_df.filter(F.col("observed_time") <= F.col("reported_at"))
    reported_df = confirmed_df.select(
        *VISIT_KEY, F.col("observed_time").alias("reported_time")
    )
    return arrivals_df.join(reported_df, list(VISIT_KEY), "left")
