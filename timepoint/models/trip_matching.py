"""Infer the scheduled trip for vehicle position fixes that have no ``trip_id``.

A fix matches a trip if it is close to the line between two consecutive stops, at a time that implies
a plausible delay. A single fix can match many trips, so the vehicle's previous and next fixes are
scored too: the correct trip matches all three with a similar delay, and an adjacent fix may even
report its ``trip_id``. Runs already reported by another vehicle are penalised.

The spatial join precedes the temporal join. Fixes are first snapped to *segments* (distinct pairs of
consecutive stops) and then joined to *legs* (the scheduled traversals of those segments by trips).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.config import LOCAL_TIMEZONE
from timepoint.functions import geo, times
from timepoint.operators.scoring import deduplicate_stops
from timepoint.operators.spreading import (
    salted_join,
    look_up,
    repartition_across_cluster,
)
from timepoint.operators.vehicles import FIX_KEY, MAX_STEP_SECONDS, VEHICLE_KEY
from timepoint.operators.visits import RUN_KEY
from timepoint.sources.scratch import materialize, materialize_all

# Maximum distance from the segment, and deviation from the timetable, allowed for a match.
MAX_OFFSET_METRES = 150
MAX_EARLY_SECONDS = 600
MAX_LATE_SECONDS = 2700

# A leg above this speed, even after adding a minute for rounded times, has bad stop coordinates.
MAX_LEG_METRES_PER_SECOND = 60

# Score terms, in natural-log odds: a bonus for a matching fix, a bonus for an adjacent fix that
# reports the trip, and a penalty for a run reported by another vehicle.
FIT_WEIGHT = 4.0
REPORTED_TRIP_WEIGHT = 4.0
ALREADY_ASSIGNED_PENALTY = 8.0
# Baseline score that candidate runs compete with: the vehicle may be on a trip not in the timetable.
UNSCHEDULED_PENALTY = 2.0
# Bonus for each doubling of the number of the vehicle's unassigned fixes that match the run, counted
# within this many seconds before or after the fix.
TRACK_WEIGHT = 3.0
TRACK_WINDOW_SECONDS = 1200
# The offset, earliness, lateness or delay drift that lowers the score by one.
OFFSET_SCALE_METRES = 50
EARLY_SCALE_SECONDS = 120
LATE_SCALE_SECONDS = 500
DRIFT_SCALE_SECONDS = 120

# Segments are indexed by subsegments of this length, and legs by time slots of this duration.
_SUBSEGMENT_METRES = 600
_SLOT_SECONDS = 1800
_SEARCH_RADIUS_METRES = _SUBSEGMENT_METRES / 2 + MAX_OFFSET_METRES

_SEGMENT_KEY = ["from_stop_id", "stop_id"]
_ANY_FLEET = "any"


def _interpolate(start: Column, end: Column, fraction: Column) -> Column:
    return F.struct(
        *(
            (start[axis] + (end[axis] - start[axis]) * fraction).alias(axis)
            for axis in geo.AXES
        )
    )


def _dot(origin: Column, a: Column, b: Column) -> Column:
    """Return the dot product of the vectors from ``origin`` to ``a`` and to ``b``."""
    return sum((a[axis] - origin[axis]) * (b[axis] - origin[axis]) for axis in geo.AXES)


def _build_legs(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Build each trip's legs between consecutive stops that have valid coordinates and times."""
    latitude = F.col("stop_lat")
    longitude = F.col("stop_lon")
    valid_stops = deduplicate_stops(stops).filter(
        geo.is_valid_position(latitude, longitude)
    )
    stop_points = valid_stops.select(
        "stop_id", geo.to_cartesian(latitude, longitude).alias("end")
    )
    trip_window = Window.partitionBy("trip_id").orderBy("stop_sequence")
    departure = F.col("leaves")
    arrival = F.col("arrives")
    end = F.col("end")
    return (
        stop_times.withColumn(
            "arrives", F.coalesce("arrival_seconds", "departure_seconds")
        )
        .filter(arrival.between(0, 2 * times.DAY))
        .transform(look_up, stop_points, ["stop_id"])
        .select(
            "trip_id",
            F.lag("stop_id").over(trip_window).alias("from_stop_id"),
            F.lag(end).over(trip_window).alias("start"),
            F.lag(F.coalesce("departure_seconds", arrival))
            .over(trip_window)
            .alias("leaves"),
            "stop_id",
            end,
            arrival,
        )
        .filter(departure.between(0, arrival))
        .withColumn("length", F.sqrt(_dot(F.col("start"), end, end)))
        .filter(
            F.col("length") <= (arrival - departure + 60) * MAX_LEG_METRES_PER_SECOND
        )
    )


def _assign_segment_fleets(legs: DataFrame, steps: DataFrame) -> DataFrame:
    """Map each segment to the sources (as ``fleet``) whose vehicles operate on it.

    A source operates the trips it reports. It is also assumed to operate any trip that serves a stop
    where all reported trips come from that source.
    """
    reported_trips = materialize(
        steps.select(
            "trip_id", F.col("source_id").cast("string").alias("fleet")
        ).distinct()
    )
    unique_fleet = F.when(F.min("fleet") == F.max("fleet"), F.min("fleet")).alias(
        "fleet"
    )
    single_fleet_stops = (
        reported_trips.join(legs, "trip_id")
        .groupBy("stop_id")
        .agg(unique_fleet)
        .dropna()
    )
    inferred_trips = look_up(legs, single_fleet_stops, ["stop_id"]).select(
        reported_trips.columns
    )
    return (
        reported_trips.union(inferred_trips)
        .distinct()
        .join(legs, "trip_id")
        .select(*_SEGMENT_KEY, "fleet")
        .distinct()
    )


def _build_segment_index(legs: DataFrame, steps: DataFrame) -> DataFrame:
    """Build a spatial index of segments, keyed by grid cell (``cube``) and ``fleet``.

    Including the fleet in the join key prevents cross-matching vehicles and trips between networks
    that overlap or share an interchange. A segment with no known fleet can match any vehicle.
    """
    segments = (
        legs.select(*_SEGMENT_KEY, "start", "end", "length")
        .distinct()
        .join(_assign_segment_fleets(legs, steps), _SEGMENT_KEY, "left")
    )
    midpoint = _interpolate(
        F.col("start"), F.col("end"), (F.col("stretch") - 0.5) / F.col("stretches")
    )
    return (
        repartition_across_cluster(
            segments.fillna({"fleet": _ANY_FLEET}), *_SEGMENT_KEY, "fleet"
        )
        .withColumn("stretches", F.floor(F.col("length") / _SUBSEGMENT_METRES) + 1)
        .withColumn("stretch", F.explode(F.sequence(F.lit(1), "stretches")))
        .withColumn("cube", geo.grid_cell_id(midpoint, _SEARCH_RADIUS_METRES))
    )


def _collect_context_fixes(steps: DataFrame) -> DataFrame:
    """Pair each fix that has no ``trip_id`` with its context fixes (``voter``): itself, previous and next."""
    current_fix = F.struct("fix_time", "latitude", "longitude", "trip_id")
    previous_fix = F.when(F.col("step_seconds") <= MAX_STEP_SECONDS, F.col("previous"))
    pairs = [
        F.struct(target.alias("subject"), context.alias("voter"))
        for target, context in (
            (current_fix, current_fix),
            (current_fix, previous_fix),
            (previous_fix, current_fix),
        )
    ]
    return (
        steps.select(*VEHICLE_KEY, F.inline(F.array(*pairs)))
        .filter(
            F.isnotnull("subject") & F.isnotnull("voter") & F.isnull("subject.trip_id")
        )
        .select(*VEHICLE_KEY, "subject.fix_time", "voter")
    )


def _snap_to_segments(context_fixes: DataFrame, segment_index: DataFrame) -> DataFrame:
    """Project context fixes onto nearby segments, adding the fraction ``along`` each and the ``offset`` from it."""
    start, end, point, along = map(F.col, ("start", "end", "point", "along"))
    keyed_fixes = (
        context_fixes.withColumn(
            "point", geo.to_cartesian(F.col("voter.latitude"), F.col("voter.longitude"))
        )
        .withColumn(
            "cube", F.explode(geo.neighbor_cell_ids(point, _SEARCH_RADIUS_METRES))
        )
        .withColumn(
            "fleet",
            F.explode(F.array(F.col("source_id").cast("string"), F.lit(_ANY_FLEET))),
        )
    )
    projected_fraction = F.try_divide(_dot(start, point, end), F.pow("length", 2))
    return (
        salted_join(keyed_fixes, segment_index, ["fleet", "cube"])
        .withColumn(
            "along", F.least(F.greatest(projected_fraction, F.lit(0)), F.lit(1))
        )
        .filter(
            F.col("stretch") == F.greatest(F.ceil(along * F.col("stretches")), F.lit(1))
        )
        .withColumn("nearest", _interpolate(start, end, along))
        .select(
            *context_fixes.columns,
            *_SEGMENT_KEY,
            along,
            F.sqrt(_dot(F.col("nearest"), point, point)).alias("offset"),
        )
    )


def _score_run_fits(
    snapped_fixes: DataFrame, legs: DataFrame, timezone: str
) -> DataFrame:
    """Score each context fix against each nearby run, keeping the run's best-scoring leg."""
    departure, arrival, service_day_seconds, delay = map(
        F.col, ("leaves", "arrives", "clock", "delay")
    )
    local_date = times.to_local_date(F.col("fix_time"), timezone)
    fixes_by_slot = (
        snapped_fixes.filter(F.col("offset") <= MAX_OFFSET_METRES)
        .withColumn(
            "service_date", F.explode(F.array(local_date, F.date_sub(local_date, 1)))
        )
        .withColumn(
            "clock",
            F.col("voter.fix_time") - times.day_origin(F.col("service_date"), timezone),
        )
        .withColumn("slot", times.floor_to(service_day_seconds, _SLOT_SECONDS))
    )
    slots = times.time_slots_between(
        departure - MAX_EARLY_SECONDS, arrival + MAX_LATE_SECONDS, _SLOT_SECONDS
    )
    legs_by_slot = legs.select(
        *_SEGMENT_KEY, "trip_id", departure, arrival, F.explode(slots).alias("slot")
    )
    fit_score = (
        FIT_WEIGHT
        - F.col("offset") / OFFSET_SCALE_METRES
        - F.greatest(delay / LATE_SCALE_SECONDS, -delay / EARLY_SCALE_SECONDS)
        + F.when(
            F.col("voter.trip_id") == F.col("trip_id"), REPORTED_TRIP_WEIGHT
        ).otherwise(0)
    )
    return (
        salted_join(fixes_by_slot, legs_by_slot, [*_SEGMENT_KEY, "slot"])
        .withColumn(
            "delay",
            service_day_seconds - departure - (arrival - departure) * F.col("along"),
        )
        .filter(delay.between(-MAX_EARLY_SECONDS, MAX_LATE_SECONDS))
        .groupBy(*FIX_KEY, *RUN_KEY, F.col("voter.fix_time").alias("voted_at"))
        .agg(
            F.max(F.struct(fit_score.alias("evidence"), "delay", "offset")).alias("fit")
        )
    )


def _score_candidate_runs(
    fits: DataFrame, steps: DataFrame, trips: DataFrame, services: DataFrame
) -> DataFrame:
    """Return the scheduled runs that match each fix, with their total score as ``evidence``."""
    vehicle = F.struct(*VEHICLE_KEY)
    unique_reporting_vehicle = F.when(
        F.min(vehicle) == F.max(vehicle), F.min(vehicle)
    ).alias("named_by")
    target_fit = F.max(F.when(F.col("voted_at") == F.col("fix_time"), F.col("fit")))
    context_score = (
        F.sum("fit.evidence")
        - (F.max("fit.delay") - F.min("fit.delay")) / DRIFT_SCALE_SECONDS
    )
    track_window = (
        Window.partitionBy(*VEHICLE_KEY, *RUN_KEY)
        .orderBy("fix_time")
        .rangeBetween(-TRACK_WINDOW_SECONDS, TRACK_WINDOW_SECONDS)
    )
    total_score = (
        F.col("votes")
        + F.log2(F.count("*").over(track_window)) * TRACK_WEIGHT
        - F.when(F.col("named_by") != vehicle, ALREADY_ASSIGNED_PENALTY).otherwise(0)
    )
    return (
        fits.groupBy(*FIX_KEY, *RUN_KEY)
        .agg(target_fit.alias("own"), context_score.alias("votes"))
        .filter(F.isnotnull("own"))
        .join(trips.select("trip_id", "service_id").distinct(), "trip_id")
        .join(services, ["service_id", "service_date"], "left_semi")
        .drop("service_id")
        .distinct()
        .join(
            steps.groupBy(*RUN_KEY).agg(unique_reporting_vehicle), list(RUN_KEY), "left"
        )
        .select(
            *FIX_KEY,
            *RUN_KEY,
            F.round(total_score, 6).alias("evidence"),
            "own.delay",
            "own.offset",
        )
    )


def match_vehicles_to_trips(
    steps: DataFrame,
    stop_times: DataFrame,
    trips: DataFrame,
    services: DataFrame,
    stops: DataFrame,
    timezone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Match each fix from ``compute_vehicle_steps`` that has no ``trip_id`` to its most likely run.

    Unmatched fixes are kept with a null run. ``confidence`` is the best run's softmax probability
    over the ``candidate_count`` matching runs plus the unscheduled-trip baseline.
    """
    steps, legs = materialize_all(steps, _build_legs(stop_times, stops))
    snapped_fixes = materialize(
        _snap_to_segments(
            _collect_context_fixes(steps),
            materialize(_build_segment_index(legs, steps)),
        )
    )
    candidates = _score_candidate_runs(
        _score_run_fits(snapped_fixes, legs, timezone), steps, trips, services
    )
    best_matches = candidates.groupBy(*FIX_KEY).agg(
        F.max(F.struct("evidence", *RUN_KEY, "delay", "offset")).alias("best"),
        (F.sum(F.exp("evidence")) + math.exp(UNSCHEDULED_PENALTY)).alias("all_odds"),
        F.count("*").alias("candidate_count"),
    )
    unassigned_fixes = steps.filter(F.isnull("trip_id")).select(
        *FIX_KEY, "latitude", "longitude"
    )
    return unassigned_fixes.join(best_matches, list(FIX_KEY), "left").select(
        *unassigned_fixes.columns,
        "best.trip_id",
        "best.service_date",
        F.round("best.delay").cast("int").alias("delay_seconds"),
        F.round("best.offset", 1).alias("offset_metres"),
        F.round(F.exp("best.evidence") / F.col("all_odds"), 4).alias("confidence"),
        F.zeroifnull("candidate_count").alias("candidate_count"),
    )
