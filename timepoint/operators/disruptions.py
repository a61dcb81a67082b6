"""Detect incidents by clustering unusual delays, stalled vehicles and cancellations in space and time.

A delay is attributed to the location where it was gained, not to downstream stops. Each source's
network is bucketed into a spatiotemporal grid. A cell is *disrupted* if at least half of the trips
observed in it are disrupted, so a busy interchange is not flagged merely because a few of its many
trips are delayed. Adjacent disrupted cells form one incident.
"""

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.functions.geo import distance_metres, is_valid_position
from timepoint.functions.scores import exact_percentile
from timepoint.operators.graph import connected_components
from timepoint.operators.scoring import deduplicate_stops
from timepoint.operators.spreading import look_up
from timepoint.operators.visits import run_window
from timepoint.sources.scratch import materialize, materialize_all

# Grid cells are about two kilometres wide and span 15 minutes.
CELLS_PER_LATITUDE = 64
CELLS_PER_LONGITUDE = 32
CELL_SECONDS = 900
MIN_DISRUPTED_SHARE = 0.5

# A run is delayed at a stop if its delay gain exceeds the segment's baseline by these thresholds, both on
# its last hop and over its last three. The baseline is the median gain and requires at least MIN_RUNS runs.
DELAY_GAIN_THRESHOLD_SECONDS = {"hop_gain": 60, "recent_gain": 180}
MIN_RUNS = 5

# A stationary vehicle within this radius of either terminus is treated as waiting for its next departure.
TERMINUS_RADIUS_METRES = 150

_GRID_AXES = ["slot", "cell_y", "cell_x"]
_CELL_KEY = ["source_id", *_GRID_AXES]
_SEGMENT_KEY = ["from_stop_id", "stop_id"]
_DISRUPTION_COUNT_COLUMNS = {
    "delay": "delayed_visits",
    "stall": "stalls",
    "cancellation": "cancellations",
}


def _geolocate_visits(visits: DataFrame, stops: DataFrame) -> DataFrame:
    """Add stop coordinates (``place``) and delay gains to visits, dropping those without a valid position.

    The hop gain compares the current and next calls with the previous two, so a single outlier in
    the feed does not register as a gain.
    """
    window = run_window()
    delay = F.col("delay_seconds")
    latitude = F.col("stop_lat")
    longitude = F.col("stop_lon")
    sustained_delay = F.least(delay, F.lead(delay).over(window))
    visits_with_gains = visits.withColumns(
        {
            "from_stop_id": F.lag("stop_id").over(window),
            "hop_gain": sustained_delay
            - F.greatest(F.lag(delay).over(window), F.lag(delay, 2).over(window)),
            "recent_gain": sustained_delay
            - F.coalesce(*(F.lag(delay, hops).over(window) for hops in (3, 2, 1))),
        }
    )
    location = F.struct(latitude.alias("latitude"), longitude.alias("longitude")).alias(
        "place"
    )
    stop_locations = (
        deduplicate_stops(stops)
        .filter(is_valid_position(latitude, longitude))
        .select("stop_id", location)
    )
    return look_up(visits_with_gains, stop_locations, ["stop_id"])


def _to_observations(
    df: DataFrame,
    event_time: Column,
    disruption_type: Column,
    lost_seconds: Column | int = 0,
) -> DataFrame:
    observation_columns = {
        "at": event_time,
        "trouble": disruption_type,
        "lost_seconds": F.lit(lost_seconds),
    }
    return df.withColumns(observation_columns).select(
        "source_id", "trip_id", "route_id", "place.*", *observation_columns
    )


def _build_visit_observations(located_visits: DataFrame) -> DataFrame:
    baselines = located_visits.groupBy(_SEGMENT_KEY).agg(
        *(
            exact_percentile(gain, 0.5).cast("int").alias(f"usual_{gain}")
            for gain in DELAY_GAIN_THRESHOLD_SECONDS
        ),
        F.count("*").alias("runs"),
    )
    excess_gains = {
        gain: F.col(gain) - F.greatest(f"usual_{gain}", F.lit(0))
        for gain in DELAY_GAIN_THRESHOLD_SECONDS
    }
    is_delayed = reduce(
        and_,
        (
            excess_gains[gain] >= threshold
            for gain, threshold in DELAY_GAIN_THRESHOLD_SECONDS.items()
        ),
    )
    lost_seconds = F.when(is_delayed, excess_gains["hop_gain"]).otherwise(0)
    joined = look_up(
        located_visits,
        baselines.filter(F.col("runs") >= MIN_RUNS),
        _SEGMENT_KEY,
        "left",
    )
    return _to_observations(
        joined,
        F.coalesce("observed_time", "reported_at") - lost_seconds,
        F.when(lost_seconds > 0, "delay"),
        lost_seconds,
    )


def _build_cancellation_observations(runs: DataFrame, trips: DataFrame) -> DataFrame:
    """Locate each cancellation at its trip's first stop, falling back to that of another trip on the route."""
    route_key = ["source_id", "route_id"]
    cancelled_runs = (
        runs.filter(F.col("state") == "CANCELED")
        .join(trips.select("trip_id", "first"), "trip_id", "left")
        .join(
            trips.groupBy(route_key).agg(F.min("first").alias("route_first")),
            route_key,
            "left",
        )
        .withColumn("place", F.coalesce("first.place", "route_first.place"))
    )
    return _to_observations(
        cancelled_runs.filter(F.isnotnull("place")),
        F.col("cancelled_at"),
        F.lit("cancellation"),
    )


def _build_stall_observations(stalls: DataFrame, trips: DataFrame) -> DataFrame:
    """Build stall observations, excluding parked vehicles (those without a trip or at a terminus)."""
    position = F.col("latitude"), F.col("longitude")
    termini = (F.col(f"{terminus}.place") for terminus in ("first", "last"))
    terminus_distance = F.least(
        *(
            distance_metres(*position, terminus["latitude"], terminus["longitude"])
            for terminus in termini
        )
    )
    in_service = stalls.filter(F.isnotnull("trip_id")).join(
        trips.drop("source_id"), "trip_id", "left"
    )
    stalled = in_service.filter(
        F.coalesce(terminus_distance > TERMINUS_RADIUS_METRES, F.lit(True))
    )
    return _to_observations(
        stalled.withColumn("place", F.struct(*position)),
        F.col("stall_start"),
        F.lit("stall"),
    )


def build_trip_observations(
    visits: DataFrame, stalls: DataFrame, runs: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return trip observations with their location, time and disruption type (``trouble``, null if none)."""
    located_visits, stalls, runs = materialize_all(
        _geolocate_visits(visits, stops), stalls, runs
    )
    call = F.struct("stop_sequence", "place")
    trips = materialize(
        located_visits.groupBy("trip_id").agg(
            F.min("source_id").alias("source_id"),
            F.min("route_id").alias("route_id"),
            F.min(call).alias("first"),
            F.max(call).alias("last"),
        )
    )
    return (
        _build_visit_observations(located_visits)
        .union(_build_cancellation_observations(runs, trips))
        .union(_build_stall_observations(stalls, trips))
    )


def _label_connected_cells(cells: DataFrame) -> DataFrame:
    """Add ``incident_id``, the minimum cell ID in each cell's connected component."""

    def format_cell_id(slot: Column, y: Column, x: Column) -> Column:
        return F.format_string("%d/%d/%d/%d", "source_id", slot * CELL_SECONDS, y, x)

    nodes = materialize(
        cells.withColumn("node", format_cell_id(*map(F.col, _GRID_AXES)))
    )
    offsets = F.lit(
        [list(offset) for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)]
    )
    neighbour_id = format_cell_id(
        *(F.col(axis) + F.col("step")[index] for index, axis in enumerate(_GRID_AXES))
    )
    candidate_edges = (
        nodes.withColumn("step", F.explode(offsets))
        .select("node", neighbour_id)
        .toDF("from_node", "node")
    )
    components = connected_components(
        candidate_edges.join(nodes.select("node"), "node", "left_semi")
    )
    return nodes.join(components, "node", "left").select(
        *_CELL_KEY, F.coalesce("component", "node").alias("incident_id")
    )


def detect_incidents(observations: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return one row per incident and affected route, given the output of ``build_trip_observations``.

    An incident requires at least ``min_trips`` disrupted trips, so a single late bus does not qualify.
    """
    gridded = materialize(
        observations.withColumns(
            {
                "slot": F.floor(F.col("at") / CELL_SECONDS),
                "cell_y": F.floor(F.col("latitude") * CELLS_PER_LATITUDE),
                "cell_x": F.floor(F.col("longitude") * CELLS_PER_LONGITUDE),
            }
        )
    )
    is_disrupted = F.isnotnull("trouble")
    cell_trips = gridded.groupBy(*_CELL_KEY, "trip_id").agg(
        F.max(is_disrupted.cast("int")).alias("troubled")
    )
    disrupted_cells = (
        cell_trips.groupBy(*_CELL_KEY)
        .agg(F.avg("troubled").alias("share"))
        .filter(F.col("share") >= MIN_DISRUPTED_SHARE)
    )

    sum_columns = [*_DISRUPTION_COUNT_COLUMNS.values(), "lost_seconds"]
    trip_stats = materialize(
        gridded.filter(is_disrupted)
        .join(_label_connected_cells(disrupted_cells.select(_CELL_KEY)), _CELL_KEY)
        .groupBy("incident_id", "source_id", "trip_id")
        .agg(
            F.min("route_id").alias("route_id"),
            F.min("at").alias("started_at"),
            F.max("at").alias("ended_at"),
            F.avg("latitude").alias("latitude"),
            F.avg("longitude").alias("longitude"),
            F.sum("lost_seconds").alias("lost_seconds"),
            *(
                F.count_if(F.col("trouble") == kind).alias(name)
                for kind, name in _DISRUPTION_COUNT_COLUMNS.items()
            ),
        )
    )
    incident_stats = trip_stats.groupBy("incident_id", "source_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.round(F.avg("latitude"), 5).alias("latitude"),
        F.round(F.avg("longitude"), 5).alias("longitude"),
        F.count("*").alias("trip_count"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    route_stats = trip_stats.groupBy("incident_id", "route_id").agg(
        F.count("*").alias("route_trip_count")
    )
    return incident_stats.filter(F.col("trip_count") >= min_trips).join(
        route_stats, "incident_id"
    )
