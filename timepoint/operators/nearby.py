"""More reliable stops within walking distance.

Stops with the same position and score, such as all those geocoded to one default point, are folded
into one *site*, and a site is compared only with those in the grid cubes around it. A quiet cube is
joined. A crowded one is cut into blocks whose distances are computed as matrices, so that its pairs
never become rows. A block decides no close call: it passes those on, to meet the same rule as all others.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions import geo
from timepoint.functions.buckets import BUCKET_COLUMNS
from timepoint.operators.spreading import (
    cogroup_in_blocks,
    look_up,
    repartition_across_cluster,
)
from timepoint.sources.scratch import materialize

# A cube is crowded beyond the first number of sites. Each side of a block has about the second.
DENSE_SITE_THRESHOLD = 100
BLOCK_SITES = 4000

_SITE_KEY = [*BUCKET_COLUMNS, "stop_lat", "stop_lon", "score_1_to_5"]
_ALTERNATIVE_COLUMNS = [
    *_SITE_KEY,
    "better_stop_id",
    "better_score",
    "lat",
    "lon",
    "stop_count",
]
_GRID_CELL_KEY = [*BUCKET_COLUMNS, "cube"]

# The search grid is never finer than this, so that cube numbers fit in 64 bits.
_MIN_RADIUS_METRES = 10
_MATRIX_CHUNK_ROWS = 64

# Two ways of computing a distance differ by far less than this.
_TOLERANCE_METRES = 1e-6


def _shortlist_candidates(
    searches: pd.DataFrame, offers: pd.DataFrame, chord: float
) -> pd.DataFrame:
    """Each search with the offers that may be its best, or that lie on the edge of its reach, a straight ``chord``.

    One of them also counts the stops of all the offers that surely qualify and surely are not the best.
    """
    here, there = (side[["x", "y", "z"]].to_numpy() for side in (searches, offers))
    own = searches["score_1_to_5"].to_numpy()
    offered = offers["better_score"].to_numpy()
    stop_counts = offers["stop_count"].to_numpy()
    listed = [np.empty((3, 0), np.int64)]
    for start in range(0, len(searches) if len(offers) else 0, _MATRIX_CHUNK_ROWS):
        rows = slice(start, start + _MATRIX_CHUNK_ROWS)
        lengths = np.sqrt(
            sum((here[rows, axis, None] - there[:, axis]) ** 2 for axis in range(3))
        )
        lengths[offered <= own[rows, None]] = np.inf
        is_sure = lengths < chord - _TOLERANCE_METRES
        is_top = is_sure & (
            offered == np.where(is_sure, offered, -np.inf).max(axis=1, keepdims=True)
        )
        nearest = np.where(is_top, lengths, np.inf).argmin(axis=1)
        is_tied = is_top & (
            lengths
            <= np.take_along_axis(lengths, nearest[:, None], 1) + _TOLERANCE_METRES
        )
        search, offer = np.nonzero(
            is_tied | ~is_sure & (lengths <= chord + _TOLERANCE_METRES)
        )
        unlisted = ((is_sure & ~is_tied) @ stop_counts)[search] * (
            offer == nearest[search]
        )
        listed.append(np.stack([start + search, offer, stop_counts[offer] + unlisted]))
    search, offer, counts = np.hstack(listed)
    chosen = offers.iloc[offer][
        ["better_stop_id", "better_score", "lat", "lon"]
    ].reset_index(drop=True)
    return (
        searches.iloc[search]
        .reset_index(drop=True)
        .join(chosen)
        .assign(stop_count=counts)[_ALTERNATIVE_COLUMNS]
    )


def _find_alternatives(sites: DataFrame, walk_metres: float) -> DataFrame:
    """Sites with better ones in reach. The ``stop_count`` of a site's rows adds up to all its alternatives."""
    point = F.struct(*geo.AXES)
    reach = walk_metres + _MIN_RADIUS_METRES
    around = F.explode(geo.neighbor_cell_ids(point, reach)).alias("cube")
    searches = repartition_across_cluster(sites, "stop_id").select(
        *_SITE_KEY, *geo.AXES, around
    )
    offers = sites.withColumn(
        "cube", geo.grid_cell_id(point, reach)
    ).withColumnsRenamed(
        {
            "stop_id": "better_stop_id",
            "score_1_to_5": "better_score",
            "stop_lat": "lat",
            "stop_lon": "lon",
        }
    )
    distance = geo.distance_metres(*map(F.col, ("stop_lat", "stop_lon", "lat", "lon")))
    crowded = materialize(
        offers.groupBy(_GRID_CELL_KEY)
        .count()
        .where(F.col("count") > DENSE_SITE_THRESHOLD)
    )
    quiet_offers = offers.join(crowded, _GRID_CELL_KEY, "left_anti").drop(*geo.AXES)
    qualifies = (F.col("better_score") > F.col("score_1_to_5")) & (
        distance <= walk_metres
    )
    found = searches.join(quiet_offers, _GRID_CELL_KEY).select(_ALTERNATIVE_COLUMNS)
    if not crowded.isEmpty():
        chord = (
            2
            * geo.EARTH_RADIUS_METRES
            * math.sin(walk_metres / (2 * geo.EARTH_RADIUS_METRES))
        )
        sides = (
            side.join(crowded, _GRID_CELL_KEY, "left_semi")
            for side in (searches, offers)
        )
        blocks = cogroup_in_blocks(*sides, _GRID_CELL_KEY, BLOCK_SITES)
        schema = found.schema.toNullable()
        found = found.union(
            blocks.applyInPandas(
                lambda left, right: _shortlist_candidates(left, right, chord), schema
            )
        )
    return found.where(qualifies).withColumn("distance_metres", distance)


def better_nearby_stops(
    stop_scores: DataFrame, walk_metres: float = 400.0
) -> DataFrame:
    """For each scored stop and bucket with better stops nearby: how many, and the best of them."""
    latitude = F.col("stop_lat")
    longitude = F.col("stop_lon")
    usable = stop_scores.where(
        F.isnotnull("score_1_to_5") & geo.is_valid_position(latitude, longitude)
    )
    stops = materialize(usable.select("stop_id", *_SITE_KEY))
    folded = stops.groupBy(_SITE_KEY).agg(
        F.count("*").alias("stop_count"), F.min("stop_id").alias("stop_id")
    )
    sites = folded.withColumn("point", geo.to_cartesian(latitude, longitude)).select(
        *folded.columns, "point.*"
    )

    preference = F.struct(
        -F.col("better_score"), "distance_metres", "better_stop_id", "better_score"
    )
    best = (
        _find_alternatives(materialize(sites), walk_metres)
        .groupBy(_SITE_KEY)
        .agg(
            F.sum("stop_count").alias("alternative_count"),
            F.min(preference).alias("best"),
        )
    )
    return look_up(stops, best, _SITE_KEY).select(
        "stop_id",
        *BUCKET_COLUMNS,
        "score_1_to_5",
        "alternative_count",
        "best.better_stop_id",
        "best.better_score",
        "best.distance_metres",
    )


# The helper travels with its tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
