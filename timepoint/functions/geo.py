"""Great-circle distances and a spatial grid index for finding nearby points with an equi-join."""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Return whether coordinates are in range and not (0, 0), which receivers report without a GPS fix."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def distance_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance with the haversine formula; null if any coordinate is null."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_METRES
    )


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert a position to a struct of Earth-centred ``x``, ``y`` and ``z`` coordinates in metres.

    A 3D grid over these axes avoids the discontinuity at the antimeridian and distortion at the poles.
    """
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_METRES
    return F.struct(
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_METRES).alias("z"),
    )


def _cells_per_axis(radius_metres: float) -> int:
    return 2 * math.ceil(EARTH_RADIUS_METRES / (2 * radius_metres)) + 3


def grid_cell_id(point: Column, radius_metres: float, shift: float = 0.0) -> Column:
    """Return the cell ID of a ``to_cartesian`` point, in a grid sized for searches within ``radius_metres``."""
    x, y, z = (F.floor((point[axis] + shift) / (2 * radius_metres)) for axis in AXES)
    return (x * _cells_per_axis(radius_metres) + y) * _cells_per_axis(radius_metres) + z


def neighbor_cell_ids(point: Column, radius_metres: float) -> Column:
    """Return the IDs of the eight grid cells that cover everything within ``radius_metres`` of a point."""
    min_cell_id = grid_cell_id(point, radius_metres, shift=-radius_metres)
    stride = _cells_per_axis(radius_metres)
    return F.array(
        *(
            min_cell_id + ((x * stride + y) * stride + z)
            for x, y, z in product((0, 1), repeat=3)
        )
    )
