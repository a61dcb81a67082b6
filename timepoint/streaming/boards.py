"""Streaming jobs that refresh the vehicle map and stop boards as snapshots arrive.

Scores are reloaded on every micro-batch, so updates appear without a restart. They should
come from a stored table, for example through a ``CachedTableReader``.
"""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from timepoint import schemas
from timepoint.config import LOCAL_TIMEZONE
from timepoint.functions.buckets import get_time_bucket
from timepoint.operators.boards import (
    build_flat_stop_boards,
    get_stop_reliability,
    build_vehicle_map,
)
from timepoint.operators.live import build_vehicle_view
from timepoint.streaming.feeds import aggregate_latest_snapshots
from timepoint.streaming.runner import StreamJob, publish_state

_FLAT_BOARD_SCHEMA = schemas.struct(
    stop_id=schemas.STRING,
    board_position=schemas.LONG,
    stop_name=schemas.STRING,
    score_1_to_5=schemas.DOUBLE,
    trip_id=schemas.STRING,
    route_id=schemas.STRING,
    predicted_time=schemas.LONG,
    eta_label=schemas.STRING,
    delay_label=schemas.STRING,
)


def stream_vehicle_map(
    vehicle_snapshots: DataFrame,
    load_route_scores: Callable[[], DataFrame],
    folder: str,
    interval: str | None = None,
    clock: Callable[[], float] = time.time,
    timezone: str = LOCAL_TIMEZONE,
) -> StreamJob:
    """Publish the live vehicle map after every batch, scored for the current time bucket according to ``clock``."""

    def build_scored_map(live_df: DataFrame) -> DataFrame:
        return build_vehicle_map(
            build_vehicle_view(live_df),
            load_route_scores(),
            get_time_bucket(int(clock()), timezone),
        )

    return publish_state(
        aggregate_latest_snapshots(vehicle_snapshots),
        folder,
        interval,
        build_scored_map,
    )


def stream_stop_boards(
    trip_snapshots: DataFrame,
    load_stop_scores: Callable[[], DataFrame],
    folder: str,
    interval: str | None = None,
    clock: Callable[[], float] = time.time,
    timezone: str = LOCAL_TIMEZONE,
) -> StreamJob:
    """Publish each scored stop's arrivals after every batch, with ETAs relative to ``clock``."""

    def build_boards(live_df: DataFrame) -> DataFrame:
        now = int(clock())
        return build_flat_stop_boards(
            get_stop_reliability(load_stop_scores(), get_time_bucket(now, timezone)),
            live_df,
            now,
        )

    return publish_state(
        aggregate_latest_snapshots(trip_snapshots),
        folder,
        interval,
        build_boards,
        _FLAT_BOARD_SCHEMA,
    )
