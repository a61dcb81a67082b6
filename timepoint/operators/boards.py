"""Rider-facing views that join live data to reliability scores: the vehicle map and stop boards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.functions import labels
from timepoint.functions.buckets import BUCKET_COLUMNS, TimeBucket
from timepoint.functions.scores import METRIC_COLUMNS
from timepoint.functions.times import positive_epoch
from timepoint.operators.live import get_pending_arrivals
from timepoint.operators.ordering import number_rows
from timepoint.operators.scoring import STOP_DETAIL_COLUMNS

ARRIVAL_COLUMNS = ("trip_id", "route_id", "predicted_time", "delay_sec")
_FEED_ORDER = ("source_id", "entity_position", "update_position")
_SUMMARY_METRICS = ("score_1_to_5", "pct_on_time", "avg_delay_minutes")


def build_vehicle_map(
    vehicles: DataFrame, route_scores: DataFrame, bucket: TimeBucket
) -> DataFrame:
    """Join vehicles that have coordinates to their route's score for the given bucket."""
    scores = route_scores.filter(bucket.matches()).select("route_id", *_SUMMARY_METRICS)
    located_vehicles = vehicles.filter(
        F.isnotnull("latitude") & F.isnotnull("longitude")
    )
    score = F.col("score_1_to_5")
    return located_vehicles.join(scores, "route_id", "left").select(
        "source_id",
        "entity_position",
        "entity_id",
        "vehicle_id",
        "trip_id",
        "route_id",
        "latitude",
        "longitude",
        *_SUMMARY_METRICS,
        labels.score_band(score).alias("score_band"),
        labels.score_label(score).alias("score_label"),
    )


def filter_by_stop(df: DataFrame, stop_id: str | None) -> DataFrame:
    """Filter to the given stop, or return all rows if ``stop_id`` is None."""
    return df if stop_id is None else df.filter(F.col("stop_id") == stop_id)


def get_upcoming_arrivals(
    live_updates: DataFrame, now: int, stop_id: str | None = None
) -> DataFrame:
    """Return labelled pending arrivals for one or all stops, ranked per stop by predicted time (nulls last)."""
    sort_order = [F.asc_nulls_last("predicted_time"), *_FEED_ORDER]
    return number_rows(
        filter_by_stop(get_pending_arrivals(live_updates, now), stop_id),
        ["stop_id"],
        sort_order,
        "board_position",
    ).select(
        "stop_id",
        "board_position",
        "source_id",
        *ARRIVAL_COLUMNS,
        labels.eta_label(F.col("predicted_time"), now).alias("eta_label"),
        labels.delay_label(F.col("delay_sec")).alias("delay_label"),
    )


def get_stop_reliability(stop_scores: DataFrame, bucket: TimeBucket) -> DataFrame:
    """Return every stop's metrics for the given bucket, with nulls for stops that have no row in it."""
    in_bucket = bucket.matches()
    metric_columns = [*_SUMMARY_METRICS, "sample_size"]
    by_stop = stop_scores.filter(F.isnotnull("stop_id")).groupBy("stop_id", "stop_name")
    bucket_metrics = by_stop.agg(
        *(F.max(F.when(in_bucket, F.col(name))).alias(name) for name in metric_columns)
    )
    return bucket_metrics.select(
        "stop_id", "stop_name", *bucket.labels(), *metric_columns
    )


def stop_profiles(stop_scores: DataFrame) -> DataFrame:
    """Build one row per stop, with its score rows (at most fifteen) nested in the ``reliability`` array."""
    buckets = F.sort_array(
        F.collect_list(F.struct(*BUCKET_COLUMNS, *METRIC_COLUMNS, "sample_size"))
    )
    by_stop = stop_scores.filter(F.isnotnull("stop_id")).groupBy(
        "stop_id", *STOP_DETAIL_COLUMNS
    )
    return by_stop.agg(buckets.alias("reliability"))


def stop_boards(stop_scores: DataFrame, live_updates: DataFrame, now: int) -> DataFrame:
    """Build one document per scored stop with its profile, the feed timestamp and its sorted arrivals.

    The arrivals array covers one poll per source, so it does not grow with history. If it is still
    too large for a single row, ``build_flat_stop_boards`` returns the same arrivals as separate rows.
    """

    def extract_arrival(entry: Column) -> Column:
        return entry["shown"]

    sortable_entry = F.struct(
        F.isnull("predicted_time"),
        "predicted_time",
        *_FEED_ORDER,
        F.struct(*ARRIVAL_COLUMNS).alias("shown"),
    )
    sorted_arrivals = F.transform(
        F.sort_array(F.collect_list(sortable_entry)), extract_arrival
    )
    arrivals = (
        get_pending_arrivals(live_updates, now)
        .groupBy("stop_id")
        .agg(sorted_arrivals.alias("arrivals"))
    )
    feed_timestamp = live_updates.agg(
        F.max(positive_epoch(F.col("header.timestamp")))
    ).scalar()
    profiles = stop_profiles(stop_scores)
    return profiles.join(arrivals, "stop_id", "left").select(
        *profiles.columns,
        feed_timestamp.alias("feed_timestamp"),
        F.coalesce("arrivals", F.array()).alias("arrivals"),
    )


def build_flat_stop_boards(
    stops: DataFrame, live_updates: DataFrame, now: int
) -> DataFrame:
    """Build one row per arrival for the stops returned by ``get_stop_reliability``.

    Stops without arrivals get a single row at position 0. They are unioned in separately because
    Spark can split a skewed stop's arrivals only in an inner join.
    """
    arrivals = get_upcoming_arrivals(live_updates, now)
    stops_without_arrivals = stops.join(
        arrivals.select("stop_id").distinct(), "stop_id", "left_anti"
    )
    boards = stops.join(arrivals, "stop_id").unionByName(
        stops_without_arrivals, allowMissingColumns=True
    )
    return boards.fillna({"board_position": 0}).select(
        "stop_id",
        "board_position",
        "stop_name",
        "score_1_to_5",
        "trip_id",
        "route_id",
        "predicted_time",
        "eta_label",
        "delay_label",
    )
