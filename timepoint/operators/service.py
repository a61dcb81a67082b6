"""Planned service, cancellations, skipped stops and runs missing from the feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.config import LOCAL_TIMEZONE
from timepoint.functions.buckets import date_day_type
from timepoint.functions.times import (
    DAY,
    to_local_date,
    day_origin,
    floor_to,
    time_slots_between,
    valid_date,
)
from timepoint.operators.entities import explode_stop_updates, flatten_trip_reports
from timepoint.operators.events import EVENT_FIELDS
from timepoint.operators.spreading import repartition_across_cluster
from timepoint.schemas import WEEKDAYS
from timepoint.sources.scratch import materialize

# GTFS exception types.
SERVICE_ADDED = 1
SERVICE_REMOVED = 2

# Entity fields required for runs and skipped stops. All others can be pruned from the scan.
RUN_FIELDS = ("trip_id", "route_id", "start_date", "trip.schedule_relationship")
SKIP_FIELDS = (*EVENT_FIELDS, "stop_time_update.schedule_relationship")


def get_active_services(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Return one row per ``service_id`` and active ``service_date``. Removals always take precedence."""
    start_date = valid_date(F.col("start_date"))
    end_date = valid_date(F.col("end_date"))
    calendar_days = calendar.withColumn(
        "service_date",
        F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date))),
    )
    regular_services = calendar_days.filter(
        F.get(F.array(*WEEKDAYS), F.weekday("service_date")) == 1
    ).select("service_id", "service_date", F.lit(SERVICE_ADDED).alias("exception_type"))
    exceptions = calendar_dates.filter(
        F.col("exception_type").isin(SERVICE_ADDED, SERVICE_REMOVED)
    ).select(
        "service_id", valid_date(F.col("date")).alias("service_date"), "exception_type"
    )
    is_removed = F.bool_or(F.col("exception_type") == SERVICE_REMOVED).alias(
        "is_removed"
    )
    service_dates = (
        regular_services.union(exceptions)
        .dropna()
        .groupBy("service_id", "service_date")
        .agg(is_removed)
    )
    return service_dates.filter(~F.col("is_removed")).drop("is_removed")


def _get_trip_services(trips: DataFrame) -> DataFrame:
    return trips.select("route_id", "trip_id", "service_id").dropna().distinct()


def count_planned_runs(trips: DataFrame, services: DataFrame) -> DataFrame:
    """Count planned runs and distinct services per route and service date.

    Single-service trips are pre-aggregated before the join fans them out by date. The rare trip with
    multiple services keeps its ID, so it is counted once on dates when several of them are active.
    """
    has_multiple_services = (
        F.count("*").over(Window.partitionBy("route_id", "trip_id")) > 1
    )
    trip_services = _get_trip_services(trips).withColumn(
        "shared_trip", F.when(has_multiple_services, F.col("trip_id"))
    )
    trip_counts = trip_services.groupBy("route_id", "service_id", "shared_trip").agg(
        F.count_if(F.isnull("shared_trip")).alias("own_trips")
    )
    daily_counts = repartition_across_cluster(
        trip_counts, "route_id", "service_id", "shared_trip"
    ).join(services, "service_id")
    return daily_counts.groupBy("route_id", "service_date").agg(
        (F.sum("own_trips") + F.count_distinct("shared_trip")).alias("run_count"),
        F.count_distinct("service_id").alias("service_count"),
    )


def _get_runs_near_period(
    calls: DataFrame,
    trips: DataFrame,
    services: DataFrame,
    period_start: int,
    period_end: int,
    zone: str,
) -> DataFrame:
    """Return the planned runs that start in the period or within a day of it, with their ``planned_start``.

    Candidate dates are generated from the period rather than the calendar, which may span decades.
    """
    departure = F.col("first_departure")
    first_date, last_date = (
        to_local_date(F.try_subtract(F.lit(bound), departure))
        for bound in (period_start - DAY, period_end + DAY)
    )
    return (
        _get_trip_services(trips)
        .join(
            calls.groupBy("trip_id").agg(
                F.min("departure_seconds").alias("first_departure")
            ),
            "trip_id",
        )
        .withColumn("service_date", F.explode(F.sequence(first_date, last_date)))
        .join(
            services.withColumn("origin", day_origin(F.col("service_date"), zone)),
            ["service_id", "service_date"],
        )
        .select(
            "route_id",
            "trip_id",
            "service_date",
            (F.col("origin") + departure).alias("planned_start"),
        )
    )


def missing_runs(
    trip_entities: DataFrame,
    calls: DataFrame,
    trips: DataFrame,
    services: DataFrame,
    tolerance_seconds: int = 180,
    zone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Find planned runs absent from the feed even though their route was reported around their start time.

    A single pass aggregates the feed into its distinct runs and the first and last poll per route in
    each time slot of ``tolerance_seconds``. Each run is therefore compared with at most three rows,
    regardless of how often its route is polled.
    """
    poll_time = F.col("run_timestamp")
    coverage_start = F.col("since")
    coverage_end = F.col("until")
    slot_keys = ["route_id", "slot"]
    run_keys = ["trip_id", "start_date"]
    feed_summary = materialize(
        flatten_trip_reports(trip_entities)
        .withColumn("slot", floor_to(poll_time, tolerance_seconds))
        .groupingSets([slot_keys, run_keys], *slot_keys, *run_keys)
        .agg(
            (F.min(poll_time) - tolerance_seconds).alias("since"),
            (F.max(poll_time) + tolerance_seconds).alias("until"),
        )
    )
    reported_runs = feed_summary.select(
        "trip_id", valid_date(F.col("start_date")).alias("service_date")
    )
    route_coverage = feed_summary.filter(F.isnotnull("route_id")).select(
        F.col("route_id").alias("watched_route"),
        coverage_start,
        coverage_end,
        F.explode(
            time_slots_between(coverage_start, coverage_end, tolerance_seconds)
        ).alias("slot"),
    )
    planned_start = F.col("planned_start")
    is_covered = (
        (F.col("route_id") == F.col("watched_route"))
        & (floor_to(planned_start, tolerance_seconds) == F.col("slot"))
        & planned_start.between(coverage_start, coverage_end)
    )
    period = feed_summary.agg(
        F.zeroifnull(F.min(coverage_start)), F.zeroifnull(F.max(coverage_end))
    ).first()
    planned_runs = _get_runs_near_period(calls, trips, services, *period, zone)
    missing_runs = planned_runs.join(route_coverage, is_covered, "left_semi").join(
        reported_runs, ["trip_id", "service_date"], "left_anti"
    )
    return missing_runs.select(planned_runs.columns).distinct()


def run_states(trip_entities: DataFrame) -> DataFrame:
    """Return each reported run's latest route, source and ``state``, and its first cancellation time."""
    state = F.col("schedule_relationship")
    report = F.struct(
        "run_timestamp",
        "source_id",
        "entity_position",
        "route_id",
        state.alias("state"),
    )
    runs = (
        flatten_trip_reports(trip_entities)
        .groupBy("trip_id", "start_date")
        .agg(
            F.max(report).alias("last"),
            F.min(F.when(state == "CANCELED", F.col("run_timestamp"))).alias(
                "cancelled_at"
            ),
        )
    )
    return runs.select(
        "trip_id",
        valid_date(F.col("start_date")).alias("service_date"),
        "last.route_id",
        "last.source_id",
        "last.state",
        "cancelled_at",
    ).dropna(subset=["trip_id", "service_date", "route_id"])


def compute_route_cancellation_rates(runs: DataFrame) -> DataFrame:
    """Compute the cancellation rate and cancelled, added and reinstated run counts per route and day type.

    ``runs`` is the output of ``run_states``.
    """
    is_cancelled = F.col("state").eqNullSafe("CANCELED")
    counts = runs.groupBy(
        "route_id", date_day_type(F.col("service_date")).alias("day_type")
    ).agg(
        F.count("*").alias("run_count"),
        F.count_if(is_cancelled).alias("cancelled_runs"),
        F.count_if(F.col("state") == "ADDED").alias("added_runs"),
        F.count_if(~is_cancelled & F.isnotnull("cancelled_at")).alias(
            "reinstated_runs"
        ),
    )
    return counts.withColumn(
        "cancellation_rate", F.col("cancelled_runs") / F.col("run_count")
    )


def compute_skipped_stop_rates(trip_entities: DataFrame) -> DataFrame:
    """Compute the count and rate of visits last reported as skipped, per route and stop.

    Skipped stops rarely have a delay, so they usually produce no event and are not reflected in the scores.
    """
    trips = flatten_trip_reports(trip_entities).withColumn(
        "service_date", valid_date(F.col("start_date"))
    )
    visit_keys = ["trip_id", "service_date", "stop_sequence"]
    is_skipped = (
        F.col("update.schedule_relationship").eqNullSafe("SKIPPED").alias("is_skipped")
    )
    order_columns = ["run_timestamp", "source_id", "entity_position", "update_position"]
    reports = (
        explode_stop_updates(trips)
        .dropna(subset=[*visit_keys, "route_id"])
        .select(
            *visit_keys,
            F.struct(*order_columns, "route_id", "stop_id", is_skipped).alias("report")
        )
    )
    visits = (
        reports.groupBy(visit_keys).agg(F.max("report").alias("last")).select("last.*")
    )
    counts = (
        visits.filter(F.isnotnull("stop_id"))
        .groupBy("route_id", "stop_id")
        .agg(
            F.count("*").alias("visit_count"),
            F.count_if("is_skipped").alias("skipped_visits"),
        )
    )
    return counts.withColumn(
        "skip_rate", F.col("skipped_visits") / F.col("visit_count")
    )
