"""Stop visits: the final reported outcome at each stop, deduplicated from its many predictions.

A *run* is one trip on one service date, a *visit* is one call of a run, and a *report* is one stop
update about a visit. A run has at most as many visits as its trip has calls, so window partitions
by run are small once reports have been deduplicated into visits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from timepoint.config import LOCAL_TIMEZONE
from timepoint.functions import times
from timepoint.functions.buckets import date_day_type, hour_bucket
from timepoint.functions.scores import exact_percentile, is_on_time, sum_totals
from timepoint.operators.events import EVENT_FIELDS, classify_updates, get_valid_updates
from timepoint.operators.scoring import aggregate_delay_totals
from timepoint.sources.schedule import Timetable

RUN_KEY = ("trip_id", "service_date")
VISIT_KEY = (*RUN_KEY, "stop_sequence")
REPORT_ORDER = ("reported_at", "source_id", "entity_position", "update_position")

# Columns taken from each visit's latest report.
REPORT_COLUMNS = (
    "route_id",
    "direction_id",
    "stop_id",
    "source_id",
    "vehicle_id",
    "delay_seconds",
    "observed_time",
    "reported_at",
)

# Entity fields required to build visits. All others can be pruned from the scan.
VISIT_FIELDS = (*EVENT_FIELDS, "direction_id", "vehicle.id")


def run_window() -> WindowSpec:
    """Return a window partitioned by run and ordered by stop sequence."""
    return Window.partitionBy(*RUN_KEY).orderBy("stop_sequence")


def extract_visit_reports(trip_entities: DataFrame) -> DataFrame:
    """Return the valid stop updates that identify a visit.

    ``observed_time`` is null if the reported time is more than a day from the poll time, such as
    0 or a value in milliseconds.
    """
    poll_time = F.col("run_timestamp")
    reported_time = F.col("reported_time")
    return (
        get_valid_updates(trip_entities)
        .filter(F.isnotnull("service_date") & F.isnotnull("stop_sequence"))
        .withColumns(
            {
                "vehicle_id": F.col("vehicle.id"),
                "observed_time": F.when(
                    reported_time.between(poll_time - times.DAY, poll_time + times.DAY),
                    reported_time,
                ),
                "reported_at": poll_time,
                "report_count": F.lit(1).cast("bigint"),
            }
        )
    )


def get_latest_reports(
    reports: DataFrame, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Return the latest report for each visit.

    The ordering columns are retained so that results can be unioned and deduplicated again.
    """
    report = F.struct(*dict.fromkeys([*REPORT_ORDER, *columns]))
    visits = (
        reports.withColumn("report", report)
        .groupBy(*VISIT_KEY)
        .agg(F.max("report").alias("last"), F.sum("report_count").alias("report_count"))
    )
    return visits.select(*VISIT_KEY, "last.*", "report_count")


def stop_visits(
    reports: DataFrame, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Return one row per visit with ``columns`` from its latest report. Fewer columns make the sort cheaper."""
    return get_latest_reports(reports, columns).select(
        *VISIT_KEY, *columns, "report_count"
    )


def build_visit_events(reports: DataFrame, timetable: Timetable) -> DataFrame:
    """Classify each visit's latest report using the same rules as stop events."""
    return classify_updates(
        get_latest_reports(reports, ("route_id", "delay_seconds", "reported_time")),
        timetable,
    )


def aggregate_local_time_totals(
    reports: DataFrame, calls: DataFrame, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Aggregate delay totals per route by day type and hour bucket in local time.

    Only reports without an ``observed_time`` need the timetable. The rest are pre-aggregated into
    15-minute intervals, the finest granularity of time zone offsets. Reports with neither an
    observed nor a scheduled time are dropped.
    """
    observed_time = F.col("observed_time")
    call_keys = ["trip_id", "stop_sequence"]
    fallback_columns = (
        F.when(observed_time.isNull(), F.col(name)).alias(name)
        for name in ("stop_sequence", "service_date", "delay_seconds")
    )
    partial_totals = aggregate_delay_totals(
        reports,
        [
            "route_id",
            "trip_id",
            times.floor_to(observed_time, 900).alias("quarter"),
            *fallback_columns,
        ],
    )
    delayed_origin = times.day_origin(F.col("service_date"), zone) + F.col(
        "delay_seconds"
    )
    event_time = F.coalesce("quarter", F.try_add(delayed_origin, "arrival_seconds"))
    local_time = F.col("clock")
    return (
        partial_totals.join(
            calls.select(*call_keys, "arrival_seconds"), call_keys, "left"
        )
        .filter(event_time.isNotNull())
        .withColumn("clock", times.to_local_seconds(event_time, zone))
        .withColumn(
            "day_type",
            F.coalesce(
                date_day_type(times.to_local_date(local_time)), F.lit("weekday")
            ),
        )
        .groupBy("route_id", "day_type", hour_bucket(local_time).alias("hour_bucket"))
        .agg(*sum_totals())
    )


def summarise_runs(visits: DataFrame) -> DataFrame:
    """Aggregate visits into one row per run, including its first and last delay and its first late stop."""
    visit = F.struct(
        "stop_sequence", "route_id", "source_id", "vehicle_id", "delay_seconds"
    )
    runs = visits.groupBy(*RUN_KEY).agg(
        F.min(visit).alias("first"),
        F.count("*").alias("visit_count"),
        F.max_by("delay_seconds", "stop_sequence").alias("last_delay"),
        F.max("delay_seconds").alias("max_delay"),
        F.count_if(~is_on_time()).alias("late_visits"),
        F.min(F.when(~is_on_time(), F.col("stop_sequence"))).alias(
            "first_late_sequence"
        ),
        F.min("observed_time").alias("first_time"),
        F.max("observed_time").alias("last_time"),
    )
    return runs.select(
        *RUN_KEY,
        "first.route_id",
        "first.source_id",
        "first.vehicle_id",
        "visit_count",
        F.col("first.delay_seconds").alias("first_delay"),
        "last_delay",
        "max_delay",
        "late_visits",
        "first_late_sequence",
        "first_time",
        "last_time",
    )


def build_hops(visits: DataFrame) -> DataFrame:
    """Return one row per hop between a run's consecutive visits, with the change in delay.

    Both stop IDs must be non-null and different. ``travel_seconds`` is null unless both observed
    times are known and increasing.
    """
    previous_visit = F.lag(F.struct("stop_id", "delay_seconds", "observed_time")).over(
        run_window()
    )
    travel_seconds = F.col("observed_time") - F.col("before.observed_time")
    return (
        visits.withColumn("before", previous_visit)
        .filter(F.col("before.stop_id") != F.col("stop_id"))
        .withColumns(
            {
                "from_stop_id": F.col("before.stop_id"),
                "to_stop_id": F.col("stop_id"),
                "gain_seconds": F.col("delay_seconds") - F.col("before.delay_seconds"),
                "travel_seconds": F.when(travel_seconds > 0, travel_seconds),
            }
        )
    )


def segment_delays(visits: DataFrame) -> DataFrame:
    """Aggregate the change in delay and the travel time for each pair of consecutive stops.

    ``source_id`` is the minimum among the sources that reported the segment. The percentiles are
    exact; Spark buffers a count per distinct travel time rather than every hop.
    """
    return (
        build_hops(visits)
        .groupBy("from_stop_id", "to_stop_id")
        .agg(
            F.count("*").alias("hop_count"),
            F.avg("gain_seconds").alias("avg_gain_seconds"),
            F.count("travel_seconds").alias("timed_hops"),
            exact_percentile("travel_seconds", 0.5)
            .cast("bigint")
            .alias("median_seconds"),
            exact_percentile("travel_seconds", 0.9).cast("bigint").alias("p90_seconds"),
            F.min("source_id").alias("source_id"),
        )
    )
