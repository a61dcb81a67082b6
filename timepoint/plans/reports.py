"""Queries that summarise the scores and audit the feeds and the scoring job."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.config import TRIP_UPDATES, VEHICLE_POSITIONS
from timepoint.functions.buckets import BUCKET_COLUMNS
from timepoint.jobs.layout import DataFolder
from timepoint.operators import audits, cross_checks, events, live, reports
from timepoint.operators.entities import explode_feed_entities, union_feeds
from timepoint.operators.scoring import ROUTE_KEY
from timepoint.operators.service import RUN_FIELDS
from timepoint.operators.vehicles import TRACK_FIELDS
from timepoint.plans.network_data import NetworkData
from timepoint.sources.tables import write_table


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide delay statistics: count, mean, standard deviation and percentiles."""
    return reports.compute_delay_distribution(
        NetworkData(spark, data_dir).event_counts("delay_seconds")
    )


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and tail delay percentiles per route, day type and time of day."""
    return reports.compute_route_delay_percentiles(
        NetworkData(spark, data_dir).event_counts(*ROUTE_KEY, "delay_seconds")
    )


def bucket_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day type and time of day."""
    return reports.compute_bucket_coverage(
        NetworkData(spark, data_dir).event_counts(*BUCKET_COLUMNS)
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the route scores."""
    return reports.compute_score_histogram(
        NetworkData(spark, data_dir).published_route_scores()
    )


def most_reliable_routes(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the most reliable combinations of route, day type and time of day."""
    return reports.get_most_reliable_routes(
        NetworkData(spark, data_dir).published_route_scores(), count
    )


def least_reliable_routes(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the least reliable combinations of route, day type and time of day."""
    return reports.get_least_reliable_routes(
        NetworkData(spark, data_dir).published_route_scores(), count
    )


def top_route_summary(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the summary of top routes reported at the end of a scoring run."""
    return reports.summarise_top_routes(
        NetworkData(spark, data_dir).published_route_scores(), count
    )


def worst_stops_per_route(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the least punctual stops on each route."""
    return reports.get_worst_stops_per_route(
        NetworkData(spark, data_dir).totals("route_id", "stop_id"), count
    )


def next_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a human-readable status line for each trip update, showing its first listed stop and the delay there."""
    return live.build_next_stop_report(NetworkData(spark, data_dir).trip_entities())


def entity_preview(spark: SparkSession, data_dir: str, *, count: int = 3) -> DataFrame:
    """Return the first ``count`` entities of each feed as a sanity check after a load."""
    snapshots = NetworkData(spark, data_dir).snapshots_by_feed(
        ["entity.id", "trip_id", "route_id"]
    )
    return union_feeds(
        snapshots, lambda df, feed: audits.preview_entities(df, feed, count)
    )


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed snapshots of both feeds with their timestamps and sizes."""
    return union_feeds(
        NetworkData(spark, data_dir).snapshots_by_feed(["trip_id"]),
        audits.snapshot_inventory,
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise empty, undated, frozen, stale and late snapshots per feed, source and day."""
    return audits.feed_health(
        NetworkData(spark, data_dir).snapshots_by_feed(["entity.id"])
    )


def rejected_stop_updates(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the stop updates excluded from scoring, with their rejection reasons."""
    rejected = events.get_rejected_updates(NetworkData(spark, data_dir).trip_entities())
    return write_table(rejected, DataFolder(spark, out_dir).quarantine("stop_updates"))


def timetable_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how well each route's feed matches the latest timetable; unmatched rows silently distort scores."""
    data = NetworkData(spark, data_dir)
    return audits.audit_timetable_matches(
        data.trip_entities(), *data.all_current("stop_times", "trips")
    )


def timetable_version_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the timetable version that best covers each day's reported trips; scoring always uses the latest."""
    data = NetworkData(spark, data_dir)
    entities = explode_feed_entities(data.snapshots(TRIP_UPDATES, ["trip_id"]))
    return cross_checks.compute_timetable_version_coverage(entities, data.read("trips"))


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs that appear in only one feed, and runs whose vehicle IDs differ between the two feeds."""
    data = NetworkData(spark, data_dir)
    trip_entities = explode_feed_entities(
        data.snapshots(TRIP_UPDATES, [*RUN_FIELDS, "vehicle.id"])
    )
    return cross_checks.compare_feeds(
        trip_entities,
        explode_feed_entities(data.snapshots(VEHICLE_POSITIONS, TRACK_FIELDS)),
    )


def stop_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listed stop coordinates with observed vehicle positions, to help correct wrong or missing ones."""
    data = NetworkData(spark, data_dir)
    visits = data.visits("stop_id", "observed_time")
    return cross_checks.stop_position_audit(data.fixes(), visits, data.current("stops"))


def stage_row_counts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a scoring audit table with the row count at each stage and the number of confident scores."""
    data = NetworkData(spark, data_dir)
    vehicle_entities = explode_feed_entities(
        data.snapshots(VEHICLE_POSITIONS, ["entity.id"])
    )
    counts = audits.audit_scoring(
        data.trip_entities(), vehicle_entities, data.timetable(required=False)
    )
    return write_table(counts, DataFolder(spark, out_dir).table("stage_counts"))
