"""Queries that produce stop events and reliability scores. ``as_of`` defaults to the current time."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from timepoint.config import DEFAULT_SCORING_RULES, TRIP_UPDATES, UTC, ScoringRules
from timepoint.jobs.incremental import IncrementalRouteScores
from timepoint.jobs.layout import DataFolder
from timepoint.jobs.nightly import publish_scores, write_stop_events
from timepoint.operators import events, scoring, visits
from timepoint.operators.entities import explode_feed_entities
from timepoint.operators.timetable import list_versions
from timepoint.plans.network_data import NetworkData
from timepoint.sources.exports import export_scores_csv, read_scores_csv
from timepoint.sources.schedule import SCORING_TABLES, Timetable
from timepoint.sources.scratch import materialize


def stop_events(
    spark: SparkSession, data_dir: str, *, zone: str = UTC, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the event table with all valid stop updates, classified by day type and time of day."""
    data = NetworkData(spark, data_dir)
    return write_stop_events(
        DataFolder(spark, out_dir), data.trip_entities(), data.timetable(), zone
    )


def route_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ScoringRules = DEFAULT_SCORING_RULES,
    as_of: datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Score every route by day type and time of day, overwriting the table and its CSV export."""
    scores = NetworkData(spark, data_dir).route_scores(rules, as_of)
    return publish_scores(DataFolder(spark, out_dir), "route_scores", scores)


def stop_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ScoringRules = DEFAULT_SCORING_RULES,
    as_of: datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Score every stop by day type and time of day, overwriting the table and its CSV export."""
    scores = NetworkData(spark, data_dir).stop_scores(rules, as_of)
    return publish_scores(DataFolder(spark, out_dir), "stop_scores", scores)


def score_export_round_trip(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the stop scores to CSV and read them back as the serving layer would."""
    scores = materialize(NetworkData(spark, data_dir).stop_scores())
    path = DataFolder(spark, out_dir).export("stop_scores")
    export_scores_csv(scores, path)
    return read_scores_csv(spark, path, scores.schema).drop("last_updated")


def incremental_route_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = (),
    is_final: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the route scores after each incremental load, splitting snapshots by landing time at ``cutoffs``.

    If ``is_final`` is true, snapshots that landed after the last cutoff form one more load. A later run with
    the same ``out_dir`` resumes from the last processed landing time.
    """
    data = NetworkData(spark, data_dir)
    incremental_scores = IncrementalRouteScores(DataFolder(spark, out_dir))
    timetable = data.timetable()

    def aggregate_totals(snapshots: DataFrame) -> DataFrame:
        return scoring.aggregate_feed_totals(
            explode_feed_entities(snapshots), timetable, scoring.ROUTE_KEY
        )

    # List landings before snapshots so that a file arriving between the two is deferred to the next run.
    landings = data.landings(TRIP_UPDATES)
    snapshots = data.snapshots(TRIP_UPDATES, events.EVENT_FIELDS)
    incremental_scores.catch_up(
        snapshots, landings, aggregate_totals, cutoffs, is_final
    )
    return incremental_scores.history()


def events_by_timetable_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match stop events to the timetable in effect on their date, so that withdrawn trips keep their schedule."""
    data = NetworkData(spark, data_dir)
    timetable_history = Timetable(*map(data.read, SCORING_TABLES))
    snapshots = data.snapshots(TRIP_UPDATES, events.EVENT_FIELDS)
    return events.events_by_timetable_in_force(
        snapshots, timetable_history, list_versions(timetable_history.stop_times)
    )


def visit_route_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare route scores based on deduplicated visits with the standard scores, which count every forecast."""
    data = NetworkData(spark, data_dir)
    return scoring.compare_route_scores(
        visits.build_visit_events(data.reports(), data.timetable()), data.route_scores()
    )


def local_time_route_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route scores bucketed by actual weekday and local hour, matching how riders look them up."""
    data = NetworkData(spark, data_dir)
    scores = scoring.build_route_scores(
        visits.aggregate_local_time_totals(data.reports(), data.calls())
    )
    return scores.drop("cancellation_rate", "last_updated")


def threshold_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[int] = (60, 180, 300, 600),
) -> DataFrame:
    """Compute how each route score changes under different on-time thresholds."""
    data = NetworkData(spark, data_dir)
    return scoring.threshold_sensitivity(
        data.trip_entities(), data.timetable(), thresholds
    )


def operator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up punctuality from day type to mode, operator and network level."""
    data = NetworkData(spark, data_dir)
    data.newest_versions(*SCORING_TABLES, "routes")
    return scoring.build_operator_scorecard(
        data.totals("route_id", "day_type"), data.current("routes")
    )


def weekly_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by weekly score and show which improved or declined."""
    daily_totals = NetworkData(spark, data_dir).totals("route_id", "service_date")
    return scoring.rank_weekly_scores(
        materialize(scoring.compute_weekly_scores(daily_totals))
    )


def score_backtest(
    spark: SparkSession, data_dir: str, *, first_test_date: date
) -> DataFrame:
    """Backtest the scores by measuring how routes with each score performed in the test period."""
    daily_totals = NetworkData(spark, data_dir).totals(
        *scoring.ROUTE_KEY, "service_date"
    )
    return scoring.score_backtest(daily_totals, first_test_date)
