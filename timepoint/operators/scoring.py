"""Reliability scores for routes and stops.

Events are partially aggregated into additive totals within each task before the shuffle, so
high-volume routes do not cause shuffle skew.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.config import DEFAULT_SCORING_RULES, ScoringRules
from timepoint.functions import scores
from timepoint.functions.buckets import BUCKET_COLUMNS
from timepoint.functions.times import valid_date, week_start
from timepoint.operators.events import aggregate_event_totals
from timepoint.operators.ordering import min_row_per_key
from timepoint.sources.schedule import Timetable

ROUTE_KEY = ("route_id", *BUCKET_COLUMNS)
STOP_KEY = ("stop_id", *BUCKET_COLUMNS)
STOP_DETAIL_COLUMNS = ("stop_name", "stop_lat", "stop_lon")


def aggregate_delay_totals(
    events: DataFrame,
    keys: Sequence[Column | str],
    rules: ScoringRules = DEFAULT_SCORING_RULES,
) -> DataFrame:
    """Aggregate batch or streaming events into additive delay totals, grouped by ``keys``."""
    return events.groupBy(*keys).agg(*scores.delay_totals(rules.on_time_seconds))


def aggregate_feed_totals(
    trip_entities: DataFrame,
    timetable: Timetable,
    keys: Sequence[str],
    rules: ScoringRules = DEFAULT_SCORING_RULES,
) -> DataFrame:
    """Aggregate delay totals directly from a feed, for callers that do not need the individual events."""
    return aggregate_event_totals(
        trip_entities, timetable, keys, scores.delay_totals(rules.on_time_seconds)
    )


def with_metrics(
    totals: DataFrame, rules: ScoringRules = DEFAULT_SCORING_RULES
) -> DataFrame:
    """Add the score and published metric columns to aggregated totals."""
    return totals.withColumns(scores.published_metrics(rules.min_samples))


def _last_updated(as_of: datetime | None) -> Column:
    return (F.current_timestamp() if as_of is None else F.lit(as_of)).alias(
        "last_updated"
    )


def build_route_scores(
    totals: DataFrame,
    rules: ScoringRules = DEFAULT_SCORING_RULES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the route score table from aggregated totals.

    ``cancellation_rate`` is a constant that downstream consumers expect; see
    ``compute_route_cancellation_rates`` for the actual rates.
    """
    return with_metrics(totals, rules).select(
        *ROUTE_KEY,
        *scores.METRIC_COLUMNS,
        F.lit(0.0).alias("cancellation_rate"),
        "sample_size",
        _last_updated(as_of),
    )


def deduplicate_stops(stops: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Keep one name and position per stop, so that duplicate stops cannot fan out a join."""
    return min_row_per_key(
        stops.filter(F.isnotnull("stop_id")), [*scope, "stop_id"], STOP_DETAIL_COLUMNS
    )


def build_stop_scores(
    totals: DataFrame,
    stops: DataFrame,
    rules: ScoringRules = DEFAULT_SCORING_RULES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the stop score table from aggregated totals. Unknown stops are kept with a null name and position."""
    enriched = with_metrics(totals, rules).join(
        deduplicate_stops(stops), "stop_id", "left"
    )
    return enriched.select(
        "stop_id",
        *STOP_DETAIL_COLUMNS,
        *BUCKET_COLUMNS,
        *scores.METRIC_COLUMNS,
        "sample_size",
        _last_updated(as_of),
    )


def route_scores(
    events: DataFrame,
    rules: ScoringRules = DEFAULT_SCORING_RULES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute each route's reliability score by day type and time of day."""
    return build_route_scores(
        aggregate_delay_totals(events, ROUTE_KEY, rules), rules, as_of
    )


def stop_scores(
    events: DataFrame,
    stops: DataFrame,
    rules: ScoringRules = DEFAULT_SCORING_RULES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute each stop's reliability score across all routes, by day type and time of day."""
    return build_stop_scores(
        aggregate_delay_totals(events, STOP_KEY, rules), stops, rules, as_of
    )


def compare_route_scores(
    events: DataFrame,
    published_scores: DataFrame,
    rules: ScoringRules = DEFAULT_SCORING_RULES,
) -> DataFrame:
    """Compare each published route score with the score computed from a subset of its events."""
    published = published_scores.select(
        *ROUTE_KEY,
        F.col("score_1_to_5").alias("published_score"),
        F.col("sample_size").alias("published_sample_size"),
    )
    joined = published.join(route_scores(events, rules), list(ROUTE_KEY), "left")
    return joined.fillna({"sample_size": 0}).select(
        *ROUTE_KEY,
        "score_1_to_5",
        "pct_on_time",
        "avg_delay_minutes",
        "sample_size",
        "published_score",
        "published_sample_size",
    )


def compute_score_changes(
    current_scores: DataFrame, previous_scores: DataFrame | None
) -> DataFrame:
    """Full outer join the current and previous scores by route bucket and add the score change.

    If ``previous_scores`` is None, the previous metrics and the change are null.
    """
    current = current_scores.select(
        *ROUTE_KEY, "sample_size", "pct_on_time", "score_1_to_5"
    )
    previous = (
        current_scores.limit(0) if previous_scores is None else previous_scores
    ).select(
        *ROUTE_KEY,
        F.col("sample_size").alias("previous_sample_size"),
        F.col("score_1_to_5").alias("previous_score"),
    )
    count_columns = (
        ["sample_size"]
        if previous_scores is None
        else ["sample_size", "previous_sample_size"]
    )
    joined = current.join(previous, list(ROUTE_KEY), "full").fillna(0, count_columns)
    return joined.withColumn(
        "score_change", F.col("score_1_to_5") - F.col("previous_score")
    )


def threshold_sensitivity(
    trip_entities: DataFrame,
    timetable: Timetable,
    thresholds: Sequence[int],
    rules: ScoringRules = DEFAULT_SCORING_RULES,
) -> DataFrame:
    """Compute route scores for alternative on-time thresholds in a single pass over the feed."""
    thresholds_by_column = {
        f"within_{threshold}": threshold for threshold in thresholds
    }
    on_time_aggs = [
        F.count_if(scores.is_on_time(threshold)).alias(name)
        for name, threshold in thresholds_by_column.items()
    ]
    totals = aggregate_event_totals(
        trip_entities,
        timetable,
        ROUTE_KEY,
        [*scores.delay_totals(rules.on_time_seconds), *on_time_aggs],
    )
    threshold_structs = [
        F.struct(
            F.lit(threshold).alias("threshold_seconds"),
            F.col(name).alias("within_threshold"),
        )
        for name, threshold in thresholds_by_column.items()
    ]
    score = scores.reliability_score(rules.min_samples, "within_threshold")
    return totals.select("*", F.inline(F.array(*threshold_structs))).select(
        *ROUTE_KEY,
        "threshold_seconds",
        "sample_size",
        F.col("within_threshold").alias("on_time_count"),
        score.alias("score_1_to_5"),
        (score - scores.reliability_score(rules.min_samples)).alias("score_change"),
    )


def build_operator_scorecard(
    totals: DataFrame, routes: DataFrame, rules: ScoringRules = DEFAULT_SCORING_RULES
) -> DataFrame:
    """Roll up punctuality from operator, mode and day type (``detail_level`` 3) to the whole network (0).

    ``totals`` has one row per route and day type.
    """
    rollup_columns = ["agency_id", "route_type", "day_type"]
    route_totals = totals.join(
        min_row_per_key(routes, ["route_id"], ["agency_id", "route_type"]),
        "route_id",
        "left",
    )
    rolled_up = route_totals.rollup(*rollup_columns).agg(
        (len(rollup_columns) - F.bit_count(F.grouping_id())).alias("detail_level"),
        F.count_distinct("route_id").alias("route_count"),
        *scores.sum_totals(),
    )
    return rolled_up.select(
        "detail_level",
        *rollup_columns,
        "sample_size",
        "route_count",
        scores.on_time_ratio().alias("on_time_share"),
        scores.mean_delay_seconds().alias("avg_delay_seconds"),
        scores.reliability_score(rules.min_samples).alias("score_1_to_5"),
    )


def compute_weekly_scores(
    daily_totals: DataFrame, rules: ScoringRules = DEFAULT_SCORING_RULES
) -> DataFrame:
    """Compute weekly route scores from totals per service date. Rows with malformed dates are dropped."""
    week = week_start(valid_date(F.col("service_date"))).alias("week_start")
    weekly_totals = daily_totals.groupBy("route_id", week).agg(*scores.sum_totals())
    return with_metrics(weekly_totals.filter(F.isnotnull("week_start")), rules).select(
        "route_id", "week_start", "sample_size", "pct_on_time", "score_1_to_5"
    )


def rank_weekly_scores(weekly_scores: DataFrame) -> DataFrame:
    """Add the week-over-week change and the weekly rank to the output of ``compute_weekly_scores``.

    Ranks are derived from route counts per distinct score and on-time percentage. This bounds each
    week's window partition at 8 scores times 1001 percentages, regardless of the number of routes.
    """
    rank_keys = ["week_start", "score_1_to_5", "pct_on_time"]
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("score_1_to_5"), F.desc("pct_on_time")
    )
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        weekly_scores.dropna(subset=rank_keys)
        .groupBy(*rank_keys)
        .count()
        .select(*rank_keys, rank.alias("week_rank"))
    )
    previous_week_window = (
        Window.partitionBy("route_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    with_changes = weekly_scores.withColumn(
        "previous_score", F.max("score_1_to_5").over(previous_week_window)
    ).withColumn("score_change", F.col("score_1_to_5") - F.col("previous_score"))
    return with_changes.join(ranks, rank_keys, "left").select(
        *with_changes.columns, "week_rank"
    )


def score_backtest(
    daily_totals: DataFrame,
    first_test_date: date,
    rules: ScoringRules = DEFAULT_SCORING_RULES,
) -> DataFrame:
    """Group buckets by their score before ``first_test_date`` and measure their performance from that date on.

    ``daily_totals`` has one row per ``ROUTE_KEY`` and service date. Only buckets with a score in both
    periods are included. ``steady_share`` is the fraction of them whose score changed by at most 0.5.
    """
    is_test_period = F.col("is_later")
    flagged = daily_totals.withColumn(
        "is_later", valid_date(F.col("service_date")) >= first_test_date
    )
    period_totals = (
        flagged.filter(is_test_period.isNotNull())
        .groupBy(*ROUTE_KEY, is_test_period)
        .agg(*scores.sum_totals())
    )
    score = scores.reliability_score(rules.min_samples)
    bucket_scores = period_totals.groupBy(*ROUTE_KEY).agg(
        F.max(F.when(~is_test_period, score)).alias("score_1_to_5"),
        F.max(F.when(is_test_period, score)).alias("later_score"),
        *(
            F.max(F.when(is_test_period, F.col(name))).alias(name)
            for name in ("sample_size", "on_time_count")
        ),
    )
    is_stable = F.abs(F.col("later_score") - F.col("score_1_to_5")) <= 0.5
    return (
        bucket_scores.filter(is_stable.isNotNull())
        .groupBy("score_1_to_5")
        .agg(
            F.count("*").alias("bucket_count"),
            F.sum("sample_size").alias("later_sample_size"),
            (F.sum("on_time_count") / F.sum("sample_size")).alias(
                "later_on_time_share"
            ),
            F.avg("later_score").alias("avg_later_score"),
            F.avg(is_stable.cast("int")).alias("steady_share"),
        )
    )
