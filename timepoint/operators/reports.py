"""Summaries and rankings of events and scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.config import DEFAULT_SCORING_RULES, ScoringRules
from timepoint.functions import scores
from timepoint.functions.buckets import BUCKET_COLUMNS, BUCKET_COUNT
from timepoint.operators.ordering import top_n_rows, top_n_rows_per_key
from timepoint.operators.scoring import ROUTE_KEY

PERCENTILES = {"p50": 50, "p90": 90, "p95": 95}


def _summarise_delays(
    histogram_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each group's sample size and exact percentiles from its ``event_count`` per ``delay_seconds``.

    Plausible delays are whole seconds within a four-hour range, so a group's histogram has under
    14,400 rows regardless of its event count and no approximate quantile sketch is needed.
    """
    group_window = Window.partitionBy(*keys)
    event_count = F.sum("event_count")
    cumulative_df = histogram_df.withColumn(
        "percent",
        scores.integer_divide(
            event_count.over(group_window.orderBy("delay_seconds")) * 100,
            event_count.over(group_window),
        ),
    )
    percentiles = (
        F.min(F.when(F.col("percent") >= percent, F.col("delay_seconds"))).alias(name)
        for name, percent in PERCENTILES.items()
    )
    return cumulative_df.groupBy(*keys).agg(
        F.zeroifnull(event_count).alias("sample_size"), *percentiles, *extra_aggs
    )


def compute_delay_distribution(histogram_df: DataFrame) -> DataFrame:
    """Summarise a delay histogram as one network-wide row: count, mean, standard deviation and percentiles."""
    weighted_delay = F.col("event_count").cast(scores.EXACT_DECIMAL_TYPE) * F.col(
        "delay_seconds"
    )
    delay_sum = F.sum(weighted_delay).cast("bigint").alias("delay_sum")
    sum_of_squares = F.sum(weighted_delay * F.col("delay_seconds")).alias(
        "delay_square_sum"
    )
    return _summarise_delays(histogram_df, [], delay_sum, sum_of_squares).select(
        F.col("sample_size").alias("n"),
        scores.mean_delay_seconds().alias("mean_delay"),
        scores.delay_stddev_seconds().alias("stddev_delay"),
        *PERCENTILES,
    )


def compute_route_delay_percentiles(histogram_df: DataFrame) -> DataFrame:
    """Compute p50, p90 and p95 delay per route and bucket from their delay histograms."""
    return _summarise_delays(histogram_df, ROUTE_KEY)


def compute_bucket_coverage(counts_df: DataFrame) -> DataFrame:
    """Return the ``event_count`` of each of the fifteen buckets, numbered in alphabetical order."""
    return top_n_rows(counts_df, BUCKET_COLUMNS, BUCKET_COUNT).select(
        *counts_df.columns, "row_position"
    )


def compute_score_histogram(scores_df: DataFrame) -> DataFrame:
    """Count the rows for each non-null score."""
    scored_df = scores_df.filter(F.isnotnull("score_1_to_5"))
    return scored_df.groupBy("score_1_to_5").agg(F.count("*").alias("bucket_count"))


def _rank_routes(
    route_scores_df: DataFrame, order_by: list[Column], limit: int
) -> DataFrame:
    scored_df = route_scores_df.filter(F.isnotnull("score_1_to_5"))
    return top_n_rows(
        scored_df.select(*ROUTE_KEY, *scores.METRIC_COLUMNS, "sample_size"),
        [*order_by, *ROUTE_KEY],
        limit,
    )


def get_most_reliable_routes(route_scores_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the best route and bucket pairs, ranked by score and then on-time percentage."""
    return _rank_routes(
        route_scores_df, [F.desc("score_1_to_5"), F.desc("pct_on_time")], limit
    )


def get_least_reliable_routes(route_scores_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the worst route and bucket pairs. Null scores are excluded: they mean too few events, not unreliability."""
    return _rank_routes(
        route_scores_df, [F.asc("score_1_to_5"), F.asc("pct_on_time")], limit
    )


def summarise_top_routes(route_scores_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the summary of top routes shown at the end of a scoring run."""
    return get_most_reliable_routes(route_scores_df, limit).drop(
        "avg_delay_minutes", "delay_stddev_minutes"
    )


def get_worst_stops_per_route(
    totals_df: DataFrame, limit: int = 3, rules: ScoringRules = DEFAULT_SCORING_RULES
) -> DataFrame:
    """Return each route's least punctual stops that meet the minimum sample size, from totals per route and stop."""
    stops_df = totals_df.filter(
        F.isnotnull("stop_id") & (F.col("sample_size") >= rules.min_samples)
    ).withColumns(
        {
            "on_time_share": scores.on_time_ratio(),
            "avg_delay_seconds": scores.mean_delay_seconds(),
        }
    )
    worst_first = ["on_time_share", F.desc("avg_delay_seconds"), "stop_id"]
    return top_n_rows_per_key(stops_df, ["route_id"], worst_first, limit).select(
        "route_id",
        "row_position",
        "stop_id",
        "sample_size",
        "on_time_share",
        "avg_delay_seconds",
    )
