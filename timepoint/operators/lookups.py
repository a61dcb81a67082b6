"""Rider-facing filter, search and sort queries.

Requests are batched into a single pass over the data and identified by a 1-based ``request_number``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.functions.buckets import TimeBucket
from timepoint.functions.labels import contains_text
from timepoint.operators.ordering import top_n_rows_per_key, number_rows
from timepoint.operators.scoring import ROUTE_KEY, STOP_DETAIL_COLUMNS
from timepoint.sources.scratch import materialize

TABLE_COLUMNS = (
    "route_id",
    "score_1_to_5",
    "pct_on_time",
    "avg_delay_minutes",
    "sample_size",
)
ALL_SORT_ORDERS = tuple(
    (column, ascending) for column in TABLE_COLUMNS for ascending in (True, False)
)


@dataclass(frozen=True)
class ScoreFilter:
    """Exact-match filter on route scores. Fields that are ``None`` or empty are ignored."""

    route_id: str | None = None
    day_type: str | None = None
    hour_bucket: str | None = None
    confident_only: bool = False

    def matches(self) -> Column:
        """Return a predicate that is true for score rows matching this filter."""
        conditions = [
            F.col(name) == getattr(self, name)
            for name in ROUTE_KEY
            if getattr(self, name)
        ]
        return reduce(
            and_,
            conditions,
            F.isnotnull("score_1_to_5") if self.confident_only else F.lit(True),
        )


def _match_requests(df: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    request_numbers = F.array(
        *(F.when(condition, number) for number, condition in enumerate(conditions, 1))
    )
    tagged_df = df.select(
        F.explode(request_numbers.cast("array<int>")).alias("request_number"), "*"
    )
    return tagged_df.filter(F.isnotnull("request_number"))


def _with_match_counts(matches_df: DataFrame) -> DataFrame:
    materialized_df = materialize(matches_df)
    counts_df = materialized_df.groupBy("request_number").agg(
        F.count("*").alias("match_count")
    )
    return materialized_df.join(F.broadcast(counts_df), "request_number")


def filter_scores(
    route_scores_df: DataFrame, filters: Sequence[ScoreFilter]
) -> DataFrame:
    """Return the score rows matching each filter, with that filter's ``match_count``."""
    return _with_match_counts(
        _match_requests(
            route_scores_df, [score_filter.matches() for score_filter in filters]
        )
    )


def match_routes(df: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Return the vehicle or score rows whose ``route_id`` contains each search string, with its ``match_count``."""
    return _with_match_counts(
        _match_requests(df, [contains_text(F.col("route_id"), text) for text in texts])
    )


def search_stops(
    stop_scores_df: DataFrame, texts: Sequence[str], limit: int = 20
) -> DataFrame:
    """For each search string, return the first ``limit`` scored stops whose name contains it, ordered by ID."""
    stops_df = stop_scores_df.select("stop_id", *STOP_DETAIL_COLUMNS).distinct()
    matches_df = _match_requests(
        stops_df, [contains_text(F.col("stop_name"), text) for text in texts]
    )
    top_matches_df = top_n_rows_per_key(
        matches_df, ["request_number"], [F.asc_nulls_last("stop_id")], limit
    )
    return top_matches_df.select("request_number", "row_position", *stops_df.columns)


def reliability_table(
    route_scores_df: DataFrame,
    bucket: TimeBucket,
    route_query: str = "",
    sort_orders: Sequence[tuple[str, bool]] = ALL_SORT_ORDERS,
) -> DataFrame:
    """Rank one time bucket's routes under each ``(column, ascending)`` sort order.

    Nulls sort last in both directions, and ties are broken by ``route_id``.
    """

    def build_sort_keys(column: str, ascending: bool) -> Column:
        if column not in TABLE_COLUMNS:
            raise ValueError(f"Cannot sort by {column!r}; choose from {TABLE_COLUMNS}")
        is_route_sort = column == "route_id"
        numeric_key = (
            F.lit(0) if is_route_sort else F.col(column) * (1 if ascending else -1)
        )
        return F.struct(
            F.lit(column).alias("sort_column"),
            F.lit(ascending).alias("is_ascending"),
            numeric_key.cast("double").alias("rising"),
            (F.col(column) if is_route_sort and not ascending else F.lit("")).alias(
                "falling"
            ),
        )

    filtered_df = route_scores_df.filter(
        bucket.matches() & contains_text(F.col("route_id"), route_query)
    )
    exploded_df = filtered_df.select(
        F.inline(F.array(*(build_sort_keys(*spec) for spec in sort_orders))),
        *TABLE_COLUMNS,
    )
    keys = ["sort_column", "is_ascending"]
    order_by = [F.asc_nulls_last("rising"), F.desc("falling"), "route_id"]
    return number_rows(materialize(exploded_df), keys, order_by, "row_position").select(
        *keys, "row_position", *TABLE_COLUMNS
    )
