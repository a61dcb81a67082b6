"""Tests that queries with a reference SQL implementation match it on realistic and messy data."""

from importlib import resources

import pytest

from tests.compare import assert_matches_sql
from timepoint.cli import get_named_queries
from timepoint.plans import examples, sql

QUERIES = {
    name: getattr(examples, name, query) for name, query in get_named_queries().items()
}
QUERIES_WITH_SQL = [
    name for name in QUERIES if resources.files(sql).joinpath(f"{name}.sql").is_file()
]
BATCH_QUERIES = [name for name in QUERIES_WITH_SQL if not name.startswith("stream_")]

# The messy dataset has too few runs to produce running time recommendations.
MESSY_DATA_QUERIES = [name for name in BATCH_QUERIES if name != "running_time_advice"]

# Core queries, plus those the messy dataset is too small or too dense to exercise properly.
SAMPLE_DATA_QUERIES = [
    "stop_events",
    "route_scores",
    "stop_scores",
    "stop_boards",
    "search_stops",
    "weekly_score_changes",
    "score_backtest",
    "excess_wait_times",
    "missing_runs",
    "stop_position_audit",
    "unusual_route_days",
    "better_nearby_stops",
    "delay_corridors",
    "running_time_advice",
]


@pytest.mark.parametrize("name", SAMPLE_DATA_QUERIES)
def test_query_matches_sql_on_sample_data(
    spark, sample_dir, sample_sql, spread_out, name
):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), sample_sql, sql.build_statement(name)
    )
