"""Percentiles are exact, and sketches stay within their error bounds."""

import math
from statistics import mean, stdev

import pytest

from tests.compare import collect_sorted_rows
from timepoint.plans import operations, reports
from timepoint.plans.sql import prepend_dependencies


def assert_percentiles(actual, delays: list[int]) -> None:
    assert list(actual) == [
        sorted(delays)[math.ceil(percent * len(delays) / 100) - 1]
        for percent in (50, 90, 95)
    ]


def test_network_delay_distribution(spark, sample_dir, sample_sql):
    [delays] = sample_sql.execute(
        prepend_dependencies("SELECT list(delay_seconds) FROM stop_events")
    ).fetchone()
    [(count, average, stddev, *percentiles)] = collect_sorted_rows(
        reports.delay_distribution(spark, sample_dir)
    )
    assert (count, average, stddev) == pytest.approx(
        (len(delays), mean(delays), stdev(delays)), rel=1e-12
    )
    assert_percentiles(percentiles, delays)


def test_route_delay_percentiles(spark, sample_dir, sample_sql):
    delays_query = prepend_dependencies(
        "SELECT route_id, day_type, hour_bucket, list(delay_seconds) FROM stop_events GROUP BY ALL"
    )
    delays_by_key = {
        row[:3]: row[3] for row in sample_sql.execute(delays_query).fetchall()
    }
    result = collect_sorted_rows(reports.route_delay_percentiles(spark, sample_dir))
    assert {row[:3]: row[3] for row in result} == {
        key: len(values) for key, values in delays_by_key.items()
    }
    for row in result:
        assert_percentiles(row[4:], delays_by_key[row[:3]])


@pytest.mark.parametrize("network", ["sample", "messy"])
def test_distinct_runs_per_stop(spark, request, network):
    counts_query = prepend_dependencies(
        """SELECT stop_id, date_trunc('week', service_date)::DATE AS week_start, count(*),
                  count(DISTINCT (trip_id, service_date)), count(DISTINCT trip_id)
           FROM visit_reports WHERE stop_id IS NOT NULL GROUP BY stop_id, ROLLUP (week_start)"""
    )
    exact_counts = {
        row[:2]: row[2:]
        for row in request.getfixturevalue(f"{network}_sql")
        .execute(counts_query)
        .fetchall()
    }
    result = collect_sorted_rows(
        operations.stop_distinct_runs(spark, request.getfixturevalue(f"{network}_dir"))
    )
    assert {row[:2]: row[2] for row in result} == {
        key: counts[0] for key, counts in exact_counts.items()
    }
    for row in result:
        assert row[3:] == pytest.approx(exact_counts[row[:2]][1:], rel=0.03)
