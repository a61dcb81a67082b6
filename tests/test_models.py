"""Tests that models outperform their baselines on held-out dates without target leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import assert_rows_equal, collect_sorted_rows
from timepoint.models import route_profiles
from timepoint.models.end_delay import forecast_end_delays
from timepoint.models.late_runs import forecast_late_runs
from timepoint.models.sparse_buckets import RUN_TOTALS_KEY, estimate_sparse_buckets
from timepoint.models.trip_matching import match_vehicles_to_trips
from timepoint.operators.scoring import aggregate_delay_totals
from timepoint.operators.vehicles import FIX_KEY, compute_vehicle_steps
from timepoint.operators.visits import RUN_KEY, run_window, summarise_runs
from timepoint.plans.examples import FIRST_TEST_DATE
from timepoint.plans.network_data import NetworkData
from timepoint.plans.sql import prepend_dependencies
from timepoint.sources.scratch import materialize


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return NetworkData(spark, sample_dir)


@pytest.fixture(scope="module")
def visits(sample):
    return materialize(sample.visits())


@pytest.fixture(scope="module")
def events(sample):
    return materialize(sample.events())


def with_perturbed_delays(df, condition):
    """Overwrite the delay on rows matching ``condition``, to check for target leakage."""
    return df.withColumn(
        "delay_seconds", F.when(condition, 5000).otherwise(F.col("delay_seconds"))
    )


def test_end_delay_forecast_beats_carry_forward_baseline(visits, sample_sql):
    forecast = forecast_end_delays(visits, FIRST_TEST_DATE)
    expected_sql = prepend_dependencies(
        """SELECT trip_id, service_date, list(delay_seconds ORDER BY stop_sequence)[3],
                  last(delay_seconds ORDER BY stop_sequence)
           FROM stop_visits WHERE service_date >= '2026-03-30' GROUP BY 1, 2 HAVING count(*) >= 4"""
    )
    assert_rows_equal(
        forecast.rows.drop("predicted_delay"),
        sample_sql.execute(expected_sql).fetchall(),
    )
    known, actual, predicted = np.array(
        [row[2:] for row in collect_sorted_rows(forecast.rows)], float
    ).T
    errors = {
        "model": abs(predicted - actual).mean(),
        "carry_forward": abs(known - actual).mean(),
    }
    assert forecast.errors == pytest.approx(errors)
    assert errors["model"] < 0.8 * errors["carry_forward"]

    is_future = (F.col("service_date") >= FIRST_TEST_DATE) & (
        F.row_number().over(run_window()) > 3
    )
    perturbed_forecast = forecast_end_delays(
        with_perturbed_delays(visits, is_future).repartition(5), FIRST_TEST_DATE
    )
    assert collect_sorted_rows(
        perturbed_forecast.rows.drop("actual_delay")
    ) == collect_sorted_rows(forecast.rows.drop("actual_delay"))


def test_late_run_forecast_beats_constant_baseline(sample, visits, sample_sql):
    forecast = forecast_late_runs(
        summarise_runs(visits), sample.calls(), FIRST_TEST_DATE
    )
    expected_sql = prepend_dependencies(
        "SELECT trip_id, service_date, route_id, last_delay > 300 FROM run_summaries WHERE service_date >= '2026-03-30'"
    )
    assert_rows_equal(
        forecast.rows.drop("late_probability"),
        sample_sql.execute(expected_sql).fetchall(),
    )
    is_late, probability = np.array(
        [row[3:] for row in collect_sorted_rows(forecast.rows)], float
    ).T
    assert ((probability > 0) & (probability < 1)).all()
    assert forecast.errors["model"] == pytest.approx(
        ((probability - is_late) ** 2).mean()
    )
    assert forecast.errors["model"] < 0.95 * forecast.errors["constant"]

    perturbed_runs_df = summarise_runs(
        with_perturbed_delays(visits, F.col("service_date") >= FIRST_TEST_DATE)
    )
    perturbed_forecast = forecast_late_runs(
        perturbed_runs_df.repartition(5), sample.calls(), FIRST_TEST_DATE
    )
    assert collect_sorted_rows(
        perturbed_forecast.rows.drop("ended_late")
    ) == collect_sorted_rows(forecast.rows.drop("ended_late"))


def test_sparse_bucket_estimates_beat_both_baselines(events, sample_sql):
    estimates = estimate_sparse_buckets(
        aggregate_delay_totals(events, RUN_TOTALS_KEY), FIRST_TEST_DATE
    )
    expected_sql = prepend_dependencies(
        """SELECT stop_id, day_type, hour_bucket, count(*) FILTER (NOT is_test) AS train_count,
                  count(*) FILTER (is_test), avg((delay_seconds <= 300)::INT) FILTER (is_test)
           FROM (SELECT *, service_date >= '2026-03-30' AS is_test FROM classed_updates WHERE lookup = 'newest')
           WHERE stop_id IS NOT NULL AND is_test IS NOT NULL GROUP BY ALL HAVING train_count < 30"""
    )
    assert_rows_equal(
        estimates.rows.drop("estimated_share"),
        sample_sql.execute(expected_sql).fetchall(),
    )
    assert estimates.errors["model"] < min(
        estimates.errors["network_share"], estimates.errors["own_share"]
    )

    perturbed_events_df = with_perturbed_delays(
        events, F.col("service_date") >= "20260330"
    )
    perturbed_estimates = estimate_sparse_buckets(
        aggregate_delay_totals(perturbed_events_df, RUN_TOTALS_KEY), FIRST_TEST_DATE
    )
    assert_rows_equal(
        perturbed_estimates.rows.drop("test_share"), estimates.rows.drop("test_share")
    )


def test_models_fall_back_to_defaults_without_training_data(spark, messy_dir):
    data = NetworkData(spark, messy_dir)
    first_test_date = date(2000, 1, 1)
    visits_df = materialize(data.visits())
    end_delays = collect_sorted_rows(
        forecast_end_delays(visits_df, first_test_date).rows,
        "known_delay",
        "predicted_delay",
    )
    assert end_delays and all(known == predicted for known, predicted in end_delays)
    late_runs = forecast_late_runs(
        summarise_runs(visits_df), data.calls(), first_test_date
    )
    assert set(collect_sorted_rows(late_runs.rows, "late_probability")) == {(0.5,)}
    estimates = estimate_sparse_buckets(data.totals(*RUN_TOTALS_KEY), first_test_date)
    assert set(collect_sorted_rows(estimates.rows, "estimated_share")) == {(0.5,)}


def test_clusters_converge_with_inertia_no_worse_than_quartiles(events):
    totals_df = aggregate_delay_totals(events, route_profiles.PROFILE_KEY)
    rows = collect_sorted_rows(
        route_profiles.cluster_profiles(route_profiles.build_route_profiles(totals_df))
    )
    profiles = np.array([row[1:6] for row in rows])
    labels = np.array([row[6] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    quartiles = np.array_split(profiles[profiles.mean(axis=1).argsort()], 4)
    assert distances.min(axis=1).sum() <= sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
    )


def test_small_input_gets_one_cluster_per_distinct_profile_and_imputes_missing_buckets(
    spark,
):
    delays_by_route = {
        "good": [0] * 30,
        "twin": [0] * 40,
        "half": [0, 900] * 15,
        "rare": [900] * 29,
    }
    rows = [
        (route, "night", delay)
        for route, delays in delays_by_route.items()
        for delay in delays
    ]
    night_events_df = create_df(
        spark, "route_id string, hour_bucket string, delay_seconds int", rows
    )
    profiles_df = route_profiles.build_route_profiles(
        aggregate_delay_totals(night_events_df, route_profiles.PROFILE_KEY)
    )
    expected = [
        ("good", *[1.0] * 5, 0),
        ("twin", *[1.0] * 5, 0),
        ("half", *[0.5] * 5, 1),
    ]
    assert_rows_equal(route_profiles.cluster_profiles(profiles_df), expected)
    assert route_profiles.cluster_profiles(profiles_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("hidden_by", "accuracy"),
    [(FIX_KEY, 0.9), (RUN_KEY, 0.8)],
    ids=["fixes", "whole runs"],
)
def test_trip_matching_recovers_masked_trips(sample, hidden_by, accuracy):
    fixes_df = materialize(
        sample.fixes().withColumn(
            "is_hidden", F.pmod(F.xxhash64(*hidden_by), F.lit(10)) == 0
        )
    )
    masked_df = fixes_df.withColumns(
        {name: F.when(~F.col("is_hidden"), F.col(name)) for name in RUN_KEY}
    )
    trips_df, services_df = sample.planned()
    matched_df = match_vehicles_to_trips(
        compute_vehicle_steps(masked_df),
        sample.calls(),
        trips_df,
        services_df,
        sample.current("stops"),
    )
    predictions = {
        row[:3]: row[3:] for row in collect_sorted_rows(matched_df, *FIX_KEY, *RUN_KEY)
    }
    assert sorted(predictions) == collect_sorted_rows(
        masked_df.filter("trip_id IS NULL"), *FIX_KEY
    )

    scheduled_df = fixes_df.filter("is_hidden").join(
        trips_df.join(services_df, "service_id"), list(RUN_KEY), "left_semi"
    )
    is_correct = [
        predictions[row[:3]] == row[3:]
        for row in collect_sorted_rows(scheduled_df, *FIX_KEY, *RUN_KEY)
    ]
    assert len(is_correct) > 500 and np.mean(is_correct) >= accuracy
