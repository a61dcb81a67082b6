"""Estimate on-time rates for stop buckets that have too few events to be scored.

The prior for a bucket is the network-wide rate for its day type and time, adjusted by the stop's
observed-to-expected odds ratio across all buckets. The bucket's own rate is then shrunk toward that
prior. A run is reported in many polls, so sample sizes are counted in runs rather than events.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.config import MIN_SAMPLES
from timepoint.functions.buckets import BUCKET_COLUMNS
from timepoint.functions.times import valid_date
from timepoint.models.fitting import EvaluationResult, evaluate
from timepoint.operators.scoring import STOP_KEY
from timepoint.sources.scratch import materialize

RUN_TOTALS_KEY = (*STOP_KEY, "trip_id", "service_date")

# Weight of the prior at each level, as an equivalent number of runs.
NETWORK_PRIOR_WEIGHT = 200
STOP_PRIOR_WEIGHT = 5
BUCKET_PRIOR_WEIGHT = 8


def _shrink_to_prior(
    on_time: Column, run_count: Column, prior: Column | float, prior_weight: int
) -> Column:
    return (on_time + prior * prior_weight) / (run_count + prior_weight)


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _aggregate_bucket_totals(run_totals: DataFrame, first_test_date: date) -> DataFrame:
    split_runs = run_totals.withColumn(
        "is_training", valid_date(F.col("service_date")) < first_test_date
    )
    is_training = F.col("is_training")
    sample_size = F.col("sample_size")
    on_time = F.col("on_time_count")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return (
        split_runs.dropna(subset=["stop_id", "is_training"])
        .groupBy(*STOP_KEY)
        .agg(
            sum_if(is_training, sample_size).alias("train_count"),
            sum_if(is_training, on_time).alias("train_on_time"),
            sum_if(~is_training, sample_size).alias("test_count"),
            sum_if(~is_training, on_time).alias("test_on_time"),
            F.count_if(is_training).alias("runs"),
            sum_if(is_training, on_time / sample_size).alias("runs_on_time"),
        )
    )


def estimate_sparse_buckets(
    run_totals: DataFrame, first_test_date: date, min_samples: int = MIN_SAMPLES
) -> EvaluationResult:
    """Fit on dates before ``first_test_date`` and evaluate on the remaining dates.

    ``run_totals`` holds event totals grouped by ``RUN_TOTALS_KEY``.
    """
    buckets = materialize(_aggregate_bucket_totals(run_totals, first_test_date))
    on_time_count, event_count = buckets.agg(
        F.zeroifnull(F.sum("train_on_time")), F.zeroifnull(F.sum("train_count"))
    ).first()
    global_rate = (on_time_count + 1) / (event_count + 2)

    run_count = F.col("runs")
    runs_on_time = F.col("runs_on_time")
    baseline_rate = F.col("usual")
    baseline_rates = buckets.groupBy(*BUCKET_COLUMNS).agg(
        _shrink_to_prior(
            F.sum(runs_on_time), F.sum(run_count), global_rate, NETWORK_PRIOR_WEIGHT
        ).alias("usual")
    )
    stop_window = Window.partitionBy("stop_id")
    observed_rate, expected_rate = (
        _shrink_to_prior(
            F.sum(value).over(stop_window),
            F.sum(run_count).over(stop_window),
            global_rate,
            STOP_PRIOR_WEIGHT,
        )
        for value in (runs_on_time, run_count * baseline_rate)
    )
    odds = F.col("odds")
    sparse_buckets = (
        buckets.join(F.broadcast(baseline_rates), list(BUCKET_COLUMNS))
        .withColumns({"achieved": observed_rate, "expected": expected_rate})
        .filter(F.col("train_count") < min_samples)
        .withColumn(
            "odds",
            _odds(baseline_rate) * _odds(F.col("achieved")) / _odds(F.col("expected")),
        )
        .withColumn("test_share", F.try_divide("test_on_time", "test_count"))
        .withColumn(
            "estimated_share",
            F.round(
                _shrink_to_prior(
                    runs_on_time, run_count, odds / (1 + odds), BUCKET_PRIOR_WEIGHT
                ),
                6,
            ),
        )
    )

    network_share = F.lit(on_time_count / max(event_count, 1))
    predictions = {
        "model": F.col("estimated_share"),
        "network_share": network_share,
        "own_share": F.coalesce(
            F.try_divide("train_on_time", "train_count"), network_share
        ),
    }
    squared_errors = {
        name: F.pow(prediction - F.col("test_share"), 2)
        for name, prediction in predictions.items()
    }
    result = evaluate(
        "Mean squared error of sparse buckets", sparse_buckets, squared_errors
    )
    return result._replace(
        rows=sparse_buckets.select(
            *STOP_KEY, "train_count", "test_count", "test_share", "estimated_share"
        )
    )
