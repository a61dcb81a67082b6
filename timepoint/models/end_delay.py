"""Forecast a run's delay at its last stop after observing its first three stops.

The forecast is the current delay plus a linear function of features for the rest of the run (the
expected delay gain on the remaining segments) and of actual versus expected performance so far.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.models.fitting import (
    EvaluationResult,
    evaluate,
    fit_linear,
    with_target_encoding,
)
from timepoint.operators.visits import RUN_KEY, run_window
from timepoint.sources.scratch import materialize

NUM_OBSERVED_VISITS = 3

# Larger delay changes between consecutive stops are feed errors and are clipped.
MAX_GAIN_SECONDS = 300

# Iteratively reweighted least squares (IRLS) with weights of 1 / |residual| minimises absolute error.
IRLS_ITERATIONS = 3
RESIDUAL_FLOOR_SECONDS = 20

_FEATURES = (
    "segment_gain_ahead",
    "route_gain_ahead",
    "hops_ahead",
    "head_start",
    "momentum",
)


def _clip(value: Column, low: int, high: int) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _build_run_features(visits: DataFrame, is_training: Column) -> DataFrame:
    window = run_window()
    position = F.col("place")
    delay = F.col("delay_seconds")
    gain = _clip(delay - F.col("delay_before"), -MAX_GAIN_SECONDS, MAX_GAIN_SECONDS)
    segments = visits.select(
        *RUN_KEY,
        "stop_id",
        delay,
        F.first("route_id")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("route_id"),
        F.row_number().over(window).alias("place"),
        F.lag("stop_id").over(window).alias("stop_before"),
        F.lag(delay).over(window).alias("delay_before"),
    )
    segments = materialize(segments.withColumn("gain", F.when(is_training, gain)))
    levels = {
        "route_gain": (["route_id"], 30),
        "segment_gain": (["stop_before", "stop_id"], 5),
    }
    encoded = with_target_encoding(
        segments, "gain", levels, segments.agg(F.avg("gain")).first()[0] or 0.0
    )

    def sum_where(col_name: str, condition: Column) -> Column:
        """Sum matching rows in integer hundredths, so the result does not depend on row order."""
        return F.sum(F.when(condition, F.floor(F.col(col_name) * 100))) / 100

    is_remaining = position > NUM_OBSERVED_VISITS
    runs = encoded.groupBy(*RUN_KEY).agg(
        F.min_by(delay, position).alias("first_delay"),
        F.max(F.when(position == NUM_OBSERVED_VISITS, delay)).alias("known_delay"),
        F.max_by(delay, position).alias("actual_delay"),
        F.count_if(is_remaining).alias("hops_ahead"),
        sum_where("segment_gain", is_remaining).alias("segment_gain_ahead"),
        sum_where("route_gain", is_remaining).alias("route_gain_ahead"),
        sum_where("segment_gain", position.between(2, NUM_OBSERVED_VISITS)).alias(
            "expected_so_far"
        ),
    )
    excess_gain = F.col("known_delay") - F.col("first_delay") - F.col("expected_so_far")
    return runs.filter(F.col("hops_ahead") > 0).withColumns(
        {
            "head_start": _clip(F.col("known_delay"), -600, 1800),
            "momentum": _clip(excess_gain, -MAX_GAIN_SECONDS, MAX_GAIN_SECONDS)
            * F.col("hops_ahead"),
        }
    )


def forecast_end_delays(visits: DataFrame, first_test_date: date) -> EvaluationResult:
    """Train on runs before ``first_test_date`` and forecast the end delays of runs on or after it."""
    is_training = F.col("service_date") < first_test_date
    known_delay = F.col("known_delay")
    actual_delay = F.col("actual_delay")
    runs = materialize(_build_run_features(visits, is_training))
    train_df = runs.filter(is_training).withColumn("label", actual_delay - known_delay)

    predicted_change = F.lit(0.0)
    if not train_df.isEmpty():
        regression = LinearRegression(solver="normal", weightCol="weight", regParam=1.0)
        predicted_change = F.col("segment_gain_ahead")
        for _ in range(IRLS_ITERATIONS):
            weight = 1 / F.greatest(
                F.abs(F.col("label") - predicted_change), F.lit(RESIDUAL_FLOOR_SECONDS)
            )
            predicted_change = fit_linear(
                regression, train_df.withColumn("weight", weight), _FEATURES
            )

    forecasts = runs.filter(~is_training).select(
        *RUN_KEY,
        known_delay,
        actual_delay,
        (known_delay + predicted_change).alias("predicted_delay"),
    )
    errors = {
        "model": F.abs(F.col("predicted_delay") - actual_delay),
        "carry_forward": F.abs(known_delay - actual_delay),
    }
    return evaluate("Mean absolute error of end delays", forecasts, errors)
