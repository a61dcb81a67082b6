"""Predict the probability that a run ends late, using only information available before departure.

The model is a logistic regression on the historical lateness of the trip and its route, the day type
and time of departure, and the number of scheduled calls.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.config import ON_TIME_SECONDS
from timepoint.functions.buckets import date_day_type, hour_bucket
from timepoint.models.fitting import (
    EvaluationResult,
    evaluate,
    fit_linear,
    with_target_encoding,
)
from timepoint.operators.visits import RUN_KEY
from timepoint.sources.scratch import materialize

# Soft label scale for target encoding: a run ending within about this much of the on-time threshold is partly late.
NEAR_MISS_SECONDS = 120

REGULARISATION = 0.06

_TARGET_ENCODING_LEVELS = {
    "source_lateness": (["source_id"], 30),
    "route_lateness": (["source_id", "route_id"], 4),
    "direction_lateness": (["route_id", "first_stop"], 8),
    "trip_lateness": (["trip_id"], 8),
}


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _label_runs(runs: DataFrame, calls: DataFrame, is_training: Column) -> DataFrame:
    """Label the runs and join their trip schedules. ``label`` and ``lateness`` are null outside the training dates."""
    excess_delay = F.col("last_delay") - ON_TIME_SECONDS
    lateness = 0.001 + 0.998 * _sigmoid(excess_delay / NEAR_MISS_SECONDS)
    trip_schedules = calls.groupBy("trip_id").agg(
        F.min("departure_seconds").alias("leaves"),
        F.min_by("stop_id", "stop_sequence").alias("first_stop"),
        F.count("*").alias("calls"),
    )
    return runs.select(
        *RUN_KEY,
        "route_id",
        "source_id",
        (excess_delay > 0).alias("ended_late"),
        F.when(is_training, (excess_delay > 0).cast("int")).alias("label"),
        F.when(is_training, lateness.cast("decimal(4,3)")).alias("lateness"),
    ).join(trip_schedules, "trip_id", "left")


def forecast_late_runs(
    runs: DataFrame, calls: DataFrame, first_test_date: date
) -> EvaluationResult:
    """Train on the ``summarise_runs`` rows before ``first_test_date`` and forecast those on or after it."""
    is_training = F.col("service_date") < first_test_date
    trip_lateness = F.col("trip_lateness")
    labelled_runs = materialize(_label_runs(runs, calls, is_training))
    base_rate, avg_calls = (
        labelled_runs.filter(is_training).agg(F.avg("label"), F.avg("calls")).first()
    )
    has_both_classes = base_rate not in (None, 0, 1)
    base_rate = 0.5 if base_rate is None else base_rate

    is_weekday = date_day_type(F.col("service_date")) == "weekday"
    time_of_day = F.when(F.isnotnull("leaves"), hour_bucket(F.col("leaves"))).otherwise(
        "unknown"
    )
    features = {
        "history_odds": F.log(F.try_divide(trip_lateness, 1 - trip_lateness)),
        "weekday": is_weekday.cast("int"),
        "weekday_peak": (is_weekday & time_of_day.isin("am_peak", "pm_peak")).cast(
            "int"
        ),
        "quiet_hours": time_of_day.isin("evening", "night").cast("int"),
        "length": F.log(F.coalesce("calls", F.lit(avg_calls or 1))),
    }
    features_df = materialize(
        with_target_encoding(
            labelled_runs, "lateness", _TARGET_ENCODING_LEVELS, base_rate
        ).withColumns(features)
    )

    probability = trip_lateness
    if has_both_classes:
        regression = LogisticRegression(regParam=REGULARISATION)
        probability = _sigmoid(
            fit_linear(regression, features_df.filter(is_training), list(features))
        )

    forecasts = features_df.filter(~is_training).select(
        *RUN_KEY, "route_id", "ended_late", probability.alias("late_probability")
    )
    ended_late = F.col("ended_late").cast("int")
    errors = {
        "model": F.pow(F.col("late_probability") - ended_late, 2),
        "constant": F.pow(ended_late - base_rate, 2),
    }
    return evaluate("Mean squared error of late probabilities", forecasts, errors)
