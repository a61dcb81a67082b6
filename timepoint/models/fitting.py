"""Shared helpers for the forecasting models: target encoding, linear model fitting and evaluation."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    """A model's predictions, with the mean errors of the model and its baselines on the held-out dates."""

    rows: DataFrame
    errors: dict[str, float | None]


def evaluate(
    metric_name: str, predictions: DataFrame, errors: Mapping[str, Column]
) -> EvaluationResult:
    """Compute and log the mean of each of the ``errors`` over ``predictions``."""
    mean_errors = (
        predictions.agg(*(F.avg(error).alias(label) for label, error in errors.items()))
        .first()
        .asDict()
    )
    log.info("%s: %s", metric_name, mean_errors)
    return EvaluationResult(predictions, mean_errors)


def with_target_encoding(
    df: DataFrame,
    target_col: str,
    levels: Mapping[str, tuple[Sequence[str], float]],
    global_mean: float,
) -> DataFrame:
    """Add a column per level ``name: (keys, smoothing)`` with the group's mean ``target_col`` on earlier service dates.

    Levels are ordered from coarse to fine. Each is smoothed towards the previous level with a weight of
    ``smoothing`` rows, so an unseen group falls back to the coarser mean. Null targets are ignored.
    A row's own date is excluded to prevent target leakage.
    """
    result, prior = df, F.lit(global_mean)
    history_window = (
        Window.partitionBy("_group")
        .orderBy("service_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for name, (keys, smoothing) in levels.items():
        group_key = F.struct(*keys)
        history = (
            df.withColumn("_group", group_key)
            .groupBy("_group", "service_date")
            .agg(
                F.zeroifnull(F.sum(F.sum(target_col)).over(history_window)).alias(
                    "_total"
                ),
                F.zeroifnull(F.sum(F.count(target_col)).over(history_window)).alias(
                    "_count"
                ),
            )
        )
        smoothed_mean = (F.col("_total") + prior * smoothing) / (
            F.col("_count") + smoothing
        )
        joined = result.withColumn("_group", group_key).join(
            history, ["_group", "service_date"]
        )
        result = joined.select(*result.columns, smoothed_mean.alias(name))
        prior = F.col(name)
    return result


def fit_linear(
    estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
) -> Column:
    """Fit an MLlib linear model and return its linear predictor as a column expression.

    Coefficients are rounded to eight significant digits to mask floating-point noise from the aggregation order.
    """
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.array(*feature_cols)))
    )
    intercept, *weights = (
        float(f"{value:.8g}") for value in (model.intercept, *model.coefficients)
    )
    return sum(
        (F.col(name) * weight for name, weight in zip(feature_cols, weights)),
        F.lit(intercept),
    )
