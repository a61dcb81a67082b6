"""Route and feed punctuality statistics, computed from visits so that each stop of a run is counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.config import LOCAL_TIMEZONE
from timepoint.functions.buckets import date_day_type, hour_bucket
from timepoint.functions.scores import EXACT_DECIMAL_TYPE, exact_percentile, is_on_time
from timepoint.functions.times import HOUR, to_local_date, positive_epoch
from timepoint.operators.visits import (
    RUN_KEY,
    VISIT_KEY,
    run_window,
    build_hops,
    get_latest_reports,
)
from timepoint.sources.scratch import materialize

Z_SCORE_95 = 1.96

# Outlier thresholds: the days of data a route needs, and the excess over its median in MADs and in seconds.
OUTLIER_MIN_DAYS = 5
OUTLIER_MAD_MULTIPLIER = 4
OUTLIER_MIN_SECONDS = 60

# Inclusive lower bounds of the bins used to group forecasts by lead time.
LEAD_TIME_BINS_SECONDS = (0, 300, 600, 1200)


def compute_on_time_confidence(visits_df: DataFrame) -> DataFrame:
    """Compute each route's on-time ratio with a 95% confidence interval.

    Delays within a run are correlated, so the standard error is clustered by run.
    """
    runs_df = visits_df.groupBy("route_id", *RUN_KEY).agg(
        F.count("*").alias("n"), F.count_if(is_on_time()).alias("k")
    )
    n, k = F.col("n"), F.col("k")
    total_n = F.sum(n).cast(EXACT_DECIMAL_TYPE)
    total_k = F.sum(k).cast(EXACT_DECIMAL_TYPE)
    # Sum of (k - ratio * n)^2, scaled by total_n^2 and expanded so it can be computed exactly in one pass.
    scaled_residuals = (
        total_n * total_n * F.sum(k * k)
        - 2 * total_n * total_k * F.sum(k * n)
        + total_k * total_k * F.sum(n * n)
    )
    routes_df = runs_df.groupBy("route_id").agg(
        F.sum(n).alias("visit_count"),
        F.count("*").alias("run_count"),
        (F.sum(k) / F.sum(n)).alias("on_time_share"),
        (scaled_residuals.cast("double") / F.pow(F.sum(n), 2)).alias("residuals"),
    )
    ratio = F.col("on_time_share")
    run_count = F.col("run_count")
    standard_error = F.sqrt(
        F.try_divide(run_count, run_count - 1) * F.col("residuals")
    ) / F.col("visit_count")
    return routes_df.withColumns(
        {
            "standard_error": standard_error,
            "share_low": F.when(
                run_count > 1,
                F.greatest(ratio - Z_SCORE_95 * standard_error, F.lit(0.0)),
            ),
            "share_high": F.when(
                run_count > 1, F.least(ratio + Z_SCORE_95 * standard_error, F.lit(1.0))
            ),
        }
    ).drop("residuals")


def compute_route_daily_trend(visits_df: DataFrame) -> DataFrame:
    """Compute each route's punctuality per service date and over a trailing window of seven calendar days."""
    daily_df = visits_df.groupBy("route_id", "service_date").agg(
        F.count("*").alias("visit_count"),
        F.count_if(is_on_time()).alias("on_time"),
        F.avg("delay_seconds").alias("avg_delay_seconds"),
    )
    window_7d = (
        Window.partitionBy("route_id")
        .orderBy(F.unix_date("service_date"))
        .rangeBetween(-6, 0)
    )
    visit_count_7d = F.sum("visit_count").over(window_7d)
    return daily_df.select(
        "route_id",
        "service_date",
        "visit_count",
        (F.col("on_time") / F.col("visit_count")).alias("on_time_share"),
        "avg_delay_seconds",
        visit_count_7d.alias("visit_count_7d"),
        (F.sum("on_time").over(window_7d) / visit_count_7d).alias("on_time_share_7d"),
    )


def unusual_route_days(visits_df: DataFrame) -> DataFrame:
    """Compute each route's median delay per date and flag dates far above the median of its daily medians.

    Uses the median and median absolute deviation (MAD) so that outliers do not inflate the baseline.
    """
    route_window = Window.partitionBy("route_id")
    excess_delay = F.col("day_median") - F.col("usual_median")
    is_outlier = (
        (F.count("*").over(route_window) >= OUTLIER_MIN_DAYS)
        & (excess_delay > F.col("usual_spread") * OUTLIER_MAD_MULTIPLIER)
        & (excess_delay > OUTLIER_MIN_SECONDS)
    )
    return (
        visits_df.groupBy("route_id", "service_date")
        .agg(
            F.count("*").alias("visit_count"),
            exact_percentile("delay_seconds", 0.5).cast("int").alias("day_median"),
        )
        .withColumn(
            "usual_median",
            exact_percentile("day_median", 0.5).over(route_window).cast("int"),
        )
        .withColumn("distance", F.abs(excess_delay))
        .withColumn(
            "usual_spread",
            exact_percentile("distance", 0.5).over(route_window).cast("int"),
        )
        .withColumn("is_unusual", is_outlier)
        .drop("distance")
    )


def fit_route_delay_growth(visits_df: DataFrame) -> DataFrame:
    """Fit a linear regression of delay on the number of stops passed, per route and direction.

    The intercept is the delay at the start of a run, and the slope is the delay added per stop.
    """
    x = F.col("stops_passed")
    y = F.col("delay_seconds")
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    indexed_df = visits_df.withColumn(
        "stops_passed", F.row_number().over(run_window()) - 1
    )
    return indexed_df.groupBy("route_id", "direction_id").agg(
        F.count("*").alias("visit_count"),
        F.when(x_varies, F.regr_intercept(y, x)).alias("start_delay_seconds"),
        F.when(x_varies, F.regr_slope(y, x)).alias("gain_per_stop_seconds"),
        F.when(x_varies & y_varies, F.regr_r2(y, x)).alias("r_squared"),
    )


def compute_prediction_accuracy(reports_df: DataFrame) -> DataFrame:
    """Compute forecast error against the final confirmed delay, by source and lead time bin."""
    visits_df = get_latest_reports(reports_df, ("delay_seconds", "observed_time"))
    confirmed_df = visits_df.filter(
        F.col("observed_time") <= F.col("reported_at")
    ).select(
        *VISIT_KEY,
        F.col("observed_time").alias("final_time"),
        F.col("delay_seconds").alias("final_delay"),
    )
    lead_time = F.col("final_time") - F.col("reported_at")
    lead_time_bin = F.greatest(
        *(F.when(lead_time >= seconds, seconds) for seconds in LEAD_TIME_BINS_SECONDS)
    )
    error = F.col("delay_seconds") - F.col("final_delay")
    forecasts_df = reports_df.join(materialize(confirmed_df), list(VISIT_KEY)).filter(
        lead_time > 0
    )
    return forecasts_df.groupBy("source_id", lead_time_bin.alias("lead_from")).agg(
        F.count("*").alias("forecast_count"),
        F.avg(error).alias("mean_error_seconds"),
        F.avg(F.abs(error)).alias("mean_abs_error_seconds"),
        F.avg((F.abs(error) <= 60).cast("int")).alias("within_minute_share"),
    )


def running_time_advice(
    visits_df: DataFrame,
    min_hops: int = 10,
    step_seconds: int = 30,
    timezone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Recommend changes to scheduled running times per route segment, day type and local hour bucket.

    A change is recommended only if 75% of hops deviate in the same direction by at least ``step_seconds``.
    It is the median delay gain rounded to whole steps: positive to add running time, negative to remove slack.
    """
    scheduled_time = F.col("observed_time") - F.col("delay_seconds")
    p25, p50, p75 = (
        exact_percentile("gain_seconds", quantile).cast("int")
        for quantile in (0.25, 0.5, 0.75)
    )
    grouped_hops = (
        build_hops(visits_df)
        .filter(scheduled_time.isNotNull())
        .groupBy(
            "route_id",
            "from_stop_id",
            "to_stop_id",
            date_day_type(to_local_date(scheduled_time, timezone)).alias("day_type"),
            hour_bucket(scheduled_time, timezone).alias("hour_bucket"),
        )
    )
    segment_stats_df = grouped_hops.agg(
        F.count("*").alias("hop_count"),
        p50.alias("median_gain_seconds"),
        ((p25 >= step_seconds) | (p75 <= -step_seconds)).alias("is_consistent"),
    )
    change_seconds = (
        F.round(F.col("median_gain_seconds") / step_seconds).cast("int") * step_seconds
    )
    recommendations_df = segment_stats_df.filter(
        F.col("is_consistent") & (F.col("hop_count") >= min_hops)
    )
    return recommendations_df.drop("is_consistent").withColumn(
        "change_seconds", change_seconds
    )


def compute_early_running_rates(
    visits_df: DataFrame, early_seconds: int = 60
) -> DataFrame:
    """Compute how often vehicles ran more than ``early_seconds`` ahead of schedule, per route and day type.

    Scores count every early arrival as on time, even though punctual riders can miss the vehicle.
    ``on_time_share`` follows that rule, while ``punctual_share`` counts only visits that are neither early nor late.
    """
    is_early = F.col("delay_seconds") < -early_seconds
    runs_df = visits_df.groupBy("route_id", *RUN_KEY).agg(
        F.count("*").alias("visits"),
        F.count_if(is_early).alias("early"),
        F.count_if(is_on_time()).alias("on_time"),
    )
    visit_count = F.sum("visits")
    early_count = F.sum("early")
    on_time_count = F.sum("on_time")
    return runs_df.groupBy(
        "route_id", date_day_type(F.col("service_date")).alias("day_type")
    ).agg(
        F.count("*").alias("run_count"),
        F.count_if(F.col("early") > 0).alias("early_runs"),
        visit_count.alias("visit_count"),
        early_count.alias("early_visits"),
        (on_time_count / visit_count).alias("on_time_share"),
        ((on_time_count - early_count) / visit_count).alias("punctual_share"),
    )


def compute_dwell_times(
    reports_df: DataFrame, max_dwell_seconds: int = HOUR
) -> DataFrame:
    """Compute dwell time statistics per route and stop from the latest report of each visit.

    A visit is included if that report has an arrival and a departure, in order and at most ``max_dwell_seconds`` apart.
    """
    arrival_time, departure_time = (
        positive_epoch(F.col(f"update.{event}.time"))
        for event in ("arrival", "departure")
    )
    with_dwell_df = reports_df.withColumn(
        "dwell_seconds", departure_time - arrival_time
    )
    visits_df = get_latest_reports(
        with_dwell_df, ("route_id", "stop_id", "dwell_seconds")
    )
    valid_df = visits_df.filter(
        F.isnotnull("stop_id") & F.col("dwell_seconds").between(0, max_dwell_seconds)
    )
    return valid_df.groupBy("route_id", "stop_id").agg(
        F.count("*").alias("visit_count"),
        F.avg("dwell_seconds").alias("avg_dwell_seconds"),
        exact_percentile("dwell_seconds", 0.5)
        .cast("bigint")
        .alias("median_dwell_seconds"),
        exact_percentile("dwell_seconds", 0.9)
        .cast("bigint")
        .alias("p90_dwell_seconds"),
    )
