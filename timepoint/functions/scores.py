"""Column expressions that aggregate delays into the published metrics and the reliability score.

Each group of delays is reduced to four integer *totals*. The totals are additive across partial
aggregates, and every metric is derived from them using exact arithmetic. Scores are therefore
independent of partitioning, batch size and summation order, even on a rounding boundary.

The larger expressions take hundreds of JVM calls to build, so they are cached.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from timepoint.config import MIN_SAMPLES, ON_TIME_SECONDS

TOTAL_COLUMNS = ("sample_size", "on_time_count", "delay_sum", "delay_square_sum")
METRIC_COLUMNS = (
    "score_1_to_5",
    "pct_on_time",
    "avg_delay_minutes",
    "delay_stddev_minutes",
)
EXACT_DECIMAL_TYPE = "decimal(38,0)"

# A group scores one point for each on-time percentage threshold it meets.
ON_TIME_PCT_THRESHOLDS = (40, 60, 75, 90)
# Half a point is added if the standard deviation of its delays is under five minutes.
CONSISTENCY_THRESHOLD_MINUTES = 5
CONSISTENCY_BONUS = 0.5
MIN_SCORE = 1.0

_LOW_BITS = 14


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide using integer arithmetic to avoid floating-point precision loss."""
    return F.call_function("div", dividend, F.lit(divisor))


def exact_percentile(column: str, quantile: float) -> Column:
    """Aggregate to the discrete percentile: the smallest value whose cumulative distribution is at least ``quantile``."""
    return F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY `{column}`)")


def is_on_time(threshold: int = ON_TIME_SECONDS) -> Column:
    """Return whether ``delay_seconds`` is at most ``threshold``. All early arrivals count as on time."""
    return F.col("delay_seconds") <= threshold


@cache
def delay_totals(on_time_seconds: int = ON_TIME_SECONDS) -> list[Column]:
    """Return the aggregate expressions that compute the totals from ``delay_seconds``.

    Summing trillions of squares overflows 64 bits and decimal sums are slow, so the high and low
    bits of the squares are summed separately and recombined once per group.
    """
    delay = F.col("delay_seconds").cast("bigint")
    squared_delay = delay * delay
    high_bits_sum = F.sum(F.shiftright(squared_delay, _LOW_BITS)).cast(
        EXACT_DECIMAL_TYPE
    )
    low_bits_sum = F.sum(squared_delay % 2**_LOW_BITS)
    return [
        F.count("*").alias("sample_size"),
        F.count_if(is_on_time(on_time_seconds)).alias("on_time_count"),
        F.sum(delay).alias("delay_sum"),
        (high_bits_sum * 2**_LOW_BITS + low_bits_sum).alias("delay_square_sum"),
    ]


def sum_totals() -> list[Column]:
    """Return the aggregate expressions that merge partial totals."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def on_time_ratio() -> Column:
    """Return the unrounded fraction of on-time events, from 0 to 1."""
    return F.try_divide("on_time_count", "sample_size")


def mean_delay_seconds() -> Column:
    """Return the unrounded mean delay."""
    return F.try_divide("delay_sum", "sample_size")


def _variance_fraction() -> tuple[Column, Column]:
    count = F.col("sample_size").cast(EXACT_DECIMAL_TYPE)
    total = F.col("delay_sum").cast(EXACT_DECIMAL_TYPE)
    return count * F.col("delay_square_sum") - total * total, F.nullifzero(
        count * (count - 1)
    )


def delay_stddev_seconds() -> Column:
    """Return the unrounded sample standard deviation; null for fewer than two events."""
    numerator, denominator = _variance_fraction()
    return F.sqrt(numerator.cast("double") / denominator.cast("double"))


@cache
def _quantized_stddev() -> Column:
    """Return the sample standard deviation in units of 1/200 minute (0.3 s), rounded down."""
    numerator, denominator = _variance_fraction()
    return F.floor(F.sqrt(integer_divide(numerator * 100, denominator * 9)))


def _divide_and_round(numerator: Column, denominator: Column) -> Column:
    """Divide and round to the nearest integer, rounding ties away from zero."""
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    return integer_divide(numerator * 2 + rounding_offset, denominator * 2)


def on_time_points(on_time_count: Column) -> Column:
    """Return zero to four points, one for each on-time percentage threshold met."""
    on_time_pct = integer_divide(on_time_count * 100, F.col("sample_size"))
    return sum(
        (on_time_pct >= threshold).cast("int") for threshold in ON_TIME_PCT_THRESHOLDS
    )


def consistency_bonus() -> Column:
    """Return the bonus for low delay variance, which favours a steady two-minute delay over a 0 to 15 minute spread."""
    return F.when(
        _quantized_stddev() < CONSISTENCY_THRESHOLD_MINUTES * 200, CONSISTENCY_BONUS
    ).otherwise(0.0)


@cache
def reliability_score(
    min_samples: int = MIN_SAMPLES, on_time_count: str = "on_time_count"
) -> Column:
    """Return the score, from 1.0 to 4.5 in steps of 0.5; null for fewer than ``min_samples`` events."""
    raw_score = on_time_points(F.col(on_time_count)) + consistency_bonus()
    return F.when(
        F.col("sample_size") >= min_samples, F.greatest(raw_score, F.lit(MIN_SCORE))
    )


@cache
def published_metrics(min_samples: int = MIN_SAMPLES) -> dict[str, Column]:
    """Return the score and the rounded metrics published with it, keyed by column name."""
    count = F.col("sample_size")
    return {
        "score_1_to_5": reliability_score(min_samples),
        "pct_on_time": _divide_and_round(F.col("on_time_count") * 1000, count) / 10,
        "avg_delay_minutes": _divide_and_round(F.col("delay_sum") * 5, count * 3) / 100,
        "delay_stddev_minutes": integer_divide(_quantized_stddev() + 1, 2) / 100,
    }
