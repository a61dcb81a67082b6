"""Display labels for stop boards, maps and status lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from timepoint.functions.scores import integer_divide

DUE_SECONDS = 30
PUNCTUAL_SECONDS = 60


def _format_minutes(seconds: Column, suffix: str) -> Column:
    return F.concat(integer_divide(seconds + 30, 60).cast("string"), F.lit(suffix))


def eta_label(predicted_time: Column, now: int) -> Column:
    """Format an ETA as a countdown such as ``4 min`` or ``Due``; null if the predicted time is null."""
    wait_seconds = predicted_time - now
    return F.when(wait_seconds <= DUE_SECONDS, "Due").otherwise(
        _format_minutes(wait_seconds, " min")
    )


def delay_label(delay: Column) -> Column:
    """Format a delay as ``On time``, ``3 min late`` or ``2 min early``; null if the delay is null."""
    abs_delay = F.abs(delay.cast("bigint"))
    return (
        F.when(abs_delay < PUNCTUAL_SECONDS, "On time")
        .when(delay > 0, _format_minutes(abs_delay, " min late"))
        .otherwise(_format_minutes(abs_delay, " min early"))
    )


def duration_label(delay: Column) -> Column:
    """Format a delay as a signed duration such as ``-1m5s``, or ``n/a`` if it is null."""
    abs_delay = F.abs(delay.cast("bigint"))
    sign = F.when(delay < 0, "-").otherwise("")
    minutes = integer_divide(abs_delay, 60).cast("string")
    seconds = (abs_delay % 60).cast("string")
    return F.coalesce(
        F.concat(sign, minutes, F.lit("m"), seconds, F.lit("s")), F.lit("n/a")
    )


def score_band(score: Column) -> Column:
    """Map a score to its display colour."""
    return (
        F.when(score.isNull(), "gray")
        .when(score >= 4, "green")
        .when(score >= 3, "lime")
        .when(score >= 2, "amber")
        .otherwise("red")
    )


def score_label(score: Column) -> Column:
    """Format a score to one decimal place, or as ``No data`` if it is null."""
    return F.coalesce(score.cast("decimal(2,1)").cast("string"), F.lit("No data"))


def default_if_empty(text: Column, placeholder: str) -> Column:
    """Return ``text``, or ``placeholder`` if it is null or empty."""
    return F.when(text != "", text).otherwise(placeholder)


def contains_text(column: Column, search_text: str) -> Column:
    """Return whether ``column`` contains the trimmed ``search_text``, using a literal, case-insensitive match.

    Blank search text matches every row, including nulls.
    """
    search_term = search_text.strip()
    return (
        F.lower(column).contains(F.lower(F.lit(search_term)))
        if search_term
        else F.lit(True)
    )
