"""Column expressions for epoch timestamps, service dates and timetable times.

All timestamps are integer epoch seconds. Malformed strings parse to null instead of raising an
error, so a single bad value cannot fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from timepoint.config import LOCAL_TIMEZONE, UTC

MINUTE = 60
HOUR = 3600
DAY = 86400

# Spark stores timestamps as 64-bit microseconds, so larger epochs cannot be converted to local time.
_MAX_TIMESTAMP_SECONDS = 9_000_000_000_000


def parse_epoch(text: Column) -> Column:
    """Parse an epoch string as a bigint."""
    return text.try_cast("bigint")


def positive_epoch(text: Column) -> Column:
    """Parse an epoch string, returning null for negative values and for 0, which publishers send for "unset"."""
    seconds = parse_epoch(text)
    return F.when(seconds > 0, seconds)


def valid_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` string; null unless it is exactly eight digits that form a valid date."""
    date_int = text.try_cast("int")
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    is_eight_digits = F.lpad(date_int.cast("string"), 8, "0") == text
    return F.when(is_eight_digits & (date_int > 10000), iso_date.try_cast("date"))


def timetable_seconds(text: Column) -> Column:
    """Convert an ``H:M:S`` string to seconds. There is no range check, because night trips run past 24:00."""
    hours_and_minutes = F.substring_index(text, ":", 2)
    parts = (
        F.substring_index(hours_and_minutes, ":", 1),
        F.substring_index(hours_and_minutes, ":", -1),
        F.substr(text, F.length(hours_and_minutes) + 2),
    )
    hours, minutes, seconds = (part.try_cast("bigint") for part in parts)
    total_minutes = F.try_add(F.try_multiply(hours, F.lit(60)), minutes)
    return F.try_add(F.try_multiply(total_minutes, F.lit(60)), seconds)


def floor_to(seconds: Column, step: int) -> Column:
    """Round ``seconds`` down to a multiple of ``step``."""
    return seconds - F.pmod(seconds, F.lit(step))


def time_slots_between(start: Column, end: Column, step: int) -> Column:
    """Return the start times of the ``step``-second slots that overlap an interval, for use as equi-join keys."""
    return F.when(start <= end, F.sequence(floor_to(start, step), end, F.lit(step)))


def to_local_seconds(epoch: Column, zone: str) -> Column:
    """Convert an epoch timestamp to wall-clock seconds since 1970 in ``zone``."""
    if zone == UTC:
        return epoch
    local_seconds = F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(epoch), zone)
    )
    return F.when(
        epoch.between(-_MAX_TIMESTAMP_SECONDS, _MAX_TIMESTAMP_SECONDS), local_seconds
    )


def to_local_date(epoch: Column, zone: str = UTC) -> Column:
    """Return the calendar date of an epoch timestamp in ``zone``."""
    return F.date_from_unix_date(
        F.floor(to_local_seconds(epoch, zone) / DAY).try_cast("int")
    )


def to_local_hour(epoch: Column, zone: str = UTC) -> Column:
    """Return the hour of the day (0 to 23) of an epoch timestamp in ``zone``."""
    return (F.pmod(to_local_seconds(epoch, zone), F.lit(DAY)) / HOUR).cast("int")


def _local_time_to_epoch(date: Column, seconds_of_day: int, zone: str) -> Column:
    local_seconds = F.unix_date(date).cast("bigint") * DAY + seconds_of_day
    if zone == UTC:
        return local_seconds
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(local_seconds), zone))


def day_origin(service_date: Column, zone: str = LOCAL_TIMEZONE) -> Column:
    """Return the start of the GTFS service day in epoch seconds: local noon minus twelve hours.

    Timetable times are offsets from it. It differs from midnight only on daylight saving transition days.
    """
    return _local_time_to_epoch(service_date, 12 * HOUR, zone) - 12 * HOUR


def scheduled_arrival(service_date: Column, seconds: Column, zone: str = UTC) -> Column:
    """Convert a timetable time to epoch seconds, measured from midnight to match the published scores."""
    return F.try_add(_local_time_to_epoch(service_date, 0, zone), seconds)


def observed_arrival(
    reported_time: Column, scheduled_time: Column, delay: Column
) -> Column:
    """Return the arrival time reported by the feed, falling back to the scheduled time plus the delay."""
    return F.coalesce(reported_time, F.try_add(scheduled_time, delay))


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return F.trunc(date, "week")
