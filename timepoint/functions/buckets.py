"""Time buckets for reliability reporting: three day types by five hour buckets."""

from datetime import datetime
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from timepoint.config import LOCAL_TIMEZONE, UTC
from timepoint.functions.times import to_local_hour

BUCKET_COLUMNS = ("day_type", "hour_bucket")

# Hour range of each daytime bucket; all other hours fall into the night bucket.
DAYTIME_HOURS = {
    "am_peak": range(7, 10),
    "midday": range(10, 16),
    "pm_peak": range(16, 19),
    "evening": range(19, 23),
}
NIGHT = "night"
HOUR_BUCKETS = (*DAYTIME_HOURS, NIGHT)

# Rider-facing display labels.
DAY_LABELS = {"weekday": "Weekday", "saturday": "Saturday", "sunday": "Sunday"}
HOUR_LABELS = {
    "am_peak": "AM Peak",
    "midday": "Midday",
    "pm_peak": "PM Peak",
    "evening": "Evening",
    "night": "Night",
}

BUCKET_COUNT = len(DAY_LABELS) * len(HOUR_LABELS)

_DAY_TYPE_BY_WEEKDAY = ["weekday"] * 5 + ["saturday", "sunday"]
_BUCKET_BY_HOUR = [
    next((name for name, hours in DAYTIME_HOURS.items() if hour in hours), NIGHT)
    for hour in range(24)
]


class TimeBucket(NamedTuple):
    """A combination of day type and hour bucket."""

    day_type: str
    hour_bucket: str

    def matches(self) -> Column:
        """Return a predicate that selects the score rows in this bucket."""
        return (F.col("day_type") == self.day_type) & (
            F.col("hour_bucket") == self.hour_bucket
        )

    def labels(self) -> list[Column]:
        """Return the literal ``day_label`` and ``bucket_label`` columns for this bucket."""
        return [
            F.lit(DAY_LABELS[self.day_type]).alias("day_label"),
            F.lit(HOUR_LABELS[self.hour_bucket]).alias("bucket_label"),
        ]


def get_time_bucket(now: int, zone: str = LOCAL_TIMEZONE) -> TimeBucket:
    """Return the time bucket for the epoch timestamp ``now`` in ``zone``."""
    local_time = datetime.fromtimestamp(now, ZoneInfo(zone))
    return TimeBucket(
        _DAY_TYPE_BY_WEEKDAY[local_time.weekday()], _BUCKET_BY_HOUR[local_time.hour]
    )


def _look_up(names: list[str], index: Column) -> Column:
    return F.get(F.lit(names), index)


def hour_bucket(instant: Column, zone: str = UTC) -> Column:
    """Return the hour bucket of an epoch timestamp. Null timestamps default to night."""
    return F.coalesce(
        _look_up(_BUCKET_BY_HOUR, to_local_hour(instant, zone)), F.lit(NIGHT)
    )


def date_day_type(date: Column) -> Column:
    """Return the day type of a calendar date."""
    return _look_up(_DAY_TYPE_BY_WEEKDAY, F.weekday(date))


def service_day_type(saturday: Column, sunday: Column) -> Column:
    """Return the day type of a service pattern. A service that runs all week is classified as Saturday."""
    return (
        F.when(saturday == 1, "saturday")
        .when(sunday == 1, "sunday")
        .otherwise("weekday")
    )
