"""Build stop events: valid stop updates joined to the timetable and bucketed by day type and hour.

Events are not deduplicated: a stop that is forecast in twenty polls yields twenty events. Unmatched
timetable lookups produce nulls, and duplicate timetable keys duplicate the event.

Timetable tables measured as small are broadcast, so events are shuffled only to join a large table, with
one shuffle shared by calls and trips. In that case ``aggregate_event_totals`` pre-aggregates updates first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from timepoint import schemas
from timepoint.config import MIN_DELAY_SECONDS, MAX_DELAY_SECONDS, UTC
from timepoint.functions import times
from timepoint.functions.buckets import BUCKET_COLUMNS, hour_bucket, service_day_type
from timepoint.operators.entities import (
    explode_feed_entities,
    extract_stop_observations,
    explode_stop_updates,
    flatten_trip_reports,
)
from timepoint.sources.schedule import Timetable

EVENT_SCHEMA = schemas.struct(
    route_id=schemas.STRING,
    trip_id=schemas.STRING,
    stop_id=schemas.STRING,
    stop_sequence=schemas.LONG,
    service_date=schemas.STRING,
    scheduled_arrival_unix=schemas.LONG,
    observed_arrival_unix=schemas.LONG,
    delay_seconds=schemas.INT,
    day_type=schemas.STRING,
    hour_bucket=schemas.STRING,
    feed_timestamp=schemas.LONG,
)

# Entity fields required to build events. All others can be pruned from the scan.
EVENT_FIELDS = (
    "trip_id",
    "route_id",
    "start_date",
    "stop_sequence",
    "stop_id",
    "delay",
    "time",
)

_CALL_KEY = ("trip_id", "stop_sequence")

# Duplicate call keys are hashed into this many slots, which bounds the broadcast size for any timetable.
_CALL_SLOTS = 2**21


def has_trip_keys() -> Column:
    """Check that ``route_id`` and ``trip_id`` are both non-null. Empty strings count as present."""
    return F.isnotnull("route_id") & F.isnotnull("trip_id")


def is_plausible_delay(
    delay: Column, low: int = MIN_DELAY_SECONDS, high: int = MAX_DELAY_SECONDS
) -> Column:
    """Check that a delay lies strictly between the bounds. Out-of-range values are treated as feed errors."""
    return (delay > low) & (delay < high)


def get_updates_with_trip_keys(entities: DataFrame) -> DataFrame:
    """Return the stop updates that have a route and trip ID, flattened but otherwise unmodified."""
    return (
        extract_stop_observations(entities)
        .filter(has_trip_keys())
        .select(
            "source_file",
            "entity_position",
            "update_position",
            "feed_timestamp",
            "route_id",
            "trip_id",
            "start_date",
            "stop_id",
            "stop_sequence",
            "delay_seconds",
            "reported_time",
        )
    )


def get_valid_updates(entities: DataFrame) -> DataFrame:
    """Return the stop updates accepted for scoring; ``service_date`` is the start date, if valid."""
    trips = flatten_trip_reports(entities).filter(has_trip_keys())
    dated_trips = trips.withColumn(
        "service_date", times.valid_date(F.col("start_date"))
    )
    return explode_stop_updates(dated_trips).filter(
        is_plausible_delay(F.col("delay_seconds"))
    )


def get_rejected_updates(entities: DataFrame) -> DataFrame:
    """Return the stop updates excluded from scoring, each with the first matching rejection reason."""
    delay = F.col("delay_seconds")
    reason = (
        F.when(F.isnull("route_id"), "no_route")
        .when(F.isnull("trip_id"), "no_trip")
        .when(delay.isNull(), "no_delay")
        .when(delay <= MIN_DELAY_SECONDS, "too_early")
        .when(delay >= MAX_DELAY_SECONDS, "too_late")
    )
    return (
        extract_stop_observations(entities)
        .filter(reason.isNotNull())
        .select(
            "source_file",
            "entity_position",
            "update_position",
            "route_id",
            "trip_id",
            "stop_id",
            "delay_seconds",
            reason.alias("reason"),
        )
    )


def _parse_call_times(timetable: Timetable) -> DataFrame:
    """Parse ``arrival_seconds`` once per call, to avoid parsing it for every event."""
    arrival_seconds = times.timetable_seconds(F.col("arrival_time")).alias(
        "arrival_seconds"
    )
    return timetable.for_lookup("stop_times").select(
        *timetable.scope, *_CALL_KEY, arrival_seconds
    )


def _join_by_trip(
    updates: DataFrame, calls: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Left join on the call key, matching ``stop_sequence`` as a range so the shuffle is by trip only."""
    key_aliases = {name: f"_{name}" for name in (*scope, *_CALL_KEY)}
    trip_conditions = [
        F.col(name) == F.col(key_aliases[name]) for name in (*scope, "trip_id")
    ]
    call_sequence = F.col(key_aliases["stop_sequence"])
    join_conditions = [
        *trip_conditions,
        F.col("stop_sequence").between(call_sequence, call_sequence),
    ]
    return updates.join(
        calls.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())


def with_timetable(
    updates: DataFrame,
    calls: DataFrame,
    zone: str = UTC,
    scope: Sequence[str] = (),
    by_trip: bool = False,
) -> DataFrame:
    """Add scheduled and observed arrival times and ``hour_bucket``, using the calls' ``arrival_seconds``.

    With ``by_trip``, the join partitions by trip, so a subsequent join to trips needs no further shuffle.
    """
    scheduled = times.scheduled_arrival(
        F.col("service_date"), F.col("arrival_seconds"), zone
    )
    observed = times.observed_arrival(
        F.col("reported_time"), scheduled, F.col("delay_seconds")
    )
    joined = (
        _join_by_trip(updates, calls, scope)
        if by_trip
        else updates.join(calls, [*scope, *_CALL_KEY], "left")
    )
    return joined.withColumns(
        {
            "scheduled_arrival_unix": scheduled,
            "observed_arrival_unix": observed,
            "hour_bucket": hour_bucket(observed, zone),
        }
    )


def with_service(
    updates: DataFrame, trips: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the trip's ``service_id``, keeping the ``route_id`` reported by the feed."""
    join_keys = [*scope, "trip_id"]
    return updates.join(trips.select(*join_keys, "service_id"), join_keys, "left")


def with_calendar(
    rows: DataFrame, calendar: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the ``day_type`` of each row's service."""
    join_keys = [*scope, "service_id"]
    joined = rows.join(
        calendar.select(*join_keys, "saturday", "sunday"), join_keys, "left"
    )
    return joined.withColumn(
        "day_type", service_day_type(F.col("saturday"), F.col("sunday"))
    )


def classify_updates(
    updates: DataFrame, timetable: Timetable, zone: str = UTC
) -> DataFrame:
    """Add scheduled and observed times, day type and hour bucket to the output of ``get_valid_updates``."""
    by_trip = timetable.small_tables.isdisjoint({"stop_times", "trips"})
    return (
        updates.transform(
            with_timetable, _parse_call_times(timetable), zone, timetable.scope, by_trip
        )
        .transform(with_service, timetable.for_lookup("trips"), timetable.scope)
        .transform(with_calendar, timetable.for_lookup("calendar"), timetable.scope)
    )


def _to_events(classified_updates: DataFrame, keep: Sequence[str]) -> DataFrame:
    return classified_updates.withColumn("service_date", F.col("start_date")).select(
        *EVENT_SCHEMA.names, *keep
    )


def stop_events(
    entities: DataFrame, timetable: Timetable, zone: str = UTC, keep: Sequence[str] = ()
) -> DataFrame:
    """Build stop events from batch or streaming trip entities, passing through the columns in ``keep``.

    ``service_date`` is the raw string from the feed, even if malformed.
    """
    return _to_events(
        classify_updates(get_valid_updates(entities), timetable, zone), keep
    )


def _group_timed_updates(
    timed_updates: DataFrame, group_keys: Sequence[str], timetable: Timetable
) -> GroupedData:
    """Group updates that have a reported time so that each group shares one timetable classification.

    The result depends on the trip and hour, and on the call only if its key is duplicated in the timetable.
    A hash collision with a duplicate call key is harmless: it only makes the grouping finer.
    """
    call_key = [*timetable.scope, *_CALL_KEY]
    hash_slot = F.pmod(
        F.xxhash64(
            *(
                F.col(name).cast(timed_updates.schema[name].dataType)
                for name in call_key
            )
        ),
        F.lit(_CALL_SLOTS),
    )
    duplicate_calls = (
        timetable.stop_times.groupBy(*call_key).count().filter(F.col("count") > 1)
    )
    duplicate_slots = duplicate_calls.select(hash_slot.alias("_slot")).distinct()
    flagged_updates = timed_updates.join(
        F.broadcast(duplicate_slots), hash_slot == F.col("_slot"), "left"
    )

    normalized_columns = {
        name: F.lit(None).cast(timed_updates.schema[name].dataType)
        for name in ("service_date", "delay_seconds")
    }
    normalized_columns["reported_time"] = (
        times.to_local_hour(F.col("reported_time")) * times.HOUR
    )
    normalized_columns["stop_sequence"] = F.when(
        F.isnotnull("_slot"), F.col("stop_sequence")
    )
    group_exprs = normalized_columns | {
        name: F.col(name) for name in (*group_keys, "trip_id")
    }
    return flagged_updates.groupBy(
        *(expr.alias(name) for name, expr in group_exprs.items())
    )


def aggregate_event_totals(
    entities: DataFrame,
    timetable: Timetable,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Compute counts and sums of ``delay_seconds`` over ``stop_events``, grouped by ``keys``.

    Duplicate timetable rows are collapsed into a ``copies`` weight to avoid join fan-out. For a large
    timetable the feed is scanned twice. Updates with a reported time are pre-aggregated, so each trip and
    hour is shuffled as one row. Those without one rarely share a group and are shuffled once, unaggregated.
    """
    scope = timetable.scope
    copy_count = F.count("*").alias("copies")
    trip_key = [*scope, "trip_id"]
    calls = (
        _parse_call_times(timetable)
        .groupBy(*scope, *_CALL_KEY, "arrival_seconds")
        .agg(copy_count)
    )
    services = with_calendar(timetable.trips, timetable.for_lookup("calendar"), scope)
    day_types = services.groupBy(*trip_key, "day_type").agg(copy_count)
    if timetable.is_small:
        calls, day_types = F.broadcast(calls), F.broadcast(day_types)

    def classify_with_weights(df: DataFrame) -> DataFrame:
        with_times = with_timetable(
            df, calls, scope=scope, by_trip=not timetable.is_small
        )
        with_day_types = with_times.withColumnRenamed("copies", "call_copies").join(
            day_types, trip_key, "left"
        )
        weight = F.coalesce("call_copies", F.lit(1)) * F.coalesce("copies", F.lit(1))
        return with_day_types.fillna({"day_type": "weekday"}).withColumn(
            "copies", weight
        )

    feed_keys = ["start_date" if key == "service_date" else key for key in keys]
    updates = get_valid_updates(entities)
    agg_names = updates.agg(*agg_exprs).columns
    unaggregated = (
        updates if timetable.is_small else updates.filter(F.isnull("reported_time"))
    )
    partial_totals = (
        classify_with_weights(unaggregated)
        .groupBy(*feed_keys, "copies")
        .agg(*agg_exprs)
    )
    if not timetable.is_small:
        group_keys = [*scope, *(key for key in feed_keys if key not in BUCKET_COLUMNS)]
        preaggregated = _group_timed_updates(
            updates.filter(F.isnotnull("reported_time")), group_keys, timetable
        ).agg(*agg_exprs)
        partial_totals = partial_totals.union(
            classify_with_weights(preaggregated).select(partial_totals.columns)
        )
    weighted_sums = (F.sum(F.col(name) * F.col("copies")) for name in agg_names)
    return (
        partial_totals.groupBy(*feed_keys).agg(*weighted_sums).toDF(*keys, *agg_names)
    )


def _lookup_version_as_of(polled: Column, versions: list[int | None]) -> Column:
    """Build an expression that binary searches the sorted versions for the one in effect at ``polled``."""
    middle = len(versions) // 2
    if middle == 0:
        return F.lit(versions[0])
    earlier = _lookup_version_as_of(polled, versions[:middle])
    later = _lookup_version_as_of(polled, versions[middle:])
    return F.when(polled < versions[middle], earlier).otherwise(later)


def events_by_timetable_in_force(
    snapshots: DataFrame,
    versioned_timetable: Timetable,
    versions: Sequence[int],
    zone: str = UTC,
) -> DataFrame:
    """Build stop events with a point-in-time join to the timetable version in effect at each poll.

    Polls that predate the first version use the first version.
    """
    effective_version = _lookup_version_as_of(
        F.col("run_timestamp"), sorted(versions) or [None]
    ).cast("bigint")
    updates = get_valid_updates(
        explode_feed_entities(
            snapshots.withColumn("schedule_version", effective_version)
        )
    )
    scope = ("schedule_version",)
    return _to_events(
        classify_updates(updates, versioned_timetable._replace(scope=scope), zone),
        scope,
    )
