"""Merge late and corrected snapshot files into stored tables without reprocessing history."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint import schemas
from timepoint.config import TRIP_UPDATES, UTC
from timepoint.functions.feeds import file_epoch, poll_date
from timepoint.jobs.layout import (
    DataFolder,
    from_stored_events,
    stored_entities,
    to_stored_events,
)
from timepoint.operators.entities import explode_feed_entities
from timepoint.operators.events import stop_events
from timepoint.sources.deliveries import (
    VALID_STATUSES,
    get_latest_deliveries,
    parse_deliveries,
)
from timepoint.sources.partitioned import PartitionedTable
from timepoint.sources.schedule import Timetable
from timepoint.sources.scratch import materialize
from timepoint.sources.tables import broadcast_if_small

_LEDGER_SCHEMA = schemas.struct(
    source_file=schemas.STRING,
    landed_at=schemas.TIMESTAMP,
    delivery_id=schemas.LONG,
    poll_date=schemas.DATE,
)


def _file_time_range_filter(deliveries: DataFrame) -> Column:
    """Build a predicate for stored rows that could come from these files, so Parquet statistics can skip older data."""
    min_epoch, max_epoch = deliveries.agg(
        F.min(file_epoch()), F.max(file_epoch())
    ).first()
    return F.isnull("file_epoch") | F.col("file_epoch").between(min_epoch, max_epoch)


def _get_ledger_table(table: PartitionedTable) -> PartitionedTable:
    return PartitionedTable(
        table.spark, f"{table.path}/_deliveries", _LEDGER_SCHEMA, "poll_date"
    )


def rebuild_table(
    table: PartitionedTable, df: DataFrame, clustered: bool = False
) -> None:
    """Overwrite a table and clear its delivery ledger so that earlier corrections can be reapplied."""
    if (ledger := _get_ledger_table(table)).exists():
        ledger.overwrite(ledger.read([]))
    table.overwrite(df, clustered)


def _upsert_by_source_file(
    table: PartitionedTable,
    deliveries: DataFrame,
    feed: str,
    transform: Callable[[DataFrame], DataFrame],
    pre_write_hook: Callable[
        [DataFrame, DataFrame], None
    ] = lambda removed, added: None,
) -> None:
    """Replace the rows of every source file that has a newer valid delivery.

    A ledger stored with the table tracks the delivery loaded for each file, even an empty one, so
    deliveries may arrive out of order. The ledger is written last, so an interrupted run is safe to retry.
    """
    ledger = _get_ledger_table(table)
    parsed = (
        parse_deliveries(deliveries, feed)
        .filter(F.col("status").isin(*VALID_STATUSES))
        .drop("body")
    )
    valid = materialize(parsed.select("*", poll_date()))
    loaded = ledger.read(ledger.partitions_of(valid) if ledger.exists() else [])
    latest = get_latest_deliveries(valid.select(_LEDGER_SCHEMA.names).union(loaded))
    pending_ids = latest.select("delivery_id").join(loaded, "delivery_id", "left_anti")
    pending = materialize(
        valid.join(pending_ids, "delivery_id", "left_semi").select(_LEDGER_SCHEMA.names)
    )

    documents = valid.join(
        broadcast_if_small(pending.select("delivery_id")), "delivery_id", "left_semi"
    )
    added = materialize(transform(documents).select(table.schema.names))

    def get_replacement_rows(removed: DataFrame) -> DataFrame:
        pre_write_hook(removed, added)
        return added

    table.revise(
        pending.select("source_file"),
        get_replacement_rows,
        within=_file_time_range_filter(pending),
    )
    ledger.upsert(pending, ["source_file"])


def merge_entities(folder: DataFolder, deliveries: DataFrame, feed: str) -> DataFrame:
    """Merge deliveries into a feed's entity table, and return the table's rows.

    A new file inserts rows, a corrected file replaces its rows, and a file with no entities deletes them.
    """
    table = folder.entity_table(feed)
    _upsert_by_source_file(table, deliveries, feed, stored_entities)
    return table.read()


def backfill_events(
    folder: DataFolder,
    deliveries: DataFrame,
    timetable: Timetable,
    time_zone: str = UTC,
) -> DataFrame:
    """Merge deliveries into the event table, rewriting only the affected service date partitions.

    Returns, per service date, the event counts before and after the merge, the numbers removed and added,
    and the resulting delay sum.
    """

    def build_events(snapshots: DataFrame) -> DataFrame:
        return to_stored_events(
            stop_events(
                explode_feed_entities(snapshots),
                timetable,
                time_zone,
                keep=["source_file"],
            )
        )

    def aggregate_by_date(df: DataFrame, tag: str) -> DataFrame:
        by_date = from_stored_events(df).groupBy(
            "service_date", F.lit(tag).alias("tag")
        )
        return by_date.agg(
            F.count("*").alias("events"), F.sum("delay_seconds").alias("delay_sum")
        )

    def capture_pre_write_stats(removed: DataFrame, added: DataFrame) -> None:
        change_stats = aggregate_by_date(removed, "removed").union(
            aggregate_by_date(added, "added")
        )
        pre_write_stats.append(
            materialize(aggregate_by_date(table.read(), "before").union(change_stats))
        )

    def sum_for_tag(column_name: str, tag: str) -> Column:
        return F.sum(
            F.when(F.col("tag") == tag, F.col(column_name)).otherwise(0)
        ).alias(f"{column_name}_{tag}")

    table, pre_write_stats = folder.event_table(), []
    _upsert_by_source_file(
        table, deliveries, TRIP_UPDATES, build_events, capture_pre_write_stats
    )
    count_columns = (
        sum_for_tag("events", tag) for tag in ("before", "removed", "added", "after")
    )
    all_stats = aggregate_by_date(table.read(), "after").union(*pre_write_stats)
    return all_stats.groupBy("service_date").agg(
        *count_columns, sum_for_tag("delay_sum", "after")
    )
