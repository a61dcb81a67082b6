"""Storage layout of job inputs and outputs within a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint import schemas
from timepoint.functions.feeds import file_epoch, poll_date
from timepoint.operators.entities import explode_feed_entities
from timepoint.operators.events import EVENT_SCHEMA
from timepoint.sources.partitioned import PartitionedTable
from timepoint.sources.scratch import new_scratch_path

UNDATED_PARTITION = "undated"


class DataFolder:
    """A folder of ``raw`` snapshots, ``incoming`` corrections, ``static`` timetables and job output.

    If ``root`` is omitted, a scratch directory is used that lasts until the application ends.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "data")
        self.raw = f"{self.root}/raw"
        self.incoming = f"{self.root}/incoming"
        self.static = f"{self.root}/static"

    def table(self, name: str) -> str:
        """Return the path of a stored table."""
        return f"{self.root}/tables/{name}"

    def export(self, name: str) -> str:
        """Return the path of a table's CSV export."""
        return f"{self.root}/exports/{name}.csv"

    def quarantine(self, name: str) -> str:
        """Return the path of a quarantine table, which holds rejected input for review."""
        return f"{self.root}/quarantine/{name}"

    def stream(self, name: str, revision: int = 0) -> str:
        """Return the directory of a stream's checkpoint and tables for the given revision of the polls."""
        return f"{self.root}/streams/{name}" + (
            f"-revision-{revision}" if revision else ""
        )

    def entity_table(self, feed: str) -> PartitionedTable:
        """Return the table of a feed's entities and their full payloads, partitioned by poll date."""
        schema = schemas.extend_schema(
            schemas.POLL_METADATA,
            file_epoch=schemas.LONG,
            delivery_id=schemas.LONG,
            feed_timestamp=schemas.LONG,
            entity_position=schemas.INT,
            entity_id=schemas.STRING,
            **{schemas.PAYLOAD_FIELD[feed]: schemas.PAYLOAD_TYPE[feed]},
            poll_date=schemas.DATE,
        )
        return PartitionedTable(self.spark, self.table(feed), schema, "poll_date")

    def event_table(self) -> PartitionedTable:
        """Return the table of stop events and their source files, partitioned by service date."""
        schema = schemas.extend_schema(
            EVENT_SCHEMA,
            source_file=schemas.STRING,
            file_epoch=schemas.LONG,
            undated_text=schemas.STRING,
        )
        return PartitionedTable(
            self.spark, self.table("stop_events"), schema, "service_date"
        )


def stored_entities(snapshots: DataFrame) -> DataFrame:
    """Convert snapshots to entity table rows. ``delivery_id`` is set only for late or corrected deliveries."""
    if "delivery_id" not in snapshots.columns:
        snapshots = snapshots.withColumn("delivery_id", F.lit(None).cast("bigint"))
    return explode_feed_entities(
        snapshots.withColumns({"poll_date": poll_date(), "file_epoch": file_epoch()})
    )


def _is_datelike(value: Column) -> Column:
    return (F.length(value) == 8) & value.try_cast("int").between(19700101, 20991231)


def event_partition_value(service_date: Column) -> Column:
    """Map a raw service date from the feed to its event table partition value."""
    return F.when(_is_datelike(service_date), service_date).otherwise(UNDATED_PARTITION)


def to_stored_events(events: DataFrame) -> DataFrame:
    """Convert events to event table rows.

    Partition paths cannot distinguish null from an empty string, and malformed dates must not each create
    a partition. Values that do not look like dates therefore share one partition and are kept in ``undated_text``.
    """
    raw_date = F.col("service_date")
    return events.withColumns(
        {
            "service_date": event_partition_value(raw_date),
            "undated_text": F.when(_is_datelike(raw_date), None).otherwise(raw_date),
            "file_epoch": file_epoch(),
        }
    )


def from_stored_events(df: DataFrame) -> DataFrame:
    """Convert event table rows back to events, restoring the raw ``service_date`` from the feed."""
    partition_value = F.col("service_date")
    raw_date = F.when(
        partition_value == UNDATED_PARTITION, F.col("undated_text")
    ).otherwise(partition_value)
    return df.withColumn("service_date", raw_date).drop("undated_text", "file_epoch")
