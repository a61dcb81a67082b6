"""Poll ingestion: decode fetched messages and validate delivered JSON files."""

from collections.abc import Mapping
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from timepoint import schemas
from timepoint.config import FEEDS
from timepoint.functions.feeds import (
    entity_count,
    header_epoch,
    poll_date,
    stop_update_count,
)
from timepoint.jobs.layout import DataFolder
from timepoint.session import run_concurrently
from timepoint.sources.deliveries import (
    VALID_STATUSES,
    check_deliveries,
    select_latest_valid_deliveries,
)
from timepoint.sources.landing import land_documents, with_existing_content
from timepoint.sources.messages import decode_messages_as_json
from timepoint.sources.partitioned import PartitionedTable
from timepoint.sources.scratch import materialize
from timepoint.sources.snapshots import (
    POLL_KEY,
    has_poll_files,
    replacing_polls,
    snapshot_archive,
)
from timepoint.sources.tables import broadcast_if_small

_FEED_POLL_KEY = ["feed", *POLL_KEY]

# Feed names are untrusted input and unsafe as paths, so unknown feeds land in this folder under a hash of the name.
OTHER_FEEDS = "other"


def _upsert_quarantine(
    folder: DataFolder, table_name: str, df: DataFrame, key_column: str
) -> None:
    """Upsert rows into a quarantine table. Earlier rows are retained, and reruns create no duplicates."""
    dated_df = df.select("*", poll_date())
    PartitionedTable.shaped_like(
        dated_df, folder.quarantine(table_name), "poll_date"
    ).upsert(dated_df, [key_column])


class LandingResult(NamedTuple):
    """Each poll's attempt counts and landed ``message_id``, plus the ``body`` read back from each written file."""

    polls: DataFrame
    documents: DataFrame

    def report(self) -> DataFrame:
        """Return each poll with its document's timestamp and record counts, parsed with the declared schema."""
        parsed_fields = F.inline(
            F.array(F.from_json("body", schemas.document_schema(*FEEDS)))
        )
        document_stats = self.documents.select(*_FEED_POLL_KEY, parsed_fields).select(
            *_FEED_POLL_KEY,
            header_epoch().alias("feed_timestamp"),
            entity_count().alias("entity_count"),
            stop_update_count().alias("stop_update_count"),
        )
        return self.polls.join(document_stats, _FEED_POLL_KEY, "left")


def land_messages(
    folder: DataFolder, messages: DataFrame, descriptors: bytes | None = None
) -> LandingResult:
    """Write each poll's latest decodable attempt in full as a JSON file, and quarantine undecodable messages.

    The files follow the collector's directory layout, so batch and streaming jobs read them like any other snapshot.
    """
    decoded = materialize(decode_messages_as_json(messages, descriptors))
    rejected = decoded.filter(F.isnotnull("fault")).drop("document")
    result, _ = run_concurrently(
        folder.spark,
        lambda: _land_latest_attempts(folder, decoded),
        lambda: _upsert_quarantine(folder, "messages", rejected, "message_id"),
    )
    return result


def _land_latest_attempts(folder: DataFolder, decoded: DataFrame) -> LandingResult:
    """Write the latest decoded attempt of each poll.

    Ranking uses only metadata columns. Few attempts are superseded, so a broadcast anti join
    can drop them without shuffling the documents.
    """
    is_decoded = F.isnull("fault")
    feed = F.col("feed")
    latest_message_id = F.max(
        F.when(is_decoded, F.struct("received_at", "message_id"))
    )["message_id"]
    polls = decoded.groupBy(*_FEED_POLL_KEY).agg(
        F.count("*").alias("attempts"),
        F.count("fault").alias("rejected"),
        latest_message_id.alias("message_id"),
    )
    valid_messages = decoded.filter(is_decoded)
    superseded_ids = materialize(
        valid_messages.select("message_id").join(polls, "message_id", "left_anti")
    )
    feed_folder = F.when(feed.isin(*FEEDS), feed).otherwise(
        F.concat(F.lit(f"{OTHER_FEEDS}/"), F.md5(feed))
    )
    documents = valid_messages.join(
        broadcast_if_small(superseded_ids), "message_id", "left_anti"
    ).select(
        *_FEED_POLL_KEY,
        F.format_string("%s/%d/%d.json", feed_folder, *POLL_KEY).alias("path"),
        F.col("received_at").alias("landed_at"),
        "document",
    )
    has_overwrites = any(
        _overwrites_existing_snapshot(folder, documents.filter(feed == name), name)
        for name in FEEDS
    )
    with replacing_polls(folder.spark, folder.raw) if has_overwrites else nullcontext():
        return LandingResult(
            polls,
            materialize(
                land_documents(documents, folder.raw).select(*_FEED_POLL_KEY, "body")
            ),
        )


def _overwrites_existing_snapshot(
    folder: DataFolder, documents: DataFrame, feed: str
) -> bool:
    archive = snapshot_archive(folder.spark, folder.raw, feed)
    polls = documents.select(*POLL_KEY, poll_date())
    if (
        archive.exists()
        and not archive.read(archive.partitions_of(polls))
        .join(polls, POLL_KEY, "left_semi")
        .isEmpty()
    ):
        return True
    if not has_poll_files(folder.spark, folder.raw, feed):
        return False
    return (
        not with_existing_content(documents, folder.raw)
        .filter(F.col("body") != F.col("document"))
        .isEmpty()
    )


def validate_deliveries(
    folder: DataFolder,
    deliveries: DataFrame,
    document_schemas: Mapping[str, StructType] | None = None,
) -> DataFrame:
    """Assign each delivery a status, quarantine invalid ones, and flag the delivery to load for each file.

    ``document_schemas`` may map a feed to a wider schema than the declared one.
    """
    validated = materialize(check_deliveries(deliveries, document_schemas))
    invalid = validated.filter(~F.col("status").isin(*VALID_STATUSES)).drop(
        "feed_timestamp", "entity_count", "payload_count"
    )
    _upsert_quarantine(
        folder,
        "deliveries",
        invalid.withColumnRenamed("status", "reason"),
        "delivery_id",
    )
    latest_valid = select_latest_valid_deliveries(validated).select(
        "delivery_id", F.lit(True).alias("is_chosen")
    )
    flagged = validated.drop("run_timestamp", "landed_at", "body").join(
        latest_valid, "delivery_id", "left"
    )
    return flagged.fillna({"is_chosen": False})
