"""Read delivered JSON snapshot files and validate them against the declared schema before loading."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from timepoint import schemas
from timepoint.config import FEEDS
from timepoint.functions.feeds import entity_count, header_epoch, payload_count
from timepoint.sources import files
from timepoint.sources.poll_files import (
    POLL_FILE_OPTIONS,
    parse_error_reason,
    parse_bodies,
    poll_metadata_columns,
)
from timepoint.sources.tables import empty_dataframe

VALID_STATUSES = ("ok", "empty")


def read_delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<root>/<feed>/[<source_id>/]<run_timestamp>*.json`` into a DataFrame with one row per delivery.

    A suffix after the poll timestamp, as in ``1700000000-resent.json``, only distinguishes
    multiple deliveries of the same file.
    """
    deliveries = empty_dataframe(spark, schemas.INPUT_TABLES["landed_files"])
    for feed in FEEDS:
        if files.exists(spark, f"{root}/{feed}"):
            raw_df = spark.read.options(**POLL_FILE_OPTIONS).text(
                f"{root}/{feed}", wholetext=True
            )
            delivery_id = F.xxhash64(
                "_metadata.file_path", "_metadata.file_modification_time"
            )
            deliveries = deliveries.union(
                raw_df.select(
                    *poll_metadata_columns(feed), delivery_id, F.lit(feed), "value"
                )
            )
    return deliveries.withColumn(
        "source_file", F.regexp_replace("source_file", r"(/\d+)[^/]*$", "$1.json")
    )


def parse_deliveries(
    deliveries: DataFrame, feed: str, doc_schema: StructType | None = None
) -> DataFrame:
    """Parse the deliveries of ``feed``, adding a ``status`` and, for valid ones, the document's fields.

    ``doc_schema`` may extend the declared schema to retain additional feed fields.
    """
    parsed_df = parse_bodies(
        deliveries.filter(F.col("feed") == feed),
        doc_schema or schemas.document_schema(feed),
    )
    type_checked_df = parsed_df.withColumn(
        "document", F.when(F.col("have_their_types"), F.col("document"))
    )
    status = (
        F.when(F.col("document").isNull(), parse_error_reason())
        .when(F.size("document.entity") > 0, "ok")
        .otherwise("empty")
    )
    return type_checked_df.select(
        *deliveries.columns, status.alias("status"), "document.*"
    )


def check_deliveries(
    deliveries: DataFrame, doc_schemas: Mapping[str, StructType] | None = None
) -> DataFrame:
    """Return each delivery's status, plus its feed timestamp and counts if valid or its raw body if invalid."""
    metadata_cols = ["delivery_id", "source_file", "feed", "run_timestamp", "landed_at"]
    is_valid = F.col("status").isin(*VALID_STATUSES)
    checked_dfs = [
        parse_deliveries(deliveries, feed, (doc_schemas or {}).get(feed)).select(
            *metadata_cols,
            "status",
            header_epoch().alias("feed_timestamp"),
            F.when(is_valid, entity_count()).alias("entity_count"),
            F.when(is_valid, payload_count(feed)).alias("payload_count"),
            F.when(~is_valid, F.col("body")).alias("body"),
        )
        for feed in FEEDS
    ]
    unknown_feed_df = deliveries.filter(~F.col("feed").isin(*FEEDS)).select(
        *metadata_cols, parse_error_reason().alias("status"), "body"
    )
    return reduce(DataFrame.union, checked_dfs).unionByName(
        unknown_feed_df, allowMissingColumns=True
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the most recently landed delivery of each source file."""
    latest = F.max(F.struct("landed_at", "delivery_id")).alias("latest")
    return (
        deliveries.groupBy("source_file").agg(latest).select("source_file", "latest.*")
    )


def select_latest_valid_deliveries(checked_df: DataFrame) -> DataFrame:
    """Return the latest valid delivery of each file to load. An invalid redelivery never replaces a valid one."""
    return get_latest_deliveries(
        checked_df.filter(F.col("status").isin(*VALID_STATUSES))
    )
