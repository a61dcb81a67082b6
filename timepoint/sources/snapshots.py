"""Feed snapshots stored as JSON documents under one root, shared by batch and streaming jobs.

A collector, or ``land_messages``, writes one file per poll to ``<feed>/[<source_id>/]<run_timestamp>.json``.
Bulk-loaded history goes to ``archive/<feed>`` instead, as compressed JSON Lines partitioned by poll date,
because billions of small files are impractical to list or scan.
If a poll exists in both locations, the poll file takes precedence. Malformed files are skipped.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from timepoint import schemas
from timepoint.functions.feeds import poll_date
from timepoint.operators.ordering import top_n_rows_per_key
from timepoint.sources import files
from timepoint.sources.partitioned import MAX_OPEN_FILES, PartitionedTable
from timepoint.sources.poll_files import (
    POLL_FILE_OPTIONS,
    parse_error_reason,
    parse_bodies,
    poll_metadata_columns,
)
from timepoint.sources.scratch import materialize
from timepoint.sources.tables import broadcast_if_small, empty_dataframe

POLL_KEY = ["source_id", "run_timestamp"]
_LAST_POLLS_PATH = "_summary/last_polls"
_ARCHIVE_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def partition_by_poll_date(snapshots: DataFrame) -> DataFrame:
    """Add ``poll_date``, and rebalance by it if the average task spans too many dates to write concurrently.

    Polls are usually stored in arrival order, in which case no shuffle is needed. The check only
    reads one narrow column.
    """
    dated_df = snapshots.withColumn("poll_date", poll_date())
    date_spans = dated_df.groupBy(F.spark_partition_id()).agg(
        F.datediff(F.max("poll_date"), F.min("poll_date")).alias("days")
    )
    [avg_span_days] = date_spans.agg(F.zeroifnull(F.avg("days"))).first()
    return (
        dated_df
        if avg_span_days < MAX_OPEN_FILES
        else dated_df.hint("rebalance", "poll_date")
    )


def revision(spark: SparkSession, root: str) -> int:
    """Return a counter that increases whenever a poll is replaced.

    Streams cannot retract rows they have already read, so they restart from scratch when it changes.
    """
    return len(files.list_directory(spark, f"{root}/_replacements"))


@contextmanager
def replacing_polls(spark: SparkSession, root: str) -> Iterator[None]:
    """Increment ``revision`` before the block, in case of partial failure, and after, for streams started during it."""
    files.make_directory(spark, f"{root}/_replacements/{uuid.uuid4().hex}")
    yield
    files.make_directory(spark, f"{root}/_replacements/{uuid.uuid4().hex}")


def snapshot_archive(
    spark: SparkSession, root: str, feed: str, document_schema: StructType | None = None
) -> PartitionedTable:
    """Return the archive table for a feed."""
    schema = schemas.extend_schema(
        schemas.snapshot_schema(feed, document_schema), poll_date=schemas.DATE
    )
    return PartitionedTable(
        spark, f"{root}/archive/{feed}", schema, "poll_date", "json", _ARCHIVE_OPTIONS
    )


def _get_last_polls(polls: DataFrame) -> DataFrame:
    return polls.groupBy("source_id").agg(F.max("run_timestamp").alias("run_timestamp"))


def write_snapshots(snapshots: DataFrame, root: str, feed: str) -> None:
    """Upsert snapshots into the archive, keyed by source and poll time.

    Each source's latest poll is also recorded in a summary table, so that live views need not scan the archive.
    """
    spark = snapshots.sparkSession
    archive = snapshot_archive(
        spark, root, feed, snapshots.select("header", "entity").schema
    )
    poll_keys = snapshots.select(poll_date(), *POLL_KEY)
    if archive.partitions() and set(archive.partitions()).intersection(
        archive.partitions_of(poll_keys)
    ):
        with replacing_polls(spark, root):
            archive.revise(
                poll_keys, lambda _: snapshots.withColumn("poll_date", poll_date())
            )
    else:
        with (
            replacing_polls(spark, root)
            if has_poll_files(spark, root, feed)
            else nullcontext()
        ):
            archive.replace(partition_by_poll_date(snapshots), clustered=True)
    _get_last_polls(poll_keys).write.parquet(
        f"{archive.path}/{_LAST_POLLS_PATH}", "append"
    )


def has_poll_files(spark: SparkSession, root: str, feed: str) -> bool:
    """Return whether the feed has a poll file directory."""
    return files.exists(spark, f"{root}/{feed}")


def list_poll_files(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """List the metadata and ``path`` of every poll file. A metadata-only ``binaryFile`` scan opens no files."""
    if not has_poll_files(spark, root, feed):
        return empty_dataframe(
            spark, schemas.extend_schema(schemas.POLL_METADATA, path=schemas.STRING)
        )
    return spark.read.load(f"{root}/{feed}", "binaryFile", **POLL_FILE_OPTIONS).select(
        *poll_metadata_columns(feed), "path"
    )


def read_landing_times(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Return ``landed_at`` for every poll file, including malformed ones, and every archived poll."""
    archived_df = snapshot_archive(spark, root, feed).read()
    return (
        list_poll_files(spark, root, feed)
        .select("landed_at")
        .union(archived_df.select("landed_at"))
    )


def _is_valid_snapshot() -> Column:
    """Check that a snapshot parsed. Type mismatches are read as null, but must not make a poll look empty."""
    is_usable = F.col("have_their_types") | (F.array_size("document.entity") > 0)
    return F.coalesce(F.isnotnull("document") & is_usable, F.lit(False))


def _parse_poll_files(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    feed: str,
    document_schema: StructType,
) -> DataFrame:
    if "entity" not in document_schema.names:
        document_schema = StructType(
            [
                *document_schema,
                schemas.prune_snapshot_schema(
                    schemas.document_schema(feed), ["entity.id"]
                )["entity"],
            ]
        )
    bodies = reader.text(paths, wholetext=True).select(
        *poll_metadata_columns(feed), F.col("value").alias("body")
    )
    return parse_bodies(bodies, document_schema, allow_nan=True)


def _select_valid_snapshots(
    parsed_df: DataFrame, document_schema: StructType
) -> DataFrame:
    return parsed_df.filter(_is_valid_snapshot()).select(
        *schemas.POLL_METADATA.names,
        *(f"document.{name}" for name in document_schema.names),
    )


def _exclude_polls_with_files(
    archived_df: DataFrame, root: str, feed: str
) -> DataFrame:
    """Return the archived polls that have no corresponding poll file."""
    poll_file_keys = list_poll_files(archived_df.sparkSession, root, feed).select(
        POLL_KEY
    )
    return archived_df.join(broadcast_if_small(poll_file_keys), POLL_KEY, "left_anti")


def read_malformed_polls(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Return the poll files that the readers skip, with their ``body`` and error ``reason``."""
    header_schema = schemas.struct(header=schemas.HEADER)
    parsed_df = _parse_poll_files(
        spark.read.options(**POLL_FILE_OPTIONS), f"{root}/{feed}", feed, header_schema
    )
    return parsed_df.filter(~_is_valid_snapshot()).select(
        *schemas.POLL_METADATA.names, "body", parse_error_reason().alias("reason")
    )


def read_snapshots(
    spark: SparkSession,
    root: str,
    feed: str,
    document_schema: StructType | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Read all snapshots of a feed.

    Undeclared fields are dropped unless ``document_schema`` includes them. With ``by_date``, rows are
    clustered by poll date. The archive is already partitioned that way, so only poll files are shuffled.
    """
    document_schema = document_schema or schemas.document_schema(feed)
    archive = snapshot_archive(spark, root, feed, document_schema)
    archived_df = archive.read().drop("poll_date")
    if not has_poll_files(spark, root, feed):
        return archived_df
    poll_files_df = _select_valid_snapshots(
        _parse_poll_files(
            spark.read.options(**POLL_FILE_OPTIONS),
            f"{root}/{feed}",
            feed,
            document_schema,
        ),
        document_schema,
    )
    if by_date:
        poll_files_df = (
            poll_files_df.select("*", poll_date())
            .hint("rebalance", "poll_date")
            .drop("poll_date")
        )
    return (
        poll_files_df.unionByName(_exclude_polls_with_files(archived_df, root, feed))
        if archive.exists()
        else poll_files_df
    )


def read_latest_snapshots(
    spark: SparkSession, root: str, feed: str, document_schema: StructType
) -> DataFrame:
    """Read a small set of snapshots that includes each source's latest, selecting files by name before parsing.

    If a source's latest file is malformed, its older files are read until a valid one is found.
    """
    archive = snapshot_archive(spark, root, feed, document_schema)
    result_df = archive.read([]).drop("poll_date")
    if archive.exists():
        last_polls = _get_last_polls(
            spark.read.parquet(f"{archive.path}/{_LAST_POLLS_PATH}")
        ).select("*", poll_date())
        last_partitions_df = archive.read(archive.partitions_of(last_polls)).drop(
            "poll_date"
        )
        result_df = _exclude_polls_with_files(
            last_partitions_df.join(last_polls, POLL_KEY, "left_semi"), root, feed
        )
    remaining_files = list_poll_files(spark, root, feed)
    files_per_source = 1
    newest_first = [F.desc("run_timestamp"), F.desc("source_file")]
    while True:
        candidate_files = materialize(
            top_n_rows_per_key(
                remaining_files, ["source_id"], newest_first, files_per_source
            ).select("path")
        )
        if not (paths := [path for (path,) in candidate_files.collect()]):
            return result_df
        valid_df = materialize(
            _select_valid_snapshots(
                _parse_poll_files(spark.read, paths, feed, document_schema),
                document_schema,
            )
        )
        result_df = result_df.unionByName(valid_df)
        remaining_files = remaining_files.join(
            candidate_files, "path", "left_anti"
        ).join(valid_df, "source_id", "left_anti")
        files_per_source *= 8


def file_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Return a stream reader for new files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="100000d"
    )


def stream_snapshots(
    spark: SparkSession,
    root: str,
    feed: str,
    document_schema: StructType | None = None,
    batch_bytes: int = 2**30,
) -> DataFrame:
    """Stream all snapshots of a feed. The stream is only valid for one ``revision``.

    Files must be renamed into place once complete, with their landing time as the modification time, and
    must not be modified afterwards.
    """
    document_schema = document_schema or schemas.document_schema(feed)
    poll_file_reader = file_stream_reader(spark, batch_bytes).options(
        **POLL_FILE_OPTIONS
    )
    archive_reader = file_stream_reader(spark, batch_bytes).options(
        recursiveFileLookup=True
    )
    # The braces make the path a glob, because Spark only allows a missing source path if it is a glob.
    archived_df = archive_reader.json(
        f"{root}/archive/{{{feed}}}", schemas.snapshot_schema(feed, document_schema)
    )
    if snapshot_archive(spark, root, feed).exists():
        archived_df = _exclude_polls_with_files(archived_df, root, feed)
    return _select_valid_snapshots(
        _parse_poll_files(
            poll_file_reader, f"{root}/{{{feed}}}", feed, document_schema
        ),
        document_schema,
    ).unionByName(archived_df)
