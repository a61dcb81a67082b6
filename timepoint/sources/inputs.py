"""Read the input tables of a directory, stored either as Parquet or as raw collected files.

A table is read from ``<name>.parquet`` (a file or a directory) if it exists, and otherwise from::

    raw/<feed>/[<source_id>/]<run_timestamp>.json         trip_snapshots, vehicle_snapshots
    incoming/<feed>/[<source_id>/]<run_timestamp>*.json   landed_files
    fetched/<feed>/<source_id>/<run_timestamp>*.pb        feed_messages
    static/<version>/[<source_id>/]<name>.txt             schedule_files and the timetable tables
"""

from collections.abc import Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from timepoint import schemas
from timepoint.config import FEEDS
from timepoint.sources import files, schedule
from timepoint.sources.deliveries import read_delivered_files
from timepoint.sources.messages import read_message_files
from timepoint.sources.schedule import MissingTimetableError, Timetable
from timepoint.sources.snapshots import (
    file_stream_reader,
    read_landing_times,
    read_latest_snapshots,
    read_snapshots,
    revision,
    stream_snapshots,
)
from timepoint.sources.tables import estimated_size_bytes, size_in_memory

# Approximate input size per core for each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20

# Spark's minimum split size for a scan, and the target size of compressed file bodies per task.
_MIN_SPLIT_BYTES = 4 * 2**20
_BODY_BYTES_PER_TASK = 256 * 2**10

_FILE_TABLES = {
    "landed_files": ("incoming", read_delivered_files),
    "feed_messages": ("fetched", read_message_files),
}


class _LatestVersionInfo(NamedTuple):
    """A table's latest version and, if measured, its in-memory size."""

    version: int | None
    size: int | None


def _pruned_document_schema(feed: str, fields: Collection[str] | None) -> StructType:
    return schemas.prune_snapshot_schema(schemas.document_schema(feed), fields)


class InputTables:
    """Reader for the input tables in one directory, applying each table's declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._static = f"{self.folder}/static"
        self._newest: dict[str, _LatestVersionInfo] = {}

    def read(self, name: str) -> DataFrame:
        """Read all rows of a timetable table or a table of raw files."""
        if name not in schemas.TIMETABLE:
            return self._file_table(name)
        if self._is_parquet(name):
            return self._parquet(name, schemas.INPUT_TABLES[name])
        return schedule.read_schedule_versions(self.spark, self._static, name)

    def snapshots(self, feed: str, fields: Collection[str] | None = None) -> DataFrame:
        """Read all snapshots of one feed, pruning their entities to ``fields`` if given."""
        name = schemas.SNAPSHOT_TABLE[feed]
        doc_schema = _pruned_document_schema(feed, fields)
        if self._is_parquet(name):
            return self._parquet(name, schemas.snapshot_schema(feed, doc_schema))
        return read_snapshots(
            self.spark, self._collected(name, "raw"), feed, doc_schema
        )

    def snapshots_by_feed(
        self, fields: Collection[str] | None = None
    ) -> dict[str, DataFrame]:
        """Read the snapshots of both feeds, keyed by feed."""
        return {feed: self.snapshots(feed, fields) for feed in FEEDS}

    def latest_snapshots(
        self, feed: str, fields: Collection[str] | None = None
    ) -> DataFrame:
        """Read a set of snapshots that includes each source's latest, without parsing the full history."""
        name = schemas.SNAPSHOT_TABLE[feed]
        if self._is_parquet(name):
            return self.snapshots(feed, fields)
        return read_latest_snapshots(
            self.spark,
            self._collected(name, "raw"),
            feed,
            _pruned_document_schema(feed, fields),
        )

    def landings(self, feed: str) -> DataFrame:
        """Return each snapshot's ``landed_at`` timestamp without opening the individual poll files."""
        name = schemas.SNAPSHOT_TABLE[feed]
        if self._is_parquet(name):
            return self._parquet(name, schemas.POLL_METADATA).select("landed_at")
        return read_landing_times(self.spark, self._collected(name, "raw"), feed)

    def revision(self) -> int:
        """Return a revision number that increases whenever a collected poll is overwritten."""
        return revision(self.spark, f"{self.folder}/raw")

    def snapshot_stream(
        self, feed: str, fields: Collection[str] | None = None
    ) -> DataFrame:
        """Read the snapshots of one feed as a stream that picks up every new file."""
        name = schemas.SNAPSHOT_TABLE[feed]
        doc_schema = _pruned_document_schema(feed, fields)
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        if not self._is_parquet(name):
            return stream_snapshots(
                self.spark, self._collected(name, "raw"), feed, doc_schema, batch_bytes
            )
        # A file stream accepts a single file only if its path is a glob pattern, hence the braces.
        reader = file_stream_reader(self.spark, batch_bytes).schema(
            schemas.snapshot_schema(feed, doc_schema)
        )
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def downloads(self) -> list[int]:
        """List the timetable versions available as CSV, oldest first."""
        if not self._is_parquet("schedule_files"):
            return schedule.list_schedule_versions(self.spark, self._static)
        versions_df = self._parquet(
            "schedule_files", schemas.struct(schedule_version=schemas.LONG)
        )
        return sorted(version for (version,) in versions_df.distinct().collect())

    def schedule_records(self, version: int | None = None) -> DataFrame:
        """Read the CSV records of one timetable version, or of all versions if ``version`` is None."""
        if not self._is_parquet("schedule_files"):
            return schedule.read_schedule_records(
                self.spark, self._collected("schedule_files", "static"), version
            )
        files_df = self.read("schedule_files")
        return schedule.parse_file_records(
            files_df
            if version is None
            else files_df.filter(F.col("schedule_version") == version)
        )

    def newest_versions(self, *names: str) -> list[int | None]:
        """Return each table's maximum ``schedule_version`` (None if it is empty), computed in a single job."""
        size_dfs = []
        for name in names:
            if name in self._newest:
                continue
            if self._is_csv(name):
                self._newest[name] = _LatestVersionInfo(
                    schedule.find_latest_version_with_table(
                        self.spark, self._static, name
                    ),
                    None,
                )
            else:
                self._newest[name] = _LatestVersionInfo(None, 0)
                df = self.read(name)
                size_dfs.append(
                    df.groupBy(F.lit(name), "schedule_version").agg(
                        estimated_size_bytes(df)
                    )
                )
        if size_dfs:
            version_sizes_df = reduce(DataFrame.union, size_dfs)
            self._newest |= {
                name: _LatestVersionInfo(*version_info)
                for name, *version_info in sorted(version_sizes_df.collect())
            }
        return [self._newest[name].version for name in names]

    def current(self, name: str) -> DataFrame:
        """Read a table's latest version. The filter uses a literal, so it is pushed down to the scan."""
        [version] = self.newest_versions(name)
        if self._is_csv(name):
            return schedule.read_schedule_versions(
                self.spark, self._static, name, only=version
            )
        return self.read(name).filter(F.col("schedule_version") == version)

    def all_current(self, *names: str) -> list[DataFrame]:
        """Read the latest version of each named table; see ``current``."""
        self.newest_versions(*names)
        return [self.current(name) for name in names]

    def timetable(self, required: bool = True) -> Timetable:
        """Return the latest timetable. Raise ``MissingTimetableError`` if there is none and it is ``required``."""
        versions = self.newest_versions(*schedule.SCORING_TABLES)
        if required and all(version is None for version in versions):
            raise MissingTimetableError(
                f"There is no timetable version in {self.folder}"
            )
        sizes = map(self._current_size, schedule.SCORING_TABLES)
        return Timetable.measured(
            self.all_current(*schedule.SCORING_TABLES),
            sizes,
            "-".join(map(str, versions)),
        )

    def _current_size(self, name: str) -> int:
        size = self._newest[name].size
        return size_in_memory(self.current(name)) if size is None else size

    def _is_parquet(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{name}.parquet")

    def _is_csv(self, name: str) -> bool:
        return name in schemas.TIMETABLE and not self._is_parquet(name)

    def _parquet(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def _file_table(self, name: str) -> DataFrame:
        if not self._is_parquet(name):
            subfolder, read_files = _FILE_TABLES[name]
            return read_files(self.spark, self._collected(name, subfolder))
        # File bodies compress well and are slow to parse, so repartition a scan that is too small to use all cores.
        df = self._parquet(name, schemas.INPUT_TABLES[name])
        cores = self.spark.sparkContext.defaultParallelism
        size_bytes = files.get_size_bytes(self.spark, f"{self.folder}/{name}.parquet")
        num_partitions = min(cores, size_bytes // _BODY_BYTES_PER_TASK)
        return (
            df.repartition(num_partitions)
            if num_partitions > max(size_bytes // _MIN_SPLIT_BYTES, 1)
            else df
        )

    def _collected(self, name: str, subfolder: str) -> str:
        if not files.exists(self.spark, f"{self.folder}/{subfolder}"):
            raise FileNotFoundError(
                f"{self.folder} holds neither {name}.parquet nor {subfolder}/"
            )
        return f"{self.folder}/{subfolder}"
