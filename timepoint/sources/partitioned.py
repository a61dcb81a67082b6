"""Partitioned tables with partition-level updates.

Tables use the standard ``<column>=<value>/`` directory layout, which any Spark reader can load. Every write
is a dynamic partition overwrite: Spark writes to a staging directory and commits the partitions only after
all tasks succeed, so a failed job leaves the table unchanged. Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from timepoint.session import default_setting
from timepoint.sources import files
from timepoint.sources.sieve import KeyBloomFilter
from timepoint.sources.tables import (
    has_table,
    can_broadcast,
    empty_dataframe,
    save,
    size_in_memory,
)

# Check up to this many partition paths individually, so that a batch avoids listing years of partitions.
_MAX_PROBES = 16

# Maximum concurrent partition writers per task. Above this, the task has to sort its rows, which causes spill.
MAX_OPEN_FILES = 32


@dataclass(frozen=True)
class PartitionedTable:
    """A table directory partitioned by one ``column`` of non-null dates, numbers or simple strings.

    Rows are rebalanced by the partition column before writing, unless the caller passes ``clustered``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    column: str
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def shaped_like(cls, rows: DataFrame, path: str, column: str) -> "PartitionedTable":
        """Return the table at ``path`` with the schema of ``rows``, without evaluating ``rows``."""
        return cls(rows.sparkSession, path, rows.schema, column)

    def exists(self) -> bool:
        """Return whether any write has completed, including an empty one."""
        return has_table(self.spark, self.path)

    def partitions(self) -> list[str]:
        """List the partition values as strings. An emptied partition retains an empty file and is still listed."""
        names = files.list_directory(self.spark, self.path)
        prefix = f"{self.column}="
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows`` as strings."""
        return [
            value
            for (value,) in rows.select(F.col(self.column).cast("string"))
            .distinct()
            .collect()
        ]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions (default: all). The result is valid until they are next written."""
        partition_dirs = self._folders(partitions)
        if not partition_dirs:
            return empty_dataframe(self.spark, self.schema)
        paths = self.path if partitions is None else partition_dirs
        return self.spark.read.load(
            paths, self.file_format, self.schema, basePath=self.path
        ).select(self.schema.names)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[object] = (),
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``rows``, and empty any other partitions listed in ``partitions``.

        ``rows`` may be derived from this table.
        """
        files_before = {
            partition_dir: files.list_directory(self.spark, partition_dir)
            for partition_dir in self._folders(partitions)
        }
        output_df = rows.select(self.schema.names)
        clustered_df = (
            output_df if clustered else output_df.hint("rebalance", self.column)
        )
        options = {
            "partitionBy": self.column,
            "partitionOverwriteMode": "dynamic",
            **self.write_options,
        }
        with default_setting(
            rows.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(MAX_OPEN_FILES),
        ):
            save(clustered_df, self.path, self.file_format, **options)
        for partition_dir, file_names in files_before.items():
            if files.list_directory(
                self.spark, partition_dir
            ) == file_names and not has_table(self.spark, partition_dir):
                save(
                    empty_dataframe(self.spark, self.schema).drop(self.column),
                    partition_dir,
                    self.file_format,
                )
        if not self.exists():
            files.create_text_file(self.spark, f"{self.path}/_SUCCESS", "")

    def overwrite(self, rows: DataFrame, clustered: bool = False) -> None:
        """Overwrite the entire table with ``rows``."""
        self.replace(rows, self.partitions(), clustered)

    def replace_once(
        self, step: int, rows: DataFrame, partitions: Iterable[object] = ()
    ) -> DataFrame:
        """Run ``replace`` idempotently, for rows that accumulate onto the table and must not be recomputed from it.

        The rows are first staged under their ``step`` number, such as a batch ID. If that step is replayed
        after a failure, the staged rows are copied in again. Returns the staged rows.
        """
        staging_path = f"{self.path}/_staged"
        output_df = rows.select(self.schema.names)
        staging_table = PartitionedTable.shaped_like(
            output_df.withColumn("step", F.lit(step)), staging_path, "step"
        )
        last_step = (
            max(map(int, staging_table.partitions()), default=None)
            if staging_table.exists()
            else None
        )
        if last_step is not None and last_step > step:
            raise RuntimeError(
                f"{self.path} is ahead of step {step}; start the job in a new folder"
            )
        if last_step != step:
            save(
                output_df.hint("rebalance", self.column).withColumn(
                    "step", F.lit(step)
                ),
                staging_path,
                partitionBy="step",
            )
        output_df = staging_table.read([step]).drop("step")
        self.replace(output_df, partitions, clustered=True)
        return output_df

    def revise(
        self,
        keys: DataFrame,
        build_replacements: Callable[[DataFrame], DataFrame],
        within: Column | None = None,
        step: int | None = None,
    ) -> None:
        """Delete the rows that match ``keys`` and insert the result of calling ``build_replacements`` on them.

        Only the affected partitions are rewritten. ``keys`` is evaluated several times; if it includes the
        partition column, the replacements must stay within its partitions. Otherwise the table is scanned, and
        ``within`` is a predicate that all matches satisfy, used for file skipping. Pass a ``step`` unless the
        update is idempotent.

        Unchanged rows are read by partition and, without a ``step``, written back with no shuffle. Only the
        replacements are shuffled, plus the Bloom filter's candidate matches if ``keys`` is too large to broadcast.
        """
        use_bloom_filter = bool(self.partitions()) and not can_broadcast(
            keys.sparkSession, size_in_memory(keys)
        )
        bloom_filter = KeyBloomFilter(keys, self.schema) if use_bloom_filter else None

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if bloom_filter:
                return bloom_filter.suspects(rows).join(keys, keys.columns, "left_semi")
            return rows.join(F.broadcast(keys), keys.columns, "left_semi")

        if self.column in keys.columns:
            affected_partitions = self.partitions_of(keys)
            replacements_df = build_replacements(
                filter_by_keys(self.read(affected_partitions))
            )
        else:
            scan_df = self.read() if within is None else self.read().filter(within)
            matched_partitions = self.partitions_of(filter_by_keys(scan_df))
            replacements_df = build_replacements(
                filter_by_keys(self.read(matched_partitions))
            )
            affected_partitions = {
                *matched_partitions,
                *self.partitions_of(replacements_df),
            }
        existing_df = self.read(affected_partitions)
        shuffled_df = replacements_df.select(self.schema.names)
        if bloom_filter:
            passthrough_df = bloom_filter.cleared(existing_df)
            shuffled_df = (
                bloom_filter.suspects(existing_df)
                .join(keys, keys.columns, "left_anti")
                .unionByName(shuffled_df)
            )
        else:
            passthrough_df = existing_df.join(
                F.broadcast(keys), keys.columns, "left_anti"
            )
        if step is not None:
            self.replace_once(
                step, passthrough_df.unionByName(shuffled_df), affected_partitions
            )
        elif affected_partitions:
            self.replace(
                passthrough_df.unionByName(shuffled_df.hint("rebalance", self.column)),
                affected_partitions,
                clustered=True,
            )

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``rows``, replacing existing rows with the same keys in the same partition."""
        self.revise(rows.select(self.column, *keys), lambda _: rows)

    def _folders(self, partitions: Iterable[object] | None) -> list[str]:
        prefix = f"{self.path}/{self.column}="
        if partitions is None:
            return [prefix + value for value in self.partitions()]
        requested = set(map(str, partitions))
        if len(requested) > _MAX_PROBES:
            return [prefix + value for value in self.partitions() if value in requested]
        return [
            prefix + value
            for value in sorted(requested)
            if files.exists(self.spark, prefix + value)
        ]
