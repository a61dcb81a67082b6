"""Helpers for fully overwritten result tables and size-based broadcast decisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from timepoint.sources import files
from timepoint.sources.scratch import materialize, scratch_block, new_scratch_path

# Spark compares its broadcast threshold to compressed file sizes, so allow this multiple for in-memory estimates.
COMPRESSION_ALLOWANCE = 8

# Per-row and per-field overhead in a join's hash table, excluding string and binary data.
_ROW_BYTES, _FIELD_BYTES = 32, 8


def estimated_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates a flat DataFrame's size in executor memory."""
    byte_lengths = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    )
    return F.zeroifnull(
        F.sum(
            sum(
                byte_lengths,
                F.lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns)).cast("bigint"),
            )
        )
    )


def size_in_memory(rows: DataFrame) -> int:
    """Evaluate ``estimated_size_bytes`` for a DataFrame and return the result."""
    return rows.agg(estimated_size_bytes(rows)).first()[0]


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether an in-memory size is within the session's broadcast threshold, allowing for compression."""
    return (
        size_bytes <= COMPRESSION_ALLOWANCE * spark._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Broadcast ``keys_df`` if it is small, to avoid shuffling the other side of a join.

    Estimating the size triggers an action, so ``keys_df`` should be cheap to compute.
    """
    return (
        F.broadcast(keys_df)
        if can_broadcast(keys_df.sparkSession, size_in_memory(keys_df))
        else keys_df
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def save(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: str
) -> None:
    """Write ``rows`` to ``path`` in overwrite mode."""
    rows.write.save(path, file_format, "overwrite", **options)


def write_table(rows: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back.

    The new rows are materialized first, so an existing table is unavailable only while they are copied in.
    """
    spark = rows.sparkSession
    with scratch_block(spark):
        save(materialize(rows) if has_table(spark, path) else rows, path, file_format)
    return read_table(spark, path, rows.schema, file_format)


def has_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds a fully written table, based on its ``_SUCCESS`` marker."""
    return files.exists(spark, f"{path}/_SUCCESS")


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by ``write_table``."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The table {path} has not been written")
    return spark.read.load(path, format=file_format, schema=schema)


class CachedTableReader:
    """Long-running reader for a table that another job periodically overwrites.

    Reads use a cached copy, which stays available during an overwrite and is refreshed once the
    overwrite completes. Until the table is first written, ``stand_in`` provides the fallback rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, stand_in: Callable[[], DataFrame]
    ):
        self.spark = spark
        self.path = path
        self._copies = new_scratch_path(spark, "copies")
        self._written_at: int | None = None
        self._copy: files.ManagedPath | None = None
        if not self._renew():
            self._keep(stand_in())

    def latest(self) -> DataFrame:
        """Return the most recently published rows. The DataFrame is valid until the next call."""
        self._renew()
        return self._rows

    def _renew(self) -> bool:
        written_at = files.get_modification_time(self.spark, f"{self.path}/_SUCCESS")
        if written_at in (None, self._written_at):
            return False
        self._keep(read_table(self.spark, self.path))
        self._written_at = written_at
        return True

    def _keep(self, rows: DataFrame) -> None:
        copy_dir = files.new_temp_directory(self.spark, self._copies, "copy-")
        self._rows = write_table(rows, copy_dir.path)
        if self._copy:
            self._copy.remove()
        self._copy = copy_dir
