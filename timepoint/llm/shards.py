"""Binary shard files that tasks read and write on shared storage.

A task writes to a hidden temporary file and renames it once complete. Final file names depend only on
the partition, so retries are idempotent: given the same records in the same order, a retried task
overwrites the failed attempt's files with identical ones.
"""

import os
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from timepoint.sources import files

SHARD_BYTES = 256 << 20
_BUFFER_BYTES = 1 << 20


def read_vocabulary(
    spark: SparkSession, filename: str, directory: str | None = None
) -> bytes:
    """Read a tokenizer file from ``directory``, which defaults to the local path in the TOKENIZER_DIR environment variable."""
    return files.read_bytes(
        spark,
        f"{directory or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}",
    )


def create_output_dir(spark: SparkSession, directory: str) -> str:
    """Create a shard directory and return its URI. A non-empty directory raises ``FileExistsError`` and is never cleared."""
    if files.list_directory(spark, directory):
        raise FileExistsError(f"{directory} is not empty")
    files.make_directory(spark, directory)
    return files.get_qualified_uri(spark, directory)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_shard(uri: str) -> pa.NativeFile:
    """Open a shard for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


class ShardWriter:
    """Appends records to one task's numbered shard files, each of which starts with ``header(filename)``."""

    def __init__(
        self,
        directory_uri: str,
        suffix: str,
        header: Callable[[str], bytes],
        max_bytes: int = SHARD_BYTES,
    ):
        self._store, self._folder = _resolve_filesystem(directory_uri)
        self._suffix = suffix
        self._header = header
        self._max_bytes = max_bytes
        self._stream: pa.NativeFile | None = None
        self._count = 0

    def __enter__(self) -> "ShardWriter":
        return self

    def __exit__(self, exc_type, *_) -> None:
        if self._stream is not None and exc_type is None:
            self._finish()
        elif self._stream is not None:
            self._stream.close()
            self._store.delete_file(self._draft)

    def append(self, record: bytes) -> tuple[str, int]:
        """Write a record and return its file name and byte offset."""
        if self._stream is None:
            self._begin()
        filename, offset = self._name, self._size
        self._size += self._stream.write(record)
        if self._size >= self._max_bytes:
            self._finish()
        return filename, offset

    def _begin(self) -> None:
        self._name = f"part-{TaskContext.get().partitionId():06d}-{self._count:04d}{self._suffix}"
        self._draft = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._stream = self._store.open_output_stream(
            self._draft, compression=None, buffer_size=_BUFFER_BYTES
        )
        self._size = self._stream.write(self._header(self._name))

    def _finish(self) -> None:
        self._stream.close()
        self._store.move(self._draft, f"{self._folder}/{self._name}")
        self._stream = None
        self._count += 1
