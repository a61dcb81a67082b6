"""Write and read back individual JSON documents from within Spark tasks.

Spark's built-in writers generate their own file names, but each poll needs a deterministic path so that landing it
again overwrites it. Each document is written to a hidden temp file and then renamed, so tasks are idempotent.
"""

import os
import sys
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from timepoint import schemas
from timepoint.sources import files

_DOCUMENTS_PER_BATCH = 128


def _read_file_content(store: fs.FileSystem, path: str, _: dict) -> str | None:
    try:
        with store.open_input_file(path) as file:
            return file.read().decode(errors="replace")
    except FileNotFoundError:
        return None


def _write_document(store: fs.FileSystem, path: str, row: dict) -> str | None:
    if _read_file_content(store, path, row) != row["document"]:
        parent_dir = path.rpartition("/")[0]
        temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
        store.create_dir(parent_dir)
        with store.open_output_stream(temp_path, compression=None) as file:
            file.write(row["document"].encode())
        # A file's mtime is its landing time. It can be set to when the poll was received only on a mounted filesystem.
        if isinstance(store, fs.LocalFileSystem):
            os.utime(temp_path, (row["landed_at"].timestamp(),) * 2)
        store.move(temp_path, path)
    return _read_file_content(store, path, row)


def _with_file_body(
    df: DataFrame,
    root: str,
    process_file: Callable[[fs.FileSystem, str, dict], str | None],
) -> DataFrame:
    uri = files.get_qualified_uri(df.sparkSession, root).replace("s3a://", "s3://", 1)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root_dir = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                chunk = batch.slice(start, _DOCUMENTS_PER_BATCH)
                bodies = [
                    process_file(store, f"{root_dir}/{row['path']}", row)
                    for row in chunk.to_pylist()
                ]
                yield chunk.append_column("body", pa.array(bodies, pa.string()))

    return df.mapInArrow(
        process_batches, schemas.extend_schema(df.schema, body=schemas.STRING)
    )


def with_existing_content(df: DataFrame, root: str) -> DataFrame:
    """Add a ``body`` column with the contents of each row's ``path`` under ``root``, or null if the file is missing."""
    return _with_file_body(df, root, _read_file_content)


def land_documents(df: DataFrame, root: str) -> DataFrame:
    """Write each row's ``document`` to its ``path`` under ``root``, and add a ``body`` column with the contents read back.

    Rows must have a ``landed_at`` timestamp. Unchanged files are skipped. Nothing is written until an action runs.
    """
    return _with_file_body(df, root, _write_document)


# Pickle this module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
