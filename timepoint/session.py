"""Helpers for configuring a SparkSession and running independent Spark actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results. A snapshot row holds an entire poll, so scans use a small batch size.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Share the codegen cache across sessions, and skip checksum sidecar files on the local filesystem.
LOCAL_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_active_block_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = Lock()


def session_builder(app_name: str = "timepoint") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the master and resource sizing are left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def local_session_builder(
    app_name: str = "timepoint", cores: int | str = "*"
) -> SparkSession.Builder:
    """Return a local-mode builder tuned for small data, where job startup overhead dominates the runtime."""
    return (
        session_builder(app_name).master(f"local[{cores}]").config(map=LOCAL_SETTINGS)
    )


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set ``key`` to ``value`` unless the session configures it; unset it when the last block in any thread exits."""
    with _settings_lock:
        if (
            is_managed := (spark, key) in _active_block_counts
            or spark.conf.get(key, None) is None
        ):
            spark.conf.set(key, value)
            _active_block_counts[spark, key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _settings_lock:
                _active_block_counts[spark, key] -= 1
                if not _active_block_counts[spark, key]:
                    del _active_block_counts[spark, key]
                    spark.conf.unset(key)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
