"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there instead of being cached on executors, so they survive
executor loss and the planner can choose join strategies from their actual size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from timepoint.session import map_concurrently
from timepoint.sources.files import ManagedPath, new_temp_directory

_application_scratch_dirs: dict[tuple[str, str | None], ManagedPath] = {}
_block_scratch_dir: ContextVar[ManagedPath | None] = ContextVar(
    "scratch_block_folder", default=None
)


def _get_application_scratch_dir(spark: SparkSession) -> ManagedPath:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir and not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    key = (context.applicationId, checkpoint_dir)
    if key not in _application_scratch_dirs:
        scratch_dir = new_temp_directory(
            spark, checkpoint_dir or tempfile.gettempdir(), "timepoint-"
        )
        scratch_dir.remove_at_exit()
        _application_scratch_dirs[key] = scratch_dir
    return _application_scratch_dirs[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is cleaned up when the application or enclosing ``scratch_block`` ends."""
    parent = _block_scratch_dir.get() or _get_application_scratch_dir(spark)
    return f"{parent.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit. Streaming jobs must do this for every micro-batch."""
    scratch_dir = new_temp_directory(
        spark, _get_application_scratch_dir(spark).path, "block-"
    )
    token = _block_scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _block_scratch_dir.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to truncate lineage, using ``spark`` if given."""
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)


class IterationCheckpointer:
    """Checkpoints the state of an iterative computation, retaining only the latest iteration on disk."""

    def __init__(self, spark: SparkSession):
        self._parent = new_scratch_path(spark, "passes")
        self._latest: ManagedPath | None = None

    def keep(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, then delete the previous checkpoint, from which they may be derived."""
        spark = rows.sparkSession
        checkpoint_dir = new_temp_directory(spark, self._parent, "pass-")
        rows.write.parquet(checkpoint_dir.path)
        if self._latest:
            self._latest.remove()
        self._latest = checkpoint_dir
        return spark.read.schema(rows.schema).parquet(checkpoint_dir.path)
