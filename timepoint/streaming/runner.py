"""Helpers for starting streaming queries and writing their output incrementally or by full overwrite.

Every job takes a stream of snapshots and a folder for its checkpoint and tables. With an
``interval`` such as ``"30 seconds"`` it runs continuously; without one, it processes the available
files and stops. When restarted with the same folder, it resumes from the checkpoint.

Files can arrive days late and must still be processed, so no job uses a watermark. Small state (live
snapshots, poll sessions between outages) is held in Spark's state store. State that grows with the feed
(visits, alerts) is held in time-partitioned tables, where each batch touches only a few partitions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from timepoint.sources.scratch import materialize, scratch_block
from timepoint.sources.tables import has_table, empty_dataframe, read_table, write_table


@dataclass
class StreamJob:
    """Handle to a job's running queries. ``read`` returns its result as of the last completed batch."""

    queries: list[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self, give_up: Callable[[], bool] = lambda: False) -> DataFrame:
        """Block until the job terminates or ``give_up`` returns true, then return the result.

        If one query fails, all are stopped.
        """
        try:
            while (
                not all([query.awaitTermination(1) for query in self.queries])
                and not give_up()
            ):
                pass
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop all queries. An incomplete batch is replayed on restart."""
        for query in self.queries:
            query.stop()


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query that is checkpointed in ``folder``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    interval: str | None,
    batch_handler: Callable[[DataFrame, int], None],
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(prepare(batch_df), batch_id)`` for every micro-batch.

    The prepared rows are materialized once and passed to the handler in the caller's session, because a
    stateful stream's session disables adaptive query execution (AQE) and therefore its skew handling.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_block(spark):
            batch_handler(materialize(prepare(batch_df), spark), batch_id)

    return start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        folder,
        interval,
    )


def read_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a result table that every batch overwrites, or return an empty DataFrame before the first batch."""
    return (
        read_table(spark, path, schema)
        if has_table(spark, path)
        else empty_dataframe(spark, schema)
    )


def publish_state(
    state_df: DataFrame,
    folder: str,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame],
    schema: StructType | None = None,
) -> StreamJob:
    """After each batch, apply ``transform`` to a streaming aggregate's full state and overwrite the result table.

    ``schema`` is the output schema of ``transform``, required if it cannot be applied to a streaming DataFrame.
    """
    path, schema = f"{folder}/result", schema or transform(state_df).schema

    def write_result(batch_df: DataFrame, _: int) -> None:
        write_table(transform(batch_df), path)

    query = start_foreach_batch(
        state_df, folder, interval, write_result, output_mode="complete"
    )
    return StreamJob([query], lambda: read_result(state_df.sparkSession, path, schema))
