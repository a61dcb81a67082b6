"""Streaming jobs that incrementally update all-history scores as snapshots arrive.

The state is the same additive totals the batch job uses, at most fifteen rows per route or stop, so the
scores match the nightly ones exactly. Totals are valid for one timetable version and on-time threshold: when
either changes, the job starts over in a separate subfolder and reprocesses all snapshots. A timetable
change does not change the result path.

Totals are stored in a table rather than a streaming aggregate, because a stateful query could not
pre-aggregate a batch's updates before joining them to a large timetable. Even and odd batches alternate
between the table's two partitions, so a replayed batch can still read the previous batch's totals.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.config import DEFAULT_SCORING_RULES, ScoringRules
from timepoint.functions.scores import sum_totals
from timepoint.operators import scoring
from timepoint.operators.entities import explode_feed_entities
from timepoint.sources.partitioned import PartitionedTable
from timepoint.sources.schedule import Timetable
from timepoint.sources.tables import write_table
from timepoint.streaming.runner import StreamJob, start_foreach_batch, read_result


def _stream_scores(
    snapshots: DataFrame,
    timetable: Timetable,
    group_keys: Sequence[str],
    build_scores: Callable[[DataFrame], DataFrame],
    folder: str,
    interval: str | None,
    rules: ScoringRules,
) -> StreamJob:
    def compute_totals(snapshots_df: DataFrame) -> DataFrame:
        return scoring.aggregate_feed_totals(
            explode_feed_entities(snapshots_df), timetable, group_keys, rules
        )

    spark = snapshots.sparkSession
    template_df = compute_totals(snapshots)
    rules_folder = f"{folder}/within-{rules.on_time_seconds}"
    state_folder = f"{rules_folder}/timetable-{timetable.version}"
    result_path = f"{rules_folder}/result"

    def with_batch_metadata(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumns(
            {"batch_id": F.lit(batch_id).cast("bigint"), "turn": F.lit(batch_id % 2)}
        )

    totals_table = PartitionedTable.shaped_like(
        with_batch_metadata(template_df, 0), f"{state_folder}/totals", "turn"
    )

    def update_scores(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = totals_table.read(
            [(batch_id - 1) % 2] if batch_id else []
        ).select(batch_df.columns)
        updated_df = previous_df.union(batch_df).groupBy(*group_keys).agg(*sum_totals())
        totals_table.replace(
            with_batch_metadata(updated_df, batch_id), [batch_id % 2], clustered=True
        )
        write_table(build_scores(totals_table.read([batch_id % 2])), result_path)

    if totals_table.exists():
        # Republish on startup: reference data, such as stop names, may have changed since the last batch.
        stored_df = totals_table.read()
        write_table(
            build_scores(
                stored_df.filter(
                    F.col("batch_id") == stored_df.agg(F.max("batch_id")).scalar()
                )
            ),
            result_path,
        )
    query = start_foreach_batch(
        snapshots, state_folder, interval, update_scores, prepare=compute_totals
    )
    return StreamJob(
        [query],
        lambda: read_result(spark, result_path, build_scores(template_df).schema),
    )


def stream_route_scores(
    trip_snapshots: DataFrame,
    timetable: Timetable,
    folder: str,
    interval: str | None = None,
    rules: ScoringRules = DEFAULT_SCORING_RULES,
) -> StreamJob:
    """Publish the route score table after every batch."""

    def build_scores(totals_df: DataFrame) -> DataFrame:
        return scoring.build_route_scores(totals_df, rules)

    return _stream_scores(
        trip_snapshots,
        timetable,
        scoring.ROUTE_KEY,
        build_scores,
        folder,
        interval,
        rules,
    )


def stream_stop_scores(
    trip_snapshots: DataFrame,
    timetable: Timetable,
    stops: DataFrame,
    folder: str,
    interval: str | None = None,
    rules: ScoringRules = DEFAULT_SCORING_RULES,
) -> StreamJob:
    """Publish the stop score table after every batch."""

    def build_scores(totals_df: DataFrame) -> DataFrame:
        return scoring.build_stop_scores(totals_df, stops, rules)

    return _stream_scores(
        trip_snapshots,
        timetable,
        scoring.STOP_KEY,
        build_scores,
        folder,
        interval,
        rules,
    )
