"""Skew-resistant ranking and window helpers that avoid processing a whole group in one task.

A plain window shuffles every row of a key to a single task, and in a transit network one interchange
or trunk route can account for a third of all rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.times import DAY, floor_to
from timepoint.sources.scratch import materialize


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return ``columns`` from each key's first row when ordered by them (nulls last), plus ``extra_aggs``."""
    sort_fields = [field for name in columns for field in (F.isnull(name), name)]
    grouped_df = (
        df.withColumn("_row", F.struct(*sort_fields))
        .groupBy(*keys)
        .agg(F.min("_row").alias("_least"), *extra_aggs)
    )
    extra_columns = grouped_df.columns[len(keys) + 1 :]
    return grouped_df.select(
        *keys, *(f"_least.{name}" for name in columns), *extra_columns
    )


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``row_position``. Each task emits only its local top ``n``."""
    row_position = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(n).select(row_position.alias("row_position"), "*")
    )


def top_n_rows_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with their ``row_position``.

    Spark optimizes this pattern into a window group limit, applied in each task before the shuffle.
    """
    row_position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("row_position", row_position).filter(
        F.col("row_position") <= n
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number per key. Keys must be non-null, and ``order_by`` must have no ties.

    Rows are range-partitioned, so a large group spans many tasks. A row's number is its position among the
    group's rows in its partition plus the group's row count in earlier partitions. ``df`` is read twice.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats_df = indexed_df.groupBy(*keys, "_range").agg(
        F.count("*").alias("size"), F.max("_place").alias("last")
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets_df = partition_stats_df.select(
        *keys, "_range", (cumulative_count - F.col("last")).alias("_offset")
    )
    joined_df = indexed_df.join(offsets_df, [*keys, "_range"])
    return joined_df.select(
        *df.columns, (F.col("_place") + F.col("_offset")).alias(output_column)
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    slice_seconds: int = DAY,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null for its first row.

    ``order_by`` must start with a non-null epoch column and have no ties. Each key is partitioned into
    time slices, and only the first and last row of each slice go through the cross-slice window.
    """
    values = F.struct(*columns)
    slice_window = Window.partitionBy(
        *keys, floor_to(F.col(order_by[0]), slice_seconds)
    ).orderBy(*order_by)
    lagged_df = df.withColumns(
        {
            "previous": F.lag(values).over(slice_window),
            "_next": F.lead(order_by[0]).over(slice_window),
        }
    )
    is_boundary = F.isnull("previous") | F.isnull("_next")
    cross_slice_lag = F.lag(values).over(Window.partitionBy(*keys).orderBy(*order_by))
    boundary_df = lagged_df.filter(is_boundary).withColumn(
        "previous", F.coalesce("previous", cross_slice_lag)
    )
    return lagged_df.filter(~is_boundary).union(boundary_df).drop("_next")


def sessionize_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    max_gap: int = 0,
) -> DataFrame:
    """Add ``chain``, a session ID shared by a key's intervals that overlap or are at most ``max_gap`` apart.

    This uses one window partition per key, so the intervals must already be aggregated or sliced by time.
    """
    window = Window.partitionBy(*keys).orderBy(start_column, end_column)
    previous_max_end = F.max(end_column).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "_breaks", F.col(start_column) - previous_max_end > max_gap
    )
    return flagged_df.withColumn("chain", F.count_if("_breaks").over(window)).drop(
        "_breaks"
    )
