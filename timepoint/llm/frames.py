"""DataFrame helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.llm.expressions import uniform
from timepoint.operators.spreading import get_parallelism
from timepoint.sources.scratch import materialize


def get_column(df: DataFrame, name: str) -> Column:
    """Return a column by its exact name, escaping any dots or backticks."""
    return df[f"`{name.replace('`', '``')}`"]


def with_shuffle_hash_hint(df: DataFrame) -> DataFrame:
    """Mark narrow per-document rows as the build side of a shuffle hash join with the document texts.

    These rows grow with the corpus, so they are never broadcast. A hash join avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def sample_documents(docs: DataFrame, count: int) -> DataFrame:
    """Return a deterministic uniform sample of at most ``count`` documents."""
    sample_key = uniform(F.lit("sample"), "doc_id")
    return (
        docs.filter(sample_key < 1.2 * count / max(docs.count(), 1))
        .orderBy(sample_key)
        .limit(count)
    )


def with_exclusive_cumsum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows with the same key. ``df`` is scanned twice.

    Rows are range-partitioned, so a large group is spread over many tasks and only its per-partition
    totals are combined in a single task. Keys must be non-null, and ``order_by`` should have no ties.
    """
    num_partitions = get_parallelism(df.sparkSession)
    partitioned = df.repartitionByRange(num_partitions, *keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    running_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = materialize(
        partitioned.repartitionById(num_partitions, "_range").withColumn(
            "_sum", F.sum(amount).over(running_window)
        )
    )
    partition_totals = local_sums.groupBy(*keys, "_range").agg(
        F.sum(amount).alias("total")
    )
    preceding_total = F.sum("total").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("total")
    offsets = materialize(
        partition_totals.select(*keys, "_range", preceding_total.alias("_offset"))
    )
    exclusive_sum = F.col("_offset") + F.col("_sum") - amount
    return local_sums.join(offsets, [*keys, "_range"]).select(
        *df.columns, exclusive_sum.alias(output_col)
    )
