"""Join and repartition helpers for data skew that Spark's built-in handling does not cover.

Spark sizes tasks and detects skew by input bytes. This underestimates steps that fan out rows,
such as expanding trips to dates or comparing all pairs of points in a dense grid cell.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from timepoint.sources.scratch import materialize

ROWS_PER_SALT_BUCKET = 200


def get_parallelism(spark: SparkSession) -> int:
    """Return a partition count large enough to use the whole cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_across_cluster(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys`` at full cluster parallelism, even if the input is small."""
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def look_up(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``summary`` aggregated by the same keys.

    Spark cannot split a skewed partition when the join shares its shuffle with an aggregation. Once
    materialized, the summary is broadcast if it is small. Otherwise it is reshuffled, which allows
    skewed partitions to be split.
    """
    return rows.join(materialize(summary), list(keys), how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_piece: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join on ``keys``, salting ``right`` to distribute skewed keys across tasks.

    Each ``left`` row is replicated to every salt bucket of its key, so no match is lost. ``right`` is read twice.
    """
    keys = list(keys)
    bucket_counts = materialize(
        right.groupBy(keys).agg(F.ceil(F.count("*") / rows_per_piece).alias("_pieces"))
    )
    salt = F.pmod(F.xxhash64(*right.columns), "_pieces") + 1
    salted = right.join(bucket_counts, keys).select(
        *right.columns, salt.alias("_piece")
    )
    all_salts = F.explode(F.sequence(F.lit(1), "_pieces"))
    replicated = left.join(bucket_counts, keys).select(
        *left.columns, all_salts.alias("_piece")
    )
    join_keys = [*keys, "_piece"]
    return (
        repartition_across_cluster(replicated, *join_keys)
        .join(repartition_across_cluster(salted, *join_keys).hint("merge"), join_keys)
        .drop("_piece")
    )


def cogroup_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_side: int
) -> PandasCogroupedOps:
    """Cogroup by ``keys`` in salted blocks of about ``rows_per_side`` rows from each side.

    Each pair of left and right rows with the same key appears in exactly one block.
    """
    keys, sides = list(keys), {"_left": left, "_right": right}
    tagged_keys = (
        df.select(*keys, F.lit(side).alias("side")) for side, df in sides.items()
    )
    bucket_count_aggs = (
        F.greatest(
            F.ceil(F.count_if(F.col("side") == side) / rows_per_side), F.lit(1)
        ).alias(side)
        for side in sides
    )
    bucket_counts = materialize(
        DataFrame.union(*tagged_keys).groupBy(keys).agg(*bucket_count_aggs)
    )

    def salt_and_group(side: str, other_side: str) -> GroupedData:
        df = sides[side]
        other_salts = F.explode(F.sequence(F.lit(1), other_side)).alias(other_side)
        salt = (F.pmod(F.xxhash64(*df.columns), side) + 1).alias(side)
        replicated = df.join(bucket_counts, keys).select(*df.columns, salt, other_salts)
        # Re-alias the columns to avoid ambiguous references in the cogroup when both sides share a source.
        return repartition_across_cluster(
            replicated.toDF(*replicated.columns), *keys, *sides
        ).groupBy(*keys, *sides)

    return salt_and_group("_left", "_right").cogroup(salt_and_group("_right", "_left"))
