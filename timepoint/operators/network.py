"""Graph analysis of observed segments: delay corridors and travel times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.operators.graph import connected_components, shortest_paths
from timepoint.operators.spreading import look_up
from timepoint.sources.scratch import materialize


def delay_corridors(
    segments_df: DataFrame, min_hops: int = 5, min_gain_seconds: float = 30
) -> DataFrame:
    """Group the stops on segments where delay increases into corridors (connected components)."""
    is_slow = (F.col("hop_count") >= min_hops) & (
        F.col("avg_gain_seconds") >= min_gain_seconds
    )
    slow_edges_df = materialize(
        segments_df.filter(is_slow).select("from_stop_id", "to_stop_id")
    )
    out_degrees_df = slow_edges_df.groupBy(
        F.col("from_stop_id").alias("stop_id")
    ).count()
    stops_df = materialize(
        connected_components(slow_edges_df)
        .toDF("stop_id", "corridor_id")
        .join(out_degrees_df, "stop_id", "left")
    )
    corridor_sizes_df = stops_df.groupBy("corridor_id").agg(
        F.count("*").alias("corridor_stops"), F.sum("count").alias("corridor_segments")
    )
    return look_up(stops_df, corridor_sizes_df, ["corridor_id"]).select(
        "stop_id", *corridor_sizes_df.columns
    )


def compute_travel_times(segments_df: DataFrame, origin_stop_id: str) -> DataFrame:
    """Compute the shortest typical (median) and cautious (90th percentile) travel time to each reachable stop.

    Waiting time is excluded, and each metric may come from a different path.
    """
    edges_df = segments_df.filter(F.col("timed_hops") > 0).select(
        F.col("from_stop_id").alias("tail"),
        F.col("to_stop_id").alias("head"),
        F.col("source_id").alias("region"),
        F.col("median_seconds").alias("typical_seconds"),
        F.col("p90_seconds").alias("cautious_seconds"),
        F.lit(1).alias("min_segments"),
    )
    reachable_df = shortest_paths(
        edges_df,
        origin_stop_id,
        ["typical_seconds", "cautious_seconds", "min_segments"],
    )
    return reachable_df.withColumnRenamed("node", "stop_id").withColumn(
        "min_segments", F.col("min_segments").cast("int")
    )
