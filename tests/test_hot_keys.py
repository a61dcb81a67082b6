"""Skew-handling operators match their naive equivalents while distributing hot keys across tasks."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import assert_rows_equal, collect_sorted_rows
from timepoint.operators.nearby import better_nearby_stops
from timepoint.operators.ordering import number_rows, with_previous_row
from timepoint.operators.spreading import salted_join, look_up


@pytest.fixture
def rows(spark, spread_out):
    """Return a skewed DataFrame in which two thirds of the rows share one key."""
    row_id = F.col("id")
    return spark.range(6000, numPartitions=8).select(
        "id",
        F.when(row_id % 3 > 0, -1).otherwise(row_id % 50).alias("key"),
        F.when(row_id % 5 > 0, row_id * 7919 % 100).alias("value"),
        (row_id * 7919 % 6007 * 1000).alias("time"),
    )


def max_partition_share(df) -> float:
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_number_rows_matches_window_row_number(rows):
    order_by = [F.desc_nulls_last("value"), "id"]
    numbered_df = number_rows(rows, ["key"], order_by, "place")
    assert_rows_equal(
        numbered_df,
        rows.withColumn(
            "place", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
        ),
    )
    assert max_partition_share(numbered_df) < 0.5


def test_with_previous_row_matches_window_lag(rows):
    lagged_df = with_previous_row(rows, ["key"], ["time"], ["value"])
    window = Window.partitionBy("key").orderBy("time")
    assert_rows_equal(
        lagged_df, rows.withColumn("previous", F.lag(F.struct("value")).over(window))
    )
    assert max_partition_share(lagged_df) < 0.5


def test_salted_join_matches_plain_join(rows):
    searches_df = rows.filter("id < 12").select("key", F.col("id").alias("search"))
    joined_df = salted_join(searches_df, rows, ["key"], rows_per_piece=100)
    assert_rows_equal(joined_df, searches_df.join(rows, "key"))
    assert max_partition_share(joined_df) < 0.5


def test_nearby_stops_handle_antimeridian_pole_and_duplicate_coordinates(spark):
    colocated_stops = [(f"heap{i:04}", 10.0, 10.0, 2.0 + i % 2) for i in range(3000)]
    boundary_stops = [("east", 0.0, 179.999, 1.0), ("west", 0.0, -179.999, 4.0)]
    boundary_stops += [("p1", 89.999, 0.0, 1.0), ("p2", 89.999, 180.0, 2.0)]
    stops_df = create_df(
        spark,
        "stop_id string, stop_lat double, stop_lon double, score_1_to_5 double",
        colocated_stops + boundary_stops,
    )
    result_df = better_nearby_stops(
        stops_df.withColumns(
            {"day_type": F.lit("sunday"), "hour_bucket": F.lit("night")}
        )
    )
    expected = [("east", 1, "west", 222.0), ("p1", 1, "p2", 222.0)]
    expected += [(row[0], 1500, "heap0001", 0.0) for row in colocated_stops[::2]]
    assert_rows_equal(
        result_df.select(
            "stop_id", "alternative_count", "better_stop_id", F.round("distance_metres")
        ),
        expected,
    )


def test_nearby_stops_in_dense_cluster_match_brute_force(spark, monkeypatch):
    def haversine_metres(a: tuple, b: tuple) -> float:
        lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:3], *b[1:3]))
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        )
        return (
            2
            * 6371000
            * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
        )

    rng = random.Random(4)
    stops = [
        (f"s{n}", rng.gauss(53, 0.003), rng.gauss(-8, 0.005), rng.randrange(2, 10) / 2)
        for n in range(900)
    ]
    stops += [(f"twin{n}", *stop[1:]) for n, stop in enumerate(stops[:50])]
    expected = []
    for stop in stops:
        candidates = [
            (-other[3], haversine_metres(stop, other), other[0])
            for other in stops
            if other[3] > stop[3]
        ]
        if within_radius := sorted(
            candidate for candidate in candidates if candidate[1] <= 400
        ):
            expected.append((stop[0], len(within_radius), within_radius[0][2]))

    monkeypatch.setattr("timepoint.operators.nearby.BLOCK_SITES", 80)
    stops_df = create_df(
        spark,
        "stop_id string, stop_lat double, stop_lon double, score_1_to_5 double",
        stops,
    )
    result_df = better_nearby_stops(
        stops_df.withColumns(
            {"day_type": F.lit("sunday"), "hour_bucket": F.lit("night")}
        )
    )
    assert_rows_equal(
        result_df.select("stop_id", "alternative_count", "better_stop_id"), expected
    )


@pytest.mark.parametrize("crowd", [0, 120])
def test_nearest_stop_is_independent_of_stop_density(spark, crowd):
    stops = [
        ("here", 53.0, -8.0, 2.0),
        ("z near", 53 + 1e-8, -8.0, 4.0),
        ("a far", 53 + 5e-8, -8.0, 4.0),
    ]
    stops += [(f"worse{i}", 53.0, -8 + 1e-7 * (i + 1), 1.0) for i in range(crowd)]
    stops_df = create_df(
        spark,
        "stop_id string, stop_lat double, stop_lon double, score_1_to_5 double",
        stops,
    )
    result_df = better_nearby_stops(
        stops_df.withColumns(
            {"day_type": F.lit("sunday"), "hour_bucket": F.lit("night")}
        )
    )
    assert collect_sorted_rows(
        result_df.filter("stop_id = 'here'"), "alternative_count", "better_stop_id"
    ) == [(2, "z near")]


def test_look_up_splits_hot_key_across_partitions(rows, settings):
    aqe_prefix = "spark.sql.adaptive"
    settings(
        {
            f"{aqe_prefix}.skewJoin.skewedPartitionThresholdInBytes": "4k",
            f"{aqe_prefix}.advisoryPartitionSizeInBytes": "4k",
            f"{aqe_prefix}.skewJoin.skewedPartitionFactor": "2",
        }
    )
    key_counts_df = rows.groupBy("key").count()
    assert (
        max_partition_share(rows.join(key_counts_df, "key").filter("time + id > count"))
        > 0.6
    )
    assert (
        max_partition_share(
            look_up(rows, key_counts_df, ["key"]).filter("time + id > count")
        )
        < 0.5
    )
