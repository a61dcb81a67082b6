"""Compare graph algorithms with reference implementations."""

import heapq
import random
from collections import defaultdict

import pytest

from tests.builders import create_df
from tests.compare import assert_rows_equal, collect_sorted_rows
from timepoint.operators.graph import connected_components, shortest_paths
from timepoint.plans import examples
from timepoint.plans.sql import build_statement

EDGE_SCHEMA = "tail string, head string, region int, weight bigint"


def dijkstra(edges: list[tuple], origin: str) -> dict[str, int]:
    adjacency = defaultdict(list)
    distances = {}
    queue = [(0, origin)]
    for tail, head, weight in edges:
        adjacency[tail].append((weight, head))
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for weight, head in adjacency[node]:
                heapq.heappush(queue, (distance + weight, head))
    return distances


def test_connected_components_of_shuffled_chain_star_and_pair(
    spark, spread_out, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    chain = random.Random(1).sample([f"c{i}" for i in range(300)], 300)
    star = ["hub", *(f"s{i}" for i in range(200)), ""]
    pair = ["\U0001d49c", "ﬁ"]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", leaf) for leaf in star),
        pair,
        pair[::-1],
        ("alone", None),
    ]
    components_df = connected_components(
        create_df(spark, "a string, b string", edges), max_block_links=10
    )
    assert_rows_equal(
        components_df,
        [
            (node, min(component))
            for component in (chain, star, pair)
            for node in component
        ],
    )


def test_graph_without_edges(spark):
    edges_df = create_df(spark, EDGE_SCHEMA, [])
    assert connected_components(edges_df.select("tail", "head")).isEmpty()
    assert collect_sorted_rows(shortest_paths(edges_df, "origin", ["weight"])) == [
        ("origin", 0)
    ]


@pytest.mark.parametrize("max_block_links", [10, 1000])
def test_shortest_paths_are_independent_of_block_size(spark, max_block_links):
    rng = random.Random(2)
    edges = [
        (
            f"n{rng.randrange(30)}",
            f"n{rng.randrange(32)}",
            rng.randrange(2),
            rng.randrange(9),
        )
        for _ in range(90)
    ]
    distances_df = shortest_paths(
        create_df(spark, EDGE_SCHEMA, edges), "n0", ["weight"], max_block_links
    )
    assert_rows_equal(
        distances_df,
        dijkstra(
            [(tail, head, weight) for tail, head, _, weight in edges], "n0"
        ).items(),
    )


def test_travel_times_match_dijkstra_on_sample_data(spark, sample_dir, sample_sql):
    segments = [
        row
        for row in sample_sql.execute(build_statement("segment_delays")).fetchall()
        if row[4]
    ]
    typical_times, conservative_times = (
        dijkstra([(*row[:2], row[weight_index]) for row in segments], "0001")
        for weight_index in (5, 6)
    )
    hop_counts = dijkstra([(*row[:2], 1) for row in segments], "0001")
    expected = [
        (stop, typical_times[stop], conservative_times[stop], hop_counts[stop])
        for stop in typical_times
    ]
    assert_rows_equal(examples.travel_times_from_hub(spark, sample_dir), expected)
