"""Connected components and shortest paths over edge tables.

Both algorithms iterate until convergence. Each iteration is checkpointed to the shared scratch
directory, which truncates lineage and limits recomputation after an executor failure to one iteration.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.operators.spreading import look_up, get_parallelism
from timepoint.sources.scratch import IterationCheckpointer, materialize, scratch_block

MAX_BLOCK_EDGES = 500_000


def link_to_component_min(edges: pd.DataFrame) -> pd.DataFrame:
    """Return edges that link each node directly to the minimum node of its connected component."""
    codes, nodes = pd.factorize(
        pd.concat([edges["node"], edges["neighbour"]]), sort=True
    )
    endpoints = codes.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pd.DataFrame({"node": nodes, "neighbour": nodes[parent]})[
        parent != np.arange(len(nodes))
    ]


def _contract_locally(edges: DataFrame, max_edges: int) -> DataFrame:
    """Contract components within each partition, in blocks of up to roughly ``max_edges`` edges."""

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= max_edges:
                yield link_to_component_min(pd.concat(block))
                block = []
        if block:
            yield link_to_component_min(pd.concat(block))

    non_loop_edges = edges.where(F.col("node") != F.col("neighbour"))
    return non_loop_edges.hint("rebalance", "node").mapInPandas(
        contract_partition, edges.schema.toNullable()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of the node and all its neighbours, to each ``(node, neighbour)`` row."""
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("least")
    )
    return look_up(edges, min_neighbours, ["node"])


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges oriented so that ``node > neighbour``."""
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).where(
        F.col("neighbour") > F.col("node")
    )
    large_star_edges = materialize(
        larger_neighbours.select("neighbour", "least").toDF("node", "neighbour")
    )
    small_star_edges = _with_min_neighbour(large_star_edges).select(
        F.explode(F.array("node", "neighbour")), "least"
    )
    return small_star_edges.toDF("node", "neighbour").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("neighbour", "node")).alias("is_leaf", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("is_leaf") == 1) & (F.col("degree") > 1)).isEmpty()


def connected_components(
    edges: DataFrame, max_block_links: int = MAX_BLOCK_EDGES
) -> DataFrame:
    """Label every ``node`` of a two-column edge table with the minimum node of its ``component``.

    Edges are undirected, and self-loops are ignored. Uses the alternating star algorithm of
    Kiveris et al. (2014), which needs a logarithmic number of iterations even for long chains, with
    partition-local contraction between iterations.
    """
    endpoint_columns = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("neighbour"),
    )
    checkpointer = IterationCheckpointer(edges.sparkSession)
    stars = checkpointer.keep(_contract_locally(oriented_edges, max_block_links))
    while not _is_star_forest(stars):
        with scratch_block(edges.sparkSession):
            stars = checkpointer.keep(
                _contract_locally(_contract_stars(stars), max_block_links)
            )
    members = F.explode(F.array("node", "neighbour")).alias("node")
    return stars.select(members, F.col("neighbour").alias("component")).distinct()


def _assign_blocks(edges: DataFrame, max_edges: int) -> DataFrame:
    """Add ``block``, splitting large regions and packing small ones to about ``max_edges`` edges per block."""
    block_count = max(
        math.ceil(edges.count() / max_edges), get_parallelism(edges.sparkSession)
    )
    split_counts = edges.groupBy("region").agg(
        F.ceil(F.count("*") / max_edges).alias("pieces")
    )
    salt = F.pmod(F.xxhash64("tail", "head"), "pieces")
    block_id = F.pmod(F.xxhash64("region", salt), F.lit(block_count))
    return (
        look_up(edges, split_counts, ["region"])
        .withColumn("block", block_id)
        .drop("region", "pieces")
    )


def _run_bellman_ford(
    edges: pd.DataFrame, seeds: pd.DataFrame, weight_columns: list[str]
) -> pd.DataFrame:
    """Compute shortest distances from ``seeds`` to the reachable nodes of one block using Bellman-Ford."""
    codes, nodes = pd.factorize(
        pd.concat([edges["tail"], edges["head"], seeds["node"]])
    )
    tails, heads, seed_codes = np.split(codes, [len(edges), 2 * len(edges)])
    edge_weights = edges[weight_columns].to_numpy(np.int64)
    infinity = np.iinfo(np.int64).max
    distances = np.full((len(nodes), len(weight_columns)), infinity)
    distances[seed_codes] = seeds[weight_columns].to_numpy(np.int64)
    in_frontier = distances[:, 0] < infinity
    while (active_edges := in_frontier[tails]).any():
        previous_distances = distances.copy()
        np.minimum.at(
            distances,
            heads[active_edges],
            previous_distances[tails[active_edges]] + edge_weights[active_edges],
        )
        in_frontier = (distances < previous_distances).any(axis=1)
    return pd.DataFrame(distances, columns=weight_columns).assign(node=nodes)[
        distances[:, 0] < infinity
    ]


def shortest_paths(
    edges: DataFrame,
    origin: str,
    weight_columns: Sequence[str],
    max_block_links: int = MAX_BLOCK_EDGES,
) -> DataFrame:
    """Compute the shortest distance from ``origin`` to every reachable ``node``, separately for each weight.

    ``edges`` has ``tail``, ``head``, non-negative integer ``weight_columns`` and a ``region`` that
    co-locates neighbouring edges. In each iteration, every block with frontier nodes converges locally,
    so the iteration count depends on the number of blocks a path crosses, not its number of edges.
    The choice of regions does not affect the result.
    """
    weight_columns = list(weight_columns)
    blocks = materialize(_assign_blocks(materialize(edges), max_block_links))
    node_blocks = blocks.select("tail", "block").distinct().toDF("node", "block")
    zero_distances = [F.lit(0).cast("bigint").alias(name) for name in weight_columns]
    min_distances = [F.min(name).alias(name) for name in weight_columns]

    distances = frontier = edges.sparkSession.range(1, numPartitions=1).select(
        F.lit(origin).alias("node"), *zero_distances
    )
    checkpointer = IterationCheckpointer(edges.sparkSession)
    while not frontier.isEmpty():
        seeds = frontier.join(node_blocks, "node")
        active_blocks = (
            blocks.join(seeds, "block", "left_semi")
            .groupBy("block")
            .cogroup(seeds.groupBy("block"))
        )
        candidates = active_blocks.applyInPandas(
            lambda block_edges, block_seeds: _run_bellman_ford(
                block_edges, block_seeds, weight_columns
            ),
            distances.schema,
        )
        combined = distances.withColumn("old", F.struct(*weight_columns)).unionByName(
            candidates, allowMissingColumns=True
        )
        state = checkpointer.keep(
            combined.groupBy("node").agg(*min_distances, F.max("old").alias("old"))
        )
        distances = state.drop("old")
        frontier = state.where(
            ~F.col("old").eqNullSafe(F.struct(*weight_columns))
        ).drop("old")
    return distances


# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
