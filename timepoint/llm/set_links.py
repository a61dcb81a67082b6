"""An exact set-similarity join that links groups of shingle sets without generating all pairs.

With every set sorted rarest shingle first, two similar sets share a shingle near the start of both
(the prefix and positional filters of Xiao et al., 2008). This prunes, in linear time, the many documents
that only quote a common passage. The rest are packed into blocks of bounded size. Each document is
replicated to every block that may contain a match from another group, where one matrix product gives
all exact intersection sizes. Each task emits only enough edges to connect the components it found.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.llm.frames import with_exclusive_cumsum
from timepoint.llm.sketches import MinHashConfig
from timepoint.operators.graph import link_to_component_min
from timepoint.operators.spreading import look_up, repartition_across_cluster
from timepoint.sources.scratch import materialize

BLOCK_SHINGLES = 1 << 17

# Every set uses at least this much of a block's capacity, which also bounds the number of matrix rows.
_MIN_BLOCK_CAPACITY = 256
_MATRIX_COLUMNS = 4096


def _get_prefix_shingles(sets_df: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the shingles that could be the first one a document shares with a similar document in another group.

    The overlap is then at most the number of shingles from that position onward. ``reach`` is the size
    of the largest set for which that overlap meets the similarity threshold.
    """
    exploded_df = sets_df.select(
        "doc_id", "group", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats_df = exploded_df.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("smallest"),
        (F.min("group") < F.max("group")).alias("is_shared"),
    )
    shared_df = look_up(
        exploded_df, shingle_stats_df.where("is_shared").drop("is_shared"), ["shingle"]
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("holders"), "shingle")
    )
    max_match_size = F.floor(
        max_overlap * (100.0 + config.percent) / config.percent
    ) - F.col("size")
    min_match_size = F.greatest("smallest", config.percent * F.col("size") / 100)
    return (
        shared_df.withColumn("reach", max_match_size)
        .where(F.col("reach") >= min_match_size)
        .drop("holders", "smallest")
    )


def _find_shared_prefixes(prefixes_df: DataFrame) -> DataFrame:
    """Keep prefix shingles that occur in multiple groups. ``leads`` flags the rows of each shingle's most frequent group."""
    group_counts_df = prefixes_df.groupBy("shingle", "group").count()
    top_group = F.max(F.struct("count", "group"))["group"].alias("leader")
    top_groups_df = (
        group_counts_df.groupBy("shingle")
        .agg(top_group, F.count("*").alias("groups"))
        .where(F.col("groups") > 1)
    )
    is_top_group = (F.col("group") == F.col("leader")).alias("leads")
    return look_up(prefixes_df, top_groups_df, ["shingle"]).select(
        *prefixes_df.columns, is_top_group
    )


def _find_candidate_blocks(prefixes_df: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with every ``other_block`` that may contain a match. True matches appear in both directions.

    A shingle's most frequent group is not joined to its own blocks, which avoids a self-join on a very large group.
    """
    block_stats_df = prefixes_df.groupBy(
        "shingle", "leads", F.col("block").alias("other_block")
    ).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.when(F.min("group") == F.max("group"), F.min("group")).alias("only_group"),
    )
    block_lookup_df = block_stats_df.withColumn(
        "leads", F.explode(F.array_distinct(F.array(F.lit(False), ~F.col("leads"))))
    )
    passes_size_filter = (F.col("least_size") <= F.col("reach")) & (
        F.col("size") <= F.col("most_reach")
    )
    has_other_groups = ~F.col("only_group").eqNullSafe(F.col("group"))
    candidates_df = look_up(prefixes_df, block_lookup_df, ["shingle", "leads"]).where(
        passes_size_filter & has_other_groups
    )
    return candidates_df.select("doc_id", "other_block").distinct()


def _intersection_sizes(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return the matrix of shared shingle counts between each left set and each right set."""
    shingles = [pc.list_flatten(side["shingles"]).to_numpy() for side in (left, right)]
    common = pa.array(np.intersect1d(*shingles))
    coordinates = []
    for side, side_shingles in zip((left, right), shingles):
        columns = pc.index_in(side_shingles, value_set=common).fill_null(-1).to_numpy()
        coordinates.append(
            (
                pc.list_parent_indices(side["shingles"].combine_chunks()).to_numpy(),
                columns,
            )
        )

    def build_incidence_matrix(
        row_count: int, rows: np.ndarray, columns: np.ndarray, offset: int
    ) -> np.ndarray:
        matrix = np.zeros(
            (row_count, min(_MATRIX_COLUMNS, len(common) - offset)), np.float32
        )
        in_range = (columns >= offset) & (columns < offset + _MATRIX_COLUMNS)
        matrix[rows[in_range], columns[in_range] - offset] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for offset in range(0, len(common), _MATRIX_COLUMNS):
        product = (
            build_incidence_matrix(len(left), *coordinates[0], offset)
            @ build_incidence_matrix(len(right), *coordinates[1], offset).T
        )
        overlaps += product.astype(np.int64)
    return overlaps


def _find_tile_links(tile: pa.Table, config: MinHashConfig) -> pa.Table:
    """Return edges connecting the groups of all similar pairs across a tile's two blocks, which may be the same block."""
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    sizes = left["size"].to_numpy()[:, None], right["size"].to_numpy()
    rows, columns = np.nonzero(config.holds(_intersection_sizes(left, right), *sizes))
    edges = pa.table(
        {"node": left["group"].take(rows), "neighbour": right["group"].take(columns)}
    )
    return pa.Table.from_pandas(
        link_to_component_min(edges.to_pandas()), edges.schema, preserve_index=False
    )


def find_links_between_groups(
    sets_df: DataFrame, config: MinHashConfig, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return edges that connect, directly or transitively, any two groups containing similar sets.

    ``sets_df`` is scanned several times. It must have ``doc_id``, ``group``, ``shingles``, their ``size``, and an
    ``anchor`` shared by documents that are likely to be similar. Anchors affect performance only, not the result.
    """
    prefixes_df = materialize(
        _find_shared_prefixes(materialize(_get_prefix_shingles(sets_df, config)))
    )
    if prefixes_df.isEmpty():
        return prefixes_df.select("doc_id", "group")
    candidates_df = materialize(
        sets_df.drop("shingles").join(prefixes_df.select("doc_id").distinct(), "doc_id")
    )
    padded_size = F.greatest("size", F.lit(_MIN_BLOCK_CAPACITY))
    offsets_df = with_exclusive_cumsum(
        candidates_df, [], ["anchor", "group", "doc_id"], padded_size, "before"
    )
    blocks_df = materialize(
        offsets_df.select(
            "doc_id", F.floor(F.col("before") / block_shingles).alias("block")
        )
    )

    replicated_df = sets_df.join(blocks_df, "doc_id").join(
        _find_candidate_blocks(prefixes_df.join(blocks_df, "doc_id")), "doc_id"
    )
    tile_keys = {
        "low": F.least("block", "other_block"),
        "high": F.greatest("block", "other_block"),
    }
    tiles_df = replicated_df.withColumns(tile_keys).select(
        *tile_keys, "block", "group", "size", "shingles"
    )
    by_tile = repartition_across_cluster(tiles_df, "low", "high").groupBy("low", "high")
    return materialize(
        by_tile.applyInArrow(
            lambda tile: _find_tile_links(tile, config), "node BIGINT, neighbour BIGINT"
        )
    )
