"""Near-duplicate detection using MinHash LSH with exact verification.

A single duplicate group may be a third of the corpus, so all-pairs comparison within a bucket is avoided:

1. Documents with identical shingle sets are collapsed into one representative.
2. The remaining documents are assigned to LSH buckets by the bands of their sketches.
3. Each document is verified against the centres (most representative members) of its buckets, which
   connects nearly all of a group with two comparisons per document.
4. Documents in buckets that still contain several groups go through an exact similarity search
   (``set_links``), so no link within a bucket is missed.

Every link is verified on the full sets of 64-bit shingle hashes, which are materialized only for
documents that share buckets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.llm.frames import with_shuffle_hash_hint
from timepoint.llm.set_links import BLOCK_SHINGLES, find_links_between_groups
from timepoint.llm.sketches import MinHashConfig, shingle_documents, sketch_documents
from timepoint.operators.graph import connected_components
from timepoint.operators.ordering import top_n_rows_per_key
from timepoint.operators.spreading import look_up
from timepoint.sources.scratch import materialize

_MAX_CANDIDATE_CENTRES = 2


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Add ``group``, the lowest id with an identical shingle set. Empty sets are not grouped."""
    by_digest = sketches.filter(F.col("size") > 0).groupBy("digest")
    duplicate_sets = by_digest.agg(
        F.min("doc_id").alias("group"), F.count("*").alias("copies")
    ).filter(F.col("copies") > 1)
    joined = look_up(sketches, duplicate_sets.drop("copies"), ["digest"], "left")
    return joined.withColumn("group", F.coalesce("group", "doc_id"))


def _deduplicate_rows(df: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Drop duplicate rows, which would fan out in joins on id. Only rows in ``duplicate_ids`` are compared."""
    if duplicate_ids.isEmpty():
        return df
    unique_rows, duplicate_rows = (
        df.join(duplicate_ids, "doc_id", how) for how in ("left_anti", "left_semi")
    )
    return materialize(unique_rows.union(duplicate_rows.distinct()))


def _get_bucket_members(representatives: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the shared buckets of each document that has at least ``min_bands`` of them.

    ``company`` is the total size of the document's shared buckets.
    """
    assignments = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    collisions = look_up(
        assignments,
        assignments.groupBy("bucket").count().filter(F.col("count") > 1),
        ["bucket"],
    )
    doc_window = Window.partitionBy("doc_id")
    with_counts = collisions.withColumns(
        {
            "company": F.sum("count").over(doc_window),
            "bands": F.count("*").over(doc_window),
        }
    )
    return materialize(
        with_counts.filter(F.col("bands") >= config.min_bands).select(
            "doc_id", "bucket", "company"
        )
    )


def _link_to_centres(
    members: DataFrame, shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the verified links from each document to the centres with which it shares the most buckets.

    A bucket's centre is the member with the most bucket collisions overall (``company``). Among edited
    copies of a text, that is the least edited one.
    """
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("company", "doc_id"))["doc_id"].alias("centre")
    )
    non_centres = look_up(members, centres, ["bucket"]).filter(
        F.col("doc_id") != F.col("centre")
    )
    shared_bucket_counts = non_centres.groupBy("doc_id", "centre").count()
    candidates = materialize(
        top_n_rows_per_key(
            shared_bucket_counts,
            ["doc_id"],
            [F.desc("count"), "centre"],
            _MAX_CANDIDATE_CENTRES,
        )
    )
    pairs = candidates.join(shingle_sets, "doc_id").join(
        shingle_sets.toDF("centre", "others"), "centre"
    )
    intersection = F.array_intersect("shingles", "others")
    is_similar = config.holds(
        *(
            F.size(shingles).cast("bigint")
            for shingles in (intersection, "shingles", "others")
        )
    )
    return materialize(pairs.filter(is_similar).select("doc_id", "centre"))


def _relabel_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``group`` that is a node in ``components`` with its component id."""
    joined = df.join(components.withColumnRenamed("node", "group"), "group", "left")
    return joined.withColumn("group", F.coalesce("component", "group")).drop(
        "component"
    )


def _find_unresolved_documents(members: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the documents that share at least ``min_bands`` buckets with members of other groups."""
    group_bounds = members.groupBy("bucket").agg(
        F.min("group").alias("anchor"), F.max("group").alias("last")
    )
    mixed_bucket_members = look_up(
        members,
        group_bounds.filter(F.col("anchor") < F.col("last")).drop("last"),
        ["bucket"],
    )
    band_counts = mixed_bucket_members.groupBy("doc_id", "group").agg(
        F.min("anchor").alias("anchor"), F.count("*").alias("bands")
    )
    return materialize(
        band_counts.filter(F.col("bands") >= config.min_bands).drop("bands")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the connected component) and ``kept``.

    Two documents are linked if their shingle sets meet the similarity threshold. Texts without words
    are never linked, even to identical texts. Duplicate rows each get an output row, and rows with a
    null id are excluded. Rows with the same id but different texts count as one document, which can
    be linked through any of its texts.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text"
    )
    sketches = materialize(sketch_documents(texts, config))
    duplicate_ids = materialize(
        sketches.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    exact_groups = _group_identical_sets(sketches)
    representatives = exact_groups.filter(
        (F.col("doc_id") == F.col("group")) & (F.col("size") > 0)
    ).select("doc_id", "buckets")
    members = _get_bucket_members(
        _deduplicate_rows(representatives, duplicate_ids), config
    )
    candidates = texts.join(
        with_shuffle_hash_hint(members.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    shingle_sets = _deduplicate_rows(
        materialize(shingle_documents(candidates, config)), duplicate_ids
    )
    same_id_links = (
        exact_groups.select("doc_id", "group")
        .join(duplicate_ids, "doc_id", "left_semi")
        .distinct()
    )
    components = materialize(
        connected_components(
            _link_to_centres(members, shingle_sets, config).union(same_id_links)
        )
    )
    grouped = _relabel_groups(exact_groups, components)

    unresolved = _find_unresolved_documents(
        materialize(
            _relabel_groups(members.withColumn("group", F.col("doc_id")), components)
        ),
        config,
    )
    if not unresolved.isEmpty():
        unresolved_sets = materialize(
            shingle_sets.join(unresolved, "doc_id").withColumn(
                "size", F.size("shingles").cast("bigint")
            )
        )
        cross_group_links = find_links_between_groups(
            unresolved_sets, config, block_shingles
        )
        if not cross_group_links.isEmpty():
            grouped = _relabel_groups(
                grouped, materialize(connected_components(cross_group_links))
            )
    return grouped.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("group").alias("component_id"),
        (F.col("doc_id") == F.col("group")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the rows with the lowest id in each near-duplicate group. No columns are added.

    Rows without words or with a null id are always kept.
    """
    dropped_ids = materialize(
        find_near_duplicate_groups(docs, config).filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(with_shuffle_hash_hint(dropped_ids), "doc_id", "left_anti")
