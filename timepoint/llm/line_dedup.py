"""Line-level deduplication: long boilerplate lines shared by many documents are kept in only one.

Duplicates are found without shuffling any text. Each long line is reduced to a 128-bit hash with its
document and position. These rows are range-partitioned by hash and sorted by descending document id,
then position, so a single pass over a hash sees the occurrence to keep first. The result is a
run-length encoded bitmap per document, which can be stored and applied to the text at read time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.llm.expressions import (
    WHITE_SPACE,
    ascii_lower,
    let,
    index_range,
    uniform,
    text_or_empty,
)
from timepoint.llm.frames import with_shuffle_hash_hint, get_column
from timepoint.operators.spreading import get_parallelism
from timepoint.sources.scratch import materialize

MIN_LENGTH = 40
MIN_DOCUMENTS = 5

# A hash is a hot key if it would fill a quarter of a task. The sampling rate is chosen so that this
# corresponds to about this many sampled lines.
_HOT_KEY_SAMPLE_THRESHOLD = 100

# Columns identifying the text that a line or bitmap belongs to.
_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_lines")


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _explode_line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    split_docs = docs_with_id.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _split_lines().alias("lines")
    )
    lines = split_docs.withColumn("n_lines", F.size("lines")).select(
        *_DOCUMENT_COLUMNS, F.posexplode_outer("lines").alias("position", "line")
    )
    long_lines = lines.withColumn("key", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("key") >= min_length
    )
    return long_lines.select(
        F.unhex(F.md5(ascii_lower(F.col("key")))).alias("hash"),
        *_DOCUMENT_COLUMNS,
        "position"
    )


def _salt_hot_keys(occurrences: DataFrame) -> DataFrame:
    """Add the salt column ``stretch``, which splits hot hashes by document and is null for all other hashes.

    Sampling affects only the partitioning, not the result. The number of hot keys is capped at the number of salts.
    """
    num_salts = 4 * get_parallelism(occurrences.sparkSession)
    sample_fraction = (
        _HOT_KEY_SAMPLE_THRESHOLD * num_salts / max(occurrences.count(), 1)
    )
    sample_counts = (
        occurrences.filter(uniform("doc_id", "position") < sample_fraction)
        .groupBy("hash")
        .count()
    )
    hot_keys = (
        sample_counts.filter(F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
        .orderBy(F.desc("count"), "hash")
        .limit(num_salts)
    )
    salt = F.when(
        F.col("count").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.lit(num_salts))
    )
    return (
        occurrences.join(F.broadcast(hot_keys), "hash", "left")
        .withColumn("stretch", salt)
        .drop("count")
    )


def _find_duplicate_lines(occurrences: DataFrame, min_documents: int) -> DataFrame:
    """Return the occurrences of lines found in at least ``min_documents`` documents, except in the highest id."""
    ordered_window = Window.partitionBy("hash", "stretch").orderBy(
        F.desc("doc_id"), "position"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    annotated = (
        _salt_hot_keys(occurrences)
        .repartitionByRange("hash", "stretch")
        .withColumn("keeper", F.first("doc_id").over(ordered_window))
        .withColumn(
            "is_first",
            ~F.lag("doc_id").over(ordered_window).eqNullSafe(F.col("doc_id")),
        )
        .withColumn("documents", F.count_if("is_first").over(full_window))
    )
    is_salted = F.col("stretch").isNotNull()
    candidates = materialize(
        annotated.filter(is_salted | (F.col("documents") >= min_documents))
    )
    hot_key_groups = candidates.filter(is_salted).groupBy("hash")
    hot_key_totals = hot_key_groups.agg(
        F.max("keeper").alias("top"), F.count_if("is_first").alias("all")
    )
    is_dropped = (F.coalesce("all", "documents") >= min_documents) & (
        F.col("doc_id") != F.coalesce("top", "keeper")
    )
    return candidates.join(F.broadcast(hot_key_totals), "hash", "left").filter(
        is_dropped
    )


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return bitmaps of the lines to keep: ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep_runs``.

    Texts are split on line feeds, and lines are compared after trimming whitespace and lowercasing A-Z.
    A line of at least ``min_length`` code points that appears in at least ``min_documents`` documents
    is dropped from all but the one with the highest id, which keeps every occurrence.

    ``keep_runs`` lists the bitmap's runs of ones by ``start`` and exclusive ``end``. Documents with no
    dropped lines are omitted. Rows sharing an id count as one document, but each distinct text gets its
    own bitmap. Rows with a null id are not counted and have no lines dropped.
    """
    dropped_lines = _find_duplicate_lines(
        materialize(_explode_line_hashes(docs, min_length)), min_documents
    )
    dropped_positions = dropped_lines.groupBy(*_DOCUMENT_COLUMNS).agg(
        F.collect_set("position").alias("zeros")
    )

    def build_runs(boundaries: Column) -> Column:
        def build_run(i: Column) -> Column:
            return F.struct(
                (boundaries[i - 1] + 1).alias("start"), boundaries[i].alias("end")
            )

        return F.filter(
            F.transform(index_range(1, F.size(boundaries)), build_run),
            lambda run: run["start"] < run["end"],
        )

    keep_runs = let(
        F.concat(F.array(F.lit(-1)), F.sort_array("zeros"), F.array("n_lines")),
        build_runs,
    )
    return materialize(
        dropped_positions.select(
            *_DOCUMENT_COLUMNS,
            F.size("zeros").alias("n_dropped"),
            keep_runs.alias("keep_runs")
        )
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, with_counts: bool = False
) -> DataFrame:
    """Remove the dropped lines from ``text``, optionally adding the original ``n_lines`` and ``n_dropped``.

    A text with no dropped lines is unchanged, including null, which counts as one line. A text with all
    lines dropped becomes empty. Bitmaps are matched on id and text hash, so a text edited since its
    bitmap was built is left unchanged.
    """

    def join_kept_lines(lines: Column) -> Column:
        kept_positions = F.flatten(
            F.transform(
                bitmaps["keep_runs"], lambda run: index_range(run["start"], run["end"])
            )
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: F.get(lines, position)), "\n"
        )

    cleaned_text = F.when(bitmaps["keep_runs"].isNull(), F.col("text")).otherwise(
        let(_split_lines(), join_kept_lines)
    )
    updated_columns = {"text": cleaned_text}
    if with_counts:
        updated_columns["n_lines"] = F.coalesce(
            bitmaps["n_lines"], F.size(_split_lines())
        ).cast("bigint")
        updated_columns["n_dropped"] = F.coalesce(bitmaps["n_dropped"], F.lit(0)).cast(
            "bigint"
        )
        docs = docs.drop("n_lines", "n_dropped")
    columns = {name: get_column(docs, name) for name in docs.columns} | updated_columns
    join_condition = (docs["doc_id"] == bitmaps["doc_id"]) & (
        F.xxhash64(docs["text"]) == bitmaps["text_hash"]
    )
    joined = docs.join(with_shuffle_hash_hint(bitmaps), join_condition, "left")
    return joined.select(*(column.alias(name) for name, column in columns.items()))
