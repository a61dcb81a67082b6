"""Queries that run each operator with production settings on a directory of tables and return one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.llm.exact_dedup import DigestIndex
from timepoint.llm.expressions import text_or_empty
from timepoint.llm.language_id import fit_language_model, identify_languages
from timepoint.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from timepoint.llm.mixing import plan_mix, cyclic_weights
from timepoint.llm.near_dedup import find_near_duplicate_groups
from timepoint.llm.pieces import encode_pieces
from timepoint.llm.quality import BASE_RULES, evaluate_quality
from timepoint.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, find_secrets
from timepoint.llm.shards import read_vocabulary
from timepoint.llm.sketches import MinHashConfig
from timepoint.llm.token_store import read_token_store, write_token_store
from timepoint.llm.warc import read_archives, resolve_revisits, write_archives
from timepoint.sources import files
from timepoint.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 1
PIECE_MODEL = "piece_bpe_32k.model"

# A table of up to this size may be a single row group, which only one task can scan.
_ROW_GROUP_BYTES = 128 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning it if it is small and has too few files to use every core."""
    path = f"{data_dir}/{table_name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    needs_repartition = (
        len(df.inputFiles()) < parallelism
        and files.get_size_bytes(spark, path) <= _ROW_GROUP_BYTES
    )
    return df.repartition(parallelism) if needs_repartition else df


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the pattern-matched spans, and all spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a digest of the remaining text."""
    docs = read_corpus(spark, data_dir)
    cleaned_df = apply_bitmaps(docs, build_keep_bitmaps(docs), with_counts=True)
    return cleaned_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir), MinHashConfig(shingle_words=2)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are ``held_out`` of training to measure accuracy."""
    docs = read_corpus(spark, data_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids, then read them back and return their offset, count and checksum."""
    store_dir = out_dir or new_scratch_path(spark, "tokens")
    tokenizer = read_vocabulary(spark, WORD_TOKENIZER, tokenizer_dir)
    write_token_store(read_corpus(spark, data_dir), store_dir, tokenizer, END_ID)
    n_tokens = (F.length("ids") / 4).cast("bigint").alias("n_tokens")
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def web_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files, storing duplicate payloads as revisit records, then read the records back."""
    archive_dir = out_dir or new_scratch_path(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    records_df = resolve_revisits(read_archives(spark, archive_dir))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails a base rule, and whether it passes the cascade."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = evaluate_quality(read_corpus(spark, data_dir), report=metric_names)
    base_failed = F.greatest(*(rule.rejects(evaluated_df) for rule in BASE_RULES))
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a weighted source mix the same size as the corpus."""
    plan_df = plan_mix(read_corpus(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def exact_dedup(
    spark: SparkSession, data_dir: str, index_dir: str | None = None, num_loads: int = 2
) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates. An index in ``index_dir`` persists across runs."""
    with DigestIndex(spark, index_dir or new_scratch_path(spark, "digests")) as index:
        result_df = index.add(read_corpus(spark, data_dir), num_loads)
    return result_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's piece ids under BPE-dropout and whether they decode to the original text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    encoded_df = encode_pieces(docs, read_vocabulary(spark, PIECE_MODEL, tokenizer_dir))
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        "lossless",
    )
