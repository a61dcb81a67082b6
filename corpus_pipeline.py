"""Pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is materialized
as Parquet before the next begins, so a lost executor only forces part of one stage to be recomputed. All stages
but the last preserve their input columns. See each operator's docstring for how it handles nulls, empty
texts and duplicate rows; every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timepoint.llm.language_id import fit_language_model, filter_identified_languages
from timepoint.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from timepoint.llm.mixing import apply_mix, plan_mix, cyclic_weights
from timepoint.llm.near_dedup import drop_near_duplicates
from timepoint.llm.pieces import encode_pieces
from timepoint.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, read_corpus
from timepoint.llm.shards import read_vocabulary
from timepoint.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus's labelled languages."""
    return filter_identified_languages(docs, fit_language_model(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars``."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with token ids. Each ``epoch`` of an upsampled document is segmented differently."""
    docs_with_epoch = docs.withColumn(
        "epoch", F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    encoded = encode_pieces(
        docs_with_epoch,
        read_vocabulary(spark, PIECE_MODEL),
        key=F.struct("doc_id", "epoch"),
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
