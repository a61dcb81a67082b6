"""Resampling the sources of a corpus to target mixture weights.

A source whose target exceeds its size is upsampled in full epochs. The remainder of the target is a
weighted sample without replacement (Efraimidis and Spirakis, 2006): each document draws an exponential
key divided by its quality, and the documents with the smallest keys fill the budget.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    uniform,
    text_or_empty,
)
from timepoint.llm.frames import with_shuffle_hash_hint, with_exclusive_cumsum
from timepoint.sources.scratch import materialize

MAX_EPOCHS = 3
MIN_QUALITY = 1e-6

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key ``None`` matches documents with a null source."""
    weight_cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = F.coalesce(*weight_cases, F.lit(float(default_weight)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the weights in ``cycle`` round-robin to the sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_exclusive_cumsum(sources, [], ["source_key"], F.lit(1), "rank")
        weights = F.array(*(F.lit(float(weight)) for weight in cycle))
        return ranked.withColumn("weight", weights[F.col("rank") % len(cycle)]).drop(
            "rank"
        )

    return assign_weights


def prose_quality() -> Column:
    """Return a score that is near 1 for prose and falls steeply with the fraction of capitals, digits and symbols."""
    non_prose_count = count_matches(text_or_empty(), r"[^a-z\s.,\p{Ll}\p{Lo}\p{M}]")
    return F.pow(1 - F.try_divide(non_prose_count, F.length(text_or_empty())), 4)


def _with_target_sizes(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by splitting the word budget by weight and redistributing any excess over a source's capacity."""
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    [budget] = sources.agg(F.zeroifnull(F.sum("source_size")) * share).first()
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= capacity
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, capacity)
            )
        words_per_weight = next_words_per_weight


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    quality: Column | None = None,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute a deterministic number of copies per document for a mix of ``share`` times the corpus size.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    ``copies`` and the words ``taken``. No document is truncated or sampled more than ``max_epochs``
    times, and each source is within half a document of its target. ``quality`` defaults to
    ``prose_quality``; documents with a null or non-positive quality are sampled last.

    A null source is treated as a separate source. Texts without words are never sampled. Rows sharing
    an id count as one document, and rows with a null id are excluded. Sampling key ties are broken by id.
    """
    quality = F.nanvl(
        (prose_quality() if quality is None else quality).cast("double"), F.lit(0.0)
    )
    doc_attributes = F.struct(
        count_matches(text_or_empty(), WORD_PATTERN).alias("size"),
        F.col("source").alias("source"),
        (
            -F.log(uniform(F.lit(seed), "doc_id"))
            / F.greatest(quality, F.lit(MIN_QUALITY))
        ).alias("draw"),
    )
    docs_with_id = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", doc_attributes.alias("facts")
    )
    unique_docs = (
        docs_with_id.groupBy("doc_id")
        .agg(F.max("facts").alias("facts"))
        .select("doc_id", "facts.*")
    )
    null_safe_key = F.coalesce(F.concat(F.lit("named "), "source"), F.lit("unnamed"))
    keyed_docs = materialize(unique_docs.withColumn("source_key", null_safe_key))

    sources = materialize(
        keyed_docs.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
    )
    targets = _with_target_sizes(
        materialize(weighting(sources)), float(share), max_epochs
    )
    with_offsets = with_exclusive_cumsum(
        keyed_docs, ["source_key"], ["draw", "doc_id"], F.col("size"), "words_before"
    )
    with_targets = with_offsets.join(
        targets.select("source_key", "source_size", "target"), "source_key"
    )

    full_epochs = F.floor(F.col("target") / F.col("source_size"))
    in_partial_epoch = F.col("words_before") + F.col("size") / 2 <= F.col(
        "target"
    ) - full_epochs * F.col("source_size")
    copies = F.when(
        F.col("size") > 0, full_epochs + in_partial_epoch.cast("int")
    ).otherwise(0)
    plan = with_targets.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )
    return plan.withColumn("taken", F.col("copies") * F.col("size"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` according to its ``copies`` in the plan. No columns are added."""
    sampled_ids = plan.select(
        F.explode(F.array_repeat("doc_id", F.col("copies").cast("int"))).alias("doc_id")
    )
    return docs.join(with_shuffle_hash_hint(sampled_ids), "doc_id")
