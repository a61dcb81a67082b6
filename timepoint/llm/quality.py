"""Heuristic quality rules, applied as a cascade that short-circuits at the first failed rule.

Each rule is first profiled on a sample for runtime and rejection rate. The rules are then ordered
by rejections per second, so that expensive rules run on as few texts as possible. The order affects
the cost of a run and which rule a rejection is attributed to, but never which documents are kept.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    let,
    index_range,
    text_or_empty,
    extract_words,
)
from timepoint.llm.frames import sample_documents
from timepoint.sources.scratch import materialize

WINDOW_WORDS = 8
SAMPLE_DOCUMENTS = 1000


def _count_repeated_words(text: Column) -> Column:
    """Count the words covered by duplicate n-grams of ``WINDOW_WORDS`` words, compared by 64-bit hash."""

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = index_range(0, F.size(word_hashes) - (WINDOW_WORDS - 1))
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(word_hashes[start + offset] for offset in range(WINDOW_WORDS))
            ),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(WINDOW_WORDS))
        )

    def count_from_ngrams(ngram_hashes: Column) -> Column:
        ngrams = F.transform(
            ngram_hashes,
            lambda ngram_hash, start: F.struct(
                ngram_hash.alias("hash"), start.alias("start")
            ),
        )
        all_distinct = F.size(F.array_distinct(ngram_hashes)) == F.size(ngram_hashes)
        return F.when(all_distinct, 0).otherwise(
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )

    return let(
        let(
            F.transform(extract_words(text), lambda word: F.xxhash64(word)), hash_ngrams
        ),
        count_from_ngrams,
    )


def quality_metrics(text: Column) -> dict[str, Column]:
    """Return the metric columns available to rules, keyed by name.

    Only lines containing a word are counted. ``n_echoed_words`` counts words immediately followed by the same word.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    metrics = {
        "n_words": count_matches(text, WORD_PATTERN),
        "word_chars": F.length(text) - n_spaces - count_matches(text, r"[\x09-\x0D]"),
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_digits": count_matches(text, "[0-9]"),
        "n_echoed_words": count_matches(text, r"(?<!\S)(\S++)\s++(?=\1(?!\S))"),
        "n_lines": F.size(lines),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(text),
    }
    return {name: metric.cast("bigint") for name, metric in metrics.items()}


class QualityRule(NamedTuple):
    """A named predicate on ``quality_metrics`` that rejects a text when true. A null result does not reject."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    QualityRule("too_short", lambda metrics: metrics["n_words"] < 20),
    QualityRule(
        "repeated_passages",
        lambda metrics: 100 * metrics["n_repeat_words"] > 30 * metrics["n_words"],
    ),
)
RULES = (
    *BASE_RULES,
    QualityRule(
        "repeated_lines",
        lambda metrics: 100 * metrics["n_dup_lines"] > 40 * metrics["n_lines"],
    ),
    QualityRule(
        "echoes",
        lambda metrics: 100 * metrics["n_echoed_words"] > 40 * metrics["n_words"],
    ),
    QualityRule(
        "symbols", lambda metrics: 100 * metrics["n_symbols"] > 25 * metrics["n_words"]
    ),
    QualityRule(
        "word_length",
        lambda metrics: ~F.try_divide(
            metrics["word_chars"], metrics["n_words"]
        ).between(2, 15),
    ),
    QualityRule(
        "capitals",
        lambda metrics: 100 * metrics["n_capitals"] > 50 * metrics["word_chars"],
    ),
    QualityRule(
        "digits", lambda metrics: 100 * metrics["n_digits"] > 50 * metrics["word_chars"]
    ),
)


class RuleProfile(NamedTuple):
    """A rule's runtime and rejection rate on the sample."""

    rule: QualityRule
    seconds: float
    rejected_share: float


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> list[RuleProfile]:
    """Profile each rule separately on at most ``sample_size`` documents, subtracting the baseline scan time."""
    sample_df = materialize(
        sample_documents(docs.select("doc_id", "text"), sample_size)
    )
    metrics = quality_metrics(text_or_empty())

    def profile_predicate(predicate: Column) -> tuple[float, float]:
        flags_df = sample_df.select(predicate)
        start_time = time.perf_counter()
        rejected = [bool(flag) for (flag,) in flags_df.collect()]
        return time.perf_counter() - start_time, sum(rejected) / max(len(rejected), 1)

    results = [profile_predicate(rule.rejects(metrics)) for rule in rules]
    scan_seconds, _ = profile_predicate(text_or_empty() == "")
    return [
        RuleProfile(rule, max(elapsed - scan_seconds, elapsed / 10), rate)
        for rule, (elapsed, rate) in zip(rules, results)
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[QualityRule]:
    """Sort rules by rejections per second, descending. Ties go to the cheaper rule."""
    sorted_profiles = sorted(
        profiles,
        key=lambda profile: (
            -profile.rejected_share / profile.seconds,
            profile.seconds,
        ),
    )
    return [profile.rule for profile in sorted_profiles]


def apply_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Add ``rejected_by`` (the first rule that rejects the text), ``kept`` and the metrics listed in ``report``.

    Reported metrics are computed once for every row, the others only if a rule that needs them is reached.
    """
    metrics = quality_metrics(text_or_empty())
    metrics_df = docs.withColumns({name: metrics[name] for name in report})
    metrics |= {name: F.col(name) for name in report}
    first_failed_rule = F.coalesce(
        *(F.when(rule.rejects(metrics), rule.name) for rule in rules),
        F.lit(None).cast("string")
    )
    return metrics_df.withColumn("rejected_by", first_failed_rule).withColumn(
        "kept", F.col("rejected_by").isNull()
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Profile the rules on a sample of ``docs``, then run ``apply_cascade`` with the most cost-effective first.

    Rows are evaluated independently, so null and duplicate ids have no effect. For null or empty
    text every metric is 0, which fails the ``too_short`` rule.
    """
    return apply_cascade(
        docs, order_rules(profile_rules(docs, rules, sample_size)), report
    )
