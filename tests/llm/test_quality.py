"""Tests for quality metrics (against a brute-force reference) and the rule cascade. Low-quality samples are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    has_no_python_udfs,
    with_conflicting_columns,
    tokenize_words,
)
from timepoint.llm import queries
from timepoint.llm.quality import (
    RULES,
    QualityRule,
    RuleProfile,
    apply_cascade,
    evaluate_quality,
    order_rules,
    profile_rules,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_metrics(text: str | None) -> tuple:
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_reference(spark):
    rng = random.Random(7)
    texts = [
        "".join(
            rng.choices(
                ["a ", "a\n", "b ", "#😀\t", " \n"], [9, 3, 4, 1, 1], k=size % 60
            )
        )
        for size in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        " ".join(random_words(0, 60_000) + random_words(0, 40_000)),
    ]
    metrics_df = apply_cascade(documents(spark, texts), [], METRIC_COLUMNS)
    assert collect_sorted_rows(metrics_df, "doc_id", *METRIC_COLUMNS) == [
        (n, *reference_metrics(text)) for n, text in enumerate(texts)
    ]


def test_each_rule_rejects_its_sample_and_kept_rows_are_order_independent(spark):
    words = random_words(1, 60)
    expected_rule_by_text = {
        " ".join(words[:20]): None,
        " ".join(words[:19]): "too_short",
        " ".join(words[:51] + words[:9]): None,
        " ".join(words[:50] + words[:9]): "repeated_passages",
        " ".join(words) + "\nmenu" * 4: "repeated_lines",
        " ".join(sorted(words * 2)): "echoes",
        " | ".join(words): "symbols",
        " ".join("".join(words)): "word_length",
        " ".join(words).upper(): "capitals",
        " ".join(map(str, range(100, 160))): "digits",
    }
    docs_df = documents(spark, list(expected_rule_by_text))
    assert [
        rule
        for _, rule in collect_sorted_rows(
            apply_cascade(docs_df, RULES), "doc_id", "rejected_by"
        )
    ] == list(expected_rule_by_text.values())
    assert collect_sorted_rows(
        apply_cascade(docs_df, RULES[::-1]).filter("kept"), "doc_id"
    ) == [(0,), (2,)]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = QualityRule(
        "trap",
        lambda metrics: F.when(metrics["n_words"] < 20, F.raise_error("reached")).cast(
            "boolean"
        ),
    )
    docs_df = documents(spark, ["short", " ".join(random_words(0, 30))]).repartition(1)
    assert collect_sorted_rows(
        apply_cascade(docs_df, [RULES[0], raising_rule]), "doc_id", "kept"
    ) == [(0, False), (1, True)]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    profiles = profile_rules(
        documents(spark, ["short"] * 3 + [" ".join(random_words(0, 30))]), RULES[1::-1]
    )
    assert [profile.rejected_share for profile in profiles] == [
        0,
        0.75,
    ] and order_rules(profiles) == list(RULES[:2])
    expensive, cheap, no_op = RULES[:3]
    assert order_rules(
        [
            RuleProfile(no_op, 0.1, 0),
            RuleProfile(expensive, 10, 0.5),
            RuleProfile(cheap, 1, 0.1),
        ]
    ) == [cheap, expensive, no_op]


def test_handles_edge_case_inputs(spark, capsys):
    docs_df = with_conflicting_columns(
        documents(spark, [None] * 3, ids=[1, 1, None]), "kept", "n_words"
    )
    result_df = evaluate_quality(docs_df, RULES[:1])
    assert collect_sorted_rows(result_df, "kept", "n_words") == [
        (False, "mine")
    ] * 3 and has_no_python_udfs(result_df, capsys)
    assert evaluate_quality(documents(spark, []), RULES[:2]).count() == 0


def test_sample_corpus_keeps_documents_labelled_good(spark, sample_dir, sample_docs):
    rows = collect_sorted_rows(queries.quality_rules(spark, sample_dir))
    assert [row[1:6] for row in rows] == [
        reference_metrics(doc["text"]) for doc in sample_docs
    ]
    assert all(
        row[6] == (row[1] < 20 or 100 * row[5] > 30 * row[1])
        and not (row[6] and row[7])
        for row in rows
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    confusion_matrix = Counter(
        (label["quality"], rows[label["doc_id"]][7])
        for label in labels
        if not rows[label["doc_id"]][6]
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
    )
