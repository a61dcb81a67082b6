"""Tests for source mixing: exact per-source targets and sampling invariants."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    has_no_python_udfs,
    with_conflicting_columns,
    tokenize_words,
)
from timepoint.llm import queries
from timepoint.llm.frames import with_exclusive_cumsum
from timepoint.llm.mixing import apply_mix, named_weights, plan_mix, cyclic_weights

OUTPUT_COLUMNS = ("doc_id", "size", "source_size", "target", "taken")


def expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        if not (
            over_cap := [
                source
                for source in weights
                if weights[source] * words_per_weight > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets |= {
            source: 3 * sizes[source] for source in over_cap if weights.pop(source)
        }


def assert_mix_invariants(rows: list[tuple], texts: list, sources: list) -> None:
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row, text, source in zip(rows, texts, sources, strict=True):
        assert row[1] == len(tokenize_words(text))
        sizes[source] += row[1]
        rows_by_source[source].append(row)
    for source, target in expected_targets(sizes).items():
        _, doc_sizes, source_sizes, targets, sampled_sizes = zip(
            *rows_by_source[source]
        )
        assert set(source_sizes) == {sizes[source]} and list(set(targets)) == [
            pytest.approx(float(target))
        ]
        assert abs(sum(sampled_sizes) - target) <= max(doc_sizes) / 2
        copies = {
            sampled_size / size
            for sampled_size, size in zip(sampled_sizes, doc_sizes)
            if size
        } or {0}
        assert copies <= {0, 1, 2, 3} and max(copies) - min(copies) <= 1


def test_plan_handles_skewed_sources_and_edge_case_texts(spark, spread_out):
    counts = {"big": 2000, "": 30, "a": 200, "Z": 130, "￿": 3, "😀": 400, None: 150}
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = (
        ["word " * (i % 17) for i in range(len(sources))]
        + EDGE_CASE_TEXTS
        + ["w " * 5000]
    )
    sources += ["no words"] * 3 + ["a"] * (len(EDGE_CASE_TEXTS) - 3) + ["big"]
    docs = documents(spark, texts, sources=sources)
    weights = cyclic_weights([1, 2, 3])
    rows = collect_sorted_rows(plan_mix(docs, weights), *OUTPUT_COLUMNS)
    assert_mix_invariants(rows, texts, sources)
    assert (
        collect_sorted_rows(plan_mix(docs.repartition(5), weights), *OUTPUT_COLUMNS)
        == rows
    )


def test_sampling_is_weighted_by_quality(spark):
    docs = documents(spark, ["word"] * 6000, sources=["only"] * 6000)
    quality = F.when(F.col("doc_id") < 2000, 3).when(F.col("doc_id") < 4000, 1)
    plan = plan_mix(docs, named_weights({"only": 1}), quality, share=2750 / 6000)
    tier_counts = Counter(
        doc_id // 2000
        for (doc_id,) in collect_sorted_rows(plan.filter("copies = 1"), "doc_id")
    )
    # With exponential sampling keys, a cutoff that drops 1/2 of the quality-1 documents drops 1/8 of the quality-3 ones.
    assert [tier_counts[0], tier_counts[1], tier_counts[2]] == [
        pytest.approx(1750, abs=50),
        pytest.approx(1000, abs=50),
        0,
    ]


def test_apply_mix_repeats_and_drops_rows(spark, capsys):
    docs = documents(
        spark, ["a b"] * 5, ids=[1, 1, 2, 3, None], sources=[None, None, "x", "x", "x"]
    )
    docs = with_conflicting_columns(docs, "copies", "size", "weight")
    mixed_df = apply_mix(docs, plan_mix(docs, named_weights({None: 1})))
    assert mixed_df.columns == docs.columns and has_no_python_udfs(mixed_df, capsys)
    assert collect_sorted_rows(mixed_df, "doc_id", "copies") == [(1, "mine")] * 6


def test_handles_empty_input(spark):
    assert plan_mix(documents(spark, []), cyclic_weights([1])).count() == 0


def test_exclusive_cumsum_matches_window_function(spark, spread_out):
    df = spark.range(3000).select("id", F.least(F.col("id") % 9, F.lit(3)).alias("key"))
    expected_cumsum = F.sum("id").over(Window.partitionBy("key").orderBy("id")) - F.col(
        "id"
    )
    assert_rows_equal(
        with_exclusive_cumsum(df, ["key"], ["id"], F.col("id"), "before"),
        df.withColumn("before", expected_cumsum),
    )


def test_sample_corpus_satisfies_mix_invariants(spark, sample_dir, sample_docs):
    rows = collect_sorted_rows(queries.source_mix(spark, sample_dir), *OUTPUT_COLUMNS)
    assert_mix_invariants(
        rows,
        [doc["text"] for doc in sample_docs],
        [doc["source"] for doc in sample_docs],
    )
