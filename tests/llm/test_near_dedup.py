"""Tests for near-duplicate detection against a brute-force reference, and for MinHash/LSH guarantees."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_words,
    with_conflicting_columns,
    tokenize_words,
)
from timepoint.llm import queries, set_links
from timepoint.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from timepoint.llm.sketches import (
    MinHashConfig,
    compute_lsh_buckets,
    compute_minhash_signatures,
)

SHINGLE_SET_SCHEMA = (
    "doc_id bigint, group bigint, anchor bigint, size bigint, shingles array<bigint>"
)


def reference_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return labels


def find_similar_pairs(sets: list[set]):
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        if (
            left
            and 0.79 < len(right) / len(left) < 1.26
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            yield a, b


def reference_near_dedup(texts: list[str | None], width: int) -> list[tuple]:
    tokenized = [tokenize_words(ascii_lower(text)) for text in texts]
    sets = [
        {
            " ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized
    ]
    labels = reference_components(len(sets), find_similar_pairs(sets))
    return [
        (doc_id, len(sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


@pytest.mark.parametrize("width", [2, 5])
def test_matches_brute_force_on_borderline_duplicates_chains_and_quotes(
    spark, spread_out, width
):
    rng = random.Random(width)
    template = random_words("template", 120)
    long_text = random_words("long", 30_000)
    edited = [
        [
            f"x{rng.random()}" if rng.random() < 0.09 / width else word
            for word in template
        ]
        for _ in range(200)
    ]
    edited = [
        words
        for words in edited
        if sum(a != b for a, b in zip(words, template)) >= 6 // width
    ]
    chain = [
        random_words("chain", 600)[start : start + 100] for start in range(0, 400, 9)
    ]
    quotes = [
        random_words("passage", 80) + random_words(seed, rng.randint(8, 40))
        for seed in range(150)
    ]
    texts = [
        " ".join(words)
        for words in [*edited, *chain, *quotes, long_text, long_text[500:]]
    ]
    texts += (
        [texts[0].upper()] * 200
        + EDGE_CASE_TEXTS * 2
        + [
            "A\tB",
            "b a",
            " ".join(random_words(1, 7 + width)),
            " ".join(random_words(1, 9 + width)),
        ]
    )
    rng.shuffle(texts)
    groups = find_near_duplicate_groups(
        documents(spark, texts), MinHashConfig(shingle_words=width), block_shingles=8000
    )
    assert collect_sorted_rows(groups) == reference_near_dedup(texts, width)


def test_exact_search_connects_all_similar_groups(spark):
    rng = random.Random(3)
    sets = [
        set(rng.sample(range(i % 7 * 4, i % 7 * 4 + 14), rng.randint(1, 13)))
        for i in range(300)
    ]
    groups = [i - i % 2 * (i < 40) for i in range(300)]
    rows = [
        (i, groups[i], i % 5, len(shingles), sorted(shingles))
        for i, shingles in enumerate(sets)
    ]
    actual = collect_sorted_rows(
        set_links.find_links_between_groups(
            create_df(spark, SHINGLE_SET_SCHEMA, rows),
            MinHashConfig(),
            block_shingles=5000,
        )
    )
    expected = [(groups[a], groups[b]) for a, b in find_similar_pairs(sets)]
    assert len(expected) > 10 and reference_components(
        300, actual
    ) == reference_components(300, expected)


def test_prefix_filter_prunes_documents_that_only_share_a_passage(spark):
    rows = [
        (i, i, 0, 100, [*range(-85, 0), *range(100 * i, 100 * i + 15)])
        for i in range(200)
    ]
    assert set_links._get_prefix_shingles(
        create_df(spark, SHINGLE_SET_SCHEMA, rows), MinHashConfig()
    ).isEmpty()


def test_large_group_is_replicated_only_to_blocks_with_other_groups(spark):
    schema = "shingle bigint, doc_id bigint, group bigint, size bigint, reach bigint, block bigint"
    rows = [(shingle, i, 0, 10, 12, i // 10) for shingle in (1, 2) for i in range(100)]
    candidate_blocks = set_links._find_candidate_blocks(
        set_links._find_shared_prefixes(
            create_df(spark, schema, [*rows, (1, 100, 100, 10, 12, 10)])
        )
    )
    assert collect_sorted_rows(candidate_blocks) == [(i, 10) for i in range(100)] + [
        (100, block) for block in range(10)
    ]


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_minhash_signatures_are_dense_and_estimate_jaccard_similarity(union):
    config, trials = MinHashConfig(), 400
    sets = list(
        np.random.default_rng(union).integers(
            2**64, size=(trials, union), dtype=np.uint64
        )
    )
    full_sigs = compute_minhash_signatures(sets, 250)
    subset_sigs = compute_minhash_signatures(
        [hashes[: union * 4 // 5] for hashes in sets], 250
    )
    estimates = (full_sigs == subset_sigs).mean(axis=1)
    assert (full_sigs >> 48).max() < 500 and (
        compute_minhash_signatures(sets[:1], 250) == full_sigs[:1]
    ).all()
    assert estimates.mean() == pytest.approx(
        0.8, abs=0.005
    ) and estimates.std() < 1.1 * math.sqrt(0.16 / 250)
    shared_bands = (
        compute_lsh_buckets(full_sigs, config.bands)
        == compute_lsh_buckets(subset_sigs, config.bands)
    ).sum(axis=1)
    assert shared_bands.min() > config.min_bands


def test_drop_near_duplicates_preserves_columns_and_handles_edge_cases(spark):
    text = " ".join(random_words(0, 50))
    texts = [text, text, text + " more", text + " more", text, None, None]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[-1, -1, 2, 2, None, 3, 4]), "kept", "size", "group"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (-1, -1, 3, 4, None)
    ]


def test_rows_with_same_id_merge_their_components(spark):
    text_a, text_b, text_c = (" ".join(random_words(seed, 50)) for seed in range(3))
    docs = documents(
        spark,
        [text_a, text_a, text_b, text_b, text_b + " more", text_c],
        ids=[1, 5, 5, 7, 8, 9],
    )
    groups = collect_sorted_rows(
        find_near_duplicate_groups(docs), "doc_id", "component_id"
    )
    assert groups == [(1, 1), (5, 1), (5, 1), (7, 1), (8, 1), (9, 9)]


def test_many_duplicate_rows_do_not_cause_join_explosion(spark):
    text = " ".join(random_words(0, 50))
    docs = documents(spark, [text, text + " more"]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20_000)))
    )
    groups = find_near_duplicate_groups(docs).groupBy("doc_id", "component_id").count()
    assert collect_sorted_rows(groups) == [(0, 0, 20_000), (1, 0, 20_000)]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_docs):
    assert collect_sorted_rows(
        queries.near_dedup(spark, sample_dir)
    ) == reference_near_dedup([doc["text"] for doc in sample_docs], 2)
