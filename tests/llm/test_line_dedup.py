"""Tests for line deduplication against a brute-force reference implementation."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    has_no_python_udfs,
    with_conflicting_columns,
)
from timepoint.llm import line_dedup, queries, sql
from timepoint.llm.line_dedup import apply_bitmaps, build_keep_bitmaps

BOILERPLATE_LINE = "All rights reserved by the café on the corner"


def reference_line_dedup(texts: list[str | None]) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in enumerate(doc_lines):
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    keep_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    deduped_lines = [
        [line for line in lines if keep_ids.get(normalize(line), doc_id) == doc_id]
        for doc_id, lines in enumerate(doc_lines)
    ]
    return [
        (
            doc_id,
            None if text is None else "\n".join(retained),
            len(lines),
            len(lines) - len(retained),
        )
        for doc_id, (text, lines, retained) in enumerate(
            zip(texts, doc_lines, deduped_lines)
        )
    ]


@pytest.mark.parametrize("count", [40, 1500])
def test_matches_brute_force_with_and_without_hot_keys(spark, spread_out, count):
    rng = random.Random(count)
    common_lines = [
        BOILERPLATE_LINE,
        f"\t{BOILERPLATE_LINE.title()}\r",
        BOILERPLATE_LINE.upper(),
        f" {BOILERPLATE_LINE}",
        "😀" * 39,
        "😀" * 40,
        "",
        " " * 50,
    ]
    rare_lines = [f"{BOILERPLATE_LINE} {i}" for i in range(count // 2)]
    texts = [
        "\n".join(
            rng.choice(rng.choice([common_lines, rare_lines]))
            for _ in range(rng.randint(1, 8))
        )
        for _ in range(count)
    ]
    texts = [
        "\n".join([BOILERPLATE_LINE, "short"] * 20 * count),
        *texts,
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts)
    cleaned_df = apply_bitmaps(docs, build_keep_bitmaps(docs), with_counts=True)
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == reference_line_dedup(texts)


def test_bitmaps_are_run_length_encoded_and_duplicate_rows_count_once(spark, capsys):
    other_line = BOILERPLATE_LINE + "!"
    texts = (
        [f"a\nb\n{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\n{other_line}"] * 3
        + [f"{BOILERPLATE_LINE}\n{other_line}"] * 4
        + [f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"]
    )
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[1, 1, 1, None, 2, 3, 4, 5]),
        "n_lines",
        "keep_runs",
        "hash",
    )
    bitmaps = build_keep_bitmaps(docs)
    runs = collect_sorted_rows(bitmaps.drop("text_hash"))
    assert runs == [
        (1, 5, 2, ((0, 2), (4, 5))),
        *((doc_id, 2, 1, ((1, 2),)) for doc_id in (2, 3, 4)),
    ]
    cleaned_df = apply_bitmaps(docs, bitmaps)
    assert cleaned_df.columns == docs.columns and has_no_python_udfs(cleaned_df, capsys)
    assert collect_sorted_rows(
        cleaned_df.filter("doc_id = 1 OR doc_id IS NULL"), "doc_id", "text", "keep_runs"
    ) == [
        *[(1, f"a\nb\n{other_line}", "mine")] * 3,
        (None, texts[3], "mine"),
    ]


def test_bitmap_is_not_applied_to_different_text_with_same_id(spark):
    texts = [
        f"{BOILERPLATE_LINE}\nx",
        "first\nsecond\nthird",
        f"y\nz\n{BOILERPLATE_LINE}",
        None,
        *[BOILERPLATE_LINE] * 4,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[1, 1, 1, 1, 2, 3, 4, 5]), "text_hash"
    )
    bitmaps = build_keep_bitmaps(docs)
    cleaned_df = apply_bitmaps(docs, bitmaps, with_counts=True).filter("doc_id = 1")
    assert collect_sorted_rows(cleaned_df, "text", "n_lines", "n_dropped") == [
        (texts[1], 3, 0),
        ("x", 2, 1),
        ("y\nz", 3, 1),
        (None, 1, 0),
    ]
    assert collect_sorted_rows(
        apply_bitmaps(documents(spark, ["edited since"], ids=[2]), bitmaps), "text"
    ) == [("edited since",)]


def test_salting_splits_hot_key_into_small_groups(spark):
    id_col = F.col("id")
    occurrences = spark.range(30_000).select(
        F.when(id_col % 3 == 0, -1).otherwise(id_col).alias("hash"),
        id_col.alias("doc_id"),
        F.lit(0).alias("position"),
    )
    group_sizes = (
        line_dedup._salt_hot_keys(occurrences).groupBy("hash", "stretch").count()
    )
    assert group_sizes.agg(F.max("count")).first()[0] < 1000


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).count() == 0


def test_sample_corpus_matches_sql(spark, sample_dir, corpus_sql):
    assert_matches_sql(
        queries.line_dedup(spark, sample_dir), corpus_sql, sql.RETAINED_LINES_SQL
    )
