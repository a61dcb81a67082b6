"""Tests for exact deduplication with the persistent digest index."""

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    with_conflicting_columns,
)
from timepoint.llm import queries, sql
from timepoint.llm.exact_dedup import DigestIndex, compute_text_digests

OUTPUT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_incremental_loads_match_brute_force_on_edge_cases(spark, tmp_path, spread_out):
    texts = [
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        "k",
        "K",
        "K",
        "a ",
        "Z" * 2_000_000,
        "z" * 2_000_000,
        *["A", "a"] * 500,
    ]
    ids = [-(2**63), *range(len(texts) - 2), 2**63 - 1]
    groups = {}
    for doc_id, text in zip(ids, texts):
        groups.setdefault(ascii_lower(text), []).append(doc_id)
    expected = sorted(
        (doc_id, max(group), len(group), doc_id == max(group))
        for group in groups.values()
        for doc_id in group
    )
    with DigestIndex(spark, str(tmp_path)) as index:
        assert (
            collect_sorted_rows(
                index.add(
                    with_conflicting_columns(documents(spark, texts, ids), "digest"),
                    loads=3,
                ),
                *OUTPUT_COLUMNS,
            )
            == expected
        )


def test_index_persists_after_reopening_and_loads_are_idempotent(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    with DigestIndex(spark, path, buckets=3) as index:
        assert index.add(documents(spark, [])).count() == 0
        index.add(documents(spark, ["old"]))
    batch_df = documents(spark, ["OLD", "new", "new", "nameless"], ids=[5, 6, 6, None])
    for _ in range(2):
        with DigestIndex(spark, path, buckets=50) as index:
            rows = collect_sorted_rows(index.add(batch_df), *OUTPUT_COLUMNS)
            assert rows == [
                (5, 0, 1, False),
                (6, 6, 2, True),
                (6, 6, 2, True),
                (None, None, 1, False),
            ]
            assert index.buckets == 3
    assert collect_sorted_rows(spark.read.parquet(path), "keep_id") == [(0,), (6,)]


def test_compaction_writes_one_file_per_bucket_and_preserves_results(spark, tmp_path):
    texts = [f"text {i}" for i in range(200)]
    with DigestIndex(spark, str(tmp_path / "grown"), buckets=2) as index:
        index.add(documents(spark, texts), loads=3)
        compacted_index = index.compact_into(str(tmp_path / "compact"), buckets=4)
    assert [
        len(list(tmp_path.glob(f"{name}/*.parquet"))) for name in ("grown", "compact")
    ] == [6, 4]
    with compacted_index:
        result_df = compacted_index.add(
            documents(spark, [*texts, "new"], ids=range(200, 401))
        )
        assert collect_sorted_rows(result_df, "keep_id") == [
            (i,) for i in (*range(200), 400)
        ]


def test_anti_join_does_not_shuffle_bucketed_index(spark, tmp_path, capsys):
    with DigestIndex(spark, str(tmp_path)) as index:
        index.add(documents(spark, list("abcdef")))
        index.unseen(compute_text_digests(documents(spark, list("efgh")))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange ") == 1


def test_sample_corpus_matches_sql(spark, sample_dir, corpus_sql):
    assert_matches_sql(
        queries.exact_dedup(spark, sample_dir), corpus_sql, sql.EXACT_DUPLICATES_SQL
    )
