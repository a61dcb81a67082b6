"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
import string
from itertools import accumulate

from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    has_no_python_udfs,
    with_conflicting_columns,
)
from timepoint.llm import queries
from timepoint.llm.expressions import prefix_sums
from timepoint.llm.secret_scan import ENCODINGS, find_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
FAKE_API_KEY = "q7Zp2LxV9cRb4TmK0wHs8YdN3fJg6AeU"


def shaped_spans(text: str | None) -> list[tuple]:
    patterns = [
        ("assign", ASSIGNMENT_PATTERN, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts) -> list[list[tuple]]:
    return [
        list(spans)
        for _, spans in collect_sorted_rows(
            find_secrets(documents(spark, texts)), "doc_id", "secrets"
        )
    ]


def test_known_patterns_match_regex_reference(spark):
    fragments = [
        "token",
        "Secret",
        "API_key",
        "paſſword",
        "toKen",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "AKIA",
    ]
    fragments += ["A1B2C3D", "0123abcd", "x.y/z"]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=60)) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    texts += [
        "token=secret: abcdefghijklmnop",
        "f" * 200_000,
        "😀 0123456789abcdef " * 5000,
    ]
    spans_per_doc = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert spans_per_doc == list(map(shaped_spans, texts))
    assert {span[0] for spans in spans_per_doc for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_keys_in_every_encoding_and_ignores_ordinary_words(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices("".join(char_classes), k=40))
        for char_classes in ENCODINGS.values()
        for _ in range(100)
    ]
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "getElementsByTagNameNS",
        "MAX_CONNECTIONS_PER_HOST_2",
        "usr/local/lib/python3/site-packages",
        "annual-report-2024-final-version-3",
        "9081726354453627180912345",
        string.ascii_uppercase + string.ascii_lowercase + string.digits,
        "Ab1" * 20,
    ]
    spans_per_doc = collect_secret_spans(
        spark, [f"é {token}." for token in keys + non_secrets]
    )
    for start in range(0, len(keys), 100):
        assert (
            sum(
                any(span[1:] == (2, 42) for span in spans)
                for spans in spans_per_doc[start : start + 100]
            )
            >= 96
        )
    assert spans_per_doc[len(keys) :] == [
        shaped_spans(f"é {token}.") for token in non_secrets
    ]


def test_detection_threshold_rises_with_candidate_token_count(spark):
    long_key = "".join(
        random.Random(3).choices(string.ascii_letters + string.digits, k=64)
    )
    filler = " AbstractSingletonProxyFactoryBean" * 30
    texts = [
        FAKE_API_KEY[:20],
        FAKE_API_KEY[:20] + filler,
        long_key + filler,
        "downloads/" * 5 + FAKE_API_KEY,
        f"token={FAKE_API_KEY}",
    ]
    short_alone, short_with_filler, long_with_filler, in_path, in_assignment = (
        collect_secret_spans(spark, texts)
    )
    assert (short_alone, short_with_filler, long_with_filler) == (
        [("random", 0, 20)],
        [],
        [("random", 0, 64)],
    )
    assert (in_path, in_assignment) == ([("random", 50, 82)], [("assign", 0, 38)])


def test_handles_edge_case_inputs(spark, capsys):
    docs_df = with_conflicting_columns(
        documents(spark, [FAKE_API_KEY] * 3, ids=[1, 1, None]),
        "secrets",
        "start",
        "kind",
    )
    scanned_df = find_secrets(docs_df)
    assert (
        collect_sorted_rows(scanned_df, "secrets", "start")
        == [((("random", 0, 32),), "mine")] * 3
    )
    assert has_no_python_udfs(scanned_df, capsys)
    assert find_secrets(documents(spark, [])).count() == 0


def test_prefix_sums_across_block_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 256, 257, 700)]
    sums_df = create_df(spark, "numbers array<int>", zip(arrays)).select(
        prefix_sums(F.col("numbers"))
    )
    assert collect_sorted_rows(sums_df) == [
        (tuple(accumulate(numbers, initial=0)),) for numbers in arrays
    ]


def test_sample_corpus_matches_reference(spark, sample_dir, sample_docs):
    def build_expected_row(doc: dict) -> tuple:
        spans = shaped_spans(doc["text"])
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        serialised_spans = ",".join("%s:%d:%d" % span for span in spans)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )

    rows = collect_sorted_rows(queries.secret_scan(spark, sample_dir))
    assert [row[:5] for row in rows] == list(map(build_expected_row, sample_docs))
    assert all(
        re.search(r"\d", doc["text"]) for doc, row in zip(sample_docs, rows) if row[5]
    )
