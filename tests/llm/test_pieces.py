"""Tests for subword encoding: parity with ``sentencepiece`` and lossless round trips."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.builders import create_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from timepoint.llm import queries
from timepoint.llm.pieces import Vocabulary, encode_pieces, make_piece_decoder
from timepoint.llm.shards import read_vocabulary

TEXTS_STRATEGY = st.lists(st.text() | st.text(" \n\ra=-eht▁<s>"), max_size=6)


@pytest.fixture(scope="module")
def model(spark) -> bytes:
    return read_vocabulary(spark, queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model) -> Vocabulary:
    return Vocabulary(model)


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def encode(vocabulary: Vocabulary, texts: list[str], dropout: float) -> list[list[int]]:
    return vocabulary.encode(texts, np.arange(len(texts)), dropout).to_pylist()


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY, st.sampled_from([0, 0.1, 0.6, 1]))
def test_every_segmentation_decodes_to_original_text(
    vocabulary, library, texts, dropout
):
    encoded = vocabulary.encode(texts, np.arange(len(texts)), dropout)
    assert (
        vocabulary.decode(encoded)
        == [library.decode(ids) for ids in encoded.to_pylist()]
        == texts
    )


@pytest.mark.parametrize("part_characters", [10, 100_000])
def test_ids_match_sentencepiece_without_dropout(
    vocabulary, library, sample_docs, monkeypatch, part_characters
):
    monkeypatch.setattr("timepoint.llm.pieces._PART_CHARACTERS", part_characters)
    texts = (
        [doc["text"] for doc in sample_docs[:200]]
        + EDGE_CASE_TEXTS[1:]
        + [" " * 500 + "a", "".join(random_words(0, 300))]
    )
    assert encode(vocabulary, texts, 0) == library.encode(texts)


def test_dropout_token_count_matches_sentencepiece_sampling(
    vocabulary, library, sample_docs
):
    texts = [doc["text"] for doc in sample_docs[:200]]
    sampled_ids = library.encode(texts, enable_sampling=True, alpha=0.1, nbest_size=-1)
    assert sum(map(len, encode(vocabulary, texts, 0.1))) == pytest.approx(
        sum(map(len, sampled_ids)), rel=0.005
    )


@pytest.mark.parametrize("dropout", [0, 0.3, 1])
def test_heap_and_vectorized_merges_agree(vocabulary, monkeypatch, dropout):
    texts = [
        " ".join(random_words(1, 200)),
        "theretherethe" * 9,
        "-" * 300 + "\n" + " " * 300 + "end",
        *EDGE_CASE_TEXTS[1:],
    ]
    monkeypatch.setattr("timepoint.llm.pieces._LOCKSTEP_CHARACTERS", 10_000)
    vectorized_ids = encode(vocabulary, texts, dropout)
    monkeypatch.setattr("timepoint.llm.pieces._LOCKSTEP_CHARACTERS", 0)
    assert encode(vocabulary, texts, dropout) == vectorized_ids


def test_long_unsplittable_runs_match_sentencepiece(vocabulary, library):
    texts = ["a" * 150_000 + " then words", ("=" * 200 + "\n") * 400, " " * 70_000]
    assert encode(vocabulary, texts, 0) == library.encode(texts)
    assert library.decode(encode(vocabulary, texts, 0.1)) == texts


def test_segmentation_is_deterministic_given_key_and_seed(spark, model):
    docs = documents(spark, [" ".join(random_words(2, 100))] * 20)
    baseline = collect_sorted_rows(
        encode_pieces(docs.coalesce(1), model), "doc_id", "token_ids"
    )
    assert len({ids for _, ids in baseline}) == 20
    assert (
        collect_sorted_rows(
            encode_pieces(docs.repartition(7), model), "doc_id", "token_ids"
        )
        == baseline
    )
    assert not set(
        collect_sorted_rows(encode_pieces(docs, model, seed=1), "doc_id", "token_ids")
    ) & set(baseline)


def test_edge_case_rows_round_trip_through_spark(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(3, 100_000)),
        "twice ▁",
        "twice ▁",
        "no id",
    ]
    ids = [*range(len(texts) - 3), 50, 50, None]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, texts, ids), "key", "token_ids"),
        model,
    )
    decode = make_piece_decoder(spark, model)
    decoded = collect_sorted_rows(
        encoded_df.select("doc_id", decode("token_ids"), "lossless", "key")
    )
    assert decoded == [
        (doc_id, text or "", True, "mine") for doc_id, text in zip(ids, texts)
    ]
    malformed_ids_df = create_df(
        spark, "ids array<int>", [(None,), ([1, None, 2],), ([258],)]
    )
    assert collect_sorted_rows(malformed_ids_df.select(decode("ids"))) == [
        ("",),
        ("�",),
        (None,),
    ]
    assert encode_pieces(documents(spark, []), model).count() == 0


def test_sample_corpus_round_trips(spark, sample_dir, sample_docs, library):
    rows = collect_sorted_rows(queries.piece_encoding(spark, sample_dir))
    assert [library.decode(list(ids)) for _, _, ids, _ in rows] == [
        doc["text"] for doc in sample_docs
    ]
    assert all(n_tokens == len(ids) and lossless for _, n_tokens, ids, lossless in rows)
