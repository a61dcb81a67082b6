"""Tests that token stores round-trip the tokenizer's output exactly."""

import random
import shutil
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from timepoint.llm import queries
from timepoint.llm.shards import read_vocabulary
from timepoint.llm.token_ids import TokenIdEncoder
from timepoint.llm.token_store import read_token_store, write_token_store


@pytest.fixture(scope="module")
def tokenizer(spark) -> bytes:
    return read_vocabulary(spark, queries.WORD_TOKENIZER)


def reference_token_ids(
    tokenizer_json: bytes, texts: list[str | None]
) -> list[list[int]]:
    encodings = Tokenizer.from_buffer(tokenizer_json).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(spark, name, monkeypatch):
    monkeypatch.setattr("timepoint.llm.token_ids.MAX_REMEMBERED_BYTES", 100_000)
    fragments = [
        *" \n\t.,;!?'sSt7-",
        " ",
        "The",
        "LL",
        "ΟΔΟΣ",
        "İ",
        "É",
        "́",
        " ",
        "\x1c",
        "²",
        "ǅ",
        "語",
        "😀",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", ";", "क़", "K", "ʰ"]
    rng = random.Random(5)
    tokenizer_json = read_vocabulary(spark, name)
    encoder = TokenIdEncoder(tokenizer_json)
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=30)) for _ in range(500)
        ] + EDGE_CASE_TEXTS[1:]
        assert [
            np.frombuffer(token_ids, "<u2").tolist()
            for token_ids in encoder.encode(pa.array(texts))
        ] == reference_token_ids(tokenizer_json, texts)


def test_encoder_handles_any_character_at_word_boundary(tokenizer):
    texts = [f"A{chr(code_point)}. {chr(code_point)}Z!" for code_point in range(0x3000)]
    encoded = TokenIdEncoder(tokenizer).encode(pa.array(texts))
    assert [
        np.frombuffer(token_ids, "<u2").tolist() for token_ids in encoded
    ] == reference_token_ids(tokenizer, texts)


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tokenizer, tmp_path, spread_out
):
    texts = [
        "no id",
        "twice",
        "twice",
        *EDGE_CASE_TEXTS,
        " ".join(random_words(0, 50_000)),
        *(" ".join(random_words(n, 20)) for n in range(200)),
    ]
    doc_ids = [None, -5, -5, *range(len(texts) - 3)]
    docs_df = with_conflicting_columns(
        documents(spark, texts[::-1], doc_ids[::-1]), "start", "shard"
    )
    write_token_store(docs_df, str(tmp_path), tokenizer, end_id=1, shard_bytes=2000)
    expected = [[*token_ids, 1] for token_ids in reference_token_ids(tokenizer, texts)]
    offsets = accumulate(map(len, expected), initial=0)
    stored_rows = collect_sorted_rows(
        read_token_store(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    assert stored_rows == list(
        zip(
            offsets,
            doc_ids,
            (np.array(token_ids, "<u4").tobytes() for token_ids in expected),
        )
    )

    shards = sorted(tmp_path.glob("shards/*"))
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zdict").read_bytes()
    )
    concatenated = b"".join(shard.read_bytes() for shard in shards)
    stream = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        concatenated, read_across_frames=True
    )
    assert len(shards) > 10 and np.frombuffer(stream.read(), "<u2").tolist() == sum(
        expected, []
    )
    assert collect_sorted_rows(
        read_token_store(spark, str(tmp_path), F.col("doc_id") == 50),
        "start",
        "doc_id",
        "ids",
    ) == [stored_rows[53]]


def test_allows_empty_store_and_rejects_existing_store_or_mismatched_dictionary(
    spark, tokenizer, tmp_path
):
    empty_dir = tmp_path / "no rows"
    single_row_dir = tmp_path / "one row"
    write_token_store(documents(spark, []), str(empty_dir), tokenizer, end_id=1)
    write_token_store(documents(spark, ["a"]), str(single_row_dir), tokenizer, end_id=1)
    assert [
        read_token_store(spark, str(store_dir)).count()
        for store_dir in (empty_dir, single_row_dir)
    ] == [0, 1]
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, ["b"]), str(single_row_dir), tokenizer, end_id=1
        )
    shutil.copy(empty_dir / "dictionary.zdict", single_row_dir)
    with pytest.raises(ValueError, match="not the one"):
        read_token_store(spark, str(single_row_dir))


def test_sample_corpus_matches_reference_and_dictionary_improves_compression(
    spark, sample_dir, sample_docs, tokenizer, tmp_path
):
    token_arrays = [
        np.array([*token_ids, 1], "<u4")
        for token_ids in reference_token_ids(
            tokenizer, [doc["text"] for doc in sample_docs]
        )
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc["doc_id"], offset, len(token_ids), zlib.crc32(token_ids))
        for doc, offset, token_ids in zip(sample_docs, offsets, token_arrays)
    ]
    assert (
        collect_sorted_rows(queries.token_files(spark, sample_dir, str(tmp_path)))
        == expected
    )
    short_payloads = [
        token_ids.astype("<u2").tobytes()
        for token_ids in token_arrays
        if len(token_ids) < 300
    ]
    [stored_bytes] = (
        spark.read.parquet(str(tmp_path / "index"))
        .filter("n_tokens < 300")
        .agg(F.sum("length"))
        .first()
    )
    assert stored_bytes < 0.95 * sum(
        len(zstandard.compress(payload)) for payload in short_payloads
    )
