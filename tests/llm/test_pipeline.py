"""End-to-end tests for the corpus pipeline and its stages."""

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, random_words, with_conflicting_columns
from timepoint.llm.queries import PIECE_MODEL
from timepoint.llm.shards import read_vocabulary
from timepoint.sources.scratch import materialize

BOILERPLATE_FOOTER = "\nThis notice stands at the foot of a great many pages."


def test_each_stage_produces_expected_output(spark):
    texts = [
        " ".join(random_words(i, 200)) + BOILERPLATE_FOOTER * (i < 6) for i in range(18)
    ]
    texts += [texts[10] + " and more", texts[11].upper(), None, "", "1234"]
    docs = documents(
        spark, texts, langs=["xx"] * 22 + [None], sources=["a"] * 15 + [None] * 8
    )
    docs = with_conflicting_columns(docs, "n_chars", "score", "kept", "copies")
    results = {}
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = results[name] = materialize(stage(spark, docs, "unused"))

    assert collect_sorted_rows(results["language_id"], "doc_id", "text") == list(
        enumerate(texts[:20])
    )
    cleaned_texts = [
        text if i == 5 else text.removesuffix(BOILERPLATE_FOOTER)
        for i, text in enumerate(texts[:20])
    ]
    assert collect_sorted_rows(results["line_dedup"], "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(cleaned_texts)
    ]
    assert collect_sorted_rows(results["near_dedup"], "doc_id", "text") == list(
        enumerate(cleaned_texts[:18])
    )
    mixed_rows = collect_sorted_rows(results["source_mix"], "doc_id", "text", "source")
    assert Counter(source for _, _, source in mixed_rows) == {"a": 9, None: 9}

    tokenizer = SentencePieceProcessor(model_proto=read_vocabulary(spark, PIECE_MODEL))
    encoded_rows = collect_sorted_rows(docs, "doc_id", "token_ids", "source")
    assert [
        (doc_id, tokenizer.decode(list(ids)), source)
        for doc_id, ids, source in encoded_rows
    ] == mixed_rows
    assert len(set(encoded_rows)) == 18


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "token_ids").count()
        == 0
    )
