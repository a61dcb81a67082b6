"""Tests for language identification, including held-out accuracy and a gradient check."""

import zlib

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, random_words, with_conflicting_columns
from timepoint.llm import queries
from timepoint.llm.byte_network import ByteNetwork, NetworkConfig
from timepoint.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_identified_languages,
)

FAST_CONFIG = NetworkConfig(steps=60)


def latin_text(seed: object, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def greek_text(seed: object, num_words: int) -> str:
    return latin_text(seed, num_words).translate(
        {ord("a") + offset: ord("α") + offset for offset in range(26)}
    )


@pytest.fixture(scope="module")
def labelled(spark):
    texts = (
        [latin_text(seed, 30) for seed in range(300)]
        + [greek_text(seed, 30) for seed in range(5)]
        + [greek_text(9, 9), None, "1"]
    )
    return documents(
        spark, texts, langs=["la"] * 300 + ["el"] * 5 + [None, "null", "digits"]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_documents=20, design=FAST_CONFIG)


def test_held_out_accuracy_meets_threshold(spark, sample_dir, sample_docs):
    rows = collect_sorted_rows(queries.language_id(spark, sample_dir))
    assert [row[1] for row in rows] == [
        zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0 for doc in sample_docs
    ]
    assert (
        np.mean(
            [row[2] == doc["lang"] for row, doc in zip(rows, sample_docs) if row[1]]
        )
        >= 0.97
    )
    assert all(0 <= row[3] <= 1 for row in rows)


def test_texts_in_unknown_scripts_are_rejected(spark, sample_dir):
    model = fit_language_model(queries.read_corpus(spark, sample_dir))
    unknown_script_docs = documents(
        spark,
        [
            greek_text(0, 50),
            "Все люди рождаются свободными и равными. " * 5,
            "すべての人間は自由である" * 9,
        ],
    )
    assert filter_identified_languages(unknown_script_docs, model).collect() == []


def test_training_samples_rare_languages_and_ignores_row_order(labelled, model):
    refit_model = fit_language_model(
        labelled.repartition(7), max_documents=20, design=FAST_CONFIG
    )
    assert model.languages == refit_model.languages == ("el", "la")
    assert (
        model.network.weights["filters"] == refit_model.network.weights["filters"]
    ).all()


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    texts = [
        latin_text(0, 2000) + greek_text(1, 40_000),
        latin_text(2, 9).upper(),
        latin_text(2, 9).upper(),
        None,
        "",
        "12 !? 😀",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[0, 1, 1, 2, 3, None], langs=["la"] * 6),
        "score",
        "place",
    )
    rows = collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in rows] == ["el", "la", "la", "und", "und", "und"]
    assert [round(row[2]) for row in rows] == [1, 1, 1, 0, 0, 0]
    assert collect_sorted_rows(
        filter_identified_languages(docs, model), "doc_id", "score"
    ) == [(0, "mine"), (1, "mine"), (1, "mine")]


def test_model_fit_without_labels_predicts_undetermined_and_keeps_texts_with_letters(
    spark, model
):
    docs = documents(spark, ["some words", "123"])
    untrained_model = fit_language_model(docs)
    assert (
        collect_sorted_rows(
            identify_languages(docs, untrained_model), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_rows(
        filter_identified_languages(docs, untrained_model), "text"
    ) == [("some words",)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, NetworkConfig(filters_per_width=2), rng)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = rng.integers(256, size=(4, 12), dtype=np.uint8)
    labels = np.array([0, 1, 2, 1])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(4), labels]).mean()

    for name, gradient in network.gradients(windows, np.eye(3)[labels]).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        base_loss = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
