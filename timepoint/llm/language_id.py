"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. At inference time, each task splits
every full text into fixed-length windows, classifies them in batches, and averages the probabilities
of a text's windows, weighted by letter count. Inference requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.llm.batches import (
    flatten_to_bytes,
    concat_ranges,
    slice_by_bytes,
    start_offsets,
)
from timepoint.llm.byte_network import PADDING_BYTE, ByteNetwork, NetworkConfig, train
from timepoint.llm.expressions import uniform

UNDETERMINED = "und"

# Just below 0.5, so that a text mixing two known languages is not rejected.
MIN_SCORE = 0.45

# Limits on the training sample, which takes one excerpt per document.
MAX_TRAINING_DOCUMENTS = 8000
EXCERPT_CHARACTERS = 1024

_LETTER_PATTERN = r"\p{L}"
_NON_LETTER_TO_SPACE = np.uint8(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)]
)
_BATCH_BYTES = 1 << 20
_BATCH_WINDOWS = 32


def _normalize_to_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes and byte lengths of the lowercased texts.

    ASCII digits and symbols carry no language signal, so they are replaced with spaces.
    """
    data, lengths = flatten_to_bytes(pc.utf8_lower(texts))
    return _NON_LETTER_TO_SPACE[data], lengths


@dataclass(frozen=True)
class LanguageModel:
    """A network of a few kilobytes and its class labels. Both are absent if there was no training data."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def guess(self, text: Column) -> Column:
        """Return a struct of the predicted language, ``lang_pred``, and its probability, ``score``."""

        @F.arrow_udf("lang_pred STRING, score DOUBLE")
        def predict_language(texts: pa.Array) -> pa.Array:
            class_ids = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            for offset, length in (
                slice_by_bytes(texts, _BATCH_BYTES) if self.languages else ()
            ):
                probs = self._probabilities(texts.slice(offset, length))
                (
                    class_ids[offset : offset + length],
                    scores[offset : offset + length],
                ) = probs.argmax(1), probs.max(1)
            is_null = texts.is_null().to_numpy(zero_copy_only=False)
            labels = pa.array([UNDETERMINED, *self.languages]).take(
                np.where(is_null, 0, class_ids + 1)
            )
            return pa.StructArray.from_arrays(
                [labels, np.where(is_null, 0, scores.clip(0, 1))],
                ["lang_pred", "score"],
            )

        return predict_language(F.when(text.rlike(_LETTER_PATTERN), text))

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        window_bytes = self.network.design.window_bytes
        data, lengths = _normalize_to_letters(texts)
        window_counts = np.maximum(-(-lengths // window_bytes), 1)
        window_offsets = start_offsets(window_counts)
        windows = np.full((window_counts.sum(), window_bytes), PADDING_BYTE, np.uint8)
        windows.reshape(-1)[
            concat_ranges(window_offsets * window_bytes, lengths)
        ] = data
        batches = np.split(windows, range(_BATCH_WINDOWS, len(windows), _BATCH_WINDOWS))
        probs = np.concatenate([self.network.probabilities(batch) for batch in batches])
        is_letter = (windows != ord(" ")) & (windows != PADDING_BYTE)
        weights = is_letter.sum(axis=1, keepdims=True) + 1e-6
        return np.add.reduceat(probs * weights, window_offsets) / np.add.reduceat(
            weights, window_offsets
        )


def fit_language_model(
    labelled_docs: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    design: NetworkConfig = NetworkConfig(),
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_documents`` rows, roughly balanced across languages.

    Rows with a null language or no letters are ignored. Training is deterministic for the same rows.
    """
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    ).select("doc_id", "text", "lang")
    lang_counts = (
        valid_docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_documents)
        .collect()
    )
    if not lang_counts:
        return LanguageModel()
    count_by_lang = F.create_map(
        *(F.lit(value) for row in lang_counts for value in row)
    )
    # Approximate rank of a document within its language, in random order.
    rank = uniform(F.lit(seed), "doc_id") * count_by_lang[F.col("lang")]
    start = uniform("doc_id", F.lit(seed)) * F.greatest(
        F.length("text") - EXCERPT_CHARACTERS, F.lit(0)
    )
    excerpt = F.substring("text", start.cast("int") + 1, EXCERPT_CHARACTERS)
    candidates = valid_docs.filter(rank <= max_documents / len(lang_counts)).select(
        rank.alias("place"), "lang", excerpt.alias("text")
    )
    sample = candidates.orderBy("place", "lang", "text").limit(max_documents).collect()
    languages, labels = np.unique(
        np.array([row.lang for row in sample], object), return_inverse=True
    )
    data, lengths = _normalize_to_letters(
        pa.array([row.text for row in sample], pa.string())
    )
    return LanguageModel(
        tuple(languages), train(data, lengths, labels, design, seed) if sample else None
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1]. Both depend only on the row's own text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is untrained.
    """
    prediction = model.guess(F.col("text"))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows classified as a known language with at least ``min_score``. The schema is unchanged.

    An untrained model cannot score texts, so only those without letters are dropped.
    """
    text = F.col("text")
    return docs.filter(
        model.guess(text)["score"] >= max(min_score, 1e-9)
        if model.languages
        else text.rlike(_LETTER_PATTERN)
    )
