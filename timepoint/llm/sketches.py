"""Word shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017).

A signature has ``t`` bins. Each round hashes every shingle to a bin and a value, and a bin keeps the
minimum value from the earliest round that hit it. After ``t`` such rounds, round ``t + j`` assigns
all shingles to bin ``j``, so no bin stays empty. Two signatures match in a bin with probability equal
to the Jaccard similarity of their sets, and the fraction of matching bins obeys Chernoff bounds as with
``t`` independent MinHashes. However, hashing can stop once all bins are filled, which takes
O(n + t log t) hashes for n shingles rather than O(n * t).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from timepoint.llm.batches import (
    to_list_array,
    concat_ranges,
    hash64,
    split_batches,
    split_words,
    start_offsets,
)

_BATCH_BYTES = 1 << 19
_HASHES_PER_CHUNK = 1 << 16
_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHashConfig:
    """Jaccard similarity threshold and LSH banding parameters for near-duplicate detection.

    Two texts are a candidate pair if at least ``min_bands`` bands match. At 80% similarity, 16 of the 50 bands
    match on average, and under one pair in a million matches in fewer than 3. A lower ``percent`` needs narrower bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 50
    bins_per_band: int = 5
    min_bands: int = 3

    def holds(self, intersection_size, size, other_size):
        """Return whether two sets meet the Jaccard similarity threshold. Accepts integer columns or arrays."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word n-grams, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that no shingle spans two texts.
    starts = start_offsets(words.counts + shingle_size)
    padded = np.zeros(len(words.codes) + shingle_size * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, words.counts)] = word_hashes[words.codes]
    shingles = padded[:-shingle_size]
    for shift in range(1, shingle_size):
        shingles = hash64(shingles) + padded[shift : shift - shingle_size]
    counts = np.minimum(words.counts, np.maximum(words.counts - shingle_size + 1, 1))
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    )
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_shingles
    ]


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], num_bins: int
) -> np.ndarray:
    """Return one row of ``num_bins`` values per set. The high bits hold the round, so earlier rounds take precedence."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    starts = start_offsets(sizes)
    signatures = np.full((len(shingle_sets), num_bins), _EMPTY_BIN)
    pending, rounds_done = np.flatnonzero(sizes), 0
    while len(pending):
        pending_shingles = shingles[concat_ranges(starts[pending], sizes[pending])]
        # Extra rounds do not change the result, so small sets can process many rounds per iteration.
        rounds = np.arange(
            rounds_done,
            min(
                rounds_done + 1 + _HASHES_PER_CHUNK // len(pending_shingles),
                2 * num_bins,
            ),
            dtype=np.uint64,
        )[:, None]
        hashes = hash64(pending_shingles ^ hash64(rounds))
        bin_indices = (hashes & 0xFFFFFF) * num_bins >> 24
        is_fallback_round = rounds[:, 0] >= num_bins
        bin_indices[is_fallback_round] = rounds[is_fallback_round] - num_bins
        flat_indices = bin_indices.view(np.int64) + np.repeat(
            pending * num_bins, sizes[pending]
        )
        np.minimum.at(
            signatures.reshape(-1),
            flat_indices.ravel(),
            (rounds << 48 | hashes >> 16).ravel(),
        )
        pending = pending[(signatures[pending] == _EMPTY_BIN).any(axis=1)]
        rounds_done = rounds_done + len(rounds)
    return signatures


def compute_lsh_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one bucket hash per signature and band, seeded with the band index so that bands hash differently."""
    buckets = np.arange(num_bands, dtype=np.uint64)
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        buckets = hash64(buckets) ^ values
    return buckets.view(np.int64)


def sketch_documents(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's ``doc_id``, the ``size`` and 128-bit ``digest`` of its shingle set, and its LSH ``buckets``."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], config.shingle_words)
            buckets = compute_lsh_buckets(
                compute_minhash_signatures(
                    shingle_sets, config.bands * config.bins_per_band
                ),
                config.bands,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": to_list_array(
                        buckets.ravel(), np.full(len(shingle_sets), config.bands)
                    ),
                }
            )

    schema = "doc_id BIGINT, size BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
    return docs.select("doc_id", "text").mapInArrow(sketch_partition, schema)


def shingle_documents(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's ``doc_id`` and its full set of ``shingles``."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], config.shingle_words)
            shingles = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                np.array([len(hashes) for hashes in shingle_sets]),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return docs.select("doc_id", "text").mapInArrow(
        shingle_partition, "doc_id BIGINT, shingles ARRAY<BIGINT>"
    )
