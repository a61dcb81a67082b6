"""Array helpers for operators that process Arrow batches on executors."""

from collections.abc import Callable, Iterable, Iterator
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Built = TypeVar("Built")

_TARGET_BATCH_BYTES = 4 << 20

# Assumed per-row size excluding the text, so that batches of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 256

# The increment and the two multipliers of SplitMix64.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB
_UINT64_MASK = (1 << 64) - 1


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Return (offset, length) pairs for slices of about ``max_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(np.diff(start_offsets(sizes) // max_bytes, prepend=-1))
    return zip(starts.tolist(), np.diff(starts, append=len(texts)).tolist())


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``max_bytes`` of ``text`` each, which bounds the size of derived arrays."""
    for batch in batches:
        for offset, length in slice_by_bytes(batch["text"], max_bytes):
            yield batch.slice(offset, length)


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_field: str
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of a few megabytes, estimated from the length of ``payload_field``."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row[payload_field] or "") + _ROW_OVERHEAD_BYTES
        if buffer_size >= _TARGET_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte length of each text."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words in text order: ``codes`` index ``vocabulary``, and ``counts`` gives the words per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = pc.list_flatten(word_lists).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_value_length(word_lists).fill_null(0).to_numpy(),
    )


def hash64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with SplitMix64, which is bijective and therefore collision-free."""
    mixed = keys + np.uint64(_INCREMENT)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(_FIRST_FACTOR)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(_SECOND_FACTOR)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash64_scalar(key: int) -> int:
    """Compute ``hash64`` for the low 64 bits of a single integer, without the overhead of an array."""
    mixed = (key + _INCREMENT) & _UINT64_MASK
    mixed = (mixed ^ mixed >> 30) * _FIRST_FACTOR & _UINT64_MASK
    mixed = (mixed ^ mixed >> 27) * _SECOND_FACTOR & _UINT64_MASK
    return mixed ^ mixed >> 31


class WorkerSingleton(Generic[Built]):
    """A resource that is lazily built once per Python worker from the broadcast content of a small file."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[bytes], Built], content: bytes
    ):
        self._build = factory
        self._held = spark.sparkContext.broadcast({"content": content})

    def get(self) -> Built:
        """Return this process's instance, building it on first use."""
        cache = self._held.value
        if "built" not in cache:
            cache["built"] = self._build(cache["content"])
        return cache["built"]
