"""SentencePiece encoding with deterministic BPE-dropout, and decoding.

A BPE model starts from characters and keeps a priority queue of adjacent pairs whose concatenation is
in the vocabulary. The best pair is merged, the new adjacent pairs are queued, and so on. With dropout
(Provilkov et al., 2020) each candidate merge is skipped with some probability, so one text has many
segmentations, all of which decode to it. Dropout is decided by a hash of the row key and the
candidate rather than by a random number generator, so a retried task produces identical token ids.
"""

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from timepoint.llm.batches import (
    WorkerSingleton,
    to_list_array,
    flatten_to_bytes,
    concat_ranges,
    hash64,
    hash64_scalar,
    slice_by_bytes,
    split_batches,
    start_offsets,
)
from timepoint.llm.expressions import text_or_empty
from timepoint.llm.frames import get_column

DROPOUT = 0.1

_SPACE_MARKER = "▁"
_BATCH_BYTES = 1 << 18
_PART_CHARACTERS = 1 << 16
_LOOK_AHEAD_CHARACTERS = 1 << 10

# Segments up to this length are merged together in vectorized steps. Longer ones each use their own heap.
_LOCKSTEP_CHARACTERS = 128

# A queue entry bit-packs a candidate's rank, position and merged piece id, so the smallest entry has top priority.
_ID_BITS, _POSITION_BITS = 18, 27
_NO_ENTRY = np.iinfo(np.int64).max


class Vocabulary:
    """Lookup tables for a SentencePiece model. The model must have byte fallback and must not normalise text."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.prefix = " " if processor.normalize("a") != "a" else ""
        probe = " Ａ  ﬁ\t\n"
        preserves_text = processor.normalize(probe) == (self.prefix + probe).replace(
            " ", _SPACE_MARKER
        )
        if (
            not preserves_text
            or processor.unk_id() in self.byte_ids
            or self.size >= 1 << _ID_BITS
        ):
            raise ValueError(
                "Lossless encoding needs byte fallback, no normalisation and under 262,144 pieces"
            )

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(self.size)
            if not any(is_special(piece_id) for is_special in special_checks)
        ]
        ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in normal_ids
        }
        surfaces = {piece_id: text.encode() for text, piece_id in ids.items()}
        surfaces |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(self.size)]
        )

        # Out-of-vocabulary characters get the sentinel id ``size``, which never merges.
        self.character_ids = np.full(0x110000, self.size, np.int32)
        for text, piece_id in ids.items():
            if len(text) == 1:
                self.character_ids[ord(text)] = piece_id

        ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in range(self.size)],
            return_inverse=True,
        )[1]
        splits = [(text[:i], text[i:]) for text in ids for i in range(1, len(text))]
        merges = {
            self.pair(ids[a], ids[b]): ids[a + b]
            for a, b in splits
            if a in ids and b in ids
        }
        merged_ids = np.fromiter(merges.values(), np.int64)
        self.pairs = pd.Index(list(merges))
        self.entries = np.append(
            ranks[merged_ids] << (_POSITION_BITS + _ID_BITS) | merged_ids, _NO_ENTRY
        )
        self.entry_of_pair = dict(zip(merges, self.entries.tolist()))
        self.inner_pairs = pd.Index(
            {self.pair(ids.get(a[-1], -1), ids.get(b[0], -1)) for a, b in splits}
        )

    def pair(self, left, right):
        """Combine two piece ids into a single integer key."""
        return left * (self.size + 1) + right

    def breaks(self, char_ids: np.ndarray) -> np.ndarray:
        """Return a mask over adjacent character pairs that is true where no piece contains the pair."""
        return (
            self.inner_pairs.get_indexer(
                self.pair(char_ids[:-1].astype(np.int64), char_ids[1:])
            )
            < 0
        )

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as piece ids. Without dropout, the output matches the ``sentencepiece`` library."""
        chunks, chunk_keys, text_offsets = [], [], []
        for text, key in zip(texts, hash64(keys.view(np.uint64))):
            text_offsets.append(len(chunks))
            chunks += self._cut(self.prefix + text if text else "")
            chunk_keys += (
                key ^ np.uint64(i) for i in range(len(chunks) - text_offsets[-1])
            )
        batches = (
            slice(start, start + count)
            for start, count in slice_by_bytes(
                pa.array(chunks, pa.string()), 2 * _BATCH_BYTES
            )
        )
        encoded = [
            self._encode_parts(chunks[batch], np.array(chunk_keys[batch]), dropout)
            for batch in batches
        ]
        ids_by_chunk = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        return pa.ListArray.from_arrays(
            ids_by_chunk.offsets.take([*text_offsets, len(chunks)]), ids_by_chunk.values
        )

    def _cut(self, text: str) -> Iterator[str]:
        """Split text into short chunks at boundaries no piece can span, as merging uses about 100 bytes per character."""
        start, end = 0, _PART_CHARACTERS
        while end < len(text):
            breaks = self.breaks(
                self.character_ids[
                    _to_code_points(text[end - 1 : end + _LOOK_AHEAD_CHARACTERS])
                ]
            )
            if breaks.any():
                end += int(breaks.argmax())
                yield text[start:end]
                start, end = end, end + _PART_CHARACTERS
            else:
                end += _LOOK_AHEAD_CHARACTERS
        yield text[start:]

    def _encode_parts(
        self, chunks: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        code_points = _to_code_points("".join(chunks))
        if len(code_points) >> _POSITION_BITS:
            raise ValueError(
                f"A single word must have fewer than {1 << _POSITION_BITS:,} characters"
            )
        symbols = _MergeQueue(
            self, self.character_ids[code_points], lengths, keys, dropout
        ).run()

        oov_positions = np.flatnonzero(symbols == self.size)
        oov_bytes, byte_counts = flatten_to_bytes(
            pa.array(list(map(chr, code_points[oov_positions].tolist())), pa.string())
        )
        counts = (symbols >= 0).astype(np.int64)
        counts[oov_positions] = byte_counts
        ids = np.repeat(symbols, counts).astype(np.int32)
        offsets = np.append(0, np.cumsum(counts))
        ids[concat_ranges(offsets[oov_positions], byte_counts)] = self.byte_ids[
            oov_bytes
        ]
        return to_list_array(ids, np.diff(offsets[np.append(0, np.cumsum(lengths))]))

    def decode(self, token_ids: pa.ListArray) -> list[str | None]:
        """Decode each list of piece ids to text."""
        surfaces = self.surfaces.take(pc.list_flatten(token_ids)).fill_null(b"")
        joined = pc.binary_join(
            to_list_array(
                surfaces, pc.list_value_length(token_ids).fill_null(0).to_numpy()
            ),
            b"",
        )
        texts = (
            data.decode(errors="replace").removeprefix(self.prefix)
            for data in joined.to_pylist()
        )
        return [
            text if is_valid else None
            for text, is_valid in zip(texts, token_ids.is_valid().to_pylist())
        ]


class _MergeQueue:
    """A doubly linked list of the symbols in a batch of texts, with a candidate merge per adjacent pair.

    Two characters that are not adjacent in any piece can never merge. The texts are split at those points into
    segments, mostly words, whose merge queues are independent and can be processed with vectorized operations.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        char_ids: np.ndarray,
        lengths: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ):
        self.vocabulary = vocabulary
        self.end = len(char_ids)
        self.symbols = np.append(char_ids.astype(np.int64), vocabulary.size)
        self.skip_below = np.uint64(min(int(dropout * 2**64), 2**64 - 1))
        self.keys = np.repeat(
            hash64(keys.view(np.uint64)).view(np.int64)
            - (start_offsets(lengths) << _ID_BITS),
            lengths,
        )

        is_segment_start = np.ones(self.end + 1, bool)
        is_segment_start[1:] = vocabulary.breaks(self.symbols)
        is_segment_start[start_offsets(lengths)] = True
        self.bounds = np.flatnonzero(is_segment_start)
        # Both ends of every segment link to a shared sentinel symbol that never merges.
        self.next, self.previous = np.arange(1, self.end + 2), np.arange(-1, self.end)
        self.next[self.bounds - 1] = self.previous[self.bounds] = self.end
        self.entries = np.full(self.end + 1, _NO_ENTRY)
        self._propose(np.flatnonzero(~is_segment_start[1:]))

    def run(self) -> np.ndarray:
        """Merge until no candidates remain. Return the id of the piece starting at each character, or -1."""
        segments = np.column_stack([self.bounds[:-1], self.bounds[1:]])
        sizes = np.diff(self.bounds)
        for start, end in segments[sizes > _LOCKSTEP_CHARACTERS].tolist():
            self._run_alone(start, end)
        segments = segments[(sizes > 1) & (sizes <= _LOCKSTEP_CHARACTERS)]
        while len(segments):
            best_entries = np.minimum.reduceat(self.entries, segments.ravel())[::2]
            has_candidate = best_entries != _NO_ENTRY
            segments = segments.compress(has_candidate, axis=0)
            self._merge(best_entries[has_candidate])
        return self.symbols[:-1]

    def _run_alone(self, start: int, end: int) -> None:
        """Merge one long segment, such as a separator line, with a scalar version of ``_merge`` and ``_propose``."""
        vocab = self.vocabulary
        key = int(self.keys[start])
        skip_below = int(self.skip_below)
        symbols, entries, next_pos, prev_pos = map(
            memoryview, (self.symbols, self.entries, self.next, self.previous)
        )
        heap = sorted(entries[start:end])

        def push_candidate(left: int, right: int) -> None:
            entry = (
                vocab.entry_of_pair.get(
                    vocab.pair(symbols[left], symbols[right]), _NO_ENTRY
                )
                | left << _ID_BITS
            )
            if entry == _NO_ENTRY or hash64_scalar(key + entry) < skip_below:
                entries[left] = _NO_ENTRY
            else:
                entries[left] = entry
                heapq.heappush(heap, entry)

        while heap and (best_entry := heapq.heappop(heap)) != _NO_ENTRY:
            left = _unpack_position(best_entry)
            if entries[left] == best_entry:
                right = next_pos[left]
                successor = next_pos[right]
                symbols[left], symbols[right] = best_entry & (1 << _ID_BITS) - 1, -1
                next_pos[left], prev_pos[successor], entries[right] = (
                    successor,
                    left,
                    _NO_ENTRY,
                )
                push_candidate(prev_pos[left], left)
                push_candidate(left, successor)

    def _merge(self, best_entries: np.ndarray) -> np.ndarray:
        """Apply one merge per segment and return the positions whose candidate changed."""
        left = _unpack_position(best_entries)
        right = self.next[left]
        successor = self.next[right]
        self.symbols[left], self.symbols[right] = best_entries & (1 << _ID_BITS) - 1, -1
        self.next[left], self.previous[successor] = successor, left
        self.entries[left] = self.entries[right] = _NO_ENTRY
        predecessor = self.previous[left]
        changed = np.concatenate(
            [predecessor[predecessor != self.end], left[successor != self.end]]
        )
        self._propose(changed)
        return changed

    def _propose(self, left: np.ndarray) -> None:
        """Queue the merge of each given symbol with its successor, unless dropout skips it."""
        vocab = self.vocabulary
        pairs = vocab.pair(self.symbols[left], self.symbols[self.next[left]])
        entries = vocab.entries[vocab.pairs.get_indexer(pairs)] | left << _ID_BITS
        entries[
            hash64((self.keys[left] + entries).view(np.uint64)) < self.skip_below
        ] = _NO_ENTRY
        self.entries[left] = entries


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _unpack_position(entries):
    return entries >> _ID_BITS & (1 << _POSITION_BITS) - 1


def encode_pieces(
    docs: DataFrame,
    model: bytes,
    dropout: float = DROPOUT,
    key: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and a ``lossless`` flag that is true if the ids decode to the original text.

    The segmentation depends on the text, ``seed`` and the row's ``key`` (``doc_id`` by default), so duplicate
    rows and rows with a null id need a different key to vary. Null or empty text produces no ids.
    A literal U+2581, the model's whitespace marker, is encoded as bytes so that it round-trips.
    """
    vocabulary = WorkerSingleton(docs.sparkSession, Vocabulary, model)
    passthrough_df = docs.drop("text", "token_ids", "lossless")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            texts = batch["text"].to_pylist()
            token_ids = vocabulary.get().encode(texts, batch["key"].to_numpy(), dropout)
            lossless = [
                decoded == text
                for decoded, text in zip(vocabulary.get().decode(token_ids), texts)
            ]
            yield pa.record_batch(
                [*batch.columns[2:], token_ids, pa.array(lossless)], names=schema.names
            )

    schema = (
        StructType(list(passthrough_df.schema))
        .add("token_ids", ArrayType(IntegerType()))
        .add("lossless", BooleanType())
    )
    key_hash = F.xxhash64(F.lit(seed), F.col("doc_id") if key is None else key)
    passthrough_cols = (
        get_column(docs, name).alias(f"carried_{i}")
        for i, name in enumerate(passthrough_df.columns)
    )
    return docs.select(
        text_or_empty().alias("text"), key_hash.alias("key"), *passthrough_cols
    ).mapInArrow(encode_batches, schema)


def make_piece_decoder(
    spark: SparkSession, model: bytes
) -> Callable[[Column | str], Column]:
    """Return a UDF that decodes a column of token id arrays to text.

    A null array decodes to null. Null ids and control pieces are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    vocabulary = WorkerSingleton(spark, Vocabulary, model)

    @F.arrow_udf("STRING")
    def decode_pieces(token_ids: pa.Array) -> pa.Array:
        return pa.array(vocabulary.get().decode(token_ids), pa.string())

    return decode_pieces
