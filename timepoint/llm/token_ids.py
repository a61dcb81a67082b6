"""Encoding batches of texts with the ``tokenizers`` library, asking it only once about each word."""

import os
import re
import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from timepoint.llm.batches import (
    to_list_array,
    flatten_to_bytes,
    concat_ranges,
    slice_by_bytes,
    split_words,
    start_offsets,
)

# Room for about a million words in every worker.
MAX_REMEMBERED_BYTES = 32 << 20

_TOKENIZER_BATCH_BYTES = 1 << 18
_TRAILING_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = pa.array(
    [" It's ONE,  Two\t3.\nOf the\r\nWord!! \x0bÉté; straße: Слово? 言葉.\x0c"]
)


class TokenIdEncoder:
    """Turns texts into little-endian arrays of exactly the ids that the tokenizer gives them.

    Many tokenizers ignore case, drop white space and end a word before its punctuation. A text's ids
    are then those of its words and marks, and as most of these recur, remembering them is several
    times faster than encoding every text. A probe shows whether a tokenizer is of that kind.
    """

    def __init__(self, definition: bytes):
        # A task has one core, and every further thread of the library would keep memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        are_tags = all(re.fullmatch(r"<\S+>|\[\S+\]", token) for token in added)
        self._goes_by_words = are_tags and self._by_words(_PROBE_TEXT) == self._ask(
            _PROBE_TEXT
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, none of which may be null."""
        return self._by_words(texts) if self._goes_by_words else self._ask(texts)

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        words = split_words(texts)
        parts = _split_trailing_punctuation(words.vocabulary).dictionary_encode()
        part_ids = self._look_up(parts.dictionary).take(parts.indices)
        count = len(words.vocabulary)
        word_ids = pc.binary_join_element_wise(part_ids[:count], part_ids[count:], b"")
        return pc.binary_join(
            to_list_array(word_ids.take(words.codes), words.counts), b""
        ).to_pylist()

    def _look_up(self, parts: pa.Array) -> pa.Array:
        """The ids of distinct ``parts``. They are fewer than the remembered words, so it is they that get hashed."""
        wanted_at = pc.index_in(self._words, value_set=parts).fill_null(-1).to_numpy()
        places = np.full(len(parts), -1)
        places[wanted_at[wanted_at >= 0]] = np.flatnonzero(wanted_at >= 0)
        is_plain = pc.ascii_is_alpha(parts).to_numpy(zero_copy_only=False)
        plain = np.flatnonzero((places < 0) & is_plain)
        others = np.flatnonzero((places < 0) & ~is_plain)
        # A word of a to z needs no normalising or splitting, which cost more than the model itself.
        tokens = map(self._tokenizer.model.tokenize, parts.take(plain).to_pylist())
        learned = self._pack([token.id for token in own] for own in tokens) + self._ask(
            parts.take(others)
        )
        new = np.append(plain, others)
        places[new] = len(self._ids) + np.arange(len(new))
        ids = pa.concat_arrays([self._ids, pa.array(learned, pa.binary())])
        if self._words.nbytes + ids.nbytes < MAX_REMEMBERED_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, parts.take(new)]),
                ids,
            )
        return ids.take(places)

    def _ask(self, texts: pa.Array) -> list[bytes]:
        runs = (
            texts.slice(*run).to_pylist()
            for run in slice_by_bytes(texts, _TOKENIZER_BATCH_BYTES)
        )
        encode = self._tokenizer.encode_batch_fast
        return self._pack(
            encoding.ids
            for run in runs
            for encoding in encode(run, add_special_tokens=False)
        )

    def _pack(self, lists: Iterable[list[int]]) -> list[bytes]:
        code = self.id_type.char
        return [struct.pack(f"<{len(ids)}{code}", *ids) for ids in lists]


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """The stem of every word, with A to Z in lower case, and then the marks after each stem.

    A word that is not just letters and closing marks is its own stem, unchanged. So is one whose last
    letter may, when normalised, shed an accent that then clings to the marks: İ, and any beyond U+07FF.
    """
    trimmed = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    last = pc.utf8_slice_codeunits(trimmed, -1)
    is_simple = pc.and_(
        pc.utf8_is_alpha(trimmed),
        pc.and_(pc.less(last, "\u0800"), pc.not_equal(last, "İ")),
    )
    stems = pc.if_else(is_simple, pc.ascii_lower(trimmed), words)
    (data, lengths), stem_lengths = (
        flatten_to_bytes(words),
        pc.binary_length(stems).to_numpy(),
    )
    marks = to_list_array(
        data[
            concat_ranges(start_offsets(lengths) + stem_lengths, lengths - stem_lengths)
        ],
        lengths - stem_lengths,
    )
    _, offsets, _, values = marks.buffers()
    return pa.concat_arrays(
        [
            stems.cast(pa.string()),
            pa.StringArray.from_buffers(len(marks), offsets, values),
        ]
    )
