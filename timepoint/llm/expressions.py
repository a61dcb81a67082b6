"""Column expressions for text and arrays, using only built-in Spark functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def extract_words(text: Column) -> Column:
    """Tokenize text on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression."""
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent there and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(start: Column | int, end: Column) -> Column:
    """Return an array of the integers from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.when(end > start, F.sequence(F.lit(start), end - 1)).otherwise(F.array())


def prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of an integer array, starting with 0.

    Appending to an array copies it, so the sums are built in blocks and flattened at the end.
    """
    block_size = 256

    def compute_sums(values: Column) -> Column:
        def append_block(blocks: Column, start: Column) -> Column:
            block_sums = F.aggregate(
                index_range(start + 1, F.least(start + block_size, F.size(values))),
                F.array(F.element_at(F.element_at(blocks, -1), -1) + values[start]),
                lambda acc, i: F.array_append(acc, F.element_at(acc, -1) + values[i]),
            )
            return F.concat(blocks, F.array(block_sums))

        block_count = F.ceil(F.size(values) / block_size).cast("int")
        block_starts = F.transform(
            index_range(0, block_count), lambda i: i * block_size
        )
        return F.flatten(
            F.aggregate(block_starts, F.array(F.array(F.lit(0))), append_block)
        )

    return let(numbers, compute_sums)


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52
