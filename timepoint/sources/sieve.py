"""Bloom filter for pre-filtering rows, without shuffling them, against a key table too large to broadcast."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from timepoint.sources.tables import empty_dataframe

# These values give a false positive rate of about 1 in 200.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 4

# Caps the broadcast size. Above four million keys the filter starts to saturate and false positives increase.
_MAX_WORDS = 2**20


class KeyBloomFilter:
    """A Bloom filter of ``keys`` for rows of ``schema``, stored as a broadcast table of 64-bit words.

    Each row is either a candidate match (``suspects``) or a definite non-match (``cleared``), so only
    the candidates need an exact join.
    """

    def __init__(self, keys: DataFrame, schema: StructType):
        # Equal numbers of different types hash differently, so cast both sides to the wider type.
        widened_schema = (
            empty_dataframe(keys.sparkSession, schema)
            .select(keys.columns)
            .union(keys)
            .schema
        )
        key_columns = [
            F.col(field.name).cast(field.dataType) for field in widened_schema
        ]
        word_index = F.pmod(
            F.xxhash64(*key_columns),
            min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS),
        )
        bit_positions = [
            F.pmod(F.xxhash64(F.lit(seed), *key_columns), 64).cast("int")
            for seed in range(_BITS_PER_KEY)
        ]
        bit_masks = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        words_df = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(reduce(Column.bitwiseOR, bit_masks)).alias("_bits")
        )
        self._words = F.broadcast(words_df)
        self._is_marked = [
            word_index == F.col("_word"),
            *(F.bit_get("_bits", position) == 1 for position in bit_positions),
        ]

    def suspects(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus some false positives."""
        return rows.join(self._words, self._is_marked, "left_semi")

    def cleared(self, rows: DataFrame) -> DataFrame:
        """Return the complement of ``suspects``: rows guaranteed not to match any key."""
        return rows.join(self._words, self._is_marked, "left_anti")
