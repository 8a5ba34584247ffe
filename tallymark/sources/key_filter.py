"""Identify the rows of a large table that cannot match a set of keys, without shuffling it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark import settings

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3


class KeyBloomFilter:
    """A Bloom filter of ``keys``, stored as a table of 64-bit words small enough to broadcast.

    Rows with equal keys get the same result, and matching is null-safe. The number of words is
    capped, so very large key sets raise the false positive rate, but there are no false negatives.
    """

    def __init__(self, keys: DataFrame, key_count: int | None = None):
        target_words = (
            keys.count() if key_count is None else key_count
        ) // _KEYS_PER_WORD
        num_words = max(
            min(target_words, settings.max_broadcast_keys(keys.sparkSession)), 1
        )
        key_hash = F.xxhash64(
            *[F.col(name).try_cast(dtype) for name, dtype in keys.dtypes]
        )
        mask = F.lit(0).cast("bigint")
        for _ in range(_BITS_PER_KEY):
            bit_index = key_hash.bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
            )
            key_hash = F.shiftright(key_hash, 6)
        word_index = F.pmod(key_hash, F.lit(num_words))
        self._words = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._hit = (F.col("_word") == word_index) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return df.join(F.broadcast(self._words), self._hit, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the non-candidate rows, which are guaranteed not to match any key."""
        return df.join(F.broadcast(self._words), self._hit, "left_anti")


def split_anti_join(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Anti join ``df`` with ``keys``, returning the unshuffled and shuffled rows separately."""
    key_count = keys.count()
    if key_count <= settings.max_broadcast_keys(keys.sparkSession):
        return df.join(F.broadcast(keys), keys.columns, "left_anti"), df.limit(0)
    bloom = KeyBloomFilter(keys, key_count)
    return bloom.others(df), bloom.candidates(df).join(keys, keys.columns, "left_anti")
