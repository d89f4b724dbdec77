"""Bloom filter pre-filtering to reduce shuffle size when only some of a table's keys are needed.

The hashes of those keys are added to a bounded-size bitmap, which is broadcast. The filter has no false negatives.
Its false positive rate is about 1% at five million keys, and most rows pass at fifty million. False positives
affect performance but never correctness.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words in a bitmap, stored one per row.
BITMAP_WORDS = 2**20
_BITS_PER_KEY = 3

# Size of a full bitmap: an 8-byte index and 64 bits per word.
BITMAP_BYTES = 16 * BITMAP_WORDS


def _place(key_hash: Column) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for a hash."""
    positions = (
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    word_index = shiftright(key_hash, 6 * _BITS_PER_KEY).bitwiseAND(BITMAP_WORDS - 1)
    return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def split_by_bitmap(
    rows: DataFrame, key_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of ``key_hash`` in single-column ``hashes``."""
    word_index, mask = _place(col("_hash"))
    bitmap = broadcast(
        hashes.toDF("_hash")
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    word_index, mask = _place(key_hash)
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(bitmap, might_contain, "semi"), rows.join(
        bitmap, might_contain, "anti"
    )


def _split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    # Cast to the key types first, because equal values of different types hash differently.
    key_hash = xxhash64(*(col(key.name).try_cast(key.dataType) for key in keys.schema))
    return split_by_bitmap(rows, key_hash, keys.select(key_hash))


def with_keys(rows: DataFrame, keys: DataFrame, few: bool = False) -> DataFrame:
    """Semi join on all columns of ``keys``, shuffling only candidate matches. ``keys`` is read twice.

    For ``few``, see :func:`without_keys`.
    """
    if few:
        return rows.join(broadcast(keys), keys.columns, "semi")
    candidate_df, _ = _split_by_keys(rows, keys)
    return candidate_df.join(keys, keys.columns, "semi")


def without_keys(rows: DataFrame, keys: DataFrame, few: bool = False) -> DataFrame:
    """Anti join on all columns of ``keys``, shuffling only candidate matches. Both sides are read twice.

    Set ``few`` if the keys are known to fit in ``BITMAP_BYTES``. They are then broadcast instead of
    their bitmap, so both sides are read once and nothing is shuffled.
    """
    if few:
        return rows.join(broadcast(keys), keys.columns, "anti")
    candidate_df, unmatched_df = _split_by_keys(rows, keys)
    return candidate_df.join(keys, keys.columns, "anti").unionByName(unmatched_df)
