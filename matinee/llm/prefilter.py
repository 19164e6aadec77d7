"""Bloom filter pre-join pruning, to avoid shuffling wide rows when most of them have no matching join key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_KEYS_PER_BLOCK = 4
_BITS_PER_KEY = 4
_MAX_BLOCKS = 1 << 21


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Return the rows whose join key ``on`` is in the materialized table ``keys_df``, plus some false positives.

    The keys are broadcast as a Bloom filter of at most two million 64-bit blocks. The false positive rate is below
    1% for up to eight million keys and rises gradually beyond that.
    """
    key_hash = xxhash64(on)
    num_blocks = min(keys_df.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    block_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(num_blocks))
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_df = keys_df.groupBy(block_index.alias("_block")).agg(
        bit_or(key_mask).alias("_bits")
    )
    all_bits_set = key_mask.bitwiseAND(col("_bits")) == key_mask
    # Avoid a semi join: Spark would push it below the projection of ``df`` and recompute ``on`` for every bit.
    return df.join(
        broadcast(bloom_df), (block_index == col("_block")) & all_bits_set
    ).drop("_block", "_bits")
