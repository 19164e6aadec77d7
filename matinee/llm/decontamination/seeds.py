"""Seeds (the shortest word n-grams that count as a match) and a Bloom filter that prunes them before shuffles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

from matinee.llm.ragged import as_lists, as_struct, map_texts, concat_ranges
from matinee.llm.words import Words, hash_ngrams

_BITS_PER_SEED = 64
_MAX_BITS = 1 << 28
# Each probe derives its bit index from a different part of the seed's hash.
_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class SeedFilter:
    """A Bloom filter of at most 32 MB. It has no false negatives, and few false positives unless saturated."""

    bits: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> SeedFilter:
        """Build a filter from the ``seed`` column. Spark sets the bits, so only the filter itself is collected."""
        num_bits = min(_BITS_PER_SEED << seeds.count().bit_length(), _MAX_BITS)
        probes = [
            shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
        bitmasks = (
            seeds.select(explode(array(*probes)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("place"))
            .agg(expr("bit_or(shiftleft(1L, bit & 63))").alias("bits"))
            .toArrow()
        )
        bits = np.zeros(num_bits // 64, np.int64)
        bits[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
        return cls(bits)

    def passing(self, seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the subset of ``indices`` whose values in ``seeds`` might be in the filter."""
        for shift in _PROBE_SHIFTS:
            bit = (seeds[indices] >> np.uint64(shift)).view(np.int64) & (
                64 * len(self.bits) - 1
            )
            indices = indices[self.bits[bit >> 6] >> (bit & 63) & 1 == 1]
        return indices


def extract_seed_excerpt(
    text: Column | str, ngram_size: int, bloom: SeedFilter | None = None
) -> Column:
    """Extract a text's ``seeds``, the ``words`` they cover and the ``positions`` of those words.

    If ``bloom`` is given, only seeds that pass the filter are kept. Every match consists of such seeds, so tiling
    the excerpt gives the same tiles as tiling the full text.
    """

    def compute(texts: pa.Array) -> pa.Array:
        words = Words.normalised(texts)
        seeds, is_complete = hash_ngrams(words.hashes, words.bounds, ngram_size)
        starts = (
            np.flatnonzero(is_complete)
            if bloom is None
            else bloom.passing(seeds, np.flatnonzero(is_complete))
        )
        covered = np.unique(starts[:, None] + np.arange(ngram_size))
        offsets = np.searchsorted(covered, words.bounds)
        return as_struct(
            seeds=as_lists(
                seeds[starts].view(np.int64), np.searchsorted(starts, words.bounds)
            ),
            words=as_lists(words.hashes[covered].view(np.int64), offsets),
            positions=as_lists(
                concat_ranges(0, np.diff(words.bounds))[covered].astype(np.int32),
                offsets,
            ),
        )

    return map_texts(
        compute,
        "struct<seeds: array<long>, words: array<long>, positions: array<int>>",
        text,
    )
