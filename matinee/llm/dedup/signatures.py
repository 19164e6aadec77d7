"""Shingle sets, SuperMinHash signatures (Ertl, 2017) and LSH banding."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from matinee.batches import to_lists
from matinee.llm.ragged import (
    as_lists,
    as_struct,
    lengths_to_offsets,
    count_per_segment,
    map_texts,
    parent_indices,
)
from matinee.llm.words import Words, hash_ngrams, mix64, hash_with_tags

_EMPTY_SLOT = np.iinfo(np.int64).max
_HALF_BITS = np.uint64(32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Similarity:
    """Shingling, similarity threshold and LSH settings for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, after ASCII lowercasing. A shorter
    text has a single shingle containing all its words. Two sets match if their Jaccard similarity is at least
    ``percent`` percent. With the default bands, the probability that two sets share no bucket is about 1 in
    200,000 at exactly 75 percent similarity, and 1 in 20 million at 80 percent.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_slots: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_slots) < 1
        ):
            raise ValueError(f"Sizes must be positive and percent at most 100: {self}")

    def shingles(self, text: Column | str) -> Column:
        """Return the text's shingle set as an array of hashes."""

        def compute(texts: pa.Array) -> pa.Array:
            hashes, offsets = shingle_sets(texts, self.shingle_words)
            return as_lists(hashes.view(np.int64), offsets)

        return map_texts(compute, "array<long>", text)

    def sketch(self, text: Column | str) -> Column:
        """Return the shingle set's size ``n_shingles``, its 128-bit ``digest`` and its ``buckets``, one per band."""

        def compute(texts: pa.Array) -> pa.Array:
            hashes, offsets = shingle_sets(texts, self.shingle_words)
            signatures = superminhash(hashes, offsets, self.bands * self.band_slots)
            buckets = np.arange(self.bands, dtype=np.uint64)
            for slot in np.split(signatures.view(np.uint64), self.band_slots, axis=1):
                buckets = mix64(mix64(buckets) + slot)
            return as_struct(
                n_shingles=np.diff(offsets),
                digest=pa.array(
                    [
                        xxhash.xxh3_128_digest(hashes[start:end])
                        for start, end in pairwise(offsets)
                    ]
                ),
                buckets=to_lists(buckets.view(np.int64)),
            )

        return map_texts(
            compute,
            "struct<n_shingles: long, digest: binary, buckets: array<long>>",
            text,
        )


def shingle_sets(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a flat array with offsets."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    ngram_hashes, is_complete = hash_ngrams(words.hashes, words.bounds, ngram_size)
    hashes, offsets = _filter_keeping_first(ngram_hashes, words.bounds, is_complete)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    return _filter_keeping_first(hashes, offsets, hashes != np.roll(hashes, 1))


def superminhash(hashes: np.ndarray, offsets: np.ndarray, num_slots: int) -> np.ndarray:
    """Compute one signature row per set. Two rows agree in a slot with probability equal to the Jaccard similarity.

    Each element permutes the slots, seeded by its hash, and gives the slot at rank ``j`` the value ``j`` plus a
    random fraction, here in fixed point. Each slot keeps its minimum value. Since an element uses each rank only
    once, it rarely sets the minimum of many slots, so the variance is lower than with independent hash functions.

    Each Fisher-Yates step is vectorised over all elements. Later ranks always give larger values, so a set stops as
    soon as its slots are filled; a large set needs a single step.
    """
    signatures = np.full((len(offsets) - 1, num_slots), _EMPTY_SLOT)
    set_ids = parent_indices(offsets)
    permutations = np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1))
    starts = np.zeros_like(set_ids)
    for rank in range(num_slots):
        random_bits = hash_with_tags(hashes, np.array([rank + 1]))
        swap_indices = rank + (
            (random_bits >> _HALF_BITS) * np.uint64(num_slots - rank) >> _HALF_BITS
        ).view(np.int64)
        slot_values = (rank << 32) + (random_bits & _LOW_32_MASK).view(np.int64)
        np.minimum.at(
            signatures.ravel(),
            set_ids * num_slots + permutations[starts + swap_indices],
            slot_values,
        )

        active = (signatures.max(axis=1) == _EMPTY_SLOT)[set_ids]
        hashes = hashes[active]
        set_ids = set_ids[active]
        starts = starts[active]
        swap_indices = swap_indices[active]
        if len(hashes) == 0:
            break
        if rank == 0:
            # Only elements of small sets remain after the first step and need their own permutation.
            permutations = np.tile(permutations, len(hashes))
            starts = np.arange(len(hashes)) * num_slots
        permutations[starts + swap_indices] = permutations[starts + rank]
    return signatures


def _filter_keeping_first(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    mask[offsets[offsets < len(values)]] = True
    return values[mask], lengths_to_offsets(count_per_segment(mask, offsets))
