"""Binary n-gram features over words and word shapes, using feature hashing.

Word n-grams capture topic and register. Word shapes, such as "uppercase ending in !!" or "same as the previous
word", capture patterns that low-quality text shares across languages and vocabularies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from matinee.llm.ragged import parent_indices
from matinee.llm.words import Words, hash_ngrams

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2, 3)

# Punctuation maps to itself; letters and digits map to their character class.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct feature indices (below ``NUM_FEATURES``) as a flat array and offsets."""
    words = Words.between_spaces(texts)
    text_prefixes = parent_indices(words.bounds) << FEATURE_BITS
    keys = []
    for tokens, sizes in (
        (words.hashes, _WORD_NGRAM_SIZES),
        (_word_shapes(words), _SHAPE_NGRAM_SIZES),
    ):
        for size in sizes:
            hashes, is_complete = hash_ngrams(tokens, words.bounds, size)
            keys.append(
                (text_prefixes | hashes.view(np.int64) & (NUM_FEATURES - 1))[
                    is_complete
                ]
            )
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) > 0]
    offsets = np.searchsorted(distinct_keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return (distinct_keys & (NUM_FEATURES - 1)).astype(np.int32), offsets


def _word_shapes(words: Words) -> np.ndarray:
    """Encode the classes of each word's first byte and last two bytes, and whether it repeats the previous word."""
    is_repeat = words.hashes == np.roll(words.hashes, 1)
    is_repeat[words.bounds[words.bounds < len(is_repeat)]] = False
    shapes = is_repeat.astype(np.uint64)
    for positions in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << np.uint64(8) | _BYTE_CLASSES[words.data[positions]]
    return shapes
