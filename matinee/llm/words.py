"""The words of a slice of texts as 64-bit hashes, for use inside tasks.

Words, and runs of words, count as equal when their hashes are. Two different ones collide once in 2^64 times.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.llm.ragged import lengths_to_offsets, string_buffers, concat_ranges

WHITESPACE_BYTES = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> np.ndarray:
    """A table that tells for each byte value whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


_NOT_SPACE = ~byte_class(WHITESPACE_BYTES)
_ALPHANUMERIC = byte_class(
    b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_with_tags(hashes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """The hash of each pair of a hash and a small number."""
    return mix64(hashes + tags.astype(np.uint64) * _GOLDEN_GAMMA)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty ``data[start:end]``, eight bytes at a time."""
    lengths = ends - starts
    counts = (lengths + 7) >> 3
    skipped = concat_ranges(0, counts) << 3
    eight_from = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    chunks = eight_from[np.repeat(starts, counts) + skipped]
    chunks &= _BYTE_MASKS[np.minimum(np.repeat(lengths, counts) - skipped, 8)]
    return hash_with_tags(
        np.add.reduceat(
            hash_with_tags(chunks, skipped), lengths_to_offsets(counts)[:-1]
        ),
        lengths,
    )


def find_runs(marked: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest runs of marked bytes that stay within one text."""
    before = np.append(False, marked)
    after = np.append(marked, False)
    edge = before != after
    edge[bounds] = True
    return np.flatnonzero(edge & after), np.flatnonzero(edge & before)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Words are what stands between ASCII white space, verbatim."""
        data, bounds = string_buffers(texts)
        return cls._of(data, bounds, _NOT_SPACE.take(data))

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Words are runs of letters and digits, in lower case."""
        data, bounds = string_buffers(pc.utf8_lower(texts))
        in_word = _ALPHANUMERIC.take(data)
        # Spaces and punctuation beyond ASCII: U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F.
        narrow = np.flatnonzero(data == 0xC2)
        wide = np.flatnonzero((data | 1) == 0xE3)
        in_word[narrow[:, None] + np.arange(2)] = False
        in_word[wide[data[wide + 1] == 0x80, None] + np.arange(3)] = False
        return cls._of(data, bounds, in_word)

    @classmethod
    def _of(cls, data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> Words:
        starts, ends = find_runs(in_word, bounds)
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, bounds),
            hash_spans(data, starts, ends),
        )


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the hash of the ``size`` words from it on, and whether its text has that many left."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
    padded = np.append(hashes, np.zeros(size, np.uint64))
    combined = hashes
    for step in range(1, size):
        combined = combined * _GOLDEN_GAMMA + padded[step : step + len(hashes)] * (
            left > step
        )
    return mix64(combined), left >= size
