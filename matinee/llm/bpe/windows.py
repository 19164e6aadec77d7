"""Exact sliding-window BPE encoding for very long words, where merging one pair at a time takes quadratic time.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair remains the same two tokens
when encoded in isolation. So if two overlapping windows produce the same token at the same offset, splicing their
encodings at that token gives the encoding of the combined range.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from matinee.llm.ragged import lengths_to_offsets

WINDOW_BYTES = 128

_OVERLAP_BYTES = 32


def encode_in_windows(
    words: list[bytes],
    encode_fn: Callable[[pa.Array], pa.Array],
    token_lengths: np.ndarray,
) -> pa.Array:
    """Return each word's token ids, using ``encode_fn`` to encode windows and ``token_lengths`` to align them."""
    stride = WINDOW_BYTES - _OVERLAP_BYTES
    windows = list(
        {
            word[start : start + WINDOW_BYTES]
            for word in words
            for start in range(0, len(word), stride)
        }
    )
    window_cache = dict(
        zip(windows, encode_fn(pa.array(windows, pa.binary())).to_pylist(), strict=True)
    )

    def try_splice(
        word: bytes, ids: list[int], offsets: list[int], start: int, end: int
    ) -> bool:
        """Splice a window into ``ids`` and their ``offsets`` in place, if it starts the word or shares a token."""
        window = word[start:end]
        if window not in window_cache:
            window_cache[window] = encode_fn(pa.array([window]))[0].as_py()
        window_ids = window_cache[window]
        window_offsets = (
            start + lengths_to_offsets(token_lengths[window_ids])
        ).tolist()
        for window_pos, (token, offset) in enumerate(
            zip(window_ids, window_offsets, strict=False)
        ):
            splice_pos = bisect_left(offsets, offset)
            if (
                offset == 0
                or splice_pos < len(ids)
                and (ids[splice_pos], offsets[splice_pos]) == (token, offset)
            ):
                ids[splice_pos:], offsets[splice_pos:] = (
                    window_ids[window_pos:],
                    window_offsets[window_pos:],
                )
                return True
        return False

    def encode_word(word: bytes) -> list[int]:
        ids, offsets = [], [0]
        for window_start in range(0, len(word) - _OVERLAP_BYTES, stride):
            start, lookback = window_start, 2
            # Repeating patterns can misalign a window. Retry from a token boundary, doubling the lookback each time.
            while not try_splice(
                word, ids, offsets, start, window_start + WINDOW_BYTES
            ):
                start = offsets[max(len(ids) - lookback, 0)]
                lookback = 2 * lookback
        return ids

    return pa.array([encode_word(word) for word in words], pa.list_(pa.int32()))
