"""Per-text counts used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from matinee.llm.ragged import (
    as_struct,
    string_buffers,
    count_per_segment,
    map_texts,
    parent_indices,
)
from matinee.llm.words import (
    WHITESPACE_BYTES,
    Words,
    byte_class,
    hash_ngrams,
    hash_spans,
    find_runs,
    hash_with_tags,
)

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_REPEAT_WINDOW = 3
_SYMBOL = byte_class(b"#*$%&|<>")
_CAPITAL = byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
# 0x80 to 0xBF are UTF-8 continuation bytes.
_BEGINS_WORD_CHARACTER = ~byte_class(WHITESPACE_BYTES + bytes(range(0x80, 0xC0)))


def text_counts(text: Column | str) -> Column:
    """Return a struct of ``COUNT_FIELDS`` per text, splitting words on ASCII whitespace. Null text gives all zeros.

    ``word_chars`` counts code points in words, ``n_symbols`` counts ``#*$%&|<>`` and ``n_capitals`` counts A to Z.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any word trigram that occurs more than once.
    """
    return map_texts(
        count_texts,
        "struct<" + ", ".join(f"{name}: long" for name in COUNT_FIELDS) + ">",
        text,
    )


def count_texts(texts: pa.Array) -> pa.Array:
    """Compute the counts for a batch of texts."""
    data, offsets = string_buffers(texts)
    words = Words.between_spaces(texts)
    line_counts, distinct_line_counts = _count_lines(words, offsets)
    return as_struct(
        n_words=np.diff(words.bounds),
        word_chars=count_per_segment(_BEGINS_WORD_CHARACTER.take(data), offsets),
        n_symbols=count_per_segment(_SYMBOL.take(data), offsets),
        n_dup_lines=line_counts - distinct_line_counts,
        n_repeat_words=count_per_segment(_in_repeated_window(words), words.bounds),
        n_lines=line_counts,
        n_capitals=count_per_segment(_CAPITAL.take(data), offsets),
    )


def _count_lines(words: Words, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = find_runs(words.data != ord("\n"), offsets)
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    line_offsets = np.searchsorted(starts, offsets)
    text_indices = parent_indices(line_offsets)
    _, first_indices = np.unique(
        hash_with_tags(hash_spans(words.data, starts, ends), text_indices),
        return_index=True,
    )
    return np.diff(line_offsets), np.bincount(
        text_indices[first_indices], minlength=len(offsets) - 1
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    hashes, is_complete = hash_ngrams(words.hashes, words.bounds, _REPEAT_WINDOW)
    ngram_keys = hash_with_tags(hashes, parent_indices(words.bounds))[is_complete]
    _, inverse, counts = np.unique(ngram_keys, return_inverse=True, return_counts=True)
    repeat_starts = np.flatnonzero(is_complete)[counts[inverse] > 1]
    is_covered = np.zeros(len(hashes), bool)
    is_covered[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_covered
