"""Linear-time extraction of many substrings from a long text, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    get,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    substr,
    transform,
    when,
    zip_with,
)

_BLOCK_BITS = 10
_BLOCK_SIZE = 1 << _BLOCK_BITS


def substrings(text: Column | str, starts: Column | str, ends: Column | str) -> Column:
    """Return ``text[start:end]`` for each pair of zero-based code point offsets, or null where ``end < start``.

    Spark locates a code point by scanning all preceding UTF-8 bytes. To avoid repeated scans, the text is split into
    blocks once and each substring is read only from the blocks it overlaps.
    """

    def extract_from_blocks(blocks: Column) -> Column:
        def extract_substring(start: Column, end: Column) -> Column:
            block_indices = sequence(
                *[
                    shiftright(offset.cast("int"), _BLOCK_BITS)
                    for offset in (start, end)
                ]
            )
            block_text = array_join(
                transform(block_indices, lambda index: get(blocks, index)), ""
            )
            return when(
                start <= end, substr(block_text, start % _BLOCK_SIZE + 1, end - start)
            )

        return zip_with(starts, ends, extract_substring)

    # Wrap the blocks in a single-element array so they are evaluated once rather than once per substring.
    return transform(
        array(regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)),
        extract_from_blocks,
    )[0]
