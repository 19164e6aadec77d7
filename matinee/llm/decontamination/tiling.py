"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one item and one text."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

_MODULUS = 2**61 - 1
_BASE = 1_000_003


class Tile(NamedTuple):
    """A match of ``length`` words, starting at ``item_word`` in the item and ``text_word`` in the text."""

    item_word: int
    text_word: int
    length: int


def greedy_string_tiling(
    item: Mapping[int, int], text: Mapping[int, int], min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked words, down to ``min_length`` words.

    Both inputs map ascending positions to words. Missing positions never match, so words are marked by deleting
    them. Ties in length are broken by the earliest position in the item, then in the text.
    """
    item, text, tiles = dict(item), dict(text), []
    search_length = len(item)
    while search_length >= min_length and len(item) >= min_length:
        queue = [
            (-match.length, match)
            for match in _find_maximal_matches(item, text, search_length)
        ]
        heapq.heapify(queue)
        while queue and len(item) >= search_length:
            _, match = heapq.heappop(queue)
            fragments = list(_split_unmarked_tiles(item, text, match))
            if fragments == [match]:
                tiles.append(match)
                for offset in range(match.length):
                    del item[match.item_word + offset], text[match.text_word + offset]
            else:
                for fragment in fragments:
                    if fragment.length >= search_length:
                        heapq.heappush(queue, (-fragment.length, fragment))
        search_length = (
            max(search_length // 2, min_length) if search_length > min_length else 0
        )
    return sorted(tiles)


def _find_maximal_matches(
    item: dict[int, int], text: dict[int, int], min_length: int
) -> Iterator[Tile]:
    starts_by_hash = defaultdict(list)
    for start, fingerprint in _rolling_hashes(item, min_length):
        starts_by_hash[fingerprint].append(start)
    for text_pos, fingerprint in _rolling_hashes(text, min_length):
        for item_pos in starts_by_hash.get(fingerprint, ()):
            if _words_match(item, text, item_pos - 1, text_pos - 1):
                continue
            length = 0
            while _words_match(item, text, item_pos + length, text_pos + length):
                length += 1
            if length >= min_length:
                yield Tile(item_pos, text_pos, length)


def _rolling_hashes(words: dict[int, int], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and Karp-Rabin hash of each window of ``length`` consecutive words."""
    outgoing_weight = pow(_BASE, length, _MODULUS)
    fingerprint = run_length = 0
    for position, word in words.items():
        if position - 1 not in words:
            fingerprint = run_length = 0
        run_length += 1
        outgoing_word = words[position - length] if run_length > length else 0
        fingerprint = (
            fingerprint * _BASE + word - outgoing_word * outgoing_weight
        ) % _MODULUS
        if run_length >= length:
            yield position - length + 1, fingerprint


def _words_match(
    item: dict[int, int], text: dict[int, int], item_pos: int, text_pos: int
) -> bool:
    return item_pos in item and item[item_pos] == text.get(text_pos)


def _split_unmarked_tiles(
    item: dict[int, int], text: dict[int, int], match: Tile
) -> Iterator[Tile]:
    def is_unmarked_at(offset: int) -> bool:
        return match.item_word + offset in item and match.text_word + offset in text

    for is_unmarked, run in groupby(range(match.length), is_unmarked_at):
        if is_unmarked:
            offsets = list(run)
            yield Tile(
                match.item_word + offsets[0], match.text_word + offsets[0], len(offsets)
            )
