"""Per-partition BPE encoding and decoding with DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from matinee.batches import flatten_lists
from matinee.llm.bpe.splitting import split_words
from matinee.llm.bpe.windows import WINDOW_BYTES, encode_in_windows
from matinee.llm.ragged import (
    as_binary,
    as_lists,
    as_struct,
    lengths_to_offsets,
    string_buffers,
    value_lengths,
    parent_indices,
    concat_ranges,
    iter_slices,
)

# Each row holds one token of a word and the next token. Each iteration merges every word's leftmost lowest-rank
# pair and updates the surrounding rows. Words with no mergeable pair are marked done and exit the recursion.
MERGE_TOKENS_SQL = """
WITH RECURSIVE tokens(word, place, token, following, done) AS (
    SELECT word, place, token, following, false FROM symbols
    UNION ALL
    SELECT word,
           CASE WHEN place > pair THEN place - 1 ELSE place END,
           CASE WHEN place = pair + 1 THEN merged ELSE token END,
           CASE WHEN place = pair - 1 THEN merged ELSE following END,
           pair IS NULL
    FROM tokens LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS merged, (best & 2147483647)::INTEGER AS pair
        FROM (
            SELECT word, min(rank::BIGINT << 32 | place) AS best
            FROM tokens JOIN merges USING (token, following)
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT done AND place IS DISTINCT FROM pair
)
SELECT word, token FROM tokens WHERE done ORDER BY word, place
"""

DECODE_TOKENS_SQL = """
SELECT text, list(bytes ORDER BY place) AS spelling
FROM encoded JOIN vocabulary USING (id)
GROUP BY text
ORDER BY text
"""

# Each partition caches token ids by word. The cache is reset when it exceeds this size.
_MOST_REMEMBERED_BYTES = 32 << 20
# The recursive CTE retains every iteration, so a word's row count is roughly the square of its length.
_ROWS_PER_QUERY = 6_000_000


class BpeCodec:
    """BPE codec backed by in-memory vocabulary and merge tables, with a cache of encoded words."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table, pattern: str):
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        for name, table in {"vocabulary": vocabulary, "merges": merges}.items():
            self.database.from_arrow(table).create(name)
        self._pattern = regex.compile(pattern)
        self._tokens = vocabulary["bytes"].combine_chunks()
        self._token_ids = vocabulary["id"].to_numpy()
        self._byte_ids = self._token_ids[
            pc.index_in([bytes([value]) for value in range(256)], self._tokens)
        ]
        self._token_lengths = np.bincount(
            self._token_ids, value_lengths(self._tokens)
        ).astype(np.int64)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. BPE merges run only for uncached words."""
        word_lists = split_words(texts, self._pattern)
        words = word_lists.values.cast(pa.binary()).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return as_lists(ids.values, ids.offsets.take(word_lists.offsets))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        lengths = value_lengths(ids)
        encoded = {
            "text": parent_indices(lengths_to_offsets(lengths)),
            "place": concat_ranges(0, lengths),
            "id": pc.list_flatten(ids),
        }
        decoded = self._query(DECODE_TOKENS_SQL, encoded=encoded)
        data, token_offsets = string_buffers(
            pc.list_flatten(decoded["spelling"].combine_chunks())
        )
        token_counts = np.zeros(len(ids), np.int64)
        token_counts[decoded["text"].to_numpy()] = value_lengths(decoded["spelling"])
        return as_binary(data, token_offsets[lengths_to_offsets(token_counts)])

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, both as a list and packed as bytes, along with the decoded bytes."""
        ids = self.encode(texts)
        packed = as_binary(
            flatten_lists(ids).astype("<u4"), 4 * lengths_to_offsets(value_lengths(ids))
        )
        return as_struct(ids=ids, packed=packed, decoded=self.decode(ids))

    def _forget(self) -> None:
        """Reset the cache to the vocabulary, so a word that matches a token maps directly to it, bypassing merges."""
        self._words, self._word_ids = self._tokens, as_lists(
            self._token_ids, np.arange(len(self._tokens) + 1)
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > _MOST_REMEMBERED_BYTES:
            self._forget()
        # Build the hash table on the small set of input words and probe it with the much larger cache.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        is_long = value_lengths(words) > WINDOW_BYTES
        short_misses = np.flatnonzero((cache_indices < 0) & ~is_long)
        long_misses = np.flatnonzero((cache_indices < 0) & is_long)
        long_ids = encode_in_windows(
            words.take(long_misses).to_pylist(), self._contract, self._token_lengths
        )
        misses = np.concatenate([short_misses, long_misses])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._contract(words.take(short_misses)), long_ids]
        )
        return self._word_ids.take(cache_indices)

    def _contract(self, words: pa.Array) -> pa.Array:
        batches = iter_slices(words, _ROWS_PER_QUERY, value_lengths(words) ** 2)
        return pa.chunked_array(
            map(self._contract_at_once, batches), pa.list_(pa.int32())
        ).combine_chunks()

    def _contract_at_once(self, words: pa.Array) -> pa.Array:
        data, offsets = string_buffers(words)
        tokens = self._byte_ids[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        word_indices = parent_indices(offsets).astype(np.int32)
        positions = concat_ranges(0, np.diff(offsets)).astype(np.int32)
        symbols = {
            "word": word_indices,
            "place": positions,
            "token": tokens,
            "following": next_tokens,
        }
        merged = self._query(MERGE_TOKENS_SQL, symbols=symbols)
        return as_lists(
            merged["token"].to_numpy(),
            np.searchsorted(merged["word"].to_numpy(), np.arange(len(words) + 1)),
        )

    def _query(
        self, statement: str, **tables: dict[str, np.ndarray | pa.Array]
    ) -> pa.Table:
        for name, columns in tables.items():
            self.database.register(name, pa.table(columns))
        return self.database.sql(statement).to_arrow_table()
