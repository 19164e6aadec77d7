"""BPE vocabulary loading and Spark column expressions for encoding and decoding."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit

from matinee.llm.bpe.coder import BpeCodec
from matinee.llm.ragged import map_batches, iter_slices

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used to train the default ranks: contractions, letters, digits, symbols, whitespace.
DEFAULT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Large enough to amortize the fixed cost of a recursive query over many words.
_SLICE_SIZE = 1 << 20


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer that encodes each match of ``pattern`` independently and produces the same ids as tiktoken.

    ``vocabulary`` holds the ``id`` and ``bytes`` of each token. ``merges`` has one row per mergeable pair
    (``token``, ``following``), where ``rank`` is the id of the merged token. Both tables are sent to every task
    and take a few megabytes regardless of corpus size. Special-token strings are encoded as ordinary text.
    Letters and numbers are classified according to Unicode 16.0.
    """

    vocabulary: pa.Table
    merges: pa.Table
    pattern: str

    @classmethod
    def load(cls, path: str | None = None, pattern: str = DEFAULT_PATTERN) -> Tokenizer:
        """Load a local file of ``base64 rank`` lines. Defaults to ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
            .read_bytes()
            .splitlines()
        )
        return cls.of(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            },
            pattern,
        )

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = DEFAULT_PATTERN) -> Tokenizer:
        """Build a tokenizer from a token-to-rank mapping, which must include all 256 single-byte tokens."""
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        candidate_pairs = (
            (token[:index], token[index:])
            for token in ranks
            for index in range(1, len(token))
        )
        merges = [
            {
                "token": ranks[left],
                "following": ranks[right],
                "rank": ranks[left + right],
            }
            for left, right in candidate_pairs
            if left in ranks and right in ranks
        ]
        return cls(
            pa.table(
                {
                    "id": pa.array(ranks.values(), pa.int32()),
                    "bytes": pa.array(ranks.keys(), pa.binary()),
                }
            ),
            pa.Table.from_pylist(
                merges,
                pa.schema(dict.fromkeys(["token", "following", "rank"], pa.int32())),
            ),
            pattern,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as token ids. Null or empty text yields an empty array."""
        return self._column(BpeCodec.encode, "array<int>", coalesce(text, lit("")))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, skipping null and unknown ids. A null array yields empty bytes."""
        return self._column(BpeCodec.decode, "binary", coalesce(ids, array()))

    def round_trip(self, text: Column | str) -> Column:
        """Compute token ``ids``, their ``packed`` little-endian uint32 form and the ``decoded`` bytes in one pass."""
        result_type = "struct<ids: array<int>, packed: binary, decoded: binary>"
        return self._column(BpeCodec.round_trip, result_type, coalesce(text, lit("")))

    def _column(
        self,
        codec_fn: Callable[[BpeCodec, pa.Array], pa.Array],
        result_type: str,
        column: Column,
    ) -> Column:
        codec_args = self.vocabulary, self.merges, self.pattern

        def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = BpeCodec(*codec_args)
            with codec.database:
                for batch in batches:
                    for values in iter_slices(batch, _SLICE_SIZE):
                        yield codec_fn(codec, values)

        return map_batches(process_partition, result_type, column)
