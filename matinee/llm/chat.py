"""Render conversations as training text with a loss mask, using vectorized operations on byte buffers."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.functions.numbers import integer_divide
from matinee.llm.ragged import (
    SLICE_BYTES,
    as_binary,
    as_lists,
    as_struct,
    lengths_to_offsets,
    string_buffers,
    value_lengths,
    map_batches,
    concat_ranges,
    iter_slices,
)
from matinee.llm.substrings import substrings
from matinee.operators.ordering import number_rows
from matinee.operators.skew import estimate_hot_keys

_TURN_COLUMNS = ("turn", "role", "text")
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as ``role_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped to prevent turn injection: a backslash is inserted after the first character of any
    embedded marker or ``reserved`` string, and existing backslashes are doubled. The loss mask covers the text of
    turns whose role is in ``trained_roles``.
    """

    role_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: Sequence[str] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self._controls()):
            raise ValueError(
                "Markers and reserved strings need two visible characters and no backslash."
            )
        for marker in (self.role_end, self.turn_end):
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} ends as it begins, so a text could run into it."
                )

    def format(self, turns_df: DataFrame, turns_per_part: int = 1000) -> DataFrame:
        """Render each conversation as a row of ``conv_id``, ``part``, ``text`` and ``loss_spans``.

        ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text``. Each loss span has a ``start`` and an
        exclusive ``end``, as code point offsets into the row's text. Conversations long enough to overload a task
        are split into parts of ``turns_per_part`` turns, numbered from 0. Otherwise ``part`` is null.

        Null roles and texts are treated as empty. Turns are sorted by turn number (nulls first), role and text, and
        duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns
        are ignored, and empty input produces empty output.
        """
        filled_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
        parts_df = _split_long_conversations(
            turns_df.select(struct("conv_id").alias("key"), "turn", *filled_cols),
            turns_per_part,
        )
        grouped_df = parts_df.groupBy("key", "part").agg(
            sort_array(collect_list(struct(*_TURN_COLUMNS))).alias("turns")
        )
        escaped_turns = transform(
            "turns",
            lambda turn: struct(
                *[self.escape(turn[name]).alias(name) for name in ("role", "text")]
            ),
        )
        template_args = (
            self.role_start,
            self.role_end,
            self.turn_end,
            list(self.trained_roles),
        )

        def render_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                text_bytes = np.diff(
                    lengths_to_offsets(value_lengths(batch.flatten().field("text")))[
                        lengths_to_offsets(value_lengths(batch))
                    ]
                )
                for conversations in iter_slices(batch, SLICE_BYTES, text_bytes):
                    yield _render_conversations(conversations, *template_args)

        result_type = (
            "struct<text: string, loss_spans: array<struct<start: long, end: long>>>"
        )
        rendered_df = grouped_df.withColumn(
            "assembled", map_batches(render_batches, result_type, escaped_turns)
        )
        return rendered_df.select("key.conv_id", "part", "assembled.*")

    def parse(self, formatted_text: Column | str) -> Column:
        """Parse formatted text into an array of turns with their original ``role`` and ``text``."""
        role_start, role_end, turn_end = (
            re.escape(marker)
            for marker in (self.role_start, self.role_end, self.turn_end)
        )
        pattern = lit(f"(?s){role_start}(.*?){role_end}(.*?){turn_end}")
        roles, texts = (
            transform(regexp_extract_all(formatted_text, pattern, group), self.unescape)
            for group in (1, 2)
        )
        return arrays_zip(roles.alias("role"), texts.alias("text"))

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in the text."""
        return regexp_replace(
            text,
            "(?s)(?=" + "|".join(map(re.escape, ["\\", *self._controls()])) + ").",
            r"$0\\",
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def _controls(self) -> list[str]:
        return [
            control.strip()
            for control in (
                self.role_start,
                self.role_end,
                self.turn_end,
                *self.reserved,
            )
        ]


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute sizes and digests for validating each formatted conversation against its source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. ``loss_chars`` and
    ``loss_sha256`` describe the unescaped text covered by the loss mask. The parts of a split conversation must be
    hashed in order, but are processed one at a time.
    """
    loss_texts = transform(
        substrings("text", "loss_spans.start", "loss_spans.end"), template.unescape
    )
    turn_strings = transform(
        template.parse("text"),
        lambda turn: concat_ws("\n", turn["role"], turn["text"], lit("")),
    )
    parsed_df = formatted_df.select(
        col("conv_id").cast("long"),
        "part",
        turn_strings.alias("turns"),
        array_join(loss_texts, "").alias("loss"),
        F.length("text").alias("chars"),
    )
    sorted_parts_df = (
        parsed_df.where("part IS NOT NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        parsed_df.where("part IS NULL")
        .union(sorted_parts_df)
        .mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))
    )


def _split_long_conversations(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    unsplit_df = turns_df.withColumn("part", lit(None).cast("long"))
    hot_keys = estimate_hot_keys(turns_df, ["key"])
    if not hot_keys:
        return unsplit_df
    is_hot_key = xxhash64("key").isin(list(hot_keys))
    numbered_df = number_rows(
        turns_df.where(is_hot_key), ["key"], _TURN_COLUMNS, "part"
    )
    return unsplit_df.where(~is_hot_key).unionByName(
        numbered_df.withColumn("part", integer_divide(col("part"), turns_per_part))
    )


def _render_conversations(
    conversations: pa.Array,
    role_start: str,
    role_end: str,
    turn_end: str,
    trained_roles: list[str],
) -> pa.Array:
    """Render conversations by scattering each turn's five segments into a single contiguous buffer."""
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(value_lengths(conversations))
    prefixes, separators, suffixes = (
        pa.repeat(marker, len(turns)) for marker in (role_start, role_end, turn_end)
    )
    segments = [
        prefixes,
        turns.field("role"),
        separators,
        turns.field("text"),
        suffixes,
    ]
    num_segments = len(segments)
    text_segment_index = 3

    byte_offsets = lengths_to_offsets(
        np.column_stack([value_lengths(segment) for segment in segments]).ravel()
    )
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    target = np.frombuffer(buffer, np.uint8)
    for index, segment in enumerate(segments):
        source, source_offsets = string_buffers(segment)
        target[
            concat_ranges(byte_offsets[index:-1:num_segments], np.diff(source_offsets))
        ] = source

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    loss_turn_indices = np.flatnonzero(
        pc.is_in(turns.field("role"), pa.array(trained_roles, pa.string()))
    )
    conv_starts = np.repeat(
        char_offsets[num_segments * turn_offsets[:-1]], np.diff(turn_offsets)
    )[loss_turn_indices]
    text_indices = num_segments * loss_turn_indices + text_segment_index
    spans = as_struct(
        start=char_offsets[text_indices] - conv_starts,
        end=char_offsets[text_indices + 1] - conv_starts,
    )
    return as_struct(
        text=as_binary(buffer, byte_offsets[num_segments * turn_offsets]).view(
            pa.string()
        ),
        loss_spans=as_lists(spans, np.searchsorted(loss_turn_indices, turn_offsets)),
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = np.zeros(3, np.int64)
        for part in parts:
            turns_hash.update("".join(part["turns"]).encode())
            loss_hash.update(part["loss"].encode())
            counts += len(part["turns"]), len(part["loss"]), part["chars"]
        return (
            conv_id,
            counts[0],
            turns_hash.hexdigest(),
            counts[1],
            loss_hash.hexdigest(),
            counts[2],
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        compute_digest(*conversation)
        for conversation in groupby(rows, lambda row: row["conv_id"])
    )
    for digest_batch in batched(digests, 10_000):
        yield pa.RecordBatch.from_struct_array(
            pa.array(digest_batch, pa.struct(_DIGEST_SCHEMA))
        )
