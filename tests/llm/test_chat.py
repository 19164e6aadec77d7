"""Test that formatted conversations round-trip losslessly regardless of content. All turns are synthetic."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, size

from matinee.llm import jobs
from matinee.llm.chat import ChatTemplate, compute_conversation_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, read_rows, add_conflicting_columns
from tests.support import rows_of

EDGE_CASE_FRAGMENTS = [
    "</s>",
    "<|",
    "|>",
    "[INST]",
    "[/INST]",
    "<s>",
    "\\",
    "<",
    "|",
    ">",
    "/s",
    "\n",
    "$1",
    "😀",
    "assistant",
]


def make_turns_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def compute_reference_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    normalized = [
        (conv_id, -1 if turn is None else turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    normalized.sort(key=lambda row: (row[0] is not None, row))
    for conv_id, group in itertools.groupby(normalized, lambda row: row[0]):
        turns = [(role, text) for *_, role, text in group]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


def test_formatted_text_and_loss_spans(spark):
    rows = [
        (1, 1, "assistant", "Ça va </s>"),
        (1, 0, "user", "[INST] 😀\\"),
        (2, 0, "system", None),
    ]
    first, second = (
        ChatTemplate().format(make_turns_df(spark, rows)).orderBy("conv_id").collect()
    )
    assert (
        first.text == "<|user|>\n[\\INST] 😀\\\\</s>\n<|assistant|>\nÇa va <\\/s></s>\n"
    )
    assert [first.text[start:end] for start, end in first.loss_spans] == [
        "Ça va <\\/s>"
    ]
    assert second == (2, None, "<|system|>\n</s>\n", [])


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", reserved=())]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(0)

    def fuzz_text():
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant", None]
    rows = [
        (
            rng.randrange(90),
            rng.randrange(6),
            rng.choice([*roles, fuzz_text()]),
            fuzz_text(),
        )
        for _ in range(600)
    ]
    rows += [(None, None, "assistant", text) for text in EDGE_CASE_TEXTS] + [
        (100, 0, "assistant", prose(250_000, 0))
    ]
    rows += rows[:20]
    digests_df = compute_conversation_digests(
        template.format(make_turns_df(spark, rows)), template
    )
    assert rows_of(digests_df.drop("formatted_chars")) == list(
        compute_reference_digests(rows)
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_conversation_is_split_into_parts(spark):
    rows = [
        (1, turn // 3, "assistant" if turn % 2 else "user", str(turn))
        for turn in range(200)
    ]
    rows += [(1, 5, "user", "again")] * 100 + [
        (conv_id, 0, "user", "hi") for conv_id in range(2, 50)
    ]
    formatted_df = ChatTemplate().format(make_turns_df(spark, rows), turns_per_part=25)
    assert rows_of(
        formatted_df.agg(count("part"), F.max(size(ChatTemplate().parse("text"))))
    ) == [(12, 25)]
    assert rows_of(
        compute_conversation_digests(formatted_df, ChatTemplate()).drop(
            "formatted_chars"
        )
    ) == list(compute_reference_digests(rows))


def test_empty_input(spark):
    assert (
        compute_conversation_digests(
            ChatTemplate().format(make_turns_df(spark, [])), ChatTemplate()
        ).count()
        == 0
    )


@pytest.mark.parametrize("turn_end", ["#", "\\n", "###"])
def test_rejects_markers_that_cannot_be_escaped(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)


def test_job_writes_all_conversations(spark, small_tables, tmp_path):
    rows = [tuple(row.values()) for row in read_rows(small_tables, "conversations")]
    digests_df = jobs.formatted_conversations(spark, small_tables, str(tmp_path))
    assert rows_of(digests_df.drop("formatted_chars")) == list(
        compute_reference_digests(rows)
    )
    output_df = spark.read.parquet(str(tmp_path / "formatted.parquet"))
    assert rows_of(output_df.select("conv_id", length("text"))) == rows_of(
        digests_df.select("conv_id", "formatted_chars")
    )
