"""Test that the recursive BPE queries produce the same token ids as tiktoken and decode to the original bytes."""

import dataclasses
import hashlib
import random
import string

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from matinee.llm import jobs
from matinee.llm.bpe import Tokenizer, coder
from matinee.llm.bpe.splitting import split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose, read_rows
from tests.support import rows_of

SINGLE_BYTES = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


def make_reference_encoder(tokenizer):
    ranks = dict(
        zip(
            tokenizer.vocabulary["bytes"].to_pylist(),
            tokenizer.vocabulary["id"].to_pylist(),
        )
    )
    encoding = tiktoken.Encoding(
        "test", pat_str=tokenizer.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def assert_matches_reference_encoder(tokenizer, *batches):
    encode = make_reference_encoder(tokenizer)
    codec = coder.BpeCodec(tokenizer.vocabulary, tokenizer.merges, tokenizer.pattern)
    for texts in batches:
        result = codec.round_trip(pa.array(texts))
        assert result.field("ids").to_pylist() == list(map(encode, texts))
        assert result.field("decoded").to_pylist() == [text.encode() for text in texts]


def test_mixed_scripts_match_tiktoken_with_cache_eviction(tokenizer, monkeypatch):
    fragments = [
        *" \t\n\r\x1c\x85 'sStdl09²٣é漢😀́!.-",
        "<|endoftext|>",
        "  ",
        " the",
        "'ll",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 50))
        for seed in range(900)
    ]
    assert_matches_reference_encoder(tokenizer, texts[:300], [""], texts[300:])
    monkeypatch.setattr(coder, "_MOST_REMEMBERED_BYTES", 0)
    assert_matches_reference_encoder(tokenizer, texts[:300], texts[200:])


@pytest.mark.parametrize("character_class", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(character_class):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    matched_bytes = make_reference_encoder(Tokenizer.of(SINGLE_BYTES, character_class))(
        all_chars
    )
    (words,) = split_words(
        pa.array([all_chars]), regex.compile(character_class)
    ).to_pylist()
    assert set(words) == set(bytes(matched_bytes).decode())


def test_handles_recent_code_points_and_capture_groups(tokenizer):
    texts = ["it\u088f's a\U000323b0'll 1\U00011de0'd \U0010ffff", "it's plain"]
    assert_matches_reference_encoder(tokenizer, texts)
    assert_matches_reference_encoder(
        dataclasses.replace(tokenizer, pattern=r"( ?)(\p{L}+)|\P{L}"), texts
    )


def test_chunked_long_words_match_tiktoken(tokenizer):
    rng = random.Random(0)
    texts = [
        prefix + char * count
        for prefix in ("", " ")
        for char in "a=- \n0漢"
        for count in (127, 129, 225, 3001)
    ]
    texts += [
        "".join(rng.choices(string.ascii_lowercase, k=length))
        for length in (128, 129, 224, 20_000)
    ]
    assert_matches_reference_encoder(tokenizer, texts)


@pytest.mark.parametrize("seed", range(4))
def test_handles_arbitrary_merge_rank_order(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randrange(2, 7))).encode() for _ in range(40)
    )
    tokenizer = Tokenizer.of(
        SINGLE_BYTES | {token: 256 + rank for rank, token in enumerate(tokens)}
    )
    texts = [
        "".join(rng.choices("ab", k=length)) for length in [*range(40), 500, 2000]
    ] + ["ab" * 300, "aab" * 200]
    assert_matches_reference_encoder(tokenizer, texts)


def test_column_expressions_round_trip_edge_cases(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, "x", prose(250_000, 0), " " + "a" * 300_000]
    docs_df = make_documents_df(spark, [(None, text) for text in texts])
    encoded_df = docs_df.select("text", tokenizer.encode("text").alias("ids"))
    rows = encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect()
    encode = make_reference_encoder(tokenizer)
    assert [row.ids for row in rows] == [encode(text or "") for text in texts]
    assert [bytes(row.decoded) for row in rows] == [
        (text or "").encode() for text in texts
    ]
    assert docs_df.limit(0).select(tokenizer.round_trip("text")).count() == 0


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, 999],), ([104, -1, None, 105],)], "ids array<int>"
    )
    assert rows_of(ids_df.select(Tokenizer.of(SINGLE_BYTES).decode("ids"))) == [
        (b"",),
        (b"",),
        (b"",),
        (b"hi",),
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer.of({b"a": 0})


def test_job_digests_match_reference(spark, small_tables, tokenizer):
    encode = make_reference_encoder(tokenizer)
    expected = []
    for row in read_rows(small_tables, "documents"):
        ids = np.array(encode(row["text"]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), row["text"].encode())
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert rows_of(jobs.token_digests(spark, small_tables)) == sorted(expected)
