"""Test that each pipeline stage drops or redacts the right documents and keeps clean ones. The credential is fake."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from matinee.llm.__main__ import main
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_table,
    make_documents_df,
    prose,
    generate_words,
    write_corpus,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def make_low_quality_text(seed):
    return "!! ".join(generate_words(60, seed)).upper()


def test_stages_handle_injected_defects_and_edge_cases(spark, tmp_path):
    clean = [(seed, prose(80, seed)) for seed in range(60)]
    low_quality = [(seed, make_low_quality_text(seed)) for seed in range(100, 130)]
    injected = {
        200: make_low_quality_text(200),
        201: prose(80, 1),
        202: prose(78, 2),
        203: f"{prose(60, 203)} {prose(30, 'item')}",
        204: f"{prose(80, 204)} password=madeup42",
        205: prose(150_000, 205),
    }
    edge_cases = [
        clean[0],
        (None, prose(80, 206), None, None),
        *enumerate(EDGE_CASE_TEXTS[:3], 300),
    ]
    docs_df = make_documents_df(
        spark, [*clean, *low_quality, *injected.items(), *edge_cases]
    )
    labels = [
        {"doc_id": row[0], "quality": int(row not in low_quality)}
        for row in clean + low_quality + edge_cases
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=docs_df.toArrow(),
        labels=pa.Table.from_pylist(labels, LABEL_SCHEMA),
        benchmark=pa.table([[1], [prose(30, "item")]], BENCHMARK_SCHEMA.names),
    )
    tokens_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out"))

    def read_stage_output(name):
        return spark.read.parquet(str(tmp_path / "out" / f"{name}.parquet"))

    remaining_ids = set(collect_by_id(docs_df))
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{*range(100, 130), 200}, {201, 202}, {203}, set()]
    ):
        remaining_ids -= dropped_ids
        assert read_stage_output(name).dtypes == docs_df.dtypes
        assert set(collect_by_id(read_stage_output(name))) == remaining_ids, name
    redacted = collect_by_id(read_stage_output("secret_scan"))
    assert (
        redacted[204]["text"].endswith("password=[REDACTED]")
        and redacted[300]["text"] is None
    )
    assert redacted[204]["n_chars"] == len(redacted[204]["text"])
    assert (
        tokens_df.count()
        == tokens_df.filter("lossless AND n_tokens = size(ids)").count()
        == len(remaining_ids)
    )


def test_empty_tables(spark, tmp_path):
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": LABEL_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
    }
    corpus_dir = write_corpus(
        tmp_path, **{name: schema.empty_table() for name, schema in schemas.items()}
    )
    assert corpus_pipeline.run(spark, corpus_dir).count() == 0


def test_command_line(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=make_document_table([(1, "hello world")])
    )
    main(["token_digests", corpus_dir, "--result-dir", corpus_dir])
    assert pq.read_table(tmp_path / "token_digests.parquet")[
        "n_tokens"
    ].to_pylist() == [2]
