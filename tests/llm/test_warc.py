"""Test that WARC revisit records resolve to the latest prior response for their URL. All records are synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from matinee.llm import jobs
from matinee.llm.warc import canonical_url, parse_records, resolve_revisits
from tests.llm.corpus import collect_by_id, add_conflicting_columns
from tests.support import rows_of

NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
RECORD_SCHEMA = (
    "record_id string, warc_type string, target_uri string, profile string, payload_digest string, truncated string, "
    "date timestamp, status int, headers array<struct<name: string, value: string>>, payload binary"
)
START_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def make_response_record(record_id, path, day, headers=(), **overrides):
    date = None if day is None else START_TIME + timedelta(days=day)
    metadata = {
        "record_id": record_id,
        "target_uri": path and f"http://site.invalid/{path}",
        "date": date,
    }
    response = {
        "warc_type": "response",
        "status": 200,
        "headers": headers,
        "payload": f"{record_id}".encode(),
    }
    return metadata | response | overrides


def make_revisit_record(*args, **overrides):
    defaults = {
        "warc_type": "revisit",
        "profile": NOT_MODIFIED_PROFILE,
        "status": 304,
        "payload": b"",
    }
    return make_response_record(*args, **defaults | overrides)


def run_resolve_revisits(spark, records):
    return resolve_revisits(
        add_conflicting_columns(spark.createDataFrame(records, RECORD_SCHEMA))
    )


def make_raw_record(fields, block):
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in {"Content-Length": len(block), **fields}.items()
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def test_canonical_urls(spark):
    expected = {
        "HTTPS://me@WWW.Site.invalid:443/A/b?z=1&utm_source=feed&a=2&#top": "site.invalid/A/b?a=2&z=1",
        "<http://site.invalid.?gclid=1>": "site.invalid/",
        "http://site.invalid:8080/#a?b": "site.invalid:8080/",
        "dns:site.invalid": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == expected


def test_cache_validators_determine_outcome(spark):
    etag = [("ETag", '"a"')]
    weak_etag = [("etag", 'W/"a"')]
    other_etag = [("ETag", '"b"')]
    monday = [("Last-Modified", "Monday")]
    friday = [("Last-Modified", "Friday")]
    cases = [
        (etag, etag, "validated"),
        (etag, weak_etag, "validated"),
        (weak_etag, weak_etag, "validated"),
        (weak_etag, etag, "mismatch"),
        (etag + monday, other_etag + monday, "mismatch"),
        (etag + monday, etag + friday, "validated"),
        (monday, etag + monday, "validated"),
        (monday, friday, "mismatch"),
        (etag, monday, "unvalidated"),
        (None, None, "unvalidated"),
    ]
    records = [
        make_response_record("old", "sum", 0, etag, payload_digest="1"),
        make_revisit_record("-1", "sum", 1, etag, payload_digest="2"),
    ]
    for i, (stored_headers, new_headers, _) in enumerate(cases):
        records += [
            make_response_record("old", f"{i}", 0, stored_headers),
            make_revisit_record(f"{i}", f"{i}", 1, new_headers),
        ]
    resolved = (
        run_resolve_revisits(spark, records)
        .orderBy(col("record_id").cast("int"))
        .collect()
    )
    assert [row.outcome for row in resolved] == [
        "mismatch",
        *(outcome for *_, outcome in cases),
    ]
    assert all(
        (row.payload is None) == (row.headers is None) == (row.outcome == "mismatch")
        for row in resolved
    )


def test_merges_only_allowed_headers(spark):
    stored = [
        ("Content-Length", "3"),
        ("Set-Cookie", "old"),
        ("Server", "one"),
        ("cache-control", "max-age=1"),
    ]
    allowed = [("Cache-Control", "max-age=9"), ("Set-Cookie", "a"), ("Set-Cookie", "b")]
    excluded = [
        ("Content-Length", "0"),
        ("Content-Encoding", "br"),
        ("Connection", "close, X-Hop"),
        ("X-Hop", "1"),
    ]
    large_payload = bytes(range(256)) * 8000
    records = [
        make_response_record("1", "a", 0, stored, payload=large_payload),
        make_revisit_record("2", "a", 1, excluded + allowed),
    ]
    (row,) = run_resolve_revisits(spark, records).collect()
    assert row.headers == [("Content-Length", "3"), ("Server", "one"), *allowed]
    assert (row.status, row.payload) == (200, large_payload)


@pytest.mark.usefixtures("as_if_large")
def test_as_of_join_handles_skewed_urls_ties_and_nulls(spark):
    rng = random.Random(0)

    def sample_path_and_day():
        return rng.choice(["hot", "hot", None, f"{rng.randrange(40)}"]), rng.choice(
            [None, *range(30)]
        )

    responses = [
        make_response_record(f"full{i}", *sample_path_and_day()) for i in range(60)
    ]
    revisits = [
        make_revisit_record(f"again{i}", *sample_path_and_day()) for i in range(400)
    ] + [make_revisit_record(None, "hot", 20)] * 150
    revisits += [make_response_record("plain", "hot", 25, status=304)]
    ineligible = [
        make_response_record("cut", "hot", 9, truncated="time"),
        make_response_record("error", "hot", 9, status=500),
    ]
    ineligible += [
        make_revisit_record(
            "digest", "hot", 9, profile="identical-payload-digest", status=200
        ),
        {"record_id": None},
    ]

    def find_original_id(record):
        if not record["date"] or not record["target_uri"]:
            return None
        same_url = [
            resp
            for resp in responses
            if resp["date"] and resp["target_uri"] == record["target_uri"]
        ]
        earlier = [
            (resp["date"], resp["record_id"])
            for resp in same_url
            if resp["date"] < record["date"]
        ]
        return max(earlier)[1] if earlier else None

    resolved_df = run_resolve_revisits(
        spark, responses + responses[:9] + revisits + ineligible
    )
    actual = resolved_df.select(
        "record_id", "original_id", col("payload").cast("string")
    ).collect()
    expected = [
        (record["record_id"], find_original_id(record), find_original_id(record))
        for record in revisits
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_raw_records_end_to_end(spark, tmp_path):
    body = b"\xff\xfe\r\n\r\nnot text"

    def make_warc_headers(warc_type, day):
        metadata = {
            "WARC-Target-URI": "<http://site.invalid/>",
            "WARC-Date": f"2024-01-0{day}T00:00:00.5Z",
        }
        return {"warc-type": warc_type, "WARC-Record-ID": f"{day}", **metadata}

    records = [
        make_raw_record(
            make_warc_headers("response", 1),
            b"HTTP/1.1 200 OK\r\nLink: a,\r\n\tb\r\nX-Name:caf\xe9\r\n\r\n" + body,
        ),
        make_raw_record(
            make_warc_headers("response", 2), b"HTTP/1.1 200 OK\r\n\r\nwhole body"
        )[:-9],
        make_raw_record(
            {**make_warc_headers("revisit", 3), "WARC-Profile": NOT_MODIFIED_PROFILE},
            b"",
        ),
        *[b"", b"\xff garbage", None],
    ]
    raw_df = spark.createDataFrame([(record,) for record in records], "record binary")
    assert (
        collect_by_id(parse_records(add_conflicting_columns(raw_df)), "record_id")["2"][
            "truncated"
        ]
        == "unspecified"
    )
    raw_df.write.parquet(str(tmp_path / "warc_records.parquet"))
    (row,) = jobs.restored_revisits(spark, str(tmp_path)).collect()
    assert (row.original_id, row.payload, row.headers) == (
        "1",
        body,
        [("Link", "a, b"), ("X-Name", "caf�")],
    )


def test_empty_input(spark):
    assert rows_of(run_resolve_revisits(spark, [])) == []
