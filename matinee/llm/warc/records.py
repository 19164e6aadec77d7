"""Parsing of WARC records (ISO 28500) into columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    substr,
    substring_index,
    when,
)

from matinee.llm.warc.headers import field_value, parse_fields

_BLANK_LINE = "\r\n\r\n"
_NAMED_FIELDS = {
    "record_id": "WARC-Record-ID",
    "warc_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "truncated": "WARC-Truncated",
}


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the binary column ``record``, which holds one uncompressed WARC record per row.

    The result has the WARC fields ``record_id``, ``warc_type``, ``target_uri``, ``profile``, ``payload_digest``,
    ``truncated`` and ``date``, and the HTTP message's ``status``, ``headers`` and ``payload``. Missing or malformed
    values are null. A record shorter than its declared length is marked as truncated. Other columns are ignored.
    """
    head = _message_head(col("record"))
    fields = parse_fields(make_valid_utf8(head))
    body = _message_body(col("record"), head)
    split_df = raw_df.select(fields.alias("fields"), body.alias("rest"))
    content_length = field_value("fields", "Content-Length").try_cast("int")
    blocks_df = split_df.select(
        *[
            field_value("fields", field).alias(name)
            for name, field in _NAMED_FIELDS.items()
        ],
        field_value("fields", "WARC-Date").try_cast("timestamp").alias("date"),
        (length("rest") < content_length).alias("cut_short"),
        substr("rest", lit(1), content_length).alias("block"),
    )
    head = _message_head(col("block"))
    http_df = blocks_df.withColumn(
        "head", when(col("block").cast("string").startswith("HTTP/"), head)
    )
    head_utf8 = make_valid_utf8("head")
    return http_df.withColumn(
        "truncated", coalesce("truncated", when(col("cut_short"), "unspecified"))
    ).select(
        *_NAMED_FIELDS,
        "date",
        regexp_extract(head_utf8, r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        parse_fields(head_utf8).alias("headers"),
        _message_body(col("block"), col("head")).alias("payload"),
    )


def _message_head(message: Column) -> Column:
    """Return the bytes before the first blank line. The string cast neither validates nor modifies them."""
    return substring_index(message.cast("string"), _BLANK_LINE, 1)


def _message_body(message: Column, head: Column) -> Column:
    return substr(message, octet_length(head) + len(_BLANK_LINE) + 1)
