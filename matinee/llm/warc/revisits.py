"""As-of join of WARC revisit records to their original responses, used to reconstruct the full responses.

The join runs on headers only. Payloads are joined in afterwards, and only those referenced by a revisit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from matinee.llm.prefilter import bloom_prefilter
from matinee.llm.warc.headers import update_stored_headers, validators_match
from matinee.llm.warc.urls import canonical_url
from matinee.operators.skew import estimate_hot_keys, join_dimension
from matinee.session import get_shuffle_partitions
from matinee.workspace import materialize, release

_CAPTURE_COLUMNS = (
    "record_id",
    "target_uri",
    "date",
    "payload_digest",
    "status",
    "headers",
)
# Revisits sort before responses with the same timestamp, so they only match strictly earlier responses.
_SORT_COLUMNS = ("date", "is_full", "key")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each "not modified" record in ``records`` (from ``parse_records``) to its original response.

    A "not modified" record is a revisit with the server-not-modified profile, or a revisit or response with status
    304. Its original is the latest full response (status 200, not truncated) with the same canonical URL and a
    strictly earlier timestamp. The result has the record's ``record_id``, ``target_uri``, ``canonical_url`` and
    ``date``, plus ``original_id``, ``original_date`` and an ``outcome``:

    - ``validated``: the payload digest, ETag or Last-Modified date matches, and no applicable validator conflicts.
    - ``unvalidated``: the two records have no validator in common.
    - ``mismatch``: the server referred to a version that is not in the archive.
    - ``no_original``: there is no earlier response, or the record has no valid URL or date.

    The first two outcomes get the original's ``status`` and ``payload`` and the updated ``headers``; the others get
    nulls. Timestamp ties between responses go to the greatest ``record_id``. Duplicate revisits are each resolved.
    Null headers are treated as empty. Other columns are ignored, and empty input returns an empty result.
    """
    warc_type = col("warc_type")
    status = col("status")
    is_full = (
        (warc_type == "response")
        & (status == 200)
        & isnull("truncated")
        & isnotnull("payload")
    )
    has_not_modified_profile = (warc_type == "revisit") & col("profile").endswith(
        "/server-not-modified"
    )
    is_revisit = has_not_modified_profile | warc_type.isin("revisit", "response") & (
        status == 304
    )
    key = struct(
        "record_id", xxhash64("target_uri", "date", "payload").alias("fingerprint")
    ).alias("key")
    captures = records.select(
        canonical_url("target_uri").alias("url"),
        "date",
        when(is_full, True).when(is_revisit, False).alias("is_full"),
        key,
        struct(*_CAPTURE_COLUMNS, key).alias("capture"),
    )
    materialized = materialize(captures)
    resolved = materialize(
        _validate_revisits(_with_originals(materialized.filter("is_full IS NOT NULL")))
    )
    release(materialized)
    payloads = bloom_prefilter(
        records.select(key, "payload"), resolved, "key"
    ).dropDuplicates(["key"])
    return join_dimension(resolved, payloads, "key").drop("key")


def _validate_revisits(revisits: DataFrame) -> DataFrame:
    """Validate each revisit and return the output columns, with the original's ``key`` in place of its payload."""
    digests_match = col("capture.payload_digest") == col("original.payload_digest")
    is_match = least(
        digests_match, validators_match(col("original.headers"), col("capture.headers"))
    )
    outcome = (
        when(isnull("original"), "no_original")
        .when(isnull("agree"), "unvalidated")
        .when(col("agree"), "validated")
        .otherwise("mismatch")
    )
    resolved = outcome.isin("validated", "unvalidated")
    return revisits.withColumn("agree", is_match).select(
        "capture.record_id",
        "capture.target_uri",
        col("url").alias("canonical_url"),
        "capture.date",
        outcome.alias("outcome"),
        col("original.record_id").alias("original_id"),
        col("original.date").alias("original_date"),
        when(resolved, col("original.status")).alias("status"),
        when(
            resolved,
            update_stored_headers(col("original.headers"), col("capture.headers")),
        ).alias("headers"),
        when(resolved, col("original.key")).alias("key"),
    )


def _with_originals(captures: DataFrame) -> DataFrame:
    """Return each revisit with its ``original`` capture, using one time-ordered window pass per URL.

    Hot URLs are split into time ranges, each seeded with the latest response from the preceding ranges.
    """
    valid = captures.filter("NOT is_full OR url IS NOT NULL AND date IS NOT NULL")
    timeline = valid.withColumn("stretch", lit(0))
    if hot_keys := estimate_hot_keys(valid, ["url"]):
        is_hot = xxhash64("url").isin(list(hot_keys))
        timeline = timeline.filter(~is_hot).unionByName(
            _split_by_time_range(valid.filter(is_hot))
        )
    window = (
        Window.partitionBy("url", "stretch")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    original = last(when(col("is_full"), col("capture")), ignorenulls=True).over(window)
    return timeline.withColumn("original", original).filter("NOT is_full")


def _split_by_time_range(captures: DataFrame) -> DataFrame:
    # The source partition ID is a tiebreaker, so even identical rows can be split across ranges.
    partitioned = captures.withColumn(
        "stretch", spark_partition_id()
    ).repartitionByRange(
        get_shuffle_partitions(captures.sparkSession), "url", *_SORT_COLUMNS, "stretch"
    )
    ranges = materialize(partitioned.withColumn("stretch", spark_partition_id()))
    response = when(col("is_full"), struct(*_SORT_COLUMNS, "capture"))
    latest_per_range = ranges.groupBy("url", "stretch").agg(
        F.max(response).alias("last")
    )
    preceding = (
        Window.partitionBy("url")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lookback_rows = latest_per_range.withColumn(
        "carried", F.max("last").over(preceding)
    ).filter("carried IS NOT NULL")
    return ranges.unionByName(lookback_rows.select("url", "stretch", "carried.*"))
