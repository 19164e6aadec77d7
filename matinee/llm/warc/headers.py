"""Header parsing into arrays of ``name``/``value`` structs, and RFC 9111 handling of 304 responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    concat,
    get,
    instr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
)

# Headers that apply to a single connection only.
_HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
# Headers that describe how to interpret the stored payload.
_PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)


def parse_fields(head: Column) -> Column:
    """Parse the header fields after a message's start line, preserving order and unfolding continuation lines."""
    lines = regexp_extract_all(
        regexp_replace(head, r"\r?\n[ \t]+", " "), lit(r"\n([^\r\n:]+:[^\r\n]*)"), 1
    )

    def parse_field(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(
            trim(substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    return transform(lines, parse_field)


def field_value(fields: Column | str, name: str) -> Column:
    """Return the value of the first field matching ``name`` (case-insensitive), or null if there is none."""
    return get(F.filter(fields, lambda field: lower(field["name"]) == name.lower()), 0)[
        "value"
    ]


def validators_match(stored: Column, incoming: Column) -> Column:
    """Check whether a 304 response's validators match the stored response. Return null if they share no validator.

    Compares ``ETag`` if both have one, and ``Last-Modified`` otherwise. A strong incoming ETag matches only the same
    strong ETag, whereas a weak one matches either form.
    """
    old_etag = field_value(stored, "ETag")
    new_etag = field_value(incoming, "ETag")
    etags_match = (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag))
    return coalesce(
        etags_match,
        field_value(stored, "Last-Modified") == field_value(incoming, "Last-Modified"),
    )


def update_stored_headers(stored: Column, incoming: Column) -> Column:
    """Upsert the headers a 304 response may update into the stored headers, replacing all fields of the same name."""

    def get_name(field: Column) -> Column:
        return lower(field["name"])

    options = lower(
        array_join(
            F.filter(incoming, lambda field: get_name(field) == "connection")["value"],
            ",",
        )
    )
    excluded = concat(
        lit([*_HOP_BY_HOP_HEADERS, *_PAYLOAD_HEADERS]), split(options, r"\s*,\s*")
    )
    updates = F.filter(
        coalesce(incoming, array()),
        lambda field: ~array_contains(excluded, get_name(field)),
    )

    def apply_updates(new_fields: Column) -> Column:
        new_names = transform(new_fields, get_name)
        retained = F.filter(
            coalesce(stored, array()),
            lambda field: ~array_contains(new_names, get_name(field)),
        )
        return concat(retained, new_fields)

    # Wrap the updates in a single-element array so they are evaluated once rather than once per stored field.
    return transform(array(updates), apply_updates)[0]
