"""Template inference and main text extraction over a DataFrame of pages.

A host's pages are never collected in a single task. Each occurrence vector is represented as a sum of page hashes,
which Spark computes with partial aggregation. Only a layout's recurring tags, and the texts that co-occur with
them, are collected into one row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    nullif,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from matinee.llm.extraction.template import (
    FrequentToken,
    Template,
    hash_layout,
    main_text,
    build_template,
)
from matinee.llm.extraction.tokens import ROOT, Page
from matinee.llm.ragged import value_lengths, map_batches, map_texts, iter_slices
from matinee.operators.skew import join_dimension, materialize_for_size_stats
from matinee.workspace import materialize, release

_COUNT_FIELDS = ("occurrences", "position", "chars", "prose")
_TOKENS_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            **dict.fromkeys(["token", "parent", *_COUNT_FIELDS], pa.int64()),
        }
    )
)
_PAGE_TOKENS_TYPE = pa.struct({"layout": pa.int64(), "tokens": _TOKENS_TYPE})
_LAYOUT_KEYS = ("host", "layout")
_PATHS_TYPE = pa.list_(pa.int64())
_TEMPLATE_TYPE = pa.struct(
    {"classes": pa.list_(_PATHS_TYPE), "article": pa.int64(), "inserts": _PATHS_TYPE}
)
# Small enough that the sum of a host's page hashes fits in 64 bits.
_PAGE_HASHES = 1 << 24


def deduce_templates(pages: DataFrame, *, min_pages: int = 3) -> DataFrame:
    """Infer the ``template`` and count the ``pages`` of each ``host`` and ``layout``, given ``url`` and ``html``.

    A token class can be part of the template if it occurs on at least ``min_pages`` pages of a layout, regardless
    of the host's total page count. Layouts with fewer pages, and pages without a host, get no template.
    """
    tokenised = pages.filter(isnotnull(_host())).select(
        _host().alias("host"),
        pmod(xxhash64("url", "html"), lit(_PAGE_HASHES)).alias("page"),
        map_texts(_count_tokens, _PAGE_TOKENS_TYPE, "html").alias("counted"),
    )
    recurring = materialize(
        tokenised.select("host", "counted.layout", "page", inline("counted.tokens"))
        .groupBy(*_LAYOUT_KEYS, "token", "parent", "label")
        .agg(
            F.count("*").alias("pages"),
            F.sum(col("page") * col("occurrences")).alias("weighted"),
            *[F.sum(name).alias(name) for name in _COUNT_FIELDS],
        )
        .filter("pages > 1")
        .withColumn("vector", xxhash64("pages", "occurrences", "weighted"))
    )
    frequent = recurring.filter(col("pages") >= min_pages)
    # Template text has the same occurrence vector as one of the template's tags. Other recurring text was copied.
    tag_vectors = materialize(
        frequent.filter("label IS NOT NULL").select(*_LAYOUT_KEYS, "vector").distinct()
    )
    template_tokens = join_dimension(
        frequent, tag_vectors, [*_LAYOUT_KEYS, "vector"], "semi"
    )
    # Recurring text counts as original content on only one page, no matter how rarely it recurs.
    repeated_prose = (
        recurring.filter("label IS NULL AND prose > 0")
        .groupBy(*_LAYOUT_KEYS, col("parent").alias("token"))
        .agg(F.sum(col("prose") - floor(col("prose") / col("pages"))).alias("repeated"))
    )
    member = struct(
        *[
            "token",
            "parent",
            "label",
            "vector",
            "pages",
            "occurrences",
            "chars",
            "prose",
        ],
        (col("position") / col("pages")).alias("position"),
        coalesce("repeated", lit(0)).alias("repeated"),
    )
    members = template_tokens.join(repeated_prose, [*_LAYOUT_KEYS, "token"], "left")
    layouts = members.groupBy(*_LAYOUT_KEYS).agg(
        F.max("pages").alias("pages"), collect_list(member).alias("members")
    )
    template = map_batches(_build_templates, _TEMPLATE_TYPE, col("members")).alias(
        "template"
    )
    templates = materialize(layouts.select(*_LAYOUT_KEYS, "pages", template))
    release(recurring, tag_vectors)
    return templates


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract the article from each row's ``html``, returning ``page_id``, ``url`` and ``text``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by
    a blank line. ``templates`` may come from an earlier crawl; by default they are inferred from ``pages``. A page
    whose layout has no template falls back to the template of its host's most common layout.

    Null or empty HTML produces empty text, and malformed HTML is parsed on a best-effort basis. A page whose URL is
    null or whose host has no template is processed without one. Duplicate rows count as copies of a page and get
    identical text; an article shared by many pages is still extracted. Other columns are ignored. Empty input
    produces empty output.
    """
    # Templates inferred from these pages already show which layouts are hot keys, so skew detection needs no reparse.
    templates, count_column = (
        (deduce_templates(pages), "pages") if templates is None else (templates, None)
    )
    defaults = materialize_for_size_stats(
        templates.groupBy("host").agg(
            max_by("template", struct("pages", "layout")).alias("usual")
        )
    )
    # Pages without a host match no template, so their join key can be salted to avoid skew.
    layout = when(isnull(_host()), xxhash64("page_id", "html")).otherwise(
        map_texts(_hash_layouts, "long", "html")
    )
    with_host = pages.select("page_id", "url", "html", _host().alias("host"))
    matched = join_dimension(
        with_host.withColumn("layout", layout),
        templates,
        _LAYOUT_KEYS,
        counted=count_column,
    )
    with_defaults = join_dimension(matched, defaults, "host", keys_like=with_host)
    text = map_batches(
        _extract_main_texts, "string", struct("html", "template", "usual")
    )
    return with_defaults.select("page_id", "url", text.alias("text"))


def _host() -> Column:
    return nullif(
        lower(regexp_extract("url", r"//(?:[^/?#]*@)?([^/?#:]*)", 1)), lit("")
    )


def _hash_layouts(markups: pa.Array) -> pa.Array:
    return pa.array(
        [hash_layout(Page(markup)) for markup in markups.to_pylist()], pa.int64()
    )


def _count_tokens(markups: pa.Array) -> pa.Array:
    return pa.array(
        [
            (hash_layout(page), _token_rows(page))
            for page in map(Page, markups.to_pylist())
        ],
        _PAGE_TOKENS_TYPE,
    )


def _token_rows(page: Page) -> list[tuple]:
    """Return one row per distinct token in the page, skipping boilerplate elements as they are never extracted."""
    token_stats = {}
    for element in page.elements:
        if not element.furniture:
            parent = element.parent and element.parent.path
            token_stats.setdefault(element.path + 1, [None, parent, 0, 0])
            stats = token_stats.setdefault(element.path, [element.label, parent, 0, 0])
            stats[2:] = stats[2] + element.chars, stats[3] + element.prose
    for block in page.blocks:
        if not block.element.furniture:
            stats = token_stats.setdefault(
                block.token, [None, block.element.path, 0, 0]
            )
            stats[2:] = stats[2] + len(block.text), stats[3] + block.prose
    # Counter preserves insertion order, so tokens are ordered by first occurrence.
    token_counts = [
        (token, count)
        for token, count in Counter(page.tokens).items()
        if token in token_stats
    ]
    return [
        (label, token, parent, count, position, chars, prose)
        for position, (token, count) in enumerate(token_counts)
        for label, parent, chars, prose in [token_stats[token]]
    ]


def _build_templates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array(
            [
                build_template(FrequentToken(**row) for row in members.as_py())
                for members in batch
            ],
            _TEMPLATE_TYPE,
        )


def _parse_template(fields: dict | None) -> Template | None:
    return fields and Template(**fields)


def _extract_main_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for rows in iter_slices(batch, costs=value_lengths(batch.field("html"))):
            texts = [
                main_text(
                    Page(row["html"] or ""),
                    _parse_template(row["template"]),
                    _parse_template(row["usual"]),
                )
                for row in rows.to_pylist()
            ]
            yield pa.array(texts, pa.string())
