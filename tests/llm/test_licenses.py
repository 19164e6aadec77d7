"""Test exact matching of license names and fuzzy matching of license notices."""

import re

import pytest

from matinee.llm import jobs
from matinee.llm.licenses import LicenseScanner, Template
from matinee.llm.licenses.templates import NOTICES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_table,
    make_documents_df,
    prose,
    read_rows,
    generate_words,
    write_corpus,
)
from tests.support import rows_of

NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
MIT_GRANT = re.findall(r"\w+", NOTICES[1].text)


def compute_reference_license_matches(doc_id, text):
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    ngrams = (
        (pos, " ".join(tokens[pos : pos + size]))
        for size in (2, 3)
        for pos in range(len(tokens) - size + 1)
    )
    matches = [(pos, NAMES[ngram]) for pos, ngram in ngrams if ngram in NAMES]
    first, last = (agg([pos for pos, _ in matches], default=None) for agg in (min, max))
    return (
        doc_id,
        len(tokens),
        len(matches),
        first,
        last,
        ",".join(sorted({label for _, label in matches})),
    )


def notices(row):
    return [
        (span["first_word"], span["end_word"], span["label"])
        for span in row["spans"]
        if not span["is_name"]
    ]


def test_name_matching_on_corpus_and_edge_cases(spark, small_tables, tmp_path):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_tables, "documents")
    ]
    texts = [
        "MIT license mit_LICENSE, mit\nlicense",
        "general general public license apache-license general public",
        "mİt license, mit license, permit license, mit licenses, mit",
        f"{prose(150_000, 0)} Apache License",
        "mit license " * 3000,
    ]
    rows += [
        *enumerate([*texts, *EDGE_CASE_TEXTS], 10_000),
        (None, "mit license"),
        *[(1, "apache license")] * 2,
    ]
    report = jobs.license_report(
        spark, write_corpus(tmp_path, documents=make_document_table(rows))
    ).collect()
    assert sorted((row[:6] for row in report), key=repr) == sorted(
        (compute_reference_license_matches(*row) for row in rows), key=repr
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report
    )
    assert all(
        0.5 <= row.score <= 1 if row.labels else row.score == 0 for row in report
    )


@pytest.mark.usefixtures("as_if_large")
def test_distinguishes_similar_notices(spark):
    texts = [f"{prose(9, 0)} {notice.text.upper()} {prose(9, 1)}" for notice in NOTICES]
    extra_cases = {
        "Released under the Foo License.": [],
        "Licensed under CC BY-NC 3.0": ["cc-by-nc"],
        prose(500, 2): [],
    }
    results = collect_by_id(
        LicenseScanner().scan(
            make_documents_df(spark, enumerate([*texts, *extra_cases]))
        )
    )
    actual = [
        [label for *_, label in notices(row)] for _, row in sorted(results.items())
    ]
    assert actual == [[notice.label] for notice in NOTICES] + list(extra_cases.values())


def test_matches_notice_when_edits_shift_alignment(spark):
    terms = generate_words(40, 0)
    edited = [
        terms[0],
        "changed",
        *terms[2:12],
        "two",
        "more",
        *terms[12:25],
        *terms[28:],
    ]
    texts = [
        ["lead", *edited, "tail"],
        terms + terms,
        terms[20:] + terms[:20],
        terms[:25],
    ]
    scanner = LicenseScanner([Template("own", " ".join(terms))])
    results = collect_by_id(
        scanner.scan(make_documents_df(spark, enumerate(map(" ".join, texts))))
    )
    assert notices(results[0]) == [(1, 40, "own")]
    assert results[0]["spans"][0]["similarity"] == 1 - 6 / 40
    assert notices(results[1]) == [(0, 40, "own"), (40, 80, "own")]
    assert notices(results[2]) == notices(results[3]) == []


@pytest.mark.usefixtures("as_if_large")
def test_tolerates_inserted_or_deleted_clause_up_to_max_edit_distance(spark):
    # The modified license grants are synthetic test data.
    cases = []
    for size in range(9, 18):
        cases.append(
            (size, MIT_GRANT[:33] + generate_words(size, size) + MIT_GRANT[33:])
        )
        cases += [
            (size, MIT_GRANT[:pos] + MIT_GRANT[pos + size :])
            for pos in (2, 33, len(MIT_GRANT) - size - 2)
        ]
    texts = [
        " ".join([*generate_words(20, 0), *grant, *generate_words(20, 1)])
        for _, grant in cases
    ]
    results = collect_by_id(
        LicenseScanner().scan(make_documents_df(spark, enumerate(texts)))
    )
    for doc_id, (size, grant) in enumerate(cases):
        expected = (
            [(20, 20 + len(grant), "mit", False, 1 - size / len(MIT_GRANT))]
            if size <= 16
            else []
        )
        assert [tuple(span.values()) for span in results[doc_id]["spans"]] == expected


def test_spurious_matches_and_duplicate_ids_do_not_affect_spans(spark):
    # The modified license grants are synthetic test data.
    noisy = (
        MIT_GRANT[4:7]
        + generate_words(5, 0)
        + MIT_GRANT
        + generate_words(5, 1)
        + MIT_GRANT[-7:-4]
    )
    shortened = MIT_GRANT[:33] + MIT_GRANT[45:]
    rows = [(1, noisy), (1, shortened * 2), (None, shortened), (None, shortened)]
    results = (
        LicenseScanner()
        .scan(
            make_documents_df(
                spark, [(doc_id, " ".join(text)) for doc_id, text in rows]
            )
        )
        .collect()
    )
    first = (0, len(shortened), "mit")
    second = (len(shortened), 2 * len(shortened), "mit")
    assert sorted(map(notices, results)) == [
        [first],
        [first],
        [first, second],
        [(8, 8 + len(MIT_GRANT), "mit")],
    ]


def test_long_template_tolerates_deleted_or_inserted_paragraph(spark):
    terms = generate_words(1200, 0)
    texts = [
        terms[:500] + terms[800:],
        terms[:500] + generate_words(300, 1) + terms[500:],
    ]
    scanner = LicenseScanner([Template("own", " ".join(terms))])
    results = collect_by_id(
        scanner.scan(make_documents_df(spark, enumerate(map(" ".join, texts))))
    )
    assert [notices(results[doc_id]) for doc_id in (0, 1)] == [
        [(0, 900, "own")],
        [(0, 1500, "own")],
    ]


def test_repeated_phrase_does_not_match_as_notice(spark):
    terms = generate_words(40, 0)
    text = " ".join(terms[:5] * 20_000 + generate_words(100, 1) + terms)
    results = collect_by_id(
        LicenseScanner([Template("own", " ".join(terms))]).scan(
            make_documents_df(spark, [(1, text)])
        )
    )
    assert notices(results[1]) == [(100_100, 100_140, "own")]


def test_accepts_empty_input_and_rejects_empty_templates(spark):
    assert rows_of(LicenseScanner().scan(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="templates"):
        LicenseScanner([Template("empty", "...")])
