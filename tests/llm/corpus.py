"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "a b c",
    "ÄÖ İ K 漢字 😀\x00",
    "one two\n\none two\r\none two",
]

# Names that the operators use for intermediate columns.
_CONFLICTING_COLUMNS = (
    "row key node document component digest sketch shingles score label features counts kept group limits position "
    "template words k host page tokens part matches secrets owner repository hex start capture stretch _block _salt"
).split()
_VOCABULARY = [
    "".join(random.Random(seed).choices(string.ascii_lowercase, k=2 + seed % 7))
    for seed in range(5000)
]


def generate_words(count, seed):
    """Generate random words of two to eight letters."""
    return random.Random(seed).choices(_VOCABULARY, k=count)


def prose(count, seed):
    """Generate random text with twelve words per line."""
    words = generate_words(count, seed)
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, count, 12)
    )


def make_document_table(rows):
    """Build an Arrow table with the ``documents`` schema from ``(doc_id, text[, lang, source])`` tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    records = [
        dict(
            zip(DOCUMENT_SCHEMA.names, (*row, None if row[1] is None else len(row[1])))
        )
        for row in padded_rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def make_documents_df(spark, rows):
    """Build a documents DataFrame with extra columns that expose column name collisions."""
    return add_conflicting_columns(spark.createDataFrame(make_document_table(rows)))


def add_conflicting_columns(df):
    """Add columns named after the operators' intermediate columns. Every operator must tolerate them."""
    return df.withColumns({name: lit(name) for name in _CONFLICTING_COLUMNS})


def write_corpus(corpus_dir, **tables):
    """Write Arrow tables as ``<name>.parquet`` and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_rows(corpus_dir, name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()


def collect_by_id(df, key="doc_id"):
    """Collect a DataFrame into a mapping from id to row dict."""
    return {row[key]: row for row in df.toArrow().to_pylist()}
