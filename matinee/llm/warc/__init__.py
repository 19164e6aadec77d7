"""Resolution of "not modified" WARC revisit records to their original responses."""

from matinee.llm.warc.records import parse_records
from matinee.llm.warc.revisits import resolve_revisits
from matinee.llm.warc.urls import canonical_url

__all__ = ["canonical_url", "parse_records", "resolve_revisits"]
