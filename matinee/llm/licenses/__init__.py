"""Detect license names and notices by diagonal voting, using only Spark's built-in functions."""

from matinee.llm.licenses.templates import NAMES, TEMPLATES, Template
from matinee.llm.licenses.voting import LicenseScanner

__all__ = ["NAMES", "TEMPLATES", "LicenseScanner", "Template"]
