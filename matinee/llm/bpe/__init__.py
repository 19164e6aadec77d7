"""Byte-level byte-pair encoding (BPE) and decoding, implemented as DuckDB queries inside Spark tasks."""

from matinee.llm.bpe.tokenizer import Tokenizer

__all__ = ["Tokenizer"]
