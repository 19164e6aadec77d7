"""Operators that prepare a text corpus for training a language model.

Operators take and return DataFrames; ``matinee.llm.jobs`` applies them to a directory of tables. In addition to
the behaviour described in their own docstrings, all operators follow these rules:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Each row is evaluated on its own text. Ids are only passed through, so they may be null or duplicated.
- Columns that an operator does not reference have no effect on it, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
