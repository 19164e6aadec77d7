"""Helpers for printing job reports to the console."""

from __future__ import annotations

from pyspark.sql import DataFrame

_MAX_CELL_WIDTH = 60


def show(title: str, df: DataFrame, num_rows: int = 20) -> None:
    """Print the first ``num_rows`` rows under a title."""
    print(title)
    df.show(num_rows, truncate=_MAX_CELL_WIDTH)


def show_all(title: str, df: DataFrame) -> None:
    """Print all rows as untruncated tab-separated values, fetching one partition at a time to the driver."""
    print(title, "\t".join(df.columns), sep="\n")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def preview(title: str, df: DataFrame, num_rows: int = 5) -> None:
    """Print a DataFrame's schema and first ``num_rows`` rows."""
    show(f"{title}\n{df.schema.treeString()}", df, num_rows)
