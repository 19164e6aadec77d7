"""Thresholds and expressions for deriving binary like labels from ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# A rating above LIKE_THRESHOLD is a like. Some reports require at least STRONG_LIKE_THRESHOLD instead.
LIKE_THRESHOLD = 3.0
STRONG_LIKE_THRESHOLD = 3.5


def is_liked(threshold: float = LIKE_THRESHOLD, *, inclusive: bool = False) -> Column:
    """Return whether ``rating`` exceeds the threshold (or equals it, if ``inclusive``). Null ratings yield null."""
    return col("rating") >= threshold if inclusive else col("rating") > threshold


def like_label(threshold: float = LIKE_THRESHOLD) -> Column:
    """Return 1 for a like and 0 for any other rating, including null."""
    return when(is_liked(threshold), 1).otherwise(0)
