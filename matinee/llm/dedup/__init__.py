"""Near-duplicate detection with SuperMinHash."""

from matinee.llm.dedup.groups import drop_near_duplicates, group_near_duplicates
from matinee.llm.dedup.signatures import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "group_near_duplicates"]
