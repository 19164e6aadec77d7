"""Nearest-neighbour search on movie embeddings: exact scans, LSH for single queries, cell partitioning for batches."""
