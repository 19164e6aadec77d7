"""Benchmark contamination detection using greedy string tiling."""

from matinee.llm.decontamination.leaks import Decontaminator

__all__ = ["Decontaminator"]
