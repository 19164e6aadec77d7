"""Command-line interface for the corpus jobs: ``python -m matinee.llm JOB INPUT_DIR [options]``."""

from __future__ import annotations

from collections.abc import Sequence

from matinee import cli
from matinee.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job from ``matinee.llm.jobs``."""
    cli.run(
        "matinee.llm",
        "Jobs that prepare a text corpus for training.",
        cli.discover_jobs(jobs),
        argv,
    )


if __name__ == "__main__":
    main()
