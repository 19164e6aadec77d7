"""Tests for the command-line interface."""

import pytest

from matinee import cli


@pytest.mark.parametrize(
    "arguments", [[], *[[name] for name in cli.get_jobs()]], ids=str
)
def test_help_prints_usage_for_every_job(capsys, arguments):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*arguments, "--help"])
    assert capsys.readouterr().out.startswith("usage: matinee")


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["no_such_job"],
        ["word_count_stream_job"],
        ["ratings_sample", "in", "--rate", "lots"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(capsys, arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
    assert capsys.readouterr().err.startswith("usage: matinee")
