"""Command-line interface: ``python -m matinee JOB INPUT_DIR [options]``.

Each public function in the ``matinee.plans`` modules is exposed as a job, with its parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from matinee import reporting
from matinee.filesystem import join_path
from matinee.plans import (
    click_inputs,
    click_models,
    embeddings,
    encoding,
    evaluation,
    exploration,
    features,
    graph,
    ingest,
    sampling,
    search,
    streams,
)
from matinee.session import build_session
from matinee.sources.tables import write_table

Jobs = dict[str, Callable[..., DataFrame]]

_JOB_MODULES = (
    ingest,
    exploration,
    features,
    encoding,
    sampling,
    graph,
    embeddings,
    search,
    click_inputs,
    click_models,
    evaluation,
    streams,
)


def get_jobs() -> Jobs:
    """Return all recommender jobs, keyed by name."""
    return discover_jobs(*_JOB_MODULES)


def discover_jobs(*modules: types.ModuleType) -> Jobs:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(program: str, description: str, jobs: Jobs) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        summary = job_doc.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=job_doc), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a recommender job."""
    run("matinee", "Data jobs of a movie recommender.", get_jobs(), argv)


def run(program: str, description: str, jobs: Jobs, argv: Sequence[str] | None) -> None:
    """Run the job selected by ``argv``, then write its result or print the first rows."""
    options = vars(build_parser(program, description, jobs).parse_args(argv))
    name = options.pop("job")
    result_dir = options.pop("result_dir")
    result_df = jobs[name](build_session(f"{program} {name}"), **options)
    if result_dir:
        write_table(result_df, join_path(result_dir, f"{name}.parquet"))
    else:
        reporting.show("Result", result_df)


def _add_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument("input_dir", help="the folder that holds the job's input")
    parser.add_argument(
        "--result-dir",
        help="store the result here, as JOB.parquet, instead of printing it",
    )
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "output_dir":
            # Required here because the Python API defaults to a temporary directory that is deleted on exit.
            parser.add_argument(
                "output_dir", help="the folder that the job writes its files to"
            )
        elif name not in ("spark", "input_dir"):
            default_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else default_kwargs
            )
            parser.add_argument(
                "--" + name.replace("_", "-"),
                **kwargs,
                **_argument_options(hints[name]),
            )


def _argument_options(hint: object) -> dict[str, object]:
    if isinstance(hint, types.UnionType):
        hint = typing.get_args(hint)[0]
    if hint is bool:
        return {"action": "store_true"}
    if typing.get_origin(hint) is Sequence:
        return {"type": typing.get_args(hint)[0], "nargs": "+"}
    return {"type": hint}
