"""Command-line interface with one subcommand per job and one option per keyword-only job parameter."""

import argparse
import inspect
import typing
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from areascope.jobs import Job, all_jobs
from areascope.session import build_session
from areascope.sinks.versioned import Output, VersionedTable
from areascope.sources.tables import InputError

# Parameters that take a DataFrame in the Python API and a table path on the command line.
_TABLE_OPTIONS = {
    "aliases": "path of a table written by district_aliases (default: none)",
    "area_mixes": "path of a study's area_mixes (default: parsed from venue_responses)",
    "history": "path of a written area_history (default: built from the inputs)",
    "labels": "path of a table with postal_code and cluster (default: by saved_centroids)",
    "model": "path of a fit's centres (default: saved_centroids)",
    "renames": "path of a table with rule_id, city, old_name and new_name (default: from name_rules)",
    "themes": "path of a table with theme and term (default: themes for English category names)",
}
# Alternative input sources that make --input optional.
_OTHER_INPUTS = {"csv_dir", "history"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. If it doesn't write its own tables, save its result under the job name when --output is set."""
    parser = _parser()
    options = vars(parser.parse_args(argv))
    job, data_dir, output_dir, show_rows = (
        options.pop(name) for name in ("job", "input", "output", "show")
    )
    if data_dir is None and not any(map(options.get, _OTHER_INPUTS)):
        parser.error("the following arguments are required: --input")
    spark = build_session()
    options |= {
        name: _read_table(spark, options[name])
        for name in _TABLE_OPTIONS
        if options.get(name)
    }
    try:
        if "output_dir" in inspect.signature(job).parameters:
            result_df = job(spark, data_dir, output_dir, **options)
        else:
            result_df = job(spark, data_dir, **options)
            if output_dir:
                result_df = Output(spark, output_dir).write(job.__name__, result_df)
    except InputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if show_rows:
        result_df.show(show_rows, truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="areascope", description="Rents, venues and segments of postal areas."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument(
        "--input",
        required=_OTHER_INPUTS.isdisjoint(parameters),
        help="folder of the input tables",
    )
    parser.add_argument(
        "--output",
        required="output_dir" in parameters,
        help="folder for the written tables",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )
    for name, param in parameters.items():
        if param.kind is inspect.Parameter.KEYWORD_ONLY:
            help_text = (
                _TABLE_OPTIONS.get(name)
                if param.default is None
                else "default: %(default)s"
            )
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag,
                default=param.default,
                help=help_text,
                **_argparse_kwargs(param.annotation),
            )


def _argparse_kwargs(annotation: object) -> dict:
    """Map a type annotation to `add_argument` keyword arguments. Unrecognized types are parsed as strings."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+", "type": typing.get_args(annotation)[0]}
    return {"type": annotation} if annotation in (int, float) else {}


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a versioned table written by a job, falling back to plain Parquet."""
    table = VersionedTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)
