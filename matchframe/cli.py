"""The command line: `matchframe JOB --data-dir DIR [--output-dir DIR] [options]`."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from matchframe.catalog import JOBS, Job
from matchframe.schemas import INPUT_TABLE_SCHEMAS
from matchframe.session import build_session
from matchframe.sources.publishing import publish
from matchframe.sources.tables import write_table

_PREVIEW_ROWS = 20


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    program: str = "matchframe",
) -> None:
    """Run one job, then publish its result, write it to `result` in the output directory, or show a preview."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    job = jobs[options.pop("job")]
    output_dir = options["output_dir"]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matchframe").setLevel(logging.INFO)

    job_params = inspect.signature(job).parameters
    spark = build_session(f"matchframe {job.__name__}")
    result = job(
        spark, **{name: value for name, value in options.items() if name in job_params}
    )
    if options["publish"]:
        publish(result, *options["publish"])
    elif output_dir:
        write_table(result, f"{output_dir}/result")
    else:
        result.show(_PREVIEW_ROWS)


def build_parser(
    jobs: Mapping[str, Job] = JOBS, program: str = "matchframe"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using its docstring as help and its parameters as options."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output-dir", help="folder for the result and the job's own tables"
        )
        subparser.add_argument(
            "--publish",
            type=_input_table,
            metavar="DIR/TABLE",
            help="store the result as an input table of other jobs",
        )
        _add_job_options(subparser, job)
    return parser


def _input_table(location: str) -> tuple[str, str]:
    data_dir, _, table = location.removesuffix(".parquet").rpartition("/")
    if not data_dir or table not in INPUT_TABLE_SCHEMAS:
        raise argparse.ArgumentTypeError(
            f"expected a folder and then one of {', '.join(INPUT_TABLE_SCHEMAS)}"
        )
    return data_dir, table


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "data_dir", "output_dir"):
            continue
        value_type = (*typing.get_args(parameter.annotation), parameter.annotation)[0]
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            type=date.fromisoformat if value_type is date else value_type,
            nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )
