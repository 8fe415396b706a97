"""Run any job from the command line: ``wardlens JOB DATA_DIR [--output FOLDER] ...``.

Options are generated from the job function's parameters after ``spark`` and ``data_dir``.
Parameters annotated ``str | None`` default to None.
"""

import argparse
import inspect
import sys
from collections.abc import Sequence

from wardlens.catalog import Job, all_jobs
from wardlens.session import build_session
from wardlens.sources.published import publish

_OPTION_TYPES = {int: {"type": int}, Sequence[str]: {"nargs": "*"}}


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument("data_dir", help="the folder with the input tables")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        default = None if parameter.annotation == str | None else parameter.default
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=default is parameter.empty,
            default=default,
            help=(
                None
                if default in (parameter.empty, None, ())
                else "default: %(default)s"
            ),
            **_OPTION_TYPES.get(parameter.annotation, {}),
        )
    subparser.add_argument(
        "--save", metavar="FOLDER", help="publish the whole result as Parquet"
    )
    subparser.add_argument(
        "--show", metavar="ROWS", type=int, default=25, help="rows to print"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlens",
        description="Hospital readmission-risk analytics on Apache Spark.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    try:
        result = job(build_session(f"wardlens {job.__name__}"), **options)
    except FileNotFoundError as exc:
        sys.exit(str(exc))
    if save_path:
        result = publish(result, save_path)
    result.show(num_rows, truncate=60)
