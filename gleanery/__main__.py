"""Run a job from the command line: ``python -m gleanery JOB DATA_DIR [options]``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args

from gleanery.jobs import JOBS
from gleanery.session import create_cluster_session, create_local_session

_OPTION_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its string, numeric and date parameters as options."""
    parser = argparse.ArgumentParser(prog="gleanery", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables as <name>.parquet"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; otherwise its head is shown",
        )
        subparser.add_argument(
            "--cores", type=int, help="run in this process on so many cores"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            param_type = (
                get_args(parameter.annotation)[0]
                if parameter.default is None
                else parameter.annotation
            )
            if param_type in _OPTION_PARSERS:
                option = "--" + parameter.name.replace("_", "-")
                default = parameter.default
                subparser.add_argument(
                    option,
                    type=_OPTION_PARSERS[param_type],
                    default=default,
                    help=f"default: {default}",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    cores = options.pop("cores")
    result = job(
        create_local_session(cores) if cores else create_cluster_session(), **options
    )
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
