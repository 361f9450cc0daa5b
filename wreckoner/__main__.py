"""Run a job from the command line: ``python -m wreckoner JOB DATA_DIR``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from wreckoner.jobs import all_jobs
from wreckoner.session import get_spark_session

_JOB_OPTIONS = {
    "output_dir": "folder for the job's tables and models; reuse it to resume a study or stream",
    "csv_files": "glob of CSV files in DATA_DIR, read in place of the input table",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named in ``argv`` and show or save its result."""
    options = vars(_build_parser(jobs or all_jobs()).parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to")
    n_rows = options.pop("show")
    result_df = job(get_spark_session(), **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(n_rows, truncate=60)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wreckoner", description="Accident severity on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", metavar="DATA_DIR", help="folder of the input tables"
        )
        subparser.add_argument(
            "--save-to", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=40, help="rows to print otherwise"
        )
        for option, help_text in _JOB_OPTIONS.items():
            if option in inspect.signature(job).parameters:
                subparser.add_argument(f"--{option.replace('_', '-')}", help=help_text)
    return parser


if __name__ == "__main__":
    main()
