"""Command-line interface: ``python -m starmart JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from typing import get_args

from pyspark.sql import DataFrame

from starmart.catalog import JOBS, Job, get_job_summary
from starmart.plans.refresh import JobFailedError, MissingInputError
from starmart.session import build_session
from starmart.storage.scratch import discarding_intermediates

EXIT_FAILED = 1
EXIT_INPUT_MISSING = 3

_OPTION_HELP = {
    "output_dir": "where the job keeps its tables; default: a new folder in spark.checkpoint.dir",
    "run_id": "the id that tables are stamped with; give that of a stopped run to finish it",
    "file_format": "csv or parquet; default: %(default)s",
    "cutoff": "rows received before this make the first load; default: %(default)s",
    "files_per_batch": "the most input files in one micro-batch; default: %(default)s",
}

log = logging.getLogger(__name__)


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job parameter after the session and the source."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=value_type,
            default=parameter.default,
            help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
        )


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="starmart", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name,
            help=get_job_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "source", help="the folder, or the database, that holds the inputs"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--result-dir", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        _add_job_options(subparser, job)
    return parser


def _output_result(result: DataFrame, result_dir: str | None, show: int) -> None:
    if result_dir:
        result.write.parquet(result_dir)
        result = result.sparkSession.read.parquet(result_dir)
    if show:
        result.show(show, truncate=False)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, master, result_dir, show = map(
        options.pop, ("job", "master", "result_dir", "show")
    )
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", stream=sys.stderr
    )
    logging.getLogger("starmart").setLevel(logging.INFO)
    spark = build_session(master)
    try:
        with discarding_intermediates(spark):
            _output_result(
                jobs[job_name](spark, options.pop("source"), **options),
                result_dir,
                show,
            )
    except MissingInputError as error:
        log.error("nothing was started; %s", error)
        return EXIT_INPUT_MISSING
    except JobFailedError as error:
        log.exception("%s", error)
        return EXIT_FAILED
    return 0
