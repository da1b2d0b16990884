"""Run a job from the command line."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from pyspark.sql import DataFrame

from tabloom.models.store import Mode
from tabloom.plans import all_jobs
from tabloom.session import build_session
from tabloom.sources.outputs import OutputFolder

Jobs = Mapping[str, Callable[..., DataFrame]]

# argparse settings for the keyword arguments that a job may accept.
_OPTIONS = {
    "mode": {
        "choices": get_args(Mode),
        "help": "fit every model, only the unsaved ones, or none",
    },
    "folds": {"type": int, "nargs": "+", "help": "the folds to run"},
    "model_dir": {"help": "the output folder of the run that saved the models"},
    "tree_dir": {"help": "the output folder of the tree forecast"},
    "network_dir": {"help": "the output folder of the network forecast"},
    "batch_bytes": {
        "type": int,
        "help": "the most input that one batch of a stream takes",
    },
    "day": {
        "type": datetime.date.fromisoformat,
        "help": "the as-of day to replay, as yyyy-mm-dd",
    },
    "horizon": {"help": "the month to forecast, as yyyy-mm"},
    "infer": {
        "action": "store_true",
        "help": "infer the column types instead of using the known schema",
    },
    "narrow": {
        "action": "store_true",
        "help": "shrink integer columns to the smallest type that holds them",
    },
    "n_trials": {"type": int, "help": "the number of settings to try"},
    "dictionary": {"help": "a CSV or Parquet table with one column, word"},
    "min_count": {
        "type": int,
        "help": "how often a word must occur to enter the mined dictionary",
    },
    "tokenizer": {"help": "a tokenizer.json file"},
}


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="tabloom", description="Tabular features, validation and scoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job_fn in (jobs or all_jobs()).items():
        docstring = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "input_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "output_dir",
            nargs="?",
            help="where to write; without it the first rows are printed",
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for option in filter(_OPTIONS.get, inspect.signature(job_fn).parameters):
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_OPTIONS[option],
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run a job and write its main result to ``JOB.parquet``, or print a preview if no output directory is given."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    input_dir = options.pop("input_dir")
    output_dir = options.pop("output_dir")
    job_fn = (jobs or all_jobs())[name]
    if "output_dir" in inspect.signature(job_fn).parameters:
        options["output_dir"] = output_dir

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabloom").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = build_session(
        f"tabloom {name}", local_cores=options.pop("local"), settings=spark_conf
    )
    result_df = job_fn(spark, input_dir, **options)
    if output_dir:
        OutputFolder(spark, output_dir).table(f"{name}.parquet", result_df)
    else:
        result_df.show()
