"""Run one of the end-to-end jobs from the command line and print its main reports."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.chain import run_chain
from orderlens.plans.cleaning import run_cleaning
from orderlens.plans.imputation import run_comparison
from orderlens.plans.segmentation import run_segmentation
from orderlens.plans.training import run_training
from orderlens.session import build_session
from orderlens.sources.tables import write_csv


class Job(NamedTuple):
    """A CLI subcommand: its description, its entry point taking (spark, input, output), and the reports to print.

    ``options`` maps the integer parameters exposed as command-line flags to their help text.
    """

    purpose: str
    run: Callable[..., Mapping[str, DataFrame]]
    shown: Sequence[str]
    options: Mapping[str, str] = {}


JOBS = {
    "clean": Job(
        "clean a raw export and audit every decision",
        lambda *args: run_cleaning(*args).tables,
        ("imputation_log", "outlier_report", "collinear_pairs", "validation_failures"),
    ),
    "compare": Job(
        "score three ways of filling prices in cleaned orders",
        run_comparison,
        ("strategy_comparison",),
    ),
    "train": Job(
        "tune and test two classifiers on cleaned orders",
        run_training,
        ("class_balance", "model_metrics"),
        {
            "n_folds": "folds of the cross-validation",
            "max_training_rows": "rows that the forest learns from, or 'all'",
        },
    ),
    "segment": Job(
        "cluster the customers of featured orders",
        run_segmentation,
        ("clustering_summary", "personas"),
        {"max_components": "the most principal components to cluster on"},
    ),
    "chain": Job(
        "clean, train and segment a raw export, resuming after a stop",
        lambda *args: {"personas": run_chain(*args)},
        ("personas",),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.purpose, description=job.purpose
        )
        subparser.add_argument(
            "input",
            help="a Parquet file or folder, or CSV if the path ends in .csv or .csv.gz",
        )
        subparser.add_argument(
            "output", help="the folder for the job's Parquet tables and fitted values"
        )
        subparser.add_argument(
            "--csv",
            metavar="FOLDER",
            help="also export every table as CSV, to a new folder",
        )
        for option, help_text in job.options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=_parse_count,
                default=argparse.SUPPRESS,
                help=help_text,
            )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderlens").setLevel(logging.INFO)
    job = JOBS[args.job]
    options = {name: value for name, value in vars(args).items() if name in job.options}
    tables = job.run(
        SparkSession.getActiveSession() or build_session(),
        args.input,
        args.output,
        **options,
    )
    if args.csv:
        for name, df in tables.items():
            write_csv(df, f"{args.csv}/{name}.csv")
    for name in job.shown:
        print(name)
        tables[name].show(100, truncate=False)


def _parse_count(text: str) -> int | None:
    return None if text == "all" else int(text)
