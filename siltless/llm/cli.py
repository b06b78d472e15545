"""Command-line interface for corpus jobs: ``python -m siltless.llm <job> <data_dir>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from siltless.llm import queries
from siltless.runtime.session import build_session

JOBS = (
    queries.quality_verdicts,
    queries.texts_without_boilerplate,
    queries.near_duplicate_components,
    queries.mixing_rates,
    queries.token_digests,
    queries.toxicity_scores,
    queries.language_predictions,
    queries.embedding_neighbours,
    queries.url_verdicts,
)


def build_session_parser(prog: str, description: str) -> argparse.ArgumentParser:
    """Build an argument parser with the Spark options that ``session_from_args`` reads."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    parser.add_argument(
        "--master", help="Spark master; by default Spark's own configuration"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    return parser


def session_from_args(args: argparse.Namespace) -> SparkSession:
    return build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = build_session_parser(
        "siltless.llm", "Run one operator over a folder of corpus tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder of <table>.parquet files or folders"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; else a sample is shown"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = args.job(session_from_args(args), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
