"""Command-line interface: ``python -m siltless <command>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from siltless.plans.stations import history
from siltless.plans.transactions import master
from siltless.registry import QUERIES
from siltless.runtime.session import build_session
from siltless.sources.csv import scan_csv_strings
from siltless.sources.json import scan_json_snapshots
from siltless.streaming.runner import DEFAULT_TRIGGER_INTERVAL
from siltless.streaming.stations import HistoryStream
from siltless.tables.lake import Lake


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )


def _lake(args: argparse.Namespace) -> Lake:
    return Lake(_create_session(args), args.lake, args.schema)


def _run_transactions(args: argparse.Namespace) -> None:
    """Clean a CSV export and publish it as the master table; quarantine malformed records."""
    lake = _lake(args)
    if args.strict:
        master.run_master_job(lake, scan_csv_strings(lake.spark, args.export))
    else:
        master.run_master_job_on_csv(lake, args.export)


def _run_checks(args: argparse.Namespace) -> None:
    """Run the four standard checks on a published master table."""
    lake = _lake(args)
    lake.attach(args.table)
    for row in master.check_published_table(
        lake.spark, lake.qualified(args.table)
    ).toLocalIterator():
        print(
            *(
                f"{name}={value}"
                for name, value in row.asDict().items()
                if value is not None
            )
        )


def _unused(args: argparse.Namespace) -> None:
    """List folders from earlier runs that are no longer referenced by any table."""
    for folder in _lake(args).unused_folders():
        print(folder)


def _ingest_stations(args: argparse.Namespace) -> None:
    """Merge a folder of landed JSON snapshots into the station history."""
    lake = _lake(args)
    snapshots = scan_json_snapshots(lake.spark, args.snapshots)
    table = history.hourly_history(lake) if args.hourly else history.daily_history(lake)
    history.ingest(table, snapshots, args.strict)


def _stream_stations(args: argparse.Namespace) -> None:
    """Continuously merge new JSON snapshots into the station history."""
    lake = _lake(args)
    snapshots = scan_json_snapshots(lake.spark, args.snapshots, streaming=True)
    job = HistoryStream(lake, args.hourly)
    if args.once:
        job.catch_up(snapshots)
    else:
        job.start(snapshots, args.every).awaitTermination()


def _run_compaction(args: argparse.Namespace) -> None:
    """Compact daily station history partitions that are unsorted or have many small files."""
    print(f"Compacted {len(history.daily_history(_lake(args)).compact())} days")


def _run_query(args: argparse.Namespace) -> None:
    """Run a named job or report over a folder of input tables."""
    result = QUERIES[args.name](_create_session(args), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _list_queries(args: argparse.Namespace) -> None:
    """List the named jobs and reports."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="siltless")
    parser.add_argument(
        "--master", help="Spark master; by default Spark's own configuration"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, schema: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if schema:
            subparser.add_argument(
                "--lake", required=True, help="folder for tables and job state"
            )
            subparser.add_argument(
                "--schema", default=schema, help="SQL schema to publish under"
            )
        return subparser

    snapshots_help = "folder of feed_id=<n>/<snapshot id>.json files"

    transactions = add_command("transactions", _run_transactions, schema="payments")
    transactions.add_argument("export", help="CSV file or folder")
    transactions.add_argument(
        "--strict", action="store_true", help="fail on a malformed record"
    )

    check = add_command("check-master", _run_checks, schema="payments")
    check.add_argument(
        "--table", default=master.MASTER_TABLE, help="default: %(default)s"
    )

    stations = add_command("stations", _ingest_stations, schema="stations")
    stations.add_argument("snapshots", help=snapshots_help)
    stations.add_argument(
        "--strict", action="store_true", help="fail on an unusable snapshot"
    )
    stations.add_argument(
        "--hourly", action="store_true", help="partition by day and hour"
    )

    follow = add_command("follow-stations", _stream_stations, schema="stations")
    follow.add_argument("snapshots", help=snapshots_help)
    follow.add_argument(
        "--every", default=DEFAULT_TRIGGER_INTERVAL, help="default: %(default)s"
    )
    follow.add_argument(
        "--hourly", action="store_true", help="partition by day and hour"
    )
    follow.add_argument("--once", action="store_true", help="stop when caught up")

    add_command("compact-stations", _run_compaction, schema="stations")
    add_command("unused", _unused, schema="default")

    query = add_command("query", _run_query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="new folder for the result; by default a sample is shown"
    )

    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("siltless").setLevel(logging.INFO)
    args.run(args)
