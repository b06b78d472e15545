"""Verify that published tables are registered in the catalog and can be queried."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from siltless.plans.companies.dimension import CompanySync
from siltless.plans.companies.lakehouse import SUMMARY_TABLE, run_lakehouse
from siltless.plans.stations import history
from siltless.plans.transactions import daily, master, rules
from siltless.runtime.threads import run_concurrently
from siltless.sources.inputs import read_input, stream_input
from siltless.streaming.companies import ChangeStream
from siltless.streaming.stations import EmptySessionStream, LatestStatusStream
from siltless.streaming.transactions import DriftAlerts, MergeStream
from siltless.tables.catalog import describe_columns, list_tables
from siltless.tables.lake import Lake

# Maps each job to its current-state table.
CURRENT_STATE_TABLES = {
    "transactions_merge_by_id": MergeStream.name,
    "company_changes_stream": ChangeStream.name,
    "lakehouse_company_summary": SUMMARY_TABLE,
    "company_incremental_extract": "companies_synced",
    "catalog_drift_stream": DriftAlerts.name,
    "station_latest_status_stream": LatestStatusStream.name,
    "station_empty_sessions_stream": EmptySessionStream.name,
}


def published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the master table and the station history, each in its own schema, and list them."""
    payments_lake = Lake.temporary(spark)
    stations_lake = Lake.temporary(spark)
    export = read_input(spark, data_dir, "raw_transactions")
    snapshots = read_input(spark, data_dir, "station_snapshots")

    def publish_master() -> None:
        transactions = rules.clean(rules.cast_columns(export))
        payments_lake.publish(
            master.MASTER_TABLE, daily.attach_group_aggregates(transactions)
        )

    def publish_history() -> None:
        history.ingest(history.daily_history(stations_lake), snapshots)

    run_concurrently(spark, publish_master, publish_history)
    return list_tables(spark, [payments_lake.schema, stations_lake.schema])


def lake_sql_catalog(
    spark: SparkSession, data_dir: str, sync_cursor: datetime = datetime(2023, 7, 1)
) -> DataFrame:
    """Run seven jobs against one lake and return the catalog's column metadata for their tables."""
    lake = Lake.temporary(spark)
    sources = (
        "raw_transactions",
        "transaction_updates",
        "companies",
        "company_changes",
    )
    export, updates, companies, changes = (
        read_input(spark, data_dir, name) for name in sources
    )

    def read_stream(name: str) -> DataFrame:
        return stream_input(spark, data_dir, name)

    def merge_sources() -> None:
        ChangeStream(lake, companies).catch_up(read_stream("company_changes"))
        run_lakehouse(lake, export, updates, companies, changes)

    def sync_companies() -> None:
        sync = CompanySync(lake, CURRENT_STATE_TABLES["company_incremental_extract"])
        sync.set_cursor(sync_cursor)
        sync.sync(companies)

    lake.create_schema()
    run_concurrently(
        spark,
        merge_sources,
        sync_companies,
        lambda: DriftAlerts(lake, export).catch_up(read_stream("transaction_updates")),
        lambda: LatestStatusStream(lake).catch_up(read_stream("station_snapshots")),
        lambda: EmptySessionStream(lake).catch_up(read_stream("station_snapshots")),
    )
    metadata_dfs = (
        describe_columns(spark, lake.qualified(table)).select(
            lit(job).alias("dataset"), "*"
        )
        for job, table in CURRENT_STATE_TABLES.items()
    )
    return reduce(DataFrame.union, metadata_dfs)
