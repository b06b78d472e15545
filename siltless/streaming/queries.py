"""Streaming queries over the input tables; each processes available data into a temporary lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltless.sources.inputs import read_input, stream_input
from siltless.streaming import companies, enrichment, stations, transactions
from siltless.tables.lake import Lake


def transaction_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and append every CSV file as it arrives."""
    job = transactions.FileStream(Lake.temporary(spark))
    return job.catch_up(stream_input(spark, data_dir, "transaction_files"))


def transactions_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert transaction updates into the cleaned export as they arrive."""
    export = read_input(spark, data_dir, "raw_transactions")
    job = transactions.MergeStream(Lake.temporary(spark), export)
    return job.catch_up(stream_input(spark, data_dir, "transaction_updates"))


def transactions_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transaction updates with merchant master data as of their event time."""
    seed_tables = (
        read_input(spark, data_dir, name) for name in ("raw_transactions", "companies")
    )
    job = enrichment.EnrichmentStream(Lake.temporary(spark), *seed_tables)
    stream_names = ("transaction_updates", "company_changes")
    streams = (stream_input(spark, data_dir, name) for name in stream_names)
    return job.catch_up(enrichment.union_streams(*streams))


def catalog_drift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on previously unseen merchant names and statuses."""
    export = read_input(spark, data_dir, "raw_transactions")
    job = transactions.DriftAlerts(Lake.temporary(spark), export)
    return job.catch_up(stream_input(spark, data_dir, "transaction_updates"))


def company_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the company dimension from its CDC log."""
    job = companies.ChangeStream(
        Lake.temporary(spark), read_input(spark, data_dir, "companies")
    )
    return job.catch_up(stream_input(spark, data_dir, "company_changes"))


def station_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station history from snapshots as they arrive."""
    job = stations.HistoryStream(Lake.temporary(spark))
    return job.catch_up(stream_input(spark, data_dir, "station_snapshots"))


def station_latest_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest status of each station."""
    job = stations.LatestStatusStream(Lake.temporary(spark))
    return job.catch_up(stream_input(spark, data_dir, "station_snapshots"))


def feed_occupancy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly occupancy aggregates per feed."""
    job = stations.OccupancyStream(Lake.temporary(spark))
    return job.catch_up(stream_input(spark, data_dir, "station_snapshots"))


def station_empty_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the sessions during which a station has no bikes available."""
    job = stations.EmptySessionStream(Lake.temporary(spark))
    return job.catch_up(stream_input(spark, data_dir, "station_snapshots"))
