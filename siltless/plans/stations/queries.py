"""Station jobs and reports over a directory of input tables. Jobs write to a temporary lake."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siltless.plans.stations import availability, forecast, health, history
from siltless.plans.stations import snapshots as feed
from siltless.sources.inputs import read_input
from siltless.tables.lake import Lake


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "station_snapshots")


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "station_archive")


# Ingestion


def station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed readings from all accepted snapshots, with the snapshot timestamp."""
    return feed.readings(_read_snapshots(spark, data_dir))


def station_reading_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid station elements and return them with their rejection reason."""
    rejected = feed.get_rejected_elements(_read_snapshots(spark, data_dir))
    return Lake.temporary(spark).publish("station_quarantine", rejected).drop("element")


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all snapshots into a new history table and return the published rows."""
    table = history.daily_history(Lake.temporary(spark))
    history.ingest(table, _read_snapshots(spark, data_dir))
    return table.read()


def station_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into a history table, then upsert snapshots into the affected partitions."""
    table = history.daily_history(Lake.temporary(spark))
    table.overwrite(_read_archive(spark, data_dir))
    history.ingest(table, _read_snapshots(spark, data_dir))
    return table.read()


def station_history_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all snapshots into a new history table partitioned by date and hour."""
    table = history.hourly_history(Lake.temporary(spark))
    history.ingest(table, _read_snapshots(spark, data_dir))
    return table.read()


def upsert_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an upsert of the snapshots into the archive and return row counts per day."""
    return history.upsert_row_counts(
        _read_archive(spark, data_dir), station_readings(spark, data_dir)
    )


# Feed health


def snapshot_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's feed timestamp, station count and validation result."""
    return health.snapshot_sizes(_read_snapshots(spark, data_dir))


def snapshot_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in each feed."""
    return health.field_drift(_read_snapshots(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a feed missed its ten-minute cadence."""
    return health.feed_gaps(_read_snapshots(spark, data_dir))


def feed_polling_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of distinct readings fetched per feed and day."""
    return health.polling_yield(_read_snapshots(spark, data_dir))


def stale_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stations with stale readings, per day."""
    return health.stale_stations(_read_archive(spark, data_dir))


def cross_day_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings duplicated across the archive's daily partitions."""
    return health.cross_day_readings(_read_archive(spark, data_dir))


# Availability


def station_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's peak and off-peak occupancy."""
    return availability.peak_occupancy(_read_archive(spark, data_dir))


def station_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's time-weighted availability per hour."""
    return availability.hourly_availability(_read_archive(spark, data_dir))


def network_availability_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide availability at ten-minute intervals."""
    return availability.network_timeline(_read_archive(spark, data_dir))


def station_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a station was offline, empty or full."""
    return availability.outage_episodes(_read_archive(spark, data_dir))


def station_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bike inflow and outflow per station and day."""
    return availability.daily_flows(_read_archive(spark, data_dir))


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by daily occupancy profile."""
    return availability.usage_clusters(_read_archive(spark, data_dir))


def station_availability_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Train on the archive before ``cutoff`` and predict each later hour from the previous one."""
    return forecast.backtest(_read_archive(spark, data_dir), cutoff).predictions
