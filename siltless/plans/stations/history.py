"""Station history tables, keeping the latest record per reading in each day or hour partition."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, hour, isnull, lit

from siltless.functions.numbers import sum_or_zero
from siltless.plans.stations import snapshots as feed
from siltless.runtime.limits import collect_bounded
from siltless.runtime.scratch import checkpoint, short_lived_checkpoints
from siltless.schemas import INT, LONG, STATION_HISTORY_SCHEMA, columns, concat_schemas
from siltless.sources.parquet import Partition
from siltless.tables.lake import Lake
from siltless.tables.partitioned import PartitionedTable, UpsertCounts

log = logging.getLogger(__name__)

HISTORY_TABLE = "station_status"
HOURLY_TABLE = "station_status_hourly"

# Unique key of a reading within a partition. Also the sort order within each file.
READING_KEY = ("last_reported", "station_id")

# Precedence for deduplicating readings. These columns are persisted so snapshots can be replayed
# or arrive out of order. Imported rows have nulls in both, so any snapshot takes precedence.
FETCH_ORDER = columns(snapshot_id=LONG, position=INT)


class RejectedSnapshotsError(ValueError):
    """Raised when a strict ingest encounters invalid snapshots."""


@dataclass(frozen=True)
class IngestReport:
    """Rejected snapshot counts by reason, and row counts for each affected partition."""

    refused: dict[str, int]
    partitions: dict[Partition, UpsertCounts]


def daily_history(lake: Lake) -> PartitionedTable:
    """Return the history table partitioned by UTC snapshot date."""
    return PartitionedTable(
        lake, HISTORY_TABLE, STATION_HISTORY_SCHEMA, ["dt"], READING_KEY, FETCH_ORDER
    )


def hourly_history(lake: Lake) -> PartitionedTable:
    """Return the history table partitioned by date and hour, for when daily rewrites are costly."""
    schema = concat_schemas(STATION_HISTORY_SCHEMA, columns(hr=INT))
    return PartitionedTable(
        lake, HOURLY_TABLE, schema, ["dt", "hr"], READING_KEY, FETCH_ORDER
    )


def ingest(
    table: PartitionedTable, snapshots: DataFrame, strict: bool = False
) -> IngestReport:
    """Upsert readings from ``snapshots`` into a history table. Safe to retry after any failure.

    Snapshots that are unreadable or lack stations or a timestamp are skipped and counted. With
    ``strict``, they raise ``RejectedSnapshotsError`` before anything is written.
    """
    with short_lived_checkpoints(table.spark):
        readings, rejected_counts = materialize_readings(snapshots)
        if rejected_counts and strict:
            raise RejectedSnapshotsError(
                f"Snapshots refused, by verdict: {rejected_counts}"
            )
        if rejected_counts:
            log.warning("Snapshots skipped, by verdict: %s", rejected_counts)
        readings = readings.withColumn("hr", hour("snapshot_ts"))
        return IngestReport(
            rejected_counts, table.upsert(readings, READING_KEY, FETCH_ORDER.names)
        )


def materialize_readings(snapshots: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Parse snapshots once and return valid readings and rejected snapshot counts by reason."""
    elements = feed.extract_station_elements(snapshots).select(
        *feed.READINGS.names, "verdict", "defect"
    )
    elements = checkpoint(elements)
    rejected_counts = elements.where(isnull("position")).groupBy("verdict").count()
    return feed.filter_valid_readings(elements), dict(rejected_counts.collect())


def upsert_row_counts(history: DataFrame, readings: DataFrame) -> DataFrame:
    """Dry-run an upsert, counting existing, new and merged rows for each affected date."""
    join_keys = [*READING_KEY, "dt"]
    incoming = checkpoint(
        readings.groupBy(*join_keys).agg(count("*").alias("new_rows"))
    )
    days = [day for (day,) in collect_bounded(incoming.select("dt").distinct())]
    existing = history.where(col("dt").isin(days)).select(
        *join_keys, lit(True).alias("is_stored")
    )
    return (
        incoming.join(existing, join_keys, "full")
        .groupBy("dt")
        .agg(
            count("is_stored").alias("existing_rows"),
            sum_or_zero("new_rows").alias("new_rows"),
            count("*").alias("merged_rows"),
        )
    )


def compact_history(table: PartitionedTable) -> DataFrame:
    """Compact a history table; return per-partition statistics and before/after file counts."""
    files_before = checkpoint(
        table.file_stats().select(*table.by, col("files").alias("files_before"))
    )
    table.compact()
    files_after = table.file_stats().select(
        *table.by, col("files").alias("files_after")
    )
    partition_stats = (
        table.read()
        .groupBy(*table.by)
        .agg(
            count("*").alias("row_count"),
            count_distinct("station_id").alias("station_count"),
            F.sum("num_bikes_available").alias("bikes_sum"),
            F.min("last_reported").alias("min_reported"),
            F.max("last_reported").alias("max_reported"),
        )
    )
    return partition_stats.join(files_before, table.by).join(files_after, table.by)
