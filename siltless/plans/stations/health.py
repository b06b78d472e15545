"""Feed health checks for freshness, schema drift, duplicates and stale stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from siltless.functions.times import from_epoch
from siltless.functions.variants import json_type
from siltless.operators.sequences import Sequences
from siltless.plans.stations import snapshots as feed
from siltless.plans.stations.history import READING_KEY
from siltless.runtime.scratch import checkpoint
from siltless.schemas import STATION_FIELDS


def snapshot_sizes(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's feed timestamp, station count and validation result."""
    validated = feed.validate_snapshots(snapshots)
    return validated.select("snapshot_id", "last_updated", "station_count", "verdict")


def field_drift(snapshots: DataFrame) -> DataFrame:
    """Report occurrences and first and last seen times per feed, station field and JSON type."""
    parsed = feed.parse_snapshots(snapshots, station_type="map<string, variant>")
    stations = feed.flatten_stations(feed.add_snapshot_time(parsed))
    return (
        stations.select(
            "feed_id", "snapshot_ts", explode("station").alias("field_name", "value")
        )
        .groupBy("feed_id", "field_name", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("occurrences"),
            F.min("snapshot_ts").alias("first_seen"),
            F.max("snapshot_ts").alias("last_seen"),
        )
        .withColumn("is_known", col("field_name").isin(STATION_FIELDS.names))
    )


def feed_gaps(snapshots: DataFrame, max_gap_seconds: int = 900) -> DataFrame:
    """Find feed gaps longer than ``max_gap_seconds`` and count the failed fetches in each."""
    is_accepted = col("verdict") == feed.ACCEPTED
    event_time = when(is_accepted, from_epoch(col("last_updated"))).otherwise(
        col("fetched_at")
    )
    events = (
        feed.validate_snapshots(snapshots)
        .groupBy("feed_id", event_time.alias("moment"))
        .agg(
            F.max(is_accepted).alias("has_data"),
            count_if(~is_accepted).alias("failures"),
        )
    )
    gaps = (
        Sequences.of(checkpoint(events), ["feed_id"], ["moment"])
        .running_total("failures_so_far", "failures")
        .where(col("has_data"))
        .previous("last", struct("moment", "failures_so_far"))
    )
    failures_in_gap = (
        col("failures_so_far") - col("failures") - col("last.failures_so_far")
    )
    return gaps.rows.select(
        "feed_id",
        col("last.moment").alias("gap_start"),
        col("moment").alias("gap_end"),
        (col("moment") - col("last.moment")).cast("bigint").alias("gap_seconds"),
        failures_in_gap.alias("refused_fetches"),
    ).where(col("gap_seconds") > max_gap_seconds)


def polling_yield(snapshots: DataFrame) -> DataFrame:
    """Count fetches, station elements, and valid and distinct readings per feed and fetch date.

    A low ``distinct_share`` means that the feed is polled more often than its stations report.
    """
    is_valid = isnull("defect")
    key_cols = [when(is_valid, col(name)).alias(name) for name in READING_KEY]
    counts_by_reading = (
        feed.extract_station_elements(snapshots)
        .groupBy("feed_id", to_date("fetched_at").alias("day"), *key_cols)
        .agg(
            count_if(zeroifnull("position") == 0).alias("fetches"),
            count_if(isnull("position")).alias("refused_fetches"),
            count("position").alias("elements"),
            count_if(is_valid).alias("valid_readings"),
        )
    )
    count_cols = ("fetches", "refused_fetches", "elements", "valid_readings")
    return (
        counts_by_reading.groupBy("feed_id", "day")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            count("station_id").alias("distinct_readings"),
        )
        .withColumn("distinct_share", try_divide("distinct_readings", "valid_readings"))
    )


def stale_stations(history: DataFrame, max_age_seconds: int = 3600) -> DataFrame:
    """List, per day, stations with a reading older than ``max_age_seconds`` at snapshot time."""
    lag = (col("snapshot_ts") - col("last_reported")).cast("bigint")
    is_stale = col("lag") > max_age_seconds
    return (
        history.withColumn("lag", lag)
        .groupBy("dt", "station_id")
        .agg(
            count("*").alias("row_count"),
            count_if(is_stale).alias("stale_rows"),
            F.max("lag").alias("max_lag_seconds"),
            F.min(when(is_stale, col("last_reported"))).alias("silent_since"),
        )
        .where(col("stale_rows") > 0)
    )


def cross_day_readings(history: DataFrame) -> DataFrame:
    """Find readings duplicated across daily partitions, which multi-day queries double-count."""
    bikes = "num_bikes_available"
    docks = "num_docks_available"
    aggregations = {
        "day_count": count("*"),
        "first_dt": F.min("dt"),
        "last_dt": F.max("dt"),
        "last_seen": F.max("snapshot_ts"),
        "counts_differ": (F.min(bikes) != F.max(bikes))
        | (F.min(docks) != F.max(docks)),
    }
    return (
        history.groupBy(*READING_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .where(col("day_count") > 1)
        .select("station_id", "last_reported", *aggregations)
    )
