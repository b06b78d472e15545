"""Station availability analytics computed from the station history.

The history stores a reading in every daily partition in which the feed returned it. All analyses
here deduplicate readings, keeping the record from the latest partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    to_date,
    transform,
    try_element_at,
    weekday,
    when,
)

from siltless.functions.numbers import sum_or_zero
from siltless.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_to,
    from_micros,
    to_micros,
)
from siltless.operators.clustering import assign_clusters
from siltless.operators.ranking import dedup_keep_last
from siltless.operators.sequences import Sequences
from siltless.operators.timeline import with_next_within
from siltless.plans.stations.history import READING_KEY
from siltless.runtime.scratch import checkpoint

# How long a reading stays valid unless a newer one supersedes it.
READING_TTL = HOUR

# Weekday (Monday to Friday) peak hours.
PEAK_HOURS = (7, 8, 9, 17, 18, 19)


def _select_counts(history: DataFrame) -> DataFrame:
    return history.select(
        "station_id",
        "last_reported",
        "dt",
        col("num_bikes_available").cast("bigint").alias("bikes"),
        col("num_docks_available").cast("bigint").alias("docks"),
    )


def _occupancies(history: DataFrame) -> DataFrame:
    """Compute occupancy as bikes / (bikes + free docks) for readings with positive capacity."""
    capacity = col("bikes") + col("docks")
    readings = dedup_keep_last(_select_counts(history), READING_KEY, ["dt"])
    return readings.where(capacity > 0).withColumn("occupancy", col("bikes") / capacity)


def _validity_intervals(history: DataFrame) -> DataFrame:
    """Add validity bounds ``start`` and ``end`` (microseconds), and ``next`` if within the TTL."""
    readings = _select_counts(history).withColumn("start", to_micros("last_reported"))
    with_next = with_next_within(
        readings, ["station_id"], "start", READING_TTL, "dt", ["bikes"]
    )
    return with_next.withColumn(
        "end", coalesce("next.start", col("start") + READING_TTL)
    )


def _explode_time_grid(grid_start: Column, step: int) -> Column:
    """Generate one row per ``step`` from ``grid_start`` up to, but excluding, ``end``."""
    grid_end = col("end") - 1
    return explode(
        when(
            grid_start <= grid_end,
            sequence(grid_start, grid_end, lit(step).cast("bigint")),
        )
    )


def peak_occupancy(history: DataFrame) -> DataFrame:
    """Compute each station's reading count and mean occupancy for peak and off-peak hours."""
    is_peak = (weekday("last_reported") < 5) & F.hour("last_reported").isin(*PEAK_HOURS)
    return (
        _occupancies(history)
        .groupBy("station_id")
        .agg(
            count_if(is_peak).alias("peak_readings"),
            count_if(~is_peak).alias("offpeak_readings"),
            avg(when(is_peak, col("occupancy"))).alias("peak_occupancy"),
            avg(when(~is_peak, col("occupancy"))).alias("offpeak_occupancy"),
        )
    )


def hourly_availability(history: DataFrame) -> DataFrame:
    """Compute covered, empty and full seconds and time-weighted mean bikes per station and hour."""
    hour, duration = col("hour"), col("held")
    return (
        _validity_intervals(history)
        .withColumn("hour", _explode_time_grid(floor_to(col("start"), HOUR), HOUR))
        .withColumn("held", least("end", hour + HOUR) - greatest("start", hour))
        .groupBy("station_id", from_micros(hour).alias("hour_start"))
        .agg(
            (F.sum(duration) / SECOND).alias("covered_seconds"),
            (sum_or_zero(duration, col("bikes") == 0) / SECOND).alias("empty_seconds"),
            (sum_or_zero(duration, col("docks") == 0) / SECOND).alias("full_seconds"),
            (F.sum(duration * col("bikes")) / F.sum(duration)).alias("mean_bikes"),
        )
    )


def network_timeline(history: DataFrame, step: int = 10 * MINUTE) -> DataFrame:
    """Count network-wide bikes, docks, and empty and full stations at each multiple of ``step``."""
    grid_start = floor_to(col("start") + (step - 1), step)
    return (
        _validity_intervals(history)
        .withColumn("mark", _explode_time_grid(grid_start, step))
        .groupBy("mark")
        .agg(
            count("*").alias("station_count"),
            F.sum("bikes").alias("bikes_available"),
            F.sum("docks").alias("docks_available"),
            count_if(col("bikes") == 0).alias("empty_stations"),
            count_if(col("docks") == 0).alias("full_stations"),
        )
        .withColumn("mark", from_micros("mark"))
    )


def daily_flows(history: DataFrame) -> DataFrame:
    """Compute daily bike inflow and outflow per station from readings at most an hour apart."""
    bike_delta = col("next.bikes") - col("bikes")
    return (
        _validity_intervals(history)
        .where(isnotnull("next"))
        .groupBy("station_id", to_date(from_micros("next.start")).alias("day"))
        .agg(
            count("*").alias("step_count"),
            sum_or_zero(bike_delta, bike_delta > 0).alias("bikes_in"),
            sum_or_zero(-bike_delta, bike_delta < 0).alias("bikes_out"),
            F.sum(bike_delta).alias("net_change"),
        )
    )


def outage_episodes(history: DataFrame) -> DataFrame:
    """Group each station's consecutive offline, empty or full readings into outage episodes."""
    state = (
        when(~col("is_installed") | ~col("is_renting"), "offline")
        .when(col("num_bikes_available") == 0, "empty")
        .when(col("num_docks_available") == 0, "full")
    )
    station_states = history.select(
        "station_id", "last_reported", "dt", state.alias("state")
    )
    episodes = (
        Sequences.of(station_states, ["station_id"], ["last_reported", "dt"])
        .following("next_reported", "last_reported")
        .where(~equal_null("next_reported", "last_reported"))
        .previous("previous_state", "state")
        .where(isnotnull("state"))
        .running_total("run", (~equal_null("state", "previous_state")).cast("int"))
    )
    return (
        episodes.rows.groupBy("station_id", "run", "state")
        .agg(
            F.min("last_reported").alias("started_at"),
            max_by("next_reported", "last_reported").alias("ended_at"),
            count("*").alias("reading_count"),
        )
        .select("station_id", "started_at", "ended_at", "state", "reading_count")
    )


def usage_clusters(history: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster stations by their mean occupancy in each of the 24 hours of the day."""
    hourly_totals = (
        _occupancies(history)
        .groupBy("station_id", F.hour("last_reported").alias("hour"))
        .agg(count("*").alias("readings"), F.sum("occupancy").alias("total"))
    )
    hourly_mean = struct("hour", col("total") / col("readings"))
    profiles = hourly_totals.groupBy("station_id").agg(
        F.sum("readings").alias("reading_count"),
        (F.sum("total") / F.sum("readings")).alias("mean_occupancy"),
        map_from_entries(collect_list(hourly_mean)).alias("by_hour"),
    )
    features = transform(
        sequence(lit(0), lit(23)),
        lambda hour: coalesce(try_element_at("by_hour", hour), "mean_occupancy"),
    )
    return assign_clusters(
        checkpoint(profiles), features, num_clusters, "cluster_id"
    ).drop("by_hour")
