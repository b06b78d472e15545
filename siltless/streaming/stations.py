"""Streaming jobs over station snapshots.

Stations that stop reporting repeat a stale reading for days, so data can arrive arbitrarily late.
These jobs therefore use no watermark. They store their state in tables, and each batch accesses
only the part it needs.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from siltless.functions.times import HOUR, MINUTE, floor_to, hour_start, to_micros
from siltless.operators.ranking import dedup_keep_last
from siltless.operators.timeline import merge_intervals
from siltless.plans.stations import history
from siltless.runtime.scratch import checkpoint
from siltless.schemas import (
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    STATION_HISTORY_SCHEMA,
    TEXT,
    TIMESTAMP_NTZ,
    columns,
    concat_schemas,
)
from siltless.sources.parquet import count_by_partition, create_empty_df
from siltless.streaming.runner import StreamJob
from siltless.tables.lake import Lake
from siltless.tables.partitioned import PartitionedTable
from siltless.tables.versioned import VersionedTable

# Log tables are partitioned by epoch hour and batch id: batches append, and reads prune by hour.
LOG_PARTITION = columns(hour=LONG, batch=LONG)

FEED_READING_KEY = columns(feed_id=LONG, station_id=TEXT, last_reported=TIMESTAMP_NTZ)
AVAILABILITY_FIELDS = columns(num_bikes_available=INT, num_docks_available=INT)
FEED_READINGS_SCHEMA = concat_schemas(
    FEED_READING_KEY, AVAILABILITY_FIELDS, history.FETCH_ORDER, LOG_PARTITION
)
FEED_OCCUPANCY_SCHEMA = columns(
    feed_id=LONG,
    hour_start=TIMESTAMP_NTZ,
    reading_count=LONG,
    station_count=LONG,
    bikes_sum=LONG,
    docks_sum=LONG,
    occupancy=DOUBLE,
    batch=LONG,
)
OBSERVATIONS_SCHEMA = concat_schemas(
    columns(station_id=TEXT, snapshot_ts=TIMESTAMP_NTZ), LOG_PARTITION
)
SESSIONS_SCHEMA = columns(
    station_id=TEXT, start=LONG, end=LONG, weight=LONG, batch=LONG, is_live=BOOLEAN
)

_LIVE_SESSIONS_SQL = """
    SELECT station_id,
        timestampadd(MICROSECOND, `start`, TIMESTAMP_NTZ '1970-01-01') AS first_seen,
        timestampadd(MICROSECOND, `end`, TIMESTAMP_NTZ '1970-01-01') AS last_seen,
        weight AS sighting_count
    FROM stored WHERE is_live
"""


def _log_partition(time_col: str, batch_id: int) -> dict[str, Column]:
    hour = call_function("div", floor_to(to_micros(time_col), HOUR), lit(HOUR))
    return {"hour": hour, "batch": lit(batch_id).cast(LONG)}


class HistoryStream(StreamJob):
    """Upserts each batch of snapshots into the affected daily or hourly partitions."""

    def __init__(self, lake: Lake, hourly: bool = False) -> None:
        self.table = (
            history.hourly_history(lake) if hourly else history.daily_history(lake)
        )
        self.name = history.HOURLY_TABLE if hourly else history.HISTORY_TABLE
        super().__init__(lake)

    def apply(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        return history.ingest(self.table, batch_df).refused

    def read(self) -> DataFrame:
        return self.table.read()


class ReadingStream(StreamJob):
    """Base job that maintains ``table`` from snapshot readings and counts rejected snapshots."""

    table: VersionedTable

    @abstractmethod
    def apply_readings(self, readings: DataFrame, batch_id: int) -> None:
        """Apply the valid readings of one batch."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        readings, rejection_counts = history.materialize_readings(batch_df)
        self.apply_readings(readings, batch_id)
        return rejection_counts

    def read(self) -> DataFrame:
        return self.table.published()


class LatestStatusStream(ReadingStream):
    """Maintains the latest reading per station, ordered by its ``last_reported`` time."""

    name = "station_latest_status"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        schema = concat_schemas(STATION_HISTORY_SCHEMA, history.FETCH_ORDER)
        version_cols = ["last_reported", *history.FETCH_ORDER.names]
        view_sql = "SELECT * EXCEPT (position) FROM stored"
        self.table = VersionedTable(
            lake, self.name, schema, ["station_id"], version_cols, shown=view_sql
        )

    def apply_readings(self, readings: DataFrame, batch_id: int) -> None:
        self.table.upsert(readings)


class OccupancyStream(ReadingStream):
    """Maintains hourly occupancy per feed, counting only the latest version of each reading.

    New and corrected readings are appended to a log, and only the affected feed hours are
    recomputed. The latest versions of a batch's readings are carried over as state for the next
    batch. A repeated stale reading only advances its fetch order in that state, and is logged
    once the duplicates stop.
    """

    name = "feed_occupancy"
    _carried = "feed_readings_carried"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self.readings = PartitionedTable(
            lake, "feed_readings", FEED_READINGS_SCHEMA, LOG_PARTITION.names
        )
        keys = ["hour_start", "feed_id"]
        view_sql = "SELECT * EXCEPT (batch) FROM stored"
        self.table = VersionedTable(
            lake, self.name, FEED_OCCUPANCY_SCHEMA, keys, ["batch"], shown=view_sql
        )

    def apply_readings(self, readings: DataFrame, batch_id: int) -> None:
        previous_state = create_empty_df(self.lake.spark, FEED_READINGS_SCHEMA)
        if self.lake.attach(self._carried):
            previous_state = self.lake.table(self._carried)
        # The state table is written last, so a matching batch id means this batch already completed.
        if [row.batch for row in previous_state.select("batch").take(1)] == [batch_id]:
            return
        incoming = _deduplicate_readings(
            readings.withColumns(_log_partition("last_reported", batch_id))
        )
        joined = checkpoint(
            _pack_readings(incoming, "new").join(
                _pack_readings(previous_state, "old"), "key", "full"
            )
        )
        new, old = (
            struct(*(f"{side}.{n}" for n in AVAILABILITY_FIELDS.names))
            for side in ("new", "old")
        )
        is_duplicate = isnotnull("new") & isnotnull("old") & (new == old)
        latest = greatest("new", "old").withField("batch", lit(batch_id).cast(LONG))

        def select_latest(condition: Column) -> DataFrame:
            return joined.where(condition).select(latest.alias("copy")).select("copy.*")

        self.readings.overwrite(select_latest(~is_duplicate))
        duplicates = select_latest(is_duplicate)
        changed = select_latest(~is_duplicate & isnotnull("new"))
        logged = self.readings.read_partitions(count_by_partition(changed, ["hour"]))
        affected_hours = changed.select("feed_id", "hour").distinct()
        affected_readings = logged.unionByName(duplicates).join(
            affected_hours, affected_hours.columns, "left_semi"
        )
        affected_readings = checkpoint(
            _deduplicate_readings(affected_readings).withColumn(
                "batch", lit(batch_id).cast(LONG)
            )
        )
        self.table.upsert(_compute_hourly_occupancy(affected_readings))
        next_state = affected_readings.join(
            changed, FEED_READING_KEY.names, "left_semi"
        ).unionByName(duplicates)
        self.lake.publish(self._carried, next_state.select(*FEED_READINGS_SCHEMA.names))


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return dedup_keep_last(readings, FEED_READING_KEY.names, history.FETCH_ORDER.names)


def _pack_readings(readings: DataFrame, alias: str) -> DataFrame:
    """Pack each reading into a join ``key`` and a struct that sorts by fetch order."""
    fields = dict.fromkeys([*history.FETCH_ORDER.names, *FEED_READINGS_SCHEMA.names])
    key = struct(*FEED_READING_KEY.names)
    return readings.select(key.alias("key"), struct(*fields).alias(alias))


def _compute_hourly_occupancy(unique_readings: DataFrame) -> DataFrame:
    return (
        unique_readings.groupBy(
            "batch", "feed_id", hour_start("last_reported").alias("hour_start")
        )
        .agg(
            count("*").alias("reading_count"),
            count_distinct("station_id").alias("station_count"),
            F.sum("num_bikes_available").alias("bikes_sum"),
            F.sum("num_docks_available").alias("docks_sum"),
        )
        .withColumn(
            "occupancy", try_divide("bikes_sum", col("bikes_sum") + col("docks_sum"))
        )
    )


class EmptySessionStream(ReadingStream):
    """Sessionizes observations of a station without bikes that are at most ``gap`` apart.

    Only observations not logged by an earlier batch extend the stored sessions. Extending or
    merging a session leaves its old row as a tombstone. Session start and end are both in the key,
    so the time range filter for a batch is pushed down and skips the rest of the history.
    """

    name = "station_empty_sessions"

    def __init__(self, lake: Lake, gap: int = 25 * MINUTE) -> None:
        super().__init__(lake)
        self._gap = gap
        partition_cols = LOG_PARTITION.names
        self.sightings = PartitionedTable(
            lake, "station_empty_sightings", OBSERVATIONS_SCHEMA, partition_cols
        )
        keys = ["station_id", "start", "end"]
        version_cols = ["batch", "is_live"]
        self.table = VersionedTable(
            lake,
            self.name,
            SESSIONS_SCHEMA,
            keys,
            version_cols,
            "end",
            _LIVE_SESSIONS_SQL,
        )

    def apply_readings(self, readings: DataFrame, batch_id: int) -> None:
        new_intervals = self._unseen_sightings(readings, batch_id)
        min_start, max_end = new_intervals.agg(F.min("start"), F.max("end")).first()
        if min_start is None:
            return
        stations = new_intervals.select("station_id").distinct()
        nearby_sessions = self.sessions_near(min_start, max_end).join(
            stations, "station_id", "left_semi"
        )
        nearby_sessions = checkpoint(nearby_sessions)
        # Skip a replayed batch: any sessions it already wrote are among the nearby sessions.
        if not nearby_sessions.where(col("batch") == batch_id).isEmpty():
            return
        nearby_sessions = nearby_sessions.select(*new_intervals.columns)
        merged = merge_intervals(
            new_intervals.unionByName(nearby_sessions), ["station_id"], self._gap
        )
        changes = merged.withColumn("is_live", lit(True)).unionByName(
            nearby_sessions.withColumn("is_live", lit(False))
        )
        self.table.upsert(changes.withColumn("batch", lit(batch_id).cast(LONG)))

    def sessions_near(self, start_micros: int, end_micros: int) -> DataFrame:
        """Return the live sessions that an observation in the given time range could extend."""
        is_within_gap = (col("end") >= start_micros - self._gap) & (
            col("start") <= end_micros + self._gap
        )
        return self.table.read().where(is_within_gap & col("is_live"))

    def _unseen_sightings(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Log the observations not seen in earlier batches and return them as intervals."""
        is_empty = (col("num_bikes_available") == 0) & coalesce(
            "is_installed", lit(True)
        )
        join_keys = ["station_id", "snapshot_ts"]
        observations = readings.where(is_empty).withColumns(
            _log_partition("snapshot_ts", batch_id)
        )
        logged = self.sightings.read_partitions(
            count_by_partition(observations, ["hour"])
        )
        previously_logged = logged.where(col("batch") < batch_id)
        deduplicated = observations.select(*OBSERVATIONS_SCHEMA.names).distinct()
        new_observations = checkpoint(
            deduplicated.join(previously_logged, join_keys, "left_anti")
        )
        self.sightings.overwrite(new_observations)
        ts_micros = to_micros("snapshot_ts")
        return new_observations.select(
            "station_id",
            ts_micros.alias("start"),
            ts_micros.alias("end"),
            lit(1).alias("weight"),
        )
