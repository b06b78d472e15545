"""Time series operators that partition by key and day, so no task holds a key's full history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lead, struct, when

from siltless.functions.times import DAY, floor_to


def with_next_within(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int,
    prefer: str,
    values: Sequence[str] = (),
) -> DataFrame:
    """Add struct ``next`` with ``time_col`` and ``values`` of the key's next row within ``max_gap``.

    ``time_col`` and ``max_gap`` are in microseconds. Rows are deduplicated by key and time, keeping
    the highest ``prefer``. Rows just after midnight are replicated into the previous day, so a
    single shuffle by key and day handles day boundaries.
    """
    if not 0 <= max_gap <= DAY:
        raise ValueError("reach must be between zero and one day")
    ts = col(time_col)
    day_start = floor_to(ts, DAY)
    day_buckets = when(
        ts - day_start < max_gap, array(day_start, day_start - DAY)
    ).otherwise(array(day_start))
    day_window = Window.partitionBy(*keys, "_day").orderBy(time_col, prefer)
    return (
        df.withColumn("_day", explode(day_buckets))
        .withColumn("_superseded", lead(time_col).over(day_window).eqNullSafe(ts))
        .where(~col("_superseded"))
        .withColumn("next", lead(struct(time_col, *values)).over(day_window))
        .where(col("_day") == day_start)
        .withColumn("next", when(col(f"next.{time_col}") - ts <= max_gap, col("next")))
        .drop("_day", "_superseded")
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart, summing their weights.

    Input and output have the columns ``start``, ``end`` (microseconds) and ``weight``. Intervals
    are merged per day first, leaving at most ``DAY / gap`` per key and day for the final merge.
    """
    daily_intervals = intervals.withColumn("_day", floor_to(col("start"), DAY))
    return _merge(_merge(daily_intervals, [*keys, "_day"], gap), keys, gap)


def _merge(intervals: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.withColumn("_opens", col("start") - prev_max_end > gap)
        .withColumn("_group", count_if("_opens").over(window))
        .groupBy(*keys, "_group")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("weight").alias("weight"),
        )
        .drop("_group")
    )
