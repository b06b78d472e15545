"""Incremental loading of deliveries by receipt date, as an alternative to a full refresh."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, to_date

from siltless.functions.dates import is_date_in
from siltless.functions.times import time_literal
from siltless.plans.transactions import rules
from siltless.runtime.limits import collect_bounded
from siltless.schemas import DATE, LONG, TRANSACTIONS_SCHEMA, columns, concat_schemas
from siltless.tables.journal import Journal
from siltless.tables.lake import Lake
from siltless.tables.partitioned import PartitionedTable

LOADED_SCHEMA = concat_schemas(
    columns(record_id=LONG, load_date=DATE), TRANSACTIONS_SCHEMA
)


def collect_distinct_days(df: DataFrame, time_column: str) -> list[date]:
    """Return the distinct non-null UTC dates in ``time_column``, in ascending order."""
    return sorted(
        day
        for (day,) in collect_bounded(df.select(to_date(time_column)).distinct())
        if day
    )


def filter_date_range(
    df: DataFrame, time_column: str, start_date: date, end_date: date
) -> DataFrame:
    """Filter to an inclusive date range with a predicate that pushes down to the Parquet scan."""
    end_exclusive = time_literal(end_date) + expr("INTERVAL 1 DAY")
    return df.where(
        (col(time_column) >= time_literal(start_date))
        & (col(time_column) < end_exclusive)
    )


def split_by_range(df: DataFrame, column: str, max_splits: int) -> dict[int, DataFrame]:
    """Split into at most ``max_splits`` equal-width ranges of an integer column, keyed by start."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return {}
    width = (max_value - min_value) // max_splits + 1
    return {
        start: df.where(col(column).between(start, min(start + width - 1, max_value)))
        for start in range(min_value, max_value + 1, width)
    }


class IntervalLoader:
    """Incremental loader for a table of cleaned deliveries partitioned by receipt date.

    Each day is cleaned independently, so its rows do not depend on other days or on load order.
    """

    def __init__(
        self, lake: Lake, name: str = "transactions_by_receipt", days_per_job: int = 31
    ):
        self._table = PartitionedTable(lake, name, LOADED_SCHEMA, by=["load_date"])
        self._journal = Journal(lake.spark, lake.path("_state", name, "intervals"))
        self._days_per_job = days_per_job

    def read(self) -> DataFrame:
        return self._table.read().select(*LOADED_SCHEMA.names)

    def load(
        self, updates: DataFrame, start_date: date, end_date: date, reload: bool = False
    ) -> list[date]:
        """Load ``start_date`` to ``end_date`` inclusive and return the days that were written.

        A day is skipped if its row count and maximum record id are unchanged since it was loaded.
        This lets an interrupted run resume and a partially delivered day pick up its later rows.
        ``reload`` disables skipping and clears the days in the range that no longer have rows.
        """
        saved_state = self._journal.load().get("loaded", {})
        loaded_stats = {
            date.fromisoformat(day): stats for day, stats in saved_state.items()
        }
        in_range = filter_date_range(updates, "received_at", start_date, end_date)
        daily_stats = in_range.groupBy(to_date("received_at")).agg(
            count("*"), F.max("record_id")
        )
        source_stats = {day: stats for day, *stats in collect_bounded(daily_stats)}
        pending_days = {
            day
            for day, stats in source_stats.items()
            if reload or loaded_stats.get(day) != stats
        }
        pending_days = sorted(
            pending_days
            | {day for day in loaded_stats if reload and start_date <= day <= end_date}
        )
        loaded_stats |= dict.fromkeys(pending_days)
        self._save(loaded_stats)
        for offset in range(0, len(pending_days), self._days_per_job):
            days = pending_days[offset : offset + self._days_per_job]
            self._write(updates, days)
            loaded_stats |= {day: source_stats.get(day) for day in days}
            self._save(loaded_stats)
        return pending_days

    def _write(self, updates: DataFrame, days: Sequence[date]) -> None:
        batch = (
            filter_date_range(updates, "received_at", days[0], days[-1])
            .withColumn("load_date", to_date("received_at"))
            .where(is_date_in("load_date", days))
        )
        cleaned = rules.clean_by_scope(rules.cast_columns(batch), ["load_date"])
        self._table.overwrite(cleaned, covering=[(day,) for day in days])

    def _save(self, loaded_stats: Mapping[date, list[int] | None]) -> None:
        self._journal.save(
            {"loaded": {day.isoformat(): stats for day, stats in loaded_stats.items()}}
        )
