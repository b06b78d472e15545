"""Current state of every transaction: the full export with later updates merged by id."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    isnotnull,
    lit,
    to_date,
)

from siltless.functions.dates import is_date_in
from siltless.functions.numbers import sum_or_zero
from siltless.functions.times import time_literal
from siltless.operators.cleaning import drop_null_keys
from siltless.operators.joins import Lookup, lookup_join
from siltless.operators.ranking import dedup_keep_last
from siltless.operators.repair import ENTRY_KEY
from siltless.operators.sequences import Sequences
from siltless.plans.transactions import rules
from siltless.plans.transactions.daily import DAILY_AGGREGATES_SCHEMA, daily_aggregates
from siltless.plans.transactions.intervals import collect_distinct_days
from siltless.runtime.limits import collect_bounded
from siltless.runtime.scratch import checkpoint
from siltless.schemas import (
    DATE,
    DOUBLE,
    LONG,
    TIMESTAMP_NTZ,
    TRANSACTIONS_SCHEMA,
    columns,
    concat_schemas,
)
from siltless.sources.parquet import create_empty_df, sink_parquet_overwrite
from siltless.tables.journal import Journal
from siltless.tables.lake import Lake
from siltless.tables.partitioned import PartitionedTable
from siltless.tables.versioned import MergeCounts, VersionedTable
from siltless.tables.versions import Version

CURRENT_SCHEMA = concat_schemas(
    TRANSACTIONS_SCHEMA, columns(updated_at=TIMESTAMP_NTZ, record_id=LONG)
)
VERSION_SUMMARY_SCHEMA = columns(
    version_date=DATE, row_count=LONG, updated_rows=LONG, amount_sum=DOUBLE
)

# Ordering that picks the latest update per id. Exported rows are null in both, so they rank lowest.
UPDATE_ORDER = ("updated_at", "record_id")

# The export has no recency column, so deduplication keeps the row that sorts last by these values.
EXPORT_ORDER = ("created_at", "paid_at", "status", "amount", "name", "company_id")


class CurrentTransactions:
    """A table with one row per transaction id and a new version for every merge.

    Updates are repaired using a merchant lookup built only from the export, so the result does
    not depend on how batches are grouped, ordered or replayed.
    """

    def __init__(self, lake: Lake, name: str = "transactions_current") -> None:
        self.table = VersionedTable(
            lake, name, CURRENT_SCHEMA, ["id"], UPDATE_ORDER, "created_at"
        )
        self.withdrawals = Journal(lake.spark, lake.path("_state", name, "withdrawals"))
        self._merchants_path = lake.path("_state", name, "merchants")
        self._merchants: Lookup | None = None

    def seed(self, export: DataFrame) -> None:
        """Initialize the table from the full export. No-op if it is already initialized."""
        if self.table.versions():
            return
        typed = rules.cast_columns(export)
        self._merchants = rules.build_merchant_lookup(typed)
        sink_parquet_overwrite(self._merchants.rows, self._merchants_path)
        self.table.seed(
            dedup_keep_last(rules.clean(typed, self._merchants), ["id"], EXPORT_ORDER)
        )

    def merge(self, updates: DataFrame) -> MergeCounts:
        """Clean raw updates, merge them as one version, and return the merge counts."""
        return self.table.merge(self.clean(updates))

    def upsert(self, updates: DataFrame) -> None:
        """Apply updates like ``merge``, but skip the counts to avoid reading existing ids."""
        self.table.upsert(self.clean(updates))

    def merge_daily(self, updates: DataFrame) -> MergeCounts:
        """Merge raw updates as one version per received date, timestamped at the next midnight."""
        version_times = [
            datetime.combine(day + timedelta(days=1), time.min)
            for day in collect_distinct_days(updates, "received_at")
        ]
        version_time_col = date_add(to_date("received_at"), 1).cast(TIMESTAMP_NTZ)
        return self.table.merge_in_steps(
            self.clean(updates), version_time_col, version_times
        )

    def summarize_daily_versions(self) -> DataFrame:
        """Report date, total and updated rows, and amount per retained ``merge_daily`` version."""

        def summarize(version: Version) -> DataFrame:
            return self.table.read(version.number).agg(
                date_sub(to_date(time_literal(version.time)), 1),
                count("*"),
                count("record_id"),
                sum_or_zero("amount"),
            )

        summaries = [
            summarize(version)
            for version in self.table.versions()
            if version.number > 0
        ]
        return reduce(
            DataFrame.union,
            summaries,
            create_empty_df(self.table.spark, VERSION_SUMMARY_SCHEMA),
        )

    def clean(self, updates: DataFrame) -> DataFrame:
        """Clean raw updates for merging. Withdrawn batches are excluded even if replayed."""
        if withdrawn_batch_ids := self.withdrawals.load().get("batch_ids"):
            updates = updates.where(~col("batch_id").isin(withdrawn_batch_ids))
        if self._merchants is None:
            saved_merchants = self.table.spark.read.parquet(self._merchants_path)
            self._merchants = Lookup.measured(saved_merchants, ENTRY_KEY)
        return rules.clean(rules.cast_columns(updates), self._merchants)


class DailyGold:
    """Daily aggregates of a versioned transaction table, partitioned by day."""

    def __init__(
        self, lake: Lake, source: VersionedTable, name: str = "daily_aggregates"
    ) -> None:
        self._source = source
        self._table = PartitionedTable(
            lake, name, DAILY_AGGREGATES_SCHEMA, by=["created_at"]
        )
        self._journal = Journal(lake.spark, lake.path("_state", name, "source_version"))

    def read(self) -> DataFrame:
        return self._table.read().select(*DAILY_AGGREGATES_SCHEMA.names)

    def refresh(self) -> None:
        """Recompute the daily partitions affected by source changes since the last refresh.

        The source version is saved last, so an interrupted refresh is redone on the next run.
        """
        last_processed = self._journal.load().get("version")
        retained_versions = [version.number for version in self._source.versions()]
        if not retained_versions or last_processed == retained_versions[-1]:
            return
        transactions = self._source.read(retained_versions[-1])
        if last_processed in retained_versions:
            affected_days = _collect_distinct_days(
                self._source.clusters_touched_since(last_processed)
            )
            transactions = transactions.where(is_date_in("created_at", affected_days))
        else:
            affected_days = _collect_distinct_days(self._table.read())
        aggregates = checkpoint(daily_aggregates(transactions))
        self._table.overwrite(aggregates, covering=[(day,) for day in affected_days])
        self._journal.save({"version": retained_versions[-1]})


def _collect_distinct_days(df: DataFrame) -> list[date | None]:
    return [day for (day,) in collect_bounded(df.select("created_at").distinct())]


def status_transitions(export: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the update count and total amount for each status transition.

    An id's first update transitions from its exported status, or from null if the id is new.
    Merchant columns are not used, so merchant repair is skipped.
    """
    changes = rules.validate(rules.cast_columns(updates))
    changes = checkpoint(changes.select("id", *UPDATE_ORDER, "status", "amount"))
    changed_ids = Lookup.of(
        changes.select("id", lit(True).alias("changed")).distinct(), ["id"]
    )
    exported = lookup_join(rules.validate(rules.cast_columns(export)), changed_ids)
    exported = drop_null_keys(exported, ["changed"])
    order_cols = EXPORT_ORDER[: EXPORT_ORDER.index("status") + 1]
    initial_statuses = dedup_keep_last(exported, ["id"], order_cols).select(
        "id", "status"
    )
    status_history = changes.unionByName(
        checkpoint(initial_statuses), allowMissingColumns=True
    )
    sequences = Sequences.of(status_history, ["id"], UPDATE_ORDER)
    return (
        sequences.previous("from_status", "status")
        .rows.where(isnotnull("record_id"))
        .groupBy("from_status", col("status").alias("to_status"))
        .agg(
            count("*").alias("transition_count"),
            sum_or_zero("amount").alias("amount_sum"),
        )
    )
