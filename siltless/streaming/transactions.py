"""Streaming jobs for incoming transaction files and transaction updates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from siltless.operators.joins import Lookup, lookup_join
from siltless.plans.transactions import files, quality, rules
from siltless.plans.transactions.current import CurrentTransactions
from siltless.runtime.scratch import checkpoint
from siltless.schemas import (
    INT,
    LONG,
    TEXT,
    TRANSACTIONS_SCHEMA,
    columns,
    concat_schemas,
)
from siltless.streaming.runner import StreamJob
from siltless.tables.lake import Lake
from siltless.tables.partitioned import PartitionedTable
from siltless.tables.versioned import VersionedTable

log = logging.getLogger(__name__)

FILE_TRANSACTIONS_SCHEMA = concat_schemas(
    columns(file_id=LONG, record_no=INT), TRANSACTIONS_SCHEMA
)
ALERTS_SCHEMA = columns(
    field_name=TEXT, value=TEXT, first_batch_id=LONG, row_count=LONG, batch=LONG
)
ALERT_KEY = ["field_name", "value"]


class FileStream(StreamJob):
    """Cleans each CSV file independently as it lands and quarantines malformed files.

    Both tables are partitioned by batch id, so a replayed batch overwrites its own partition.
    """

    name = "transactions_from_files"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        partition_schema = columns(batch=LONG)
        self.table = PartitionedTable(
            lake,
            self.name,
            concat_schemas(FILE_TRANSACTIONS_SCHEMA, partition_schema),
            partition_schema.names,
        )
        self.refused = PartitionedTable(
            lake,
            f"{self.name}_refused",
            concat_schemas(files.REJECTED_FILES_SCHEMA, partition_schema),
            partition_schema.names,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        parsed = checkpoint(files.parse_files(batch_df).drop("content"))
        self.refused.overwrite_partition((batch_id,), files.get_rejected_files(parsed))
        typed = rules.cast_columns(checkpoint(files.extract_accepted_records(parsed)))
        self.table.overwrite_partition(
            (batch_id,), rules.clean_by_scope(typed, ["file_id"])
        )
        return dict(
            files.get_rejected_files(parsed).groupBy("verdict").count().collect()
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("batch")


class MergeStream(StreamJob):
    """Maintains the latest version of each transaction, seeded from the full ``export``."""

    name = "transactions_current"

    def __init__(self, lake: Lake, export: DataFrame) -> None:
        super().__init__(lake)
        self.transactions = CurrentTransactions(lake, self.name)
        self.transactions.seed(export)

    def apply(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        self.transactions.upsert(batch_df)
        return dict(
            quality.get_rejected_rows(batch_df).groupBy("reason").count().collect()
        )

    def read(self) -> DataFrame:
        return self.transactions.table.read()


class DriftAlerts(StreamJob):
    """Maintains one alert per merchant name missing from ``export`` and per invalid status.

    Known values are filtered out before writing. Each alert stores the id of the last micro-batch
    it counted, so a replayed batch is not counted twice.
    """

    name = "catalog_alerts"

    def __init__(self, lake: Lake, export: DataFrame) -> None:
        super().__init__(lake)
        view_sql = "SELECT * EXCEPT (batch) FROM stored"
        self.table = VersionedTable(
            lake, self.name, ALERTS_SCHEMA, ALERT_KEY, ["batch"], shown=view_sql
        )
        known_names = (
            rules.normalize_text(export)
            .select(lit("name"), "name", lit(True))
            .distinct()
        )
        self._known = Lookup.of(known_names.toDF(*ALERT_KEY, "known"), ALERT_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        invalid_status = when(~col("status").isin(*rules.VALID_STATUSES), col("status"))
        value_counts = (
            rules.validate_merchant(rules.normalize_text(batch_df))
            .withColumn("status", invalid_status)
            .unpivot("batch_id", ["name", "status"], *ALERT_KEY)
            .where(isnotnull("value"))
            .groupBy(*ALERT_KEY)
            .agg(
                F.min("batch_id").alias("first_batch_id"), count("*").alias("row_count")
            )
        )
        unknown_values = lookup_join(checkpoint(value_counts), self._known).where(
            isnull("known")
        )
        stored_alerts = self.table.read().select(
            *ALERT_KEY, struct(*ALERTS_SCHEMA.names).alias("old")
        )
        is_counted = col("old.batch").eqNullSafe(batch_id)
        pending_alerts = unknown_values.join(stored_alerts, ALERT_KEY, "left").where(
            ~is_counted
        )
        totals = {
            "first_batch_id": least("first_batch_id", "old.first_batch_id"),
            "row_count": col("row_count") + zeroifnull("old.row_count"),
            "batch": lit(batch_id).cast(LONG),
        }
        if num_inserted := self.table.merge(
            pending_alerts.withColumns(totals)
        ).inserted:
            log.warning(
                "Batch %d brought %d unseen names or statuses", batch_id, num_inserted
            )

    def read(self) -> DataFrame:
        return self.table.published()
