"""Rollback of bad deliveries from the merged transaction table."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from siltless.operators.columns import conform_to_schema
from siltless.operators.joins import broadcast_if_small
from siltless.operators.ranking import dedup_keep_last
from siltless.plans.transactions.current import (
    CURRENT_SCHEMA,
    UPDATE_ORDER,
    CurrentTransactions,
)
from siltless.runtime.scratch import checkpoint
from siltless.schemas import INT, LONG, TEXT, columns, concat_schemas
from siltless.tables.lake import Lake
from siltless.tables.partitioned import PartitionedTable

log = logging.getLogger(__name__)

KEPT = "kept"
RESTORED = "restored"
REMOVED = "removed"

OUTCOMES_SCHEMA = concat_schemas(
    columns(id=TEXT, action=TEXT, withdrawn_record_id=LONG), CURRENT_SCHEMA[1:]
)


@dataclass(frozen=True)
class RollbackCounts:
    """Counts of ids restored to an earlier record and of ids removed because they had none."""

    restored: int = 0
    removed: int = 0


class Rollback:
    """Rolls back deliveries and records each affected id's outcome in the ``corrections`` table."""

    def __init__(
        self,
        lake: Lake,
        transactions: CurrentTransactions,
        name: str = "transactions_rolled_back",
    ) -> None:
        self._current = transactions
        partition_schema = columns(version=INT)
        self.corrections = PartitionedTable(
            lake,
            name,
            concat_schemas(OUTCOMES_SCHEMA, partition_schema),
            partition_schema.names,
        )

    def withdraw(
        self, batch_ids: Iterable[int], updates_df: DataFrame
    ) -> RollbackCounts:
        """Commit a new table version that reverts the given deliveries.

        ``updates_df`` must hold the raw rows of all deliveries merged so far, since a superseded
        record may now be the latest. Version 0 must not have expired. Only affected ids are written.
        The batch ids are journaled first and the table is updated last, so any later call completes
        an interrupted rollback.
        """
        table = self._current.table
        journal = self._current.withdrawals
        seed_df, state = table.read(0), journal.load()
        withdrawn_batch_ids = sorted({*state.get("batch_ids", ()), *batch_ids})
        journal.save({**state, "batch_ids": withdrawn_batch_ids})

        withdrawn_df = updates_df.where(
            col("batch_id").isin(withdrawn_batch_ids)
        ).select("record_id")
        current_df = (
            table.read().where(isnotnull("record_id")).select("id", "record_id")
        )
        affected_df = current_df.join(withdrawn_df, "record_id", "left_semi")
        affected_df = checkpoint(
            affected_df.withColumnRenamed("record_id", "withdrawn_record_id")
        )
        if affected_df.isEmpty():
            return RollbackCounts()
        candidates_df = seed_df.unionByName(
            self._current.clean(updates_df).select(*CURRENT_SCHEMA.names)
        )
        candidates_df = candidates_df.join(
            broadcast_if_small(affected_df), "id", "left_semi"
        )
        restored_df = dedup_keep_last(candidates_df, ["id"], UPDATE_ORDER).withColumn(
            "action", lit(RESTORED)
        )

        version = table.versions()[-1].number + 1
        outcomes_df = affected_df.join(restored_df, "id", "left").fillna(
            {"action": REMOVED}
        )
        self.corrections.overwrite_partition((version,), outcomes_df)
        outcomes_df = self.corrections.read_partitions([(version,)])
        counts = RollbackCounts(**dict(outcomes_df.groupBy("action").count().collect()))
        counts_by_version = {**state.get("counts", {}), str(version): asdict(counts)}
        journal.save({"batch_ids": withdrawn_batch_ids, "counts": counts_by_version})
        table.force(outcomes_df, removed=col("action") == REMOVED)
        log.info("Withdrew deliveries %s: %s", withdrawn_batch_ids, counts)
        return counts

    def outcomes(self) -> DataFrame:
        """Return every current or removed id with its rollback action in the latest version."""
        table = self._current.table
        corrected_df = self.corrections.read_partitions(
            [(table.versions()[-1].number,)]
        )
        unchanged_df = (
            table.read()
            .join(corrected_df, "id", "left_anti")
            .withColumn("action", lit(KEPT))
        )
        return conform_to_schema(unchanged_df, OUTCOMES_SCHEMA).union(
            corrected_df.select(*OUTCOMES_SCHEMA.names)
        )
