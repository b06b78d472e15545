"""Base class for streaming jobs.

Spark commits a micro-batch to the checkpoint only after it has been applied, so a restart can
replay the last batch with the same id. Every job must therefore apply batches idempotently.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from siltless.runtime.scratch import short_lived_checkpoints
from siltless.tables.journal import Journal
from siltless.tables.lake import Lake

log = logging.getLogger(__name__)

DEFAULT_TRIGGER_INTERVAL = "10 minutes"


class StreamJob(ABC):
    """Applies a stream to lake tables in micro-batches, resuming from its checkpoint on restart."""

    name: str

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self._tally = Journal(lake.spark, lake.path("_state", self.name, "rejections"))

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> Mapping[str, int] | None:
        """Apply one micro-batch to the target tables and return any rejection counts by reason."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream: DataFrame, every: str = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start a query that processes new data at the given trigger interval until stopped."""
        return self._writer(stream).trigger(processingTime=every).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self._writer(stream).trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def rejections(self) -> dict[str, int]:
        """Return the cumulative rejection counts by reason across all batches."""
        return self._tally.load().get("totals", {})

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_checkpoints(self.lake.spark):
            rejection_counts = self.apply(batch_df, batch_id)
        state = self._tally.load()
        if rejection_counts and state.get("batch") != batch_id:
            log.warning(
                "%s, batch %d, set aside: %s", self.name, batch_id, rejection_counts
            )
            totals = Counter(state.get("totals")) + Counter(rejection_counts)
            self._tally.save({"batch": batch_id, "totals": totals})

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        checkpoint_path = self.lake.path("_state", self.name, "stream")
        writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
        return writer.foreachBatch(self._run_batch)
