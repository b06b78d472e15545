"""Data lake storage layout and table publishing for job outputs."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siltless.runtime import storage
from siltless.runtime.scratch import create_temp_dir
from siltless.runtime.storage import OwnedPath
from siltless.sources.parquet import sink_parquet_overwrite
from siltless.tables import catalog
from siltless.tables.journal import Journal

log = logging.getLogger(__name__)

# Full overwrites use blue/green directories: queries read one while the other is written.
_SLOTS = ("blue", "green")


@dataclass(frozen=True)
class StagedTable:
    """Table data that is fully written but not yet visible through the catalog."""

    name: str
    slot: str
    rows: DataFrame


class Lake:
    """A root directory for tables and job state, and the SQL schema the tables are published in.

    Each table supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self.spark = spark
        # The catalog would resolve a relative path against the warehouse directory.
        self.root = storage.to_absolute_path(spark, root)
        self.schema = schema
        # Table directories created by this run, each with the names of the files written to it.
        self.own_folders: dict[str, tuple[OwnedPath, set[str]]] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake on shared scratch storage for the lifetime of the application."""
        return cls(spark, create_temp_dir(spark), f"lake_{uuid4().hex[:12]}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def qualified(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def create_schema(self) -> None:
        catalog.create_schema(self.spark, self.schema, self.root)

    def table(self, name: str) -> DataFrame:
        """Read a published table through the catalog."""
        return catalog.read_table(self.spark, self.qualified(name))

    def publish(
        self, name: str, df: DataFrame, compression: str = "snappy"
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the published table.

        Queries see either all old rows or all new rows, and a failure leaves the old rows intact.
        """
        return self.switch(self.stage(name, df, compression))

    def stage(
        self, name: str, df: DataFrame, compression: str = "snappy"
    ) -> StagedTable:
        """Write ``df`` to the table's inactive slot without publishing it."""
        catalog.require_external_or_absent(self.spark, self.qualified(name))
        # Attaching also completes an interrupted switch, ensuring the target slot is not in use.
        self.attach(name)
        active_slot = self._publication(name).load().get("slot")
        slot = next(slot for slot in _SLOTS if slot != active_slot)
        sink_parquet_overwrite(df, self.path(name, slot), compression=compression)
        staged_df = self.spark.read.schema(df.schema).parquet(self.path(name, slot))
        return StagedTable(name, slot, staged_df)

    def switch(self, staged: StagedTable) -> DataFrame:
        """Point the table at its staged files. The old files remain until it is next staged."""
        journal = self._publication(staged.name)
        journal.load()
        journal.save({"slot": staged.slot, "schema": staged.rows.schema.jsonValue()})
        self.attach(staged.name)
        return self.table(staged.name)

    def attach(self, name: str) -> bool:
        """Register a table as last published by any session; return False if never published."""
        if state := self._publication(name).load():
            schema = StructType.fromJson(state["schema"])
            path = self.path(name, state["slot"])
            self.create_schema()
            catalog.replace_external_table(
                self.spark, self.qualified(name), schema, path
            )
        return bool(state)

    def note_unused(self, directories: Sequence[str]) -> None:
        """Record orphaned directories that this run did not create, for later cleanup."""
        if directories:
            log.warning("No table needs these folders any more: %s", directories)
            manifest_dir = self.path("_state", "_unused")
            storage.create_file(
                self.spark, manifest_dir, f"{uuid4().hex}.json", json.dumps(directories)
            )

    def unused_folders(self) -> list[str]:
        """List recorded orphaned directories that still exist, for an administrator to clean up."""
        manifest_dir = self.path("_state", "_unused")
        file_names = [
            name
            for name in storage.list_dir(self.spark, manifest_dir)
            if name.endswith(".json")
        ]
        manifests = (
            json.loads(storage.read_text(self.spark, f"{manifest_dir}/{name}"))
            for name in file_names
        )
        orphaned_dirs = sorted(
            {directory for manifest in manifests for directory in manifest}
        )
        return [
            directory
            for directory in orphaned_dirs
            if storage.exists(self.spark, directory)
        ]

    def _publication(self, name: str) -> Journal:
        return Journal(self.spark, self.path("_state", name, "published"))
