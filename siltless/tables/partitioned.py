"""External tables with partition-level overwrite, upsert and compaction."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, when
from pyspark.sql.types import BinaryType, StructType, TimestampType

from siltless.operators.columns import conform_to_schema
from siltless.operators.ranking import dedup_keep_last
from siltless.operators.skew import has_hot_key
from siltless.runtime import limits, storage
from siltless.runtime.storage import OwnedPath, allocate_unique_path
from siltless.runtime.threads import map_concurrently
from siltless.schemas import LONG, TEXT, columns, concat_schemas
from siltless.sources import parquet
from siltless.sources.parquet import Partition
from siltless.tables import catalog
from siltless.tables.journal import Journal
from siltless.tables.lake import Lake

log = logging.getLogger(__name__)

# The fixed schema of Spark's binaryFile data source.
_FILE_LISTING_SCHEMA = columns(
    path=TEXT, modificationTime=TimestampType(), length=LONG, content=BinaryType()
)

# Spark includes the same UUID in the name of every file produced by a single write.
_WRITE_ID_PATTERN = r"part-\d+-([0-9a-f-]{36})[^/]*$"


@dataclass(frozen=True)
class UpsertCounts:
    """Row counts for an upsert into one partition."""

    existing_rows: int
    new_rows: int
    merged_rows: int


class PartitionedTable:
    """A catalog table with Hive-style ``column=value`` partitions, created if it does not exist.

    With ``sort_columns``, each partition is stored in as few sorted files as its size allows.
    ``internal_schema`` columns are stored for table maintenance but omitted from the catalog.

    Data that has no other copy is written once, as final files in a staging directory recorded in
    the journal. The partitions are then moved into place, and an interrupted swap is completed
    when the table is next opened. Replaced files are deleted if this run wrote them; files from
    earlier runs are archived under ``_state`` and listed by ``Lake.unused_folders``.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        schema: StructType,
        by: Sequence[str],
        sort_columns: Sequence[str] = (),
        internal_schema: StructType | None = None,
    ) -> None:
        self.spark = lake.spark
        self.name = lake.qualified(name)
        self.path = lake.path(name)
        self.by = list(by)
        self._order = list(sort_columns)
        self._stored_schema = concat_schemas(schema, internal_schema or StructType())
        self._lake = lake
        self._staging = lake.path("_state", name, "staging")
        self._replaced = lake.path("_state", name, "replaced")
        self._journal = Journal(self.spark, lake.path("_state", name, "swap"))
        lake.create_schema()
        catalog.ensure_partitioned_table(
            self.spark, self.name, schema, self.path, self.by
        )
        self._finish_swap()

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return catalog.read_table(self.spark, self.name)

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read all stored columns of ``partitions``; a prefix selects all of its subpartitions."""
        return parquet.scan_partitions_or_empty(
            self.spark, self.path, self._stored_schema, self.by, partitions
        )

    def overwrite(
        self, df: DataFrame, covering: Iterable[Partition] = ()
    ) -> list[Partition]:
        """Overwrite and return the partitions in ``df``; truncate any others in ``covering``.

        ``df`` is evaluated twice, the first time only to count the rows in each partition.
        """
        self._finish_swap()
        df = conform_to_schema(df, self._stored_schema)
        row_counts = parquet.count_by_partition(df, self.by)
        if row_counts:
            file_plan = self._files_for(row_counts)
            parquet.sink_partition_overwrite(
                df, self.path, self.by, file_plan, self._order
            )
            self._record_write(list(row_counts))
        for partition in self._stored(set(covering) - row_counts.keys()):
            self.overwrite_partition(partition, df.limit(0))
        return list(row_counts)

    def overwrite_partition(self, partition: Partition, df: DataFrame) -> None:
        """Overwrite one partition with ``df``, without a shuffle."""
        partition_path = parquet.get_partition_path(self.path, self.by, partition)
        parquet.sink_parquet_overwrite(
            conform_to_schema(df, self._stored_schema).drop(*self.by), partition_path
        )
        catalog.add_partitions(self.spark, self.name, self.by, [partition])

    def upsert(
        self, df: DataFrame, keys: Sequence[str], precedence: Sequence[Column | str]
    ) -> dict[Partition, UpsertCounts]:
        """Upsert ``df`` into the affected partitions, deduplicating by key within each.

        The row with the highest ``precedence`` is kept, so the upsert is idempotent. One shuffle
        groups rows by output file, and one sort serves both deduplication and file ordering.
        No other partition is listed, read or written. ``df`` is read twice: materialize it first.
        """
        self._finish_swap()
        df = conform_to_schema(df, self._stored_schema)
        new_counts = parquet.count_by_partition(df, self.by)
        if not new_counts:
            return {}
        if max(new_counts.values()) > limits.FILE_ROWS.get(self.spark) and has_hot_key(
            df, keys
        ):
            df = dedup_keep_last(df, [*keys, *self.by], precedence)
        existing_counts = self._stored_counts(new_counts)
        file_plan = self._files_for(
            {p: count + existing_counts.get(p, 0) for p, count in new_counts.items()}
        )
        combined_df = self.read_partitions(existing_counts).unionByName(df)
        dedup_keys = list(dict.fromkeys([*self.by, *keys, "_file"]))
        repartitioned_df = parquet.repartition_by_file_plan(
            combined_df, self.by, file_plan, keys
        )
        self._rewrite(
            dedup_keep_last(repartitioned_df, dedup_keys, precedence), list(new_counts)
        )
        merged_counts = self._stored_counts(new_counts)
        metrics = {
            p: UpsertCounts(existing_counts.get(p, 0), new_counts[p], merged_counts[p])
            for p in new_counts
        }
        for partition, counts in metrics.items():
            log.info("%s %s: %s", self.name, dict(zip(self.by, partition)), counts)
        return metrics

    def add_columns(self, target_schema: StructType) -> None:
        """Add missing ``target_schema`` columns, which read as null for existing rows."""
        catalog.add_columns(self.spark, self.name, target_schema)
        new_fields = [
            field
            for field in target_schema
            if field.name not in self._stored_schema.names
        ]
        self._stored_schema = concat_schemas(
            self._stored_schema, StructType(new_fields)
        )

    def file_stats(self) -> DataFrame:
        """Return each partition's file count, size in bytes and write ID if all files share one."""
        listing_schema = concat_schemas(
            _FILE_LISTING_SCHEMA,
            StructType([self._stored_schema[column] for column in self.by]),
        )
        # With no files, partition discovery finds no columns and Spark would reject the schema.
        if (
            self.spark.read.load(self.path, "binaryFile").columns
            == _FILE_LISTING_SCHEMA.names
        ):
            files_df = parquet.create_empty_df(self.spark, listing_schema)
        else:
            files_df = self.spark.read.load(self.path, "binaryFile", listing_schema)
        write_id = regexp_extract("path", _WRITE_ID_PATTERN, 1)
        return files_df.groupBy(*self.by).agg(
            F.count("*").alias("files"),
            F.sum("length").alias("bytes"),
            when(F.min(write_id) == F.max(write_id), F.min(write_id)).alias(
                "sole_write"
            ),
        )

    def compact(self) -> list[Partition]:
        """Compact and return the partitions that are fragmented or not known to be sorted.

        A partition is known to be sorted if all its files come from one write recorded by this table.
        It is fragmented if it has at least twice its target file count and is not already compacted.
        """
        self._finish_swap()
        sorted_writes = self._journal.load().get("ordered", {})
        stats = {
            row[: len(self.by)]: row
            for row in limits.collect_bounded(self.file_stats())
        }
        sizes = {partition: row["bytes"] for partition, row in stats.items()}
        file_plan = parquet.plan_files(sizes, limits.FILE_BYTES.get(self.spark))

        def needs_compaction(partition: Partition) -> bool:
            write_id, is_compacted = sorted_writes.get(
                self._folder(partition), (None, False)
            )
            is_fragmented = stats[partition].files >= 2 * file_plan[partition]
            if write_id and write_id == stats[partition].sole_write:
                return is_fragmented and not is_compacted
            return is_fragmented or bool(self._order)

        compaction_plan = {
            partition: num_files
            for partition, num_files in file_plan.items()
            if needs_compaction(partition)
        }
        if compaction_plan:
            repartitioned_df = parquet.repartition_by_file_plan(
                self.read_partitions(compaction_plan), self.by, compaction_plan
            )
            self._rewrite(repartitioned_df, list(compaction_plan), compacted=True)
        return list(compaction_plan)

    def _folder(self, partition: Partition) -> str:
        return parquet.get_partition_path("", self.by, partition).removeprefix("/")

    def _stored(self, partitions: Iterable[Partition]) -> list[Partition]:
        return parquet.filter_existing_partitions(
            self.spark, self.path, self.by, partitions
        )

    def _stored_counts(self, partitions: Iterable[Partition]) -> dict[Partition, int]:
        """Count the rows in each existing partition, reading only the Parquet footers."""
        existing_partitions = self._stored(partitions)
        return (
            parquet.count_by_partition(
                self.read_partitions(existing_partitions), self.by
            )
            if existing_partitions
            else {}
        )

    def _files_for(self, row_counts: Mapping[Partition, int]) -> dict[Partition, int]:
        if self._order:
            return parquet.plan_files(row_counts, limits.FILE_ROWS.get(self.spark))
        return parquet.plan_balanced_files(self.spark, row_counts)

    def _rewrite(
        self, df: DataFrame, partitions: list[Partition], compacted=False
    ) -> None:
        """Replace partitions with ``df``, derived from them and repartitioned by output file."""
        staging_dir = allocate_unique_path(self.spark, self._staging)
        sorted_df = df.drop("_file").sortWithinPartitions(*self.by, *self._order)
        sorted_df.write.parquet(
            staging_dir.path, partitionBy=self.by, compression="snappy"
        )
        serialized_partitions = [
            [None if value is None else str(value) for value in p] for p in partitions
        ]
        swap = {
            "staged": staging_dir.name,
            "partitions": serialized_partitions,
            "compacted": compacted,
        }
        self._journal.save({**self._journal.load(), "swap": swap})
        self._swap(**swap, own=staging_dir)
        staging_dir.remove()

    def _finish_swap(self) -> None:
        if swap := self._journal.load().get("swap"):
            self._swap(**swap)
            self._lake.note_unused([f"{self._staging}/{swap['staged']}"])

    def _swap(
        self,
        staged: str,
        partitions: list[Partition],
        compacted: bool,
        own: OwnedPath | None = None,
    ) -> None:
        archive_dir = f"{self._replaced}/{staged}"

        def swap_partition(partition: Partition) -> None:
            partition_dir = self._folder(partition)
            staged_path = f"{self._staging}/{staged}/{partition_dir}"
            target_path = f"{self.path}/{partition_dir}"
            if file_names := set(storage.list_dir(self.spark, staged_path)):
                self._vacate(target_path, f"{archive_dir}/{partition_dir}")
                if own:
                    self._lake.own_folders[target_path] = (
                        own.child(partition_dir).move_to(target_path),
                        file_names,
                    )
                else:
                    storage.move(self.spark, staged_path, target_path)

        map_concurrently(swap_partition, partitions)
        if storage.exists(self.spark, archive_dir):
            self._lake.note_unused([archive_dir])
        self._record_write(partitions, compacted)

    def _vacate(self, partition_path: str, archive_path: str) -> None:
        owned_dir, file_names = self._lake.own_folders.pop(partition_path, (None, None))
        if owned_dir and file_names == set(
            storage.list_dir(self.spark, partition_path)
        ):
            owned_dir.remove()
        elif storage.exists(self.spark, partition_path):
            storage.move(self.spark, partition_path, archive_path)

    def _record_write(
        self, partitions: list[Partition], compacted: bool = False
    ) -> None:
        """Register a write's partitions, record their sort state and clear the pending swap."""
        catalog.add_partitions(self.spark, self.name, self.by, partitions)
        state = self._journal.load()
        sorted_writes = dict(state.get("ordered", {}))
        if self._order:
            file_names = storage.list_dir(
                self.spark, f"{self.path}/{self._folder(partitions[0])}"
            )
            write_id = next(
                match[1]
                for name in file_names
                if (match := re.match(_WRITE_ID_PATTERN, name))
            )
            sorted_writes |= {
                self._folder(partition): [write_id, compacted]
                for partition in partitions
            }
        if sorted_writes or state:
            self._journal.save({"ordered": sorted_writes} if sorted_writes else {})
