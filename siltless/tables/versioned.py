"""Versioned merge-on-read tables with one row per key."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    equal_null,
    from_json,
    isnull,
    lag,
    lit,
    raise_error,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import StructType

from siltless.functions.times import time_literal, utc_now
from siltless.operators.columns import conform_to_schema
from siltless.operators.joins import broadcast_if_small
from siltless.operators.ranking import dedup_keep_last
from siltless.runtime import limits, storage
from siltless.runtime.scratch import checkpoint
from siltless.runtime.storage import OwnedPath, allocate_unique_path
from siltless.schemas import BOOLEAN, INT, columns, concat_schemas
from siltless.sources.parquet import create_empty_df
from siltless.tables import catalog
from siltless.tables.journal import Journal
from siltless.tables.lake import Lake
from siltless.tables.versions import (
    EMPTY_VERSION,
    BaseSnapshot,
    Version,
    VersionUnavailable,
    deserialize_versions,
    serialize_versions,
)

log = logging.getLogger(__name__)

# Compaction rewrites the base snapshot only when the changes exceed this fraction of its size.
COMPACTION_RATIO = 0.25

# A version with more change directories than this is compacted. This does not expire any version.
MAX_CHANGE_DIRS = limits.Limit("spark.siltless.changeFolders", 24)

_DATA_DIR_PATTERN = r"([0-9a-f]{32}(?:/step=\d+)?)/[^/]+$"


@dataclass(frozen=True)
class MergeCounts:
    """The number of rows inserted and updated by a merge."""

    inserted: int
    updated: int


class VersionedTable:
    """A table made of Parquet directories, a version journal and a view of the latest version.

    Among rows with the same non-null key, the one with the highest ``precedence`` is kept. Each
    write creates a new directory, then atomically commits a version to the journal. Readers never
    see partial writes, replays are idempotent, and only ``expire`` makes a version unreadable.

    The base snapshot is bucketed by key, so reads and merges shuffle only the changes. Files are
    sorted by ``cluster_column``, so filters on it skip most of the base. ``shown`` is the query
    that defines the published view; it selects from a CTE named ``stored``.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        precedence: Sequence[str],
        cluster_column: str | None = None,
        shown: str = "SELECT * FROM stored",
    ) -> None:
        self.spark = lake.spark
        self.name = lake.qualified(name)
        self.path = lake.path(name)
        self._lake = lake
        self._schema = schema
        self._keys = list(keys)
        self._precedence = list(precedence)
        self._cluster = cluster_column or keys[0]
        self._shown = shown
        # Spark reads bucket metadata only from the catalog, so register each base in a separate schema.
        self._base_schema = f"{lake.schema}_bases"
        self._base_prefix = name
        self._journal = Journal(self.spark, lake.path("_state", name, "versions"))
        self._written: dict[str, OwnedPath] = {}
        lake.create_schema()
        catalog.create_schema(self.spark, self._base_schema, lake.root)
        self._show(self._version(None))

    def versions(self) -> list[Version]:
        """Return the available versions, oldest first."""
        return deserialize_versions(self._journal.load().get("versions", []))

    def published(self) -> DataFrame:
        """Read the published view through the catalog."""
        return catalog.read_table(self.spark, self.name)

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the stored rows of a version, defaulting to the latest."""
        return self._rows(self._version(version_number))

    def read_as_of(self, timestamp: datetime) -> DataFrame:
        """Read the latest version at or before ``timestamp``."""
        eligible_versions = [
            version for version in self.versions() if version.time <= timestamp
        ]
        if not eligible_versions:
            raise VersionUnavailable(
                f"{self.path} keeps no version as old as {timestamp}"
            )
        return self._rows(eligible_versions[-1])

    def changed_since(self, version_number: int) -> DataFrame:
        """Return the highest-precedence row per key among those written after ``version_number``."""
        changes_df = self._added(self._after(version_number)).where(
            col("_removed").isNull()
        )
        return self._winners(changes_df.select(*self._schema.names))

    def clusters_touched_since(self, version_number: int) -> DataFrame:
        """Return the distinct old and new cluster column values of rows changed since a version.

        Merges record each row's previous value, so only other writes require reading the snapshot.
        """
        later_versions = self._after(version_number)
        changes_df = self._added(later_versions)
        old_values_df = changes_df.where("NOT _is_new").select("_replaced")
        values_df = changes_df.select(self._cluster).union(old_values_df)
        if any("step=" not in version.added for version in later_versions):
            untracked_keys_df = changes_df.where(isnull("_is_new")).select(*self._keys)
            previous_df = self.read(version_number).join(
                untracked_keys_df, self._keys, "left_semi"
            )
            values_df = values_df.union(previous_df.select(self._cluster))
        return values_df.distinct()

    def transitions(self, since: int, until: int | None = None) -> DataFrame:
        """Return the change feed after ``since``: ``before`` and ``after`` rows per key and version.

        ``before`` is null for inserts, ``after`` for deletes. The table is read once for the range.
        """
        changes_df = checkpoint(self._added(self._after(since, until)))
        changed_keys_df = broadcast_if_small(changes_df.select(*self._keys))
        initial_df = self.read(since).join(changed_keys_df, self._keys, "left_semi")
        history_df = changes_df.unionByName(
            initial_df.withColumn("version", lit(since)), True
        )
        version_window = Window.partitionBy(*self._keys).orderBy("version")
        # A forced write takes precedence over all earlier rows for its key.
        forced_count = F.count("_forced").over(version_window).alias("resets")
        row = when(isnull("_removed"), struct(*self._schema.names)).alias("row")
        ranked_df = history_df.withColumn(
            "rank", struct(forced_count, *self._precedence, row)
        )
        return (
            ranked_df.withColumn("after", F.max("rank").over(version_window)["row"])
            .select(
                "version", lag("after").over(version_window).alias("before"), "after"
            )
            .where((col("version") > since) & ~equal_null("before", "after"))
        )

    def seed(self, df: DataFrame) -> None:
        """Load ``df`` (one row per key) as version 0, valid for all past times; no-op if initialized."""
        if not self.versions():
            seed_df = conform_to_schema(df.drop(*self._precedence), self._schema)
            self._save(
                [replace(EMPTY_VERSION, base=self._write_base(seed_df, is_seed=True))]
            )

    def upsert(self, df: DataFrame) -> None:
        """Commit ``df`` as one version at the current time, at a cost independent of table size.

        Existing data is not read, so stale rows are also written and are filtered out on read.
        """
        versions = self.versions() or [EMPTY_VERSION]
        change_dir = self._write(self._winners(df.select(*self._schema.names)))
        self._commit([*versions, versions[-1].successor(utc_now(), change_dir)])

    def merge(self, df: DataFrame) -> MergeCounts:
        """Upsert and count only new or higher-precedence rows; add no version if there are none."""
        return self._merge(df, lit(1), [utc_now()], keep_empty=False)

    def merge_in_steps(
        self, df: DataFrame, timestamp_column: Column, timestamps: Iterable[datetime]
    ) -> MergeCounts:
        """Merge ``df`` in a single pass, creating one version for each of ``timestamps``.

        ``timestamp_column`` assigns each row to a timestamp. A timestamp at or before the latest
        version's creates a new version only if its rows change the table.
        """
        sorted_timestamps = sorted(set(timestamps))
        if not sorted_timestamps:
            return MergeCounts(0, 0)
        step = array_position(
            array(*map(time_literal, sorted_timestamps)), timestamp_column
        ).cast(INT)
        validated_step = when(step > 0, step).otherwise(
            raise_error("A row's time is not listed")
        )
        return self._merge(df, validated_step, sorted_timestamps, keep_empty=True)

    def force(self, df: DataFrame, removed: Column) -> None:
        """Commit ``df`` (one row per key) as a version, overriding rows regardless of precedence.

        Keys of rows matching ``removed`` are deleted. The base is rewritten only if it conflicts.
        """
        versions = self.versions() or [EMPTY_VERSION]
        flag_columns = [
            lit(True).alias("_forced"),
            when(removed, True).alias("_removed"),
        ]
        added_dir = self._write(df.select(*self._schema.names, *flag_columns))
        old_version = versions[-1]
        new_version = versions[-1].successor(utc_now(), added_dir)
        overrides_df = self._added([new_version])

        def apply_overrides(existing_df: DataFrame) -> DataFrame:
            upserts_df = overrides_df.where(isnull("_removed")).select(
                *self._schema.names
            )
            return existing_df.join(overrides_df, self._keys, "left_anti").unionByName(
                upserts_df
            )

        potential_conflicts_df = (
            overrides_df.where("_removed")
            if old_version.base and old_version.base.is_seed
            else overrides_df
        )
        if (
            self._rows(replace(old_version, changes=()))
            .join(potential_conflicts_df, self._keys, "left_semi")
            .isEmpty()
        ):
            change_dir = self._write(
                apply_overrides(self._winners(self._scan(old_version.changes)))
            )
            new_version = replace(new_version, changes=(change_dir,))
        else:
            new_version = replace(
                new_version,
                base=self._write_base(apply_overrides(self._rows(old_version))),
                changes=(),
            )
        self._save([*versions, new_version])

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest ``keep`` versions, compacting the earlier changes.

        Directories that no retained version references are deleted if this instance wrote them.
        Those from earlier runs are returned instead and listed by ``Lake.unused_folders``.
        """
        if keep < 1:
            raise ValueError("The current version cannot expire")
        versions = self.versions()
        if len(versions) <= keep:
            return []
        oldest, *later_versions = versions[-keep:]
        compacted = replace(self._fold(oldest), added=None)
        retained = [
            compacted,
            *(version.rebased(oldest, compacted) for version in later_versions),
        ]
        self._save(retained)
        for base in {version.base for version in versions} - {
            None,
            *(v.base for v in retained),
        }:
            catalog.drop_external_table(self.spark, self._base_name(base.folder))
        previous_dirs, retained_dirs = (
            set().union(*(v.folders for v in history))
            for history in (versions, retained)
        )
        orphaned_dirs = sorted(
            f"{self.path}/{name}"
            for name in previous_dirs - retained_dirs - self._written.keys()
        )
        # The steps of a merge share a parent directory, which is deleted with the last step.
        unreferenced_parents = {name.split("/")[0] for name in previous_dirs} - {
            name.split("/")[0] for name in retained_dirs
        }
        for name in (
            (previous_dirs - retained_dirs) | unreferenced_parents
        ) & self._written.keys():
            self._written.pop(name).remove()
        self._lake.note_unused(orphaned_dirs)
        return orphaned_dirs

    def _fold(self, version: Version) -> Version:
        """Compact a version into at most two directories, dropping superseded rows."""
        base_size = self._size([version.base.folder] if version.base else [])
        if self._size(version.changes) > COMPACTION_RATIO * base_size:
            return replace(
                version, base=self._write_base(self._rows(version)), changes=()
            )
        if len(version.changes) > 1:
            compacted_dir = self._write(self._winners(self._scan(version.changes)))
            return replace(version, changes=(compacted_dir,))
        return version

    def _merge(
        self,
        df: DataFrame,
        step: Column,
        timestamps: Sequence[datetime],
        keep_empty: bool,
    ) -> MergeCounts:
        versions = self.versions() or [EMPTY_VERSION]
        merge_dir = self._new_folder()
        incoming_df = df.select(*self._schema.names, step.alias("step"))
        self._effective(incoming_df, versions[-1]).write.parquet(
            merge_dir.path, partitionBy="step"
        )
        written_df = self.spark.read.schema(columns(_is_new=BOOLEAN, step=INT)).parquet(
            merge_dir.path
        )
        counts = written_df.groupBy("step", "_is_new").count().collect()
        dirs_by_step = self._adopt(merge_dir, {row.step for row in counts})

        initial_version_count = len(versions)
        for step_number, timestamp in enumerate(timestamps, start=1):
            if step_number in dirs_by_step or (
                keep_empty and timestamp > versions[-1].time
            ):
                versions.append(
                    versions[-1].successor(timestamp, dirs_by_step.get(step_number))
                )
        if len(versions) > initial_version_count:
            self._commit(versions)
        metrics = MergeCounts(
            inserted=sum(count for _, is_new, count in counts if is_new),
            updated=sum(count for _, is_new, count in counts if not is_new),
        )
        log.info("%s: %s", self.path, metrics)
        return metrics

    def _effective(self, incoming_df: DataFrame, current_version: Version) -> DataFrame:
        """Return the incoming rows that supersede all existing and earlier-step rows for their key.

        Only the key, precedence and cluster columns are read from the existing table.
        """
        incoming_df = checkpoint(
            dedup_keep_last(incoming_df, [*self._keys, "step"], self._precedence)
        )
        existing_df = (
            self._rows(replace(current_version, changes=()))
            .union(self._scan(current_version.changes))
            .select(*dict.fromkeys([*self._keys, *self._precedence, self._cluster]))
            .join(
                broadcast_if_small(incoming_df.select(*self._keys)),
                self._keys,
                "left_semi",
            )
            .withColumn("step", lit(0))
        )
        rank = struct(*self._precedence)
        candidate = struct(rank.alias("rank"), col(self._cluster).alias("cluster"))
        step_window = Window.partitionBy(*self._keys).orderBy("step")
        preceding_window = step_window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
            .withColumn("_best", F.max(candidate).over(preceding_window))
            .withColumns(
                {"_is_new": isnull("_best"), "_replaced": col("_best.cluster")}
            )
            .where((col("step") > 0) & (col("_is_new") | (rank > col("_best.rank"))))
            .drop("_best")
        )

    def _version(self, version_number: int | None) -> Version:
        versions = self.versions() or [EMPTY_VERSION]
        for version in reversed(versions):
            if version_number in (None, version.number):
                return version
        retained_range = f"{versions[0].number} to {versions[-1].number}"
        raise VersionUnavailable(
            f"{self.path} has no version {version_number}; it keeps {retained_range}"
        )

    def _after(self, since: int, until: int | None = None) -> list[Version]:
        """Return the versions in the range ``(since, until]`` that wrote rows."""
        start = self._version(since).number
        end = self._version(until).number
        return [v for v in self.versions() if start < v.number <= end and v.added]

    def _rows(self, version: Version) -> DataFrame:
        return self.spark.sql(self._select(version))

    def _select(self, version: Version) -> str:
        """Build a version's snapshot query, in SQL so that it can also define the view."""
        base = version.base
        if base:
            base_path = f"{self.path}/{base.folder}"
            name = self._base_name(base.folder)
            base_table = catalog.ensure_bucketed_table(
                self.spark, name, self._schema, base_path, self._keys, base.buckets
            )
        else:
            empty_array = f"CAST(array() AS array<{self._schema.simpleString()}>)"
            base_table = f"(SELECT inline({empty_array}) LIMIT 0)"
        if not version.changes:
            return f"SELECT * FROM {base_table}"

        def format_columns(
            template: str, names: Sequence[str], separator: str = ", "
        ) -> str:
            return separator.join(template.format(f"`{name}`") for name in names)

        changes_glob = f"{self.path}/{{{','.join(version.changes)}}}".replace("`", "``")
        join_condition = format_columns("base.{0} = changes.{0}", self._keys, " AND ")
        ranks = [
            f"struct({format_columns(side, self._precedence)})"
            for side in ("base.{}", "changes.{}")
        ]
        base_has_precedence = (
            " > ".join(ranks) if base and not base.is_seed else "false"
        )
        bytes_per_task = self._size(version.changes) / (base.buckets if base else 1)
        join_hint = (
            "SHUFFLE_HASH"
            if bytes_per_task <= limits.FILE_BYTES.get(self.spark)
            else "MERGE"
        )
        return f"""
            WITH changes AS (
                SELECT {format_columns("{}", self._schema.names)}
                FROM parquet.`{changes_glob}`
            ), ranked AS (
                SELECT *, row_number() OVER (
                    PARTITION BY {format_columns("{}", self._keys)}
                    ORDER BY {format_columns("{} DESC NULLS LAST", self._precedence)}
                ) AS _rank
                FROM changes
            )
            SELECT * FROM (SELECT * EXCEPT (_rank) FROM ranked WHERE _rank = 1) AS changes
            LEFT ANTI JOIN {base_table} AS base ON {join_condition} AND {base_has_precedence}
            UNION ALL
            SELECT /*+ {join_hint}(changes) */ * FROM {base_table} AS base
            LEFT ANTI JOIN changes ON {join_condition} AND NOT {base_has_precedence}
        """

    def _winners(self, df: DataFrame) -> DataFrame:
        return dedup_keep_last(df, self._keys, self._precedence)

    def _scan(
        self, dir_names: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        paths = [f"{self.path}/{dir_name}" for dir_name in dir_names]
        if not paths:
            return create_empty_df(self.spark, schema or self._schema)
        reader = self.spark.read.schema(schema or self._schema)
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def _added(self, versions: Sequence[Version]) -> DataFrame:
        """Read the rows written by ``versions``, with ``version`` and change metadata columns."""
        cluster_type = self._schema[self._cluster].dataType
        metadata_schema = columns(
            _is_new=BOOLEAN, _replaced=cluster_type, _forced=BOOLEAN, _removed=BOOLEAN
        )
        versions_by_dir = {version.added: version.number for version in versions}
        file_path = col("_metadata.file_path") if versions_by_dir else lit("")
        version_lookup = from_json(lit(json.dumps(versions_by_dir)), "map<string, int>")
        df = self._scan(versions_by_dir, concat_schemas(self._schema, metadata_schema))
        return df.withColumn(
            "version", version_lookup[regexp_extract(file_path, _DATA_DIR_PATTERN, 1)]
        )

    def _size(self, dir_names: Iterable[str]) -> int:
        return sum(
            storage.get_size_bytes(self.spark, f"{self.path}/{name}")
            for name in dir_names
        )

    def _new_folder(self) -> OwnedPath:
        directory = allocate_unique_path(self.spark, self.path)
        self._written[directory.name] = directory
        return directory

    def _write(self, df: DataFrame) -> str:
        change_dir = self._new_folder()
        df.sortWithinPartitions(self._cluster).write.parquet(change_dir.path)
        return change_dir.name

    def _write_base(self, df: DataFrame, is_seed: bool = False) -> BaseSnapshot:
        base_dir = self._new_folder()
        num_buckets = limits.get_shuffle_partitions(self.spark)
        writer = (
            df.select(*self._schema.names).repartition(num_buckets, *self._keys).write
        )
        writer.bucketBy(num_buckets, *self._keys).sortBy(self._cluster).saveAsTable(
            self._base_name(base_dir.name), "parquet", path=base_dir.path
        )
        return BaseSnapshot(base_dir.name, num_buckets, is_seed)

    def _base_name(self, dir_name: str) -> str:
        return f"{self._base_schema}.{self._base_prefix}_{dir_name}"

    def _adopt(self, merge_dir: OwnedPath, steps: set[int]) -> dict[int, str]:
        """Track a merge's step directories as owned by this instance and return them by step."""
        dirs_by_step = {step: f"{merge_dir.name}/step={step}" for step in steps}
        self._written |= {
            name: merge_dir.child(f"step={step}") for step, name in dirs_by_step.items()
        }
        if not steps:
            self._written.pop(merge_dir.name).remove()
        return dirs_by_step

    def _commit(self, versions: Sequence[Version]) -> None:
        *earlier_versions, latest = versions
        if len(latest.changes) > MAX_CHANGE_DIRS.get(self.spark):
            latest = self._fold(latest)
        self._save([*earlier_versions, latest])

    def _save(self, versions: Sequence[Version]) -> None:
        self._journal.save({"versions": serialize_versions(versions)})
        self._show(versions[-1])

    def _show(self, version: Version) -> None:
        query = f"WITH stored AS ({self._select(version)}) {self._shown}"
        catalog.replace_view(self.spark, self.name, query)
