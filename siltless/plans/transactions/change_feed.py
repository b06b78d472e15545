"""Change data feed exposing row-level changes in the transaction table to downstream consumers."""

from __future__ import annotations

import json
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    equal_null,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from siltless.runtime.scratch import checkpoint
from siltless.schemas import (
    DATE,
    INT,
    TEXT,
    TRANSACTIONS_SCHEMA,
    columns,
    concat_schemas,
)
from siltless.tables.journal import Journal
from siltless.tables.lake import Lake
from siltless.tables.partitioned import PartitionedTable
from siltless.tables.versioned import VersionedTable

CHANGE_FEED_SCHEMA = concat_schemas(
    columns(version_date=DATE, change_type=TEXT),
    TRANSACTIONS_SCHEMA,
    columns(version=INT),
)


def get_changes_between(
    table: VersionedTable, since: int, until: int | None = None
) -> DataFrame:
    """Return row-level changes for versions after ``since``, up to and including ``until``.

    Each changed id yields an ``insert``, a ``delete``, or an ``update_before``/``update_after``
    pair. Updates that leave all transaction values unchanged are omitted.
    """
    # A daily version is timestamped at the midnight that ends its day.
    later_versions = [version for version in table.versions() if version.number > since]
    version_dates = {
        v.number: str((v.time - timedelta.resolution).date()) for v in later_versions
    }
    date_by_version = from_json(lit(json.dumps(version_dates)), "map<string, date>")

    def get_row_image(side: str) -> Column:
        return when(
            isnotnull(side),
            struct(*(f"{side}.{field}" for field in TRANSACTIONS_SCHEMA.names)),
        )

    def build_change(side: str, other_side: str, unpaired_type: str) -> Column:
        change_type = when(isnull(other_side), unpaired_type).otherwise(
            f"update_{side}"
        )
        record = struct(
            change_type.alias("change_type"), get_row_image(side).alias("row")
        )
        return when(isnotnull(side), record)

    changes = array(
        build_change("before", "after", "delete"),
        build_change("after", "before", "insert"),
    )
    return (
        table.transitions(since, until)
        .where(~equal_null(get_row_image("before"), get_row_image("after")))
        .select("version", inline(array_compact(changes)))
        .withColumn("version_date", date_by_version[col("version").cast(TEXT)])
        .select("version_date", "change_type", "row.*", "version")
    )


class ChangeFeed:
    """A published change table, partitioned by source version."""

    def __init__(
        self, lake: Lake, source: VersionedTable, name: str = "transactions_changes"
    ):
        self._source = source
        self.table = PartitionedTable(lake, name, CHANGE_FEED_SCHEMA, ["version"])
        self._journal = Journal(lake.spark, lake.path("_state", name, "source_version"))

    def publish(self, since: int | None = None) -> None:
        """Write or overwrite the versions after ``since`` (default: the last published version)."""
        last_published = self._journal.load().get("version", 0)
        latest_version = max(
            (version.number for version in self._source.versions()), default=0
        )
        changes = get_changes_between(
            self._source, last_published if since is None else since, latest_version
        )
        self.table.overwrite(checkpoint(changes))
        self._journal.save({"version": latest_version})
