"""Maintain the company dimension through incremental syncs and CDC from the customer system."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from siltless.functions.times import time_literal
from siltless.runtime.scratch import checkpoint
from siltless.schemas import (
    COMPANIES_SCHEMA,
    COMPANY_FIELDS,
    BOOLEAN,
    LONG,
    TEXT,
    columns,
    concat_schemas,
)
from siltless.tables.journal import Journal
from siltless.tables.lake import Lake
from siltless.tables.versioned import VersionedTable

# CDC operation codes. Any other code is treated as an update.
CREATE = "c"
DELETE = "d"

CURRENT = concat_schemas(
    columns(company_id=TEXT), COMPANY_FIELDS, columns(change_id=LONG)
)


class CurrentCompanies:
    """The latest state of every company.

    Deleted companies are kept as tombstones, hidden from readers, so that a late-arriving older
    change cannot restore them.
    """

    def __init__(self, lake: Lake, name: str = "companies_current") -> None:
        schema = concat_schemas(CURRENT, columns(is_deleted=BOOLEAN))
        view_sql = "SELECT * EXCEPT (is_deleted) FROM stored WHERE NOT is_deleted"
        self.table = VersionedTable(
            lake, name, schema, ["company_id"], ["change_id"], shown=view_sql
        )

    def seed(self, companies: DataFrame) -> None:
        """Load the initial company snapshot, unless the table is already initialized."""
        self.table.seed(companies.withColumn("is_deleted", lit(False)))

    def apply(self, changes: DataFrame) -> None:
        """Upsert CDC events. This is idempotent and independent of arrival order."""
        is_deleted = (col("op") == DELETE).alias("is_deleted")
        self.table.upsert(
            changes.select("company_id", "after_row.*", "change_id", is_deleted)
        )

    def read(self) -> DataFrame:
        return self.table.published()


class CompanySync:
    """A bronze copy of the company master, loaded incrementally by ``updated_at``."""

    def __init__(self, lake: Lake, name: str = "companies_synced") -> None:
        schema = concat_schemas(COMPANIES_SCHEMA, columns(sync_number=LONG))
        view_sql = "SELECT * EXCEPT (sync_number) FROM stored"
        keys, order_cols = ["company_id"], ["sync_number"]
        self.table = VersionedTable(
            lake, name, schema, keys, order_cols, shown=view_sql
        )
        self._journal = Journal(lake.spark, lake.path("_state", name, "cursor"))

    def cursor(self) -> datetime:
        """Return the ``updated_at`` high-water mark for the next sync; initially ``datetime.min``."""
        return datetime.fromisoformat(
            self._journal.load().get("cursor", datetime.min.isoformat())
        )

    def set_cursor(self, cursor: datetime) -> None:
        self._journal.load()
        self._journal.save({"cursor": cursor.isoformat()})

    def sync(self, companies: DataFrame) -> DataFrame:
        """Upsert companies updated since the cursor, advance it and return the extracted rows.

        The cursor is inclusive because further updates may share its timestamp. Rows with a null
        ``updated_at`` are always extracted, since the cursor cannot track them.
        """
        cursor = self.cursor()
        needs_sync = isnull("updated_at") | (col("updated_at") >= time_literal(cursor))
        extracted = checkpoint(companies.where(needs_sync))
        sync_number = (
            max((version.number for version in self.table.versions()), default=0) + 1
        )
        self.table.upsert(
            extracted.withColumn("sync_number", lit(sync_number).cast(LONG))
        )
        next_cursor = extracted.agg(F.max("updated_at")).first()[0] or cursor
        self.set_cursor(next_cursor)
        return extracted.withColumn("next_cursor", time_literal(next_cursor))
