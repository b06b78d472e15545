"""Change data capture (CDC) stream for the company dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siltless.plans.companies.dimension import CurrentCompanies
from siltless.schemas import COMPANY_CHANGES_SCHEMA, LONG, columns, concat_schemas
from siltless.streaming.runner import StreamJob
from siltless.tables.lake import Lake
from siltless.tables.partitioned import PartitionedTable


class ChangeStream(StreamJob):
    """Stores raw CDC events and applies them to a dimension seeded from ``companies``."""

    name = "companies_current"

    def __init__(self, lake: Lake, companies: DataFrame) -> None:
        super().__init__(lake)
        bronze_schema = concat_schemas(COMPANY_CHANGES_SCHEMA, columns(batch=LONG))
        self.bronze = PartitionedTable(
            lake, "company_change_log", bronze_schema, ["batch"]
        )
        self.dimension = CurrentCompanies(lake, self.name)
        self.dimension.seed(companies)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.bronze.overwrite_partition((batch_id,), batch_df)
        self.dimension.apply(self.bronze.read_partitions([(batch_id,)]))

    def read(self) -> DataFrame:
        return self.dimension.read()
