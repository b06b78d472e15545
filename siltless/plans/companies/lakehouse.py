"""Load payment and company sources through bronze and silver into a per-merchant summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from siltless.functions.numbers import sum_or_zero
from siltless.plans.companies.dimension import CurrentCompanies
from siltless.plans.transactions.current import CurrentTransactions
from siltless.plans.transactions.rules import is_paid
from siltless.runtime.threads import run_concurrently
from siltless.schemas import TEXT, columns, concat_schemas
from siltless.tables.lake import Lake
from siltless.tables.partitioned import PartitionedTable
from siltless.tables.versioned import VersionedTable

SUMMARY_TABLE = "company_summary"


def company_summary(transactions: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per company in either input, plus one for transactions with no company id."""
    tx_stats = transactions.groupBy("company_id").agg(
        count("*").alias("tx_count"),
        count_if(is_paid()).alias("paid_count"),
        sum_or_zero("amount", is_paid()).alias("paid_amount"),
        F.max("created_at").alias("last_created_at"),
    )
    return tx_stats.join(
        companies.withColumn("listed", lit(True)), "company_id", "full"
    ).select(
        "company_id",
        isnotnull("listed").alias("is_listed"),
        "name",
        "sector",
        *(
            zeroifnull(name).alias(name)
            for name in ("tx_count", "paid_count", "paid_amount")
        ),
        "last_created_at",
    )


def run_lakehouse(
    lake: Lake,
    export: DataFrame,
    updates: DataFrame,
    companies: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Ingest the four raw sources into bronze, merge them into silver and publish the summary.

    Safe to rerun after a failure or with new updates and changes: bronze has one partition per
    complete update batch or CDC load, and the merges are idempotent. The export and the company
    master are the initial snapshots, so a rerun with different ones raises ``ValueError``.
    """

    def merge_transactions() -> DataFrame:
        current = CurrentTransactions(lake)
        current.seed(_get_or_init_table(lake, "bronze_export", export, current.table))
        bronze = PartitionedTable(lake, "bronze_updates", updates.schema, ["batch_id"])
        current.merge(bronze.read_partitions(bronze.overwrite(updates)))
        return current.table.read()

    def merge_companies() -> DataFrame:
        current = CurrentCompanies(lake)
        current.seed(
            _get_or_init_table(lake, "bronze_companies", companies, current.table)
        )
        schema = concat_schemas(changes.schema, columns(load=TEXT))
        partition = (_fingerprint(changes),)
        bronze = PartitionedTable(lake, "bronze_company_changes", schema, ["load"])
        bronze.overwrite_partition(partition, changes)
        current.apply(bronze.read_partitions([partition]))
        return current.read()

    lake.create_schema()
    silver_dfs = run_concurrently(lake.spark, merge_transactions, merge_companies)
    return lake.publish(SUMMARY_TABLE, company_summary(*silver_dfs))


def _get_or_init_table(
    lake: Lake, name: str, source: DataFrame, silver: VersionedTable
) -> DataFrame:
    if not lake.attach(name) or not silver.versions():
        return lake.publish(name, source)
    if _fingerprint(lake.table(name)) != _fingerprint(source):
        raise ValueError(
            f"{silver.name} was started from other rows than these; see {name}"
        )
    return lake.table(name)


def _fingerprint(df: DataFrame) -> str:
    """Return a checksum of ``df`` that is independent of row order."""
    row_hash = xxhash64(to_json(struct(*sorted(df.columns)))).cast("decimal(38, 0)")
    row_count, hash_sum = df.agg(count("*"), sum_or_zero(row_hash)).first()
    return f"{row_count}_{int(hash_sum) % 2**64:016x}"
