"""Medallion layers for the export: typed (bronze), cleaned (silver) and aggregated (gold).

Each layer reads the published upstream table and overwrites its own, so a run interrupted
between layers can be rerun or resumed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, date_format, lit, when

from siltless.functions.numbers import sum_or_zero
from siltless.operators.joins import Lookup
from siltless.plans.transactions import rules
from siltless.plans.transactions.daily import (
    NAME_DAY_KEY,
    attach_group_aggregates,
    daily_aggregates,
)
from siltless.plans.transactions.master import MASTER_TABLE
from siltless.runtime.scratch import checkpoint
from siltless.schemas import INT, TRANSACTIONS_SCHEMA, columns, concat_schemas
from siltless.sources import parquet
from siltless.tables.catalog import ensure_partitioned_table, sync_partitions
from siltless.tables.lake import Lake, StagedTable

BRONZE_TABLE = "transactions_bronze"
SILVER_TABLE = "transactions_silver"
GOLD_TABLE = "transactions_gold_daily"
PARTITIONED_TABLE = "transactions_by_day"
LAYERS = {
    "bronze": BRONZE_TABLE,
    "silver": SILVER_TABLE,
    "gold": GOLD_TABLE,
    "master": MASTER_TABLE,
}

# Rows consist mostly of hex ids, which Zstandard compresses by half and Snappy not at all. The
# master table stays on Snappy as part of its contract with downstream consumers.
LAYER_COMPRESSION = "zstd"

# Partition columns of the date-partitioned table, and their formats in directory names.
DATE_PARTS = {"year": "yyyy", "month": "MM", "day": "dd"}


def publish_bronze(lake: Lake, export: DataFrame) -> DataFrame:
    return lake.publish(BRONZE_TABLE, rules.cast_columns(export), LAYER_COMPRESSION)


def publish_silver(lake: Lake) -> DataFrame:
    return lake.publish(
        SILVER_TABLE, rules.clean(lake.table(BRONZE_TABLE)), LAYER_COMPRESSION
    )


def publish_gold(lake: Lake) -> DataFrame:
    return lake.publish(
        GOLD_TABLE, daily_aggregates(lake.table(SILVER_TABLE)), LAYER_COMPRESSION
    )


def run_layers(lake: Lake, export: DataFrame) -> DataFrame:
    """Publish all three layers and return the gold table."""
    publish_bronze(lake, export)
    publish_silver(lake)
    return publish_gold(lake)


def stage_layers(lake: Lake, export: DataFrame) -> list[StagedTable]:
    """Stage new versions of the three layers and the master table without publishing them."""
    typed = rules.cast_columns(export.select(*rules.COLUMNS))
    bronze = lake.stage(BRONZE_TABLE, typed, LAYER_COMPRESSION)
    silver = lake.stage(SILVER_TABLE, rules.clean(bronze.rows), LAYER_COMPRESSION)
    gold = lake.stage(GOLD_TABLE, daily_aggregates(silver.rows), LAYER_COMPRESSION)
    aggregates = Lookup.measured(gold.rows, NAME_DAY_KEY, weight="tx_count_by_name_day")
    master = lake.stage(MASTER_TABLE, attach_group_aggregates(silver.rows, aggregates))
    return [bronze, silver, gold, master]


def refresh_layers(lake: Lake, export: DataFrame) -> None:
    """Replace all four tables; queries see the old versions until all new ones are staged."""
    for staged in stage_layers(lake, export):
        lake.switch(staged)


def summarize_layers(lake: Lake) -> DataFrame:
    """Snapshot each published layer's row count, distinct name count and sum of valid amounts."""

    def summarize_layer(layer: str) -> DataFrame:
        is_valid = (col("amount") >= 0) & (col("amount") < rules.AMOUNT_LIMIT)
        amount = (
            "amount_sum_by_name_day"
            if layer == "gold"
            else when(is_valid, col("amount"))
        )
        df = lake.table(LAYERS[layer])
        # Aggregate separately to avoid shuffling a partial count and sum for every distinct name.
        name_count = df.agg(count_distinct("name").alias("name_count"))
        totals = df.agg(
            count("*").alias("row_count"), sum_or_zero(amount).alias("amount_sum")
        )
        return totals.crossJoin(name_count).select(
            lit(layer).alias("layer"), "row_count", "name_count", "amount_sum"
        )

    return checkpoint(reduce(DataFrame.union, map(summarize_layer, LAYERS)))


def publish_by_day(lake: Lake, transactions: DataFrame) -> DataFrame:
    """Write cleaned rows to ``year=YYYY/month=MM/day=DD`` by creation date and return the table.

    Only the days present in ``transactions`` are overwritten. Null dates share one partition.
    """
    partition_columns = list(DATE_PARTS)
    path = lake.path(PARTITIONED_TABLE)
    partition_exprs = {
        part: date_format("created_at", pattern) for part, pattern in DATE_PARTS.items()
    }
    output = transactions.withColumns(partition_exprs)
    file_plan = parquet.plan_balanced_files(
        lake.spark, parquet.count_by_partition(output, partition_columns)
    )
    schema = concat_schemas(
        TRANSACTIONS_SCHEMA, columns(**dict.fromkeys(partition_columns, INT))
    )
    lake.create_schema()
    ensure_partitioned_table(
        lake.spark, lake.qualified(PARTITIONED_TABLE), schema, path, partition_columns
    )
    parquet.sink_partition_overwrite(output, path, partition_columns, file_plan)
    # Zero-padded paths need partition discovery: adding month 1 by value would point to month=1.
    sync_partitions(lake.spark, lake.qualified(PARTITIONED_TABLE))
    return lake.table(PARTITIONED_TABLE)
