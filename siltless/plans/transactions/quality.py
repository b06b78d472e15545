"""Data quality metrics for the cleaning step, and a quarantine table for rejected rows."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    nvl2,
    when,
)

from siltless.functions.numbers import sum_or_zero
from siltless.operators.cleaning import strip_whitespace
from siltless.operators.columns import aggregate_as_rows
from siltless.plans.transactions import rules
from siltless.plans.transactions.layers import LAYER_COMPRESSION, SILVER_TABLE
from siltless.runtime.threads import run_concurrently
from siltless.schemas import RAW_TRANSACTIONS_SCHEMA, TEXT, columns, concat_schemas
from siltless.tables.lake import Lake
from siltless.tables.partitioned import PartitionedTable

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = concat_schemas(
    RAW_TRANSACTIONS_SCHEMA, columns(reason=TEXT, load=TEXT)
)


def compute_cleaning_row_counts(typed_df: DataFrame) -> DataFrame:
    """Return one row with the input, output and discarded row counts."""
    rows_in = count("*")
    rows_out = count_if(rules.is_valid_id("id"))
    return typed_df.agg(
        rows_in.alias("rows_in"),
        rows_out.alias("rows_out"),
        (rows_in - rows_out).alias("rows_discarded"),
    )


def compute_cleaning_change_counts(typed_df: DataFrame) -> DataFrame:
    """Count each column's values by change type, over the rows that cleaning retains."""
    change_types = ("unchanged", "still_null", "filled", "nulled", "replaced")

    def classify_change(before: Column, after: Column) -> Column:
        return (
            when(before == after, "unchanged")
            .when(before.isNull(), nvl2(after, lit("filled"), lit("still_null")))
            .otherwise(nvl2(after, lit("replaced"), lit("nulled")))
        )

    comparison_df = rules.clean(
        typed_df.withColumns({f"typed_{name}": col(name) for name in rules.COLUMNS})
    )
    change_cols = [
        classify_change(col(f"typed_{name}"), col(name)).alias(name)
        for name in rules.COLUMNS
    ]
    measures = {
        name: {label: count_if(col(name) == label) for label in change_types}
        for name in rules.COLUMNS
    }
    return aggregate_as_rows(
        comparison_df.select(*change_cols), "column_name", measures
    )


def reconcile_with_source(typed_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Return daily row counts and total amounts for the source, master and dropped rows."""
    is_dropped = ~rules.is_valid_id("id")
    source_daily_df = (
        rules.validate_values(typed_df)
        .groupBy("created_at")
        .agg(
            count("*").alias("source_rows"),
            count_if(is_dropped).alias("dropped_rows"),
            sum_or_zero("amount").alias("source_amount"),
            sum_or_zero("amount", is_dropped).alias("dropped_amount"),
        )
    )
    master_daily_df = master_df.groupBy("created_at").agg(
        count("*").alias("master_rows"),
        count_distinct("id").alias("master_ids"),
        sum_or_zero("amount").alias("master_amount"),
    )
    count_cols = ("source_rows", "master_rows", "dropped_rows", "master_ids")
    amount_cols = ("source_amount", "master_amount", "dropped_amount")
    return (
        source_daily_df.unionByName(master_daily_df, allowMissingColumns=True)
        .groupBy("created_at")
        .agg(*(sum_or_zero(name).alias(name) for name in count_cols + amount_cols))
    )


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, unmodified except for an added ``reason`` column."""
    normalized_df = strip_whitespace(
        raw_df.withColumn("given", col("id")), ["given"], rules.NULL_TOKENS
    )
    reason = when(isnull("given"), "missing_id").otherwise("malformed_id")
    return (
        normalized_df.where(~rules.is_valid_id("given"))
        .withColumn("reason", reason)
        .drop("given")
    )


def load_with_quarantine(lake: Lake, raw_df: DataFrame, load: str) -> DataFrame:
    """Publish the clean rows; quarantine the rejected rows in partition ``load`` and return them."""
    quarantine = PartitionedTable(
        lake, "transactions_quarantine", QUARANTINE_SCHEMA, by=["load"]
    )
    run_concurrently(
        lake.spark,
        lambda: quarantine.overwrite_partition((load,), get_rejected_rows(raw_df)),
        lambda: lake.publish(
            SILVER_TABLE, rules.clean(rules.cast_columns(raw_df)), LAYER_COMPRESSION
        ),
    )
    rejected_df = quarantine.read_partitions([(load,)]).drop("load")
    log.info(
        "Load %s rejected %s",
        load,
        dict(rejected_df.groupBy("reason").count().collect()),
    )
    return rejected_df
