"""Reconstruct company history from the initial snapshot and the CDC log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from siltless.functions.numbers import sum_or_zero
from siltless.operators.cleaning import drop_null_keys
from siltless.operators.sequences import Sequences
from siltless.plans.companies.dimension import CREATE, DELETE
from siltless.plans.transactions.rules import is_paid
from siltless.runtime.scratch import checkpoint
from siltless.schemas import COMPANY_FIELDS


def _row_image(column: str) -> Column:
    """Return the CDC row image, converting a null struct into a struct of null fields."""
    return struct(*(f"{column}.{name}" for name in COMPANY_FIELDS.names))


def _build_events(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the changes with snapshot rows as create events with null ``change_id`` and time."""
    snapshot_events = companies.select(
        "company_id",
        lit(CREATE).alias("op"),
        struct(*COMPANY_FIELDS.names).alias("after_row"),
    )
    return changes.unionByName(snapshot_events, allowMissingColumns=True)


def _build_timelines(companies: DataFrame, changes: DataFrame) -> Sequences:
    """Return each company's events in log order, deduplicating redelivered changes."""
    events = _build_events(companies, checkpoint(changes.distinct()))
    return Sequences.of(events, ["company_id"], ["change_id"])


def version_history(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one row per company version, valid until the next change."""
    return (
        _build_timelines(companies, changes.drop("before_row"))
        .following("valid_to", "changed_at")
        .where(col("op") != DELETE)
        .running_total("version_no", lit(1))
        .rows.select(
            "company_id",
            col("version_no").cast("int"),
            "after_row.*",
            col("changed_at").alias("valid_from"),
            "valid_to",
            isnull("valid_to").alias("is_current"),
        )
    )


def change_gaps(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Return CDC events that are inconsistent with the prior state, indicating a missing event."""
    prev_state = col("state_before")
    gap_type = (
        when(col("op") == CREATE, when(prev_state.isNotNull(), "already_exists"))
        .when(prev_state.isNull(), "not_found")
        .when(prev_state != _row_image("before_row"), "before_mismatch")
    )
    return (
        _build_timelines(companies, changes)
        .previous("state_before", when(col("op") != DELETE, _row_image("after_row")))
        .previous("previous_change_id", "change_id")
        .rows.select(
            "change_id", "company_id", "previous_change_id", gap_type.alias("problem")
        )
        .where(isnotnull("problem"))
    )


def sector_revenue_as_of(
    transactions: DataFrame, companies: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue by company sector and territory as of the start of the payment day.

    Payments and changes are each pre-aggregated by company and day before the as-of lookup, so
    even a hot key has at most two rows per calendar day in its window partition.
    """
    daily_revenue = (
        drop_null_keys(transactions.where(is_paid()), ["created_at"])
        .groupBy("company_id", col("created_at").alias("day"))
        .agg(count("*").alias("paid_count"), F.sum("amount").alias("paid_amount"))
    )
    after_image = when(col("op") != DELETE, col("after_row"))
    attributes = [after_image[name].alias(name) for name in ("sector", "territory")]
    daily_states = (
        _build_events(companies, changes)
        .groupBy("company_id", date_add(to_date("changed_at"), 1).alias("day"))
        .agg(F.max(struct("change_id", *attributes)).alias("state"))
    )
    effective_state = F.max("state").over(
        Window.partitionBy("company_id").orderBy("day")
    )
    return (
        daily_revenue.unionByName(daily_states, allowMissingColumns=True)
        .withColumn("state", effective_state)
        .where(isnotnull("paid_count"))
        .groupBy(
            trunc("day", "month").alias("month"), "state.sector", "state.territory"
        )
        .agg(
            F.sum("paid_count").alias("paid_count"),
            sum_or_zero("paid_amount").alias("paid_amount"),
            count_distinct("company_id").alias("company_count"),
        )
    )
