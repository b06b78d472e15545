"""Data quality checks per delivery of updates: invalid values, status drift and late arrivals."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    equal_null,
    expr,
    greatest,
    isnotnull,
    isnull,
    struct,
    to_date,
    try_divide,
)

from siltless.operators.joins import Lookup, lookup_join
from siltless.operators.sequences import Sequences
from siltless.plans.transactions import rules
from siltless.plans.transactions.current import UPDATE_ORDER
from siltless.runtime.scratch import checkpoint
from siltless.runtime.threads import run_concurrently
from siltless.sources.parquet import count_by_partition
from siltless.tables.lake import Lake
from siltless.tables.partitioned import PartitionedTable


def compute_delivery_metrics(
    updates: DataFrame, tolerance: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Count invalid values per delivery and column.

    A delivery passes if no column's error rate exceeds ``tolerance``.
    """
    error_conditions = {
        "bad_id": ~rules.is_valid_id("id"),
        "bad_name": isnull("name"),
        "bad_company_id": isnull("company_id"),
        "bad_amount": isnull("amount"),
        "bad_status": col("status") == rules.UNKNOWN_STATUS,
        "bad_created_at": isnull("created_at"),
    }
    max_errors = greatest(*error_conditions)
    passed = (
        max_errors * tolerance.denominator <= col("row_count") * tolerance.numerator
    )
    return (
        rules.validate_values(rules.cast_columns(updates))
        .groupBy("batch_id")
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(is_invalid).alias(name)
                for name, is_invalid in error_conditions.items()
            ),
        )
        .withColumn("passed", passed)
    )


def run_quality_gate(lake: Lake, updates: DataFrame) -> DataFrame:
    """Write passing deliveries to bronze, quarantine failing ones in full, and return all metrics.

    All three tables are partitioned by delivery. Reprocessing a corrected delivery moves it to
    the appropriate table without affecting other deliveries.
    """
    metrics = Lookup.of(
        compute_delivery_metrics(updates), ["batch_id"], weight="row_count"
    )
    joined = lookup_join(updates, metrics)
    outputs = {
        "delivery_metrics": metrics.rows,
        "deliveries_quarantine": joined.where(~col("passed")).select(*updates.columns),
        "deliveries_bronze": rules.cast_columns(
            joined.where("passed").select(*updates.columns)
        ),
    }
    partitions = count_by_partition(metrics.rows, ["batch_id"])
    writes = [
        partial(
            PartitionedTable(lake, name, df.schema, ["batch_id"]).overwrite,
            df,
            partitions,
        )
        for name, df in outputs.items()
    ]
    run_concurrently(lake.spark, *writes)
    return lake.table("delivery_metrics").select(*metrics.rows.columns)


def status_share_drift(
    updates: DataFrame, threshold: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Compare each delivery's status distribution with the baseline of all earlier deliveries.

    ``drifted`` is true if a status's shares differ by more than ``threshold``, in exact arithmetic.
    """
    statuses = (*rules.VALID_STATUSES, rules.UNKNOWN_STATUS)
    counts = (
        rules.validate_values(rules.cast_columns(updates))
        .groupBy("batch_id")
        .agg(
            count("*").alias("batch_rows"),
            *(count_if(col("status") == status).alias(status) for status in statuses),
        )
        .unpivot(["batch_id", "batch_rows"], list(statuses), "status", "row_count")
    )
    running_totals = (
        Sequences.of(checkpoint(counts), ["status"], ["batch_id"])
        .running_total("status_so_far", "row_count")
        .running_total("all_so_far", "batch_rows")
    )
    # Cross-multiply the shares as decimals, since the products can overflow 64-bit integers.
    status_rows, batch_rows = (
        col(name).cast("decimal(18, 0)") for name in ("row_count", "batch_rows")
    )
    baseline_status_rows = col("status_so_far") - col("row_count")
    baseline_rows = col("all_so_far") - col("batch_rows")
    scaled_diff = F.abs(status_rows * baseline_rows - baseline_status_rows * batch_rows)
    drifted = (
        scaled_diff * threshold.denominator
        > batch_rows * baseline_rows * threshold.numerator
    )
    return running_totals.rows.select(
        "batch_id",
        "status",
        "row_count",
        try_divide("row_count", "batch_rows").alias("batch_share"),
        try_divide(baseline_status_rows, baseline_rows).alias("baseline_share"),
        drifted.alias("drifted"),
    )


def delivery_lateness(updates: DataFrame) -> DataFrame:
    """Measure late-arriving changes to valid ids per delivery, to size the reload lookback window.

    A change is ``late`` if it was made more than one calendar day before receipt. It is
    ``overtaken`` if an earlier delivery's change to that id supersedes it in the merge, and
    ``tied`` if it outranks the latest such change only by record id. ``undated`` changes have a
    null age and sort as the oldest.
    """
    days_late = datediff(to_date("received_at"), to_date("updated_at")).alias("days")
    changes = rules.validate(rules.cast_columns(updates))
    changes = checkpoint(changes.select("id", "batch_id", *UPDATE_ORDER, days_late))
    sort_key = struct(*UPDATE_ORDER)
    id_window = Window.partitionBy("id").orderBy("batch_id")
    prior_max = F.max("newest").over(
        id_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_versions = (
        changes.groupBy("id", "batch_id")
        .agg(F.max(sort_key).alias("newest"), count("*").alias("rows"))
        .select(
            "id",
            "batch_id",
            "rows",
            *(prior_max[name].alias(f"best_{name}") for name in UPDATE_ORDER),
        )
        .where(isnotnull("best_record_id"))
    )
    is_superseded = sort_key < struct(
        *(col(f"best_{name}").alias(name) for name in UPDATE_ORDER)
    )
    is_tied = equal_null("updated_at", "best_updated_at") & expr(
        "record_id > best_record_id"
    )
    return (
        lookup_join(
            changes, Lookup.of(prior_versions, ["id", "batch_id"], weight="rows")
        )
        .groupBy("batch_id")
        .agg(
            count("*").alias("change_count"),
            count_if(isnull("updated_at")).alias("undated_count"),
            count_if(col("days") > 1).alias("late_count"),
            count_if(is_superseded).alias("overtaken_count"),
            count_if(is_tied).alias("tied_count"),
            F.max("days").alias("max_age_days"),
        )
    )
