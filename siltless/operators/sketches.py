"""Single-pass approximate aggregates using fixed-size sketches, without shuffling raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from siltless.functions.numbers import sum_or_zero
from siltless.operators.columns import aggregate_as_rows

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

# Capacity of the frequent-items sketch. The count error is at most 3.5 / 16384 of the row count.
MAX_TRACKED_ITEMS = 10_000

# Per-partition sketches are merged into this many buckets before the final single-task merge.
MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    return (spark_partition_id() % MERGE_BUCKETS).alias("_lane")


def _hash_for_sketch(column: str) -> Column:
    """Hash non-null values so that empty strings, which the sketch would skip, are counted."""
    return when(isnotnull(column), xxhash64(column)).alias(column)


def _distinct_estimate(sketches: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches, True))


def approx_distinct_by_column(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count (``filled_count``) and ``approx_distinct`` count."""

    def summarize_column(name: str) -> Column:
        sketch = hll_sketch_agg(name, HLL_PRECISION)
        return struct(count(name).alias("filled"), sketch.alias("sketch")).alias(name)

    hashed_df = df.select(*map(_hash_for_sketch, df.columns), _merge_bucket())
    partial_sketches = hashed_df.groupBy("_lane").agg(
        *map(summarize_column, df.columns)
    )
    metrics = {
        name: {
            "filled_count": sum_or_zero(f"{name}.filled"),
            "approx_distinct": _distinct_estimate(f"{name}.sketch"),
        }
        for name in df.columns
    }
    return aggregate_as_rows(partial_sketches, "column_name", metrics)


def trailing_distinct(
    df: DataFrame, date_col: str, value_col: str, spans: Sequence[int]
) -> DataFrame:
    """Return ``row_count`` and rolling n-day estimates ``distinct_<n>d`` for each date with data.

    Each window ends on that date. Only daily sketches, not rows, are replicated across windows.
    """
    sketch = hll_sketch_agg(_hash_for_sketch(value_col), HLL_PRECISION)
    daily_sketches = df.groupBy(date_col).agg(
        count("*").alias("rows"), sketch.alias("sketch")
    )
    day_offset = col("age")
    estimates = [
        _distinct_estimate(when(day_offset < span, col("sketch"))).alias(
            f"distinct_{span}d"
        )
        for span in spans
    ]
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(max(spans) - 1))))
        .groupBy(date_add(date_col, day_offset).alias(date_col))
        .agg(sum_or_zero("rows", day_offset == 0).alias("row_count"), *estimates)
        .where(col("row_count") > 0)
    )


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return non-null values whose ``approx_count`` is at least ``min_support * filled_rows``."""
    if min_support < 10 / MAX_TRACKED_ITEMS:
        raise ValueError(
            f"A share below {10 / MAX_TRACKED_ITEMS} is lost in the sketch's error"
        )
    partial_sketches = (
        df.where(isnotnull(column))
        .select(column, _merge_bucket())
        .groupBy("_lane")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(`{column}`, {MAX_TRACKED_ITEMS})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so empty input yields no rows; merging zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("filled_rows"),
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS})").alias("sketch"),
    )
    # At most 1 / min_support values can meet the threshold; double that to allow for sketch error.
    top_k = expr(f"approx_top_k_estimate(sketch, {2 * math.ceil(1 / min_support)})")
    return merged_sketch.select(
        inline(top_k).alias(column, "approx_count"), "filled_rows"
    ).where(col("approx_count") >= col("filled_rows") * min_support)
