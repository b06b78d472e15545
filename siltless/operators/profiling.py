"""Exact data profiling for string columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_divide,
)

from siltless.functions.dates import detect_date_format, parse_date
from siltless.functions.numbers import sum_or_zero
from siltless.operators.columns import aggregate_as_rows
from siltless.operators.repair import pair_frequencies


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` per ``column_name`` and ``value``, including nulls."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").count()


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row count, null count, null fraction and distinct count for each column."""
    metrics = {}
    for name in df.columns:
        is_current_column = col("column_name") == name
        metrics[name] = {
            "row_count": sum_or_zero("count", is_current_column),
            "null_count": sum_or_zero("count", is_current_column & isnull("value")),
            "distinct_count": count_if(is_current_column & isnotnull("value")),
        }
    return aggregate_as_rows(
        _value_counts(df, df.columns), "column_name", metrics
    ).select(
        "column_name",
        "row_count",
        "null_count",
        try_divide("null_count", "row_count").alias("null_share"),
        "distinct_count",
    )


def profile_key_uniqueness(
    df: DataFrame, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count rows with a null key column, distinct keys and duplicates for each candidate key."""

    def profile_key(name: str, columns: Sequence[str]) -> DataFrame:
        is_complete = reduce(Column.__and__, map(isnotnull, columns))
        row_count = col("count")
        return (
            df.groupBy(*columns)
            .count()
            .agg(
                lit(name).alias("key_name"),
                sum_or_zero(row_count, ~is_complete).alias("null_rows"),
                count_if(is_complete).alias("distinct_keys"),
                count_if(is_complete & (row_count > 1)).alias("repeated_keys"),
                sum_or_zero(row_count - 1, is_complete).alias("surplus_rows"),
            )
        )

    return reduce(DataFrame.unionByName, (profile_key(*key) for key in keys.items()))


def profile_patterns(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count null, invalid and valid values in each column according to its validation rule."""
    metrics = {
        name: {
            "null_rows": count_if(isnull(name)),
            "broken_rows": count(name) - count_if(isnotnull(name) & is_valid),
            "valid_rows": count_if(isnotnull(name) & is_valid),
        }
        for name, is_valid in rules.items()
    }
    return aggregate_as_rows(df, "column_name", metrics)


def profile_dependency(
    df: DataFrame, key: str, dependent: str, is_valid: Column
) -> DataFrame:
    """Find functional dependency violations: ``key`` values with multiple ``dependent`` values.

    ``partners`` counts the dependent values; ``valid_partners`` counts those passing ``is_valid``.
    """
    return (
        pair_frequencies(df, key, dependent)
        .groupBy(key)
        .agg(
            count("*").alias("partners"),
            count_if(is_valid).alias("valid_partners"),
            F.sum("freq").alias("row_count"),
        )
        .where(col("partners") > 1)
    )


def profile_condition_by_group(
    df: DataFrame, by: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count total rows and rows matching each named condition for each value of ``by``."""
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return df.groupBy(by).agg(count("*").alias("row_count"), *counts)


def profile_categories(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Count rows for each value of ``column``, including null, and flag whether it is allowed."""
    is_valid = coalesce(col(column).isin(*allowed), lit(False))
    return profile_condition_by_group(df, column, {}).withColumn("is_valid", is_valid)


def profile_date_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row count and date range per column and format, parsing each distinct value once."""
    text = col("value")
    return (
        _value_counts(df, columns)
        .withColumns({"date_format": detect_date_format(text), "day": parse_date(text)})
        .groupBy("column_name", "date_format")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("day").alias("min_date"),
            F.max("day").alias("max_date"),
        )
    )
