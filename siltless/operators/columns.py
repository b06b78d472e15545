"""Helpers for aligning DataFrame schemas and reshaping columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from siltless.functions.text import WHITESPACE


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names."""
    return df.toDF(*(name.strip(WHITESPACE) for name in df.columns))


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any ``schema`` columns missing from ``df`` as typed nulls."""
    missing = [field for field in schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing}
    )


def select_known_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that do not exist."""
    return df.select(*(name for name in columns if name in df.columns))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the ``schema`` columns, filling missing ones with null and dropping extras."""
    return add_missing_columns(df, schema).select(*schema.names)


def union_common_columns(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union all rows of both DataFrames on their common columns, in ``new_df`` column order."""
    aligned_df = select_known_columns(old_df, new_df.columns)
    return aligned_df.unionByName(new_df.select(*aligned_df.columns))


def aggregate_as_rows(
    df: DataFrame, label_col: str, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute several sets of identically named aggregates in one pass, returning one row per set.

    ``label_col`` identifies each set. Every row is returned even when the input is empty.
    """
    row_structs = [
        struct(
            lit(key).alias(label_col),
            *(expr.alias(name) for name, expr in aggs.items()),
        )
        for key, aggs in metrics.items()
    ]
    return df.agg(array(*row_structs).alias("rows")).select(inline("rows"))
