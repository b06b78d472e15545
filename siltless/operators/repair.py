"""Impute nulls in a pair of columns that normally map one-to-one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    negative,
    stack,
    struct,
    when,
)

from siltless.operators.cleaning import drop_null_keys
from siltless.operators.joins import Lookup, lookup_join

# If the column named by ``fills`` is null and the other equals ``lookup_key``, impute ``partner``.
ENTRY_KEY = ("fills", "lookup_key")


def pair_frequencies(
    df: DataFrame, col_a: str, col_b: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows per ``(col_a, col_b)`` pair as ``freq``, ignoring rows where either is null."""
    return (
        drop_null_keys(df, [col_a, col_b])
        .groupBy(*group_cols, col_a, col_b)
        .agg(count("*").alias("freq"))
    )


def most_frequent_mapping(
    pairs: DataFrame, col_a: str, col_b: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Map each value in either column to its most frequent counterpart; ties go to the smallest.

    ``freq``, ``total_votes`` and ``partner_count`` indicate the confidence of each mapping.
    """
    both_directions = stack(
        lit(2), lit(col_a), col_b, col_a, lit(col_b), col_a, col_b
    ).alias(*ENTRY_KEY, "partner")
    return (
        pairs.select(*group_cols, both_directions, "freq")
        .groupBy(*group_cols, *ENTRY_KEY)
        .agg(
            min_by("partner", struct(negative("freq"), "partner")).alias("partner"),
            F.max("freq").alias("freq"),
            F.sum("freq").alias("total_votes"),
            count("*").alias("partner_count"),
        )
    )


def build_repair_lookup(mapping: DataFrame, group_cols: Sequence[str] = ()) -> Lookup:
    """Convert a repair mapping into a ``Lookup`` for ``impute_from_lookup``."""
    return Lookup.of(
        mapping.select(*group_cols, *ENTRY_KEY, "partner"), [*group_cols, *ENTRY_KEY]
    )


def fit_repair_lookup(
    df: DataFrame, col_a: str, col_b: str, group_cols: Sequence[str] = ()
) -> Lookup:
    """Build a repair lookup from the most frequent non-null value pairs in ``df``."""
    return build_repair_lookup(
        most_frequent_mapping(
            pair_frequencies(df, col_a, col_b, group_cols), col_a, col_b, group_cols
        ),
        group_cols,
    )


def impute_from_lookup(
    df: DataFrame, lookup: Lookup, col_a: str, col_b: str, report: str | None = None
) -> DataFrame:
    """Impute a null ``col_a`` from ``col_b`` and vice versa, leaving non-null values unchanged.

    Each row needs at most one direction, so one join handles both. Complete rows have a null join
    key and are never shuffled. ``report`` names an extra column recording which one was imputed.
    """
    target_col = when(isnull(col_a), col_a).when(isnull(col_b), col_b)
    lookup_key = when(isnull(col_a), col(col_b)).when(isnull(col_b), col(col_a))
    keyed_df = df.withColumns({"fills": target_col, "lookup_key": lookup_key})
    output_cols = {name: coalesce(name, "partner") for name in (col_a, col_b)}
    if report:
        output_cols[report] = when(isnotnull("partner"), col("fills"))
    return (
        lookup_join(keyed_df, lookup, sparse=True)
        .withColumns(output_cols)
        .drop(*ENTRY_KEY, "partner")
    )
