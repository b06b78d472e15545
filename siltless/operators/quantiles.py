"""Exact quantiles from value counts.

Spark's exact percentiles buffer all of a group's values in a single task's memory. This module
counts values first, then ranks them with a running total that is partitioned for large groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from siltless.operators.sequences import Sequences
from siltless.runtime.scratch import checkpoint


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return ``frequency``, cumulative ``at_or_below`` and the key's ``total`` per key and value."""
    return accumulate_counts(value_counts(df, keys, value), keys, value)


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute and checkpoint the ``frequency`` of each key and value."""
    return checkpoint(df.groupBy(*keys, value).agg(count("*").alias("frequency")))


def accumulate_counts(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Convert materialized ``value_counts`` output into a ``cumulative_distribution``."""
    sequences = Sequences.of(counts, keys, [value])
    return (
        sequences.running_total("at_or_below", "frequency")
        .total("total", "frequency")
        .rows
    )


def quantile(value: str, probability: float) -> Column:
    """Aggregate a ``cumulative_distribution`` to the smallest value with CDF >= ``probability``."""
    fraction = Fraction(str(probability))
    meets_threshold = (
        col("at_or_below") * fraction.denominator >= col("total") * fraction.numerator
    )
    return F.min(when(meets_threshold, col(value)))
