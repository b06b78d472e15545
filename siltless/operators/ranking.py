"""Top-N selection and deduplication by key.

Spark optimizes a filter on ``row_number`` into a window group limit that also runs before the
shuffle, so each map task sends only a few rows per key, even for keys with billions of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based rank in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``. Nulls sort lowest."""
    descending_order = [desc_nulls_last(column) for column in order_by]
    return top_per_key(df, keys, descending_order, 1, "_rank").drop("_rank")
