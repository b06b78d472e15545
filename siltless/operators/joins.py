"""Many-to-one left joins that handle skewed keys and lookup tables of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from siltless.operators.cleaning import filter_without_pushdown
from siltless.operators.skew import salt
from siltless.runtime import limits
from siltless.runtime.scratch import checkpoint

# Maximum number of keys to salt, which limits their broadcast to a few hundred kilobytes.
# Any other key accounts for less than 1 / MAX_HOT_KEYS of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per join key, and its estimated size.

    ``weight`` optionally names a column with the expected number of left-side rows per key. It
    lets a salted join skip the pass that would otherwise count them.
    """

    rows: DataFrame
    keys: Sequence[str]
    size_bytes: int
    weight: str | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> Lookup:
        """Build a lookup by eagerly checkpointing ``df`` and estimating its size."""
        return cls.measured(checkpoint(df), keys, weight)

    @classmethod
    def measured(
        cls, df: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> Lookup:
        """Build a lookup from an already materialized DataFrame, estimating its size."""
        return cls(df, keys, estimate_size_bytes(df), weight)

    def fits_broadcast(self, spark: SparkSession) -> bool:
        """Return whether the lookup is small enough for a broadcast join."""
        return self.size_bytes <= limits.BROADCAST_BYTES.get(spark)


def lookup_join(df: DataFrame, lookup: Lookup, sparse: bool = False) -> DataFrame:
    """Left join the lookup's non-key columns onto ``df``; null or unmatched keys get nulls.

    A small lookup is broadcast. A large one uses a shuffle join, with hot keys salted across
    several tasks. Set ``sparse`` when few rows have a non-null join key; those rows are then
    checkpointed first, and the rest bypass the shuffle.
    """
    keys = list(lookup.keys)
    if lookup.fits_broadcast(df.sparkSession):
        joined = df.join(broadcast(lookup.rows), keys, "left")
    elif sparse:
        keyed_df = checkpoint(filter_without_pushdown(df, _has_join_key(lookup)))
        null_key_df = filter_without_pushdown(df, ~_has_join_key(lookup))
        joined = salted_join(keyed_df, lookup).unionByName(
            null_key_df, allowMissingColumns=True
        )
    else:
        joined = salted_join(df, lookup)
    return joined.select(
        *df.columns, *(name for name in lookup.rows.columns if name not in keys)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast or shuffle join hint to a materialized DataFrame based on its size."""
    size_bytes = estimate_size_bytes(df)
    if size_bytes <= limits.BROADCAST_BYTES.get(df.sparkSession):
        return broadcast(df)
    return _with_shuffle_join_hint(df, size_bytes)


def _with_shuffle_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a shuffle hash join if an average partition fits in memory, otherwise sort-merge."""
    spark = df.sparkSession
    partition_fits = size_bytes <= limits.BROADCAST_BYTES.get(
        spark
    ) * limits.get_shuffle_partitions(spark)
    return df.hint("shuffle_hash" if partition_fits else "merge")


def _has_join_key(lookup: Lookup) -> Column:
    return reduce(and_, map(isnotnull, lookup.keys))


def salted_join(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Left join by shuffle, salting hot keys and replicating their lookup rows once per salt."""
    hot_keys = broadcast(_find_hot_keys(df, lookup))
    num_salts = coalesce("_ways", lit(1))

    def add_salt(side: DataFrame, salt_expr: Column) -> DataFrame:
        tagged_df = side.withColumn("_hash", xxhash64(*lookup.keys)).join(
            hot_keys, "_hash", "left"
        )
        return tagged_df.withColumn("_salt", salt_expr).drop("_hash", "_ways")

    # Rows with a null join key never match, so they can go to any partition.
    salted_df = add_salt(
        df, when(_has_join_key(lookup), salt(num_salts)).otherwise(spark_partition_id())
    )
    replicated_df = add_salt(lookup.rows, explode(sequence(lit(0), num_salts - 1)))
    joined = salted_df.join(
        _with_shuffle_join_hint(replicated_df, lookup.size_bytes),
        [*lookup.keys, "_salt"],
        "left",
    )
    return joined.drop("_salt")


def _find_hot_keys(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the hashes of the most frequent keys and the number of salt buckets for each."""
    spark = df.sparkSession
    rows_per_task = limits.HOT_KEY_ROWS.get(spark)
    key_counts = lookup.rows if lookup.weight else df.groupBy(*lookup.keys).count()
    weight = col(lookup.weight or "count")
    num_salts = least(
        ceil(col("_rows") / rows_per_task), lit(limits.get_shuffle_partitions(spark))
    )
    return (
        key_counts.where(weight > rows_per_task)
        .groupBy(xxhash64(*lookup.keys).alias("_hash"))
        .agg(F.max(weight).alias("_rows"))
        .orderBy(desc("_rows"), "_hash")
        .limit(MAX_HOT_KEYS)
        .select("_hash", num_salts.cast("int").alias("_ways"))
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate in-memory size: 8 bytes per field, plus string, binary and numeric array data."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            size_exprs.append(f"ifnull(octet_length(`{field.name}`) + 8, 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size_exprs.append(f"ifnull(8L * array_size(`{field.name}`) + 16, 0)")
        elif not isinstance(data_type, AtomicType):
            raise TypeError(f"Cannot measure the nested column {field.name}")
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
