"""Helpers for hot key detection, salting and repartitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from siltless.runtime import limits

_BUCKETS_PER_TASK = 16


def salt(num_buckets: Column, *columns: str) -> Column:
    """Return a salt below ``num_buckets`` that also spreads duplicates from different partitions.

    The salt is independent of row order, so task retries assign each row to the same bucket.
    """
    salt_source = (
        xxhash64(spark_partition_id(), *columns) if columns else spark_partition_id()
    )
    return pmod(salt_source, num_buckets).cast("int")


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether a key's row count exceeds both ``HOT_KEY_ROWS`` and the mean per partition.

    Rows are counted per hash bucket, so the shuffle stays small regardless of key cardinality.
    """
    spark = df.sparkSession
    num_partitions = limits.get_shuffle_partitions(spark)
    bucket = pmod(xxhash64(lit(0), *keys), lit(num_partitions * _BUCKETS_PER_TASK))
    bucket_counts = df.groupBy(bucket).count()
    max_count, total = bucket_counts.agg(F.max("count"), F.sum("count")).first()
    return total is not None and max_count > max(
        limits.HOT_KEY_ROWS.get(spark), total / num_partitions
    )


def _is_underpartitioned(scan: DataFrame) -> bool:
    return (
        2 * scan.rdd.getNumPartitions()
        < scan.sparkSession.sparkContext.defaultParallelism
    )


def repartition_by_size(scan: DataFrame) -> DataFrame:
    """Rebalance ``scan`` by data size if it has too few partitions."""
    return scan.hint("rebalance") if _is_underpartitioned(scan) else scan


def repartition_documents(scan: DataFrame, key: str) -> DataFrame:
    """Repartition ``scan`` across all cores by its unique ``key`` if it has too few partitions.

    Documents are highly compressible, so file size is a poor estimate of parsing cost.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(num_cores, key) if _is_underpartitioned(scan) else scan
