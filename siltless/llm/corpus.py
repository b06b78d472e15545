"""Readers for corpus tables, stored in one directory as ``<name>.parquet`` files or folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltless.runtime import storage

# Spark's minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the input is too small to use half of the cores."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    size_bytes = storage.get_size_bytes(spark, f"{data_dir}/documents.parquet")
    has_few_splits = (
        2 * len(docs.inputFiles()) < cores and size_bytes < cores * _MIN_SPLIT_BYTES
    )
    return docs.repartition(cores) if has_few_splits else docs
