"""Readers for input tables, stored in one directory as ``<name>.parquet`` files or directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltless.schemas import INPUT_SCHEMAS

# Process a backlog in micro-batches of about 64 GiB, and never skip a file because of its age.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": 64 * 1024**3, "maxFileAge": "36500d"}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Raises if the table is missing."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(**FILE_STREAM_OPTIONS)
    # The file stream source only accepts a single file if its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
