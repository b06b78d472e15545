"""Read and write Parquet datasets, in full or by partition."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, inline, lit, pmod, struct, when
from pyspark.sql.types import ArrayType, StructType

from siltless.operators.joins import Lookup, lookup_join
from siltless.operators.skew import salt
from siltless.runtime import limits, storage
from siltless.runtime.threads import map_concurrently
from siltless.schemas import INT, columns

# Partition values, in the order of the table's partition columns.
Partition = tuple

# Spark's null placeholder and the characters it escapes in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# Once a column's dictionary is full, Parquet uses plain encoding for the rest of the row group.
# The 1 MiB default holds about 24,000 ids, far fewer than the merchants in a large export.
_DICTIONARY_BYTES = 16 * 1024 * 1024


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_struct = lit(None).cast(schema).alias("nothing")
    return spark.range(1).select(null_struct).select("nothing.*").limit(0)


def sink_parquet_overwrite(
    df: DataFrame, path: str, files: int | None = None, compression: str = "snappy"
) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, in exactly ``files`` files if specified."""
    writer = (df.repartition(files) if files else df).write
    writer.option("parquet.dictionary.page.size", _DICTIONARY_BYTES).parquet(
        path, "overwrite", compression=compression
    )


def get_partition_path(
    path: str, partition_cols: Sequence[str], partition: Partition
) -> str:
    """Return the Hive-style directory path of a partition."""

    def escape_value(value: object) -> str:
        if value is None or value == "":
            return NULL_PARTITION
        return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))

    return "/".join(
        [
            path,
            *(
                f"{name}={escape_value(value)}"
                for name, value in zip(partition_cols, partition)
            ),
        ]
    )


def filter_existing_partitions(
    spark: SparkSession,
    path: str,
    partition_cols: Sequence[str],
    partitions: Iterable[Partition],
) -> list[Partition]:
    """Return the ``partitions`` whose directories exist."""
    requested = list(partitions)
    exists_flags = map_concurrently(
        lambda p: storage.exists(spark, get_partition_path(path, partition_cols, p)),
        requested,
    )
    return list(compress(requested, exists_flags))


def scan_partitions_or_empty(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_cols: Sequence[str],
    partitions: Iterable[Partition],
) -> DataFrame:
    """Read the given partitions without listing the rest of the table.

    Missing partitions are treated as empty. An unreadable partition fails the read regardless of
    the session's corrupt file settings: treating it as empty would lose its data on the next write.
    """
    existing = filter_existing_partitions(spark, path, partition_cols, partitions)
    if not existing:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).options(
        basePath=path, ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    partition_paths = [
        get_partition_path(path, partition_cols, partition) for partition in existing
    ]
    return reader.parquet(*partition_paths).select(*schema.names)


def count_by_partition(
    df: DataFrame, partition_cols: Sequence[str]
) -> dict[Partition, int]:
    """Return the row count of each partition that writing ``df`` would affect."""
    counts = limits.collect_bounded(df.groupBy(*partition_cols).count())
    return {tuple(values): row_count for *values, row_count in counts}


def plan_files(
    sizes: Mapping[Partition, int], target_size: int
) -> dict[Partition, int]:
    """Return the number of files each partition needs for about ``target_size`` per file."""
    return {
        partition: max(1, math.ceil(size / target_size))
        for partition, size in sizes.items()
    }


def plan_balanced_files(
    spark: SparkSession, row_counts: Mapping[Partition, int]
) -> dict[Partition, int]:
    """Plan file counts from row counts, also splitting skewed partitions to balance the tasks."""
    avg_rows_per_task = sum(row_counts.values()) // limits.get_shuffle_partitions(spark)
    max_rows_per_task = max(avg_rows_per_task, limits.HOT_KEY_ROWS.get(spark))
    return plan_files(row_counts, min(max_rows_per_task, limits.FILE_ROWS.get(spark)))


def sink_partition_overwrite(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    files: Mapping[Partition, int],
    sort_cols: Sequence[str] = (),
) -> None:
    """Overwrite only the partitions that have rows in ``df`` (dynamic partition overwrite).

    ``files`` caps the number of write tasks per partition. Each task sorts by ``sort_cols``.
    """
    sorted_df = (
        repartition_by_file_plan(df, partition_cols, files)
        .drop("_file")
        .sortWithinPartitions(*partition_cols, *sort_cols)
    )
    sorted_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partitionBy=list(partition_cols), compression="snappy"
    )


def repartition_by_file_plan(
    df: DataFrame,
    partition_cols: Sequence[str],
    files: Mapping[Partition, int],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Assign each row a planned file id in ``_file`` and distribute the files round-robin to tasks.

    Hash partitioning would spread the files unevenly. Rows with equal ``keys`` go to the same file.
    """
    spark = df.sparkSession
    entries = [
        {
            "_partition": dict(zip(partition_cols, partition)),
            "_files": count,
            "_first_file": first_file,
        }
        for (partition, count), first_file in zip(
            files.items(), accumulate(files.values(), initial=0)
        )
    ]
    entry_schema = columns(
        _partition=df.select(*partition_cols).schema, _files=INT, _first_file=INT
    )
    plan_json = json.dumps(entries, default=str)
    plan_rows = inline(from_json(lit(plan_json), ArrayType(entry_schema)))
    plan = Lookup(
        spark.range(1, numPartitions=1).select(plan_rows),
        ["_partition"],
        len(plan_json),
    )
    num_tasks = max(
        sum(count for count in files.values() if count > 1),
        limits.get_shuffle_partitions(spark),
    )
    num_files = col("_files")
    file_offset = (
        pmod(F.hash(*keys), num_files) if keys else salt(num_files, *df.columns)
    )
    return (
        lookup_join(df.withColumn("_partition", struct(*partition_cols)), plan)
        .withColumn(
            "_file", col("_first_file") + when(num_files > 1, file_offset).otherwise(0)
        )
        .select(*df.columns, "_file")
        .repartitionById(min(num_tasks, max(1, sum(files.values()))), "_file")
    )
