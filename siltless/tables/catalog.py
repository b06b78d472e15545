"""Catalog helpers that register Parquet directories as external (unmanaged) tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit
from pyspark.sql.types import StructField, StructType

from siltless.operators.columns import aggregate_as_rows
from siltless.runtime import storage
from siltless.schemas import INT, LONG, TEXT, columns
from siltless.sources.parquet import NULL_PARTITION, Partition, create_empty_df

TABLE_LISTING_SCHEMA = columns(
    schema_name=TEXT,
    table_name=TEXT,
    column_count=INT,
    partition_count=LONG,
    row_count=LONG,
)

_PARTITIONS_PER_STATEMENT = 500


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in fields
    )


def _build_table_ddl(name: str, schema: StructType, path: str) -> str:
    return f"{_quote_qualified_name(name)} ({_build_columns_ddl(schema)}) USING parquet LOCATION {_quote_literal(path)}"


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a schema at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_qualified_name(name)} LOCATION {_quote_literal(location)}"
    )


def require_external_or_absent(spark: SparkSession, name: str) -> None:
    """Raise if ``name`` exists and is not an external table, since dropping it would lose data."""
    quoted_name = _quote_qualified_name(name)
    if (
        spark.catalog.tableExists(quoted_name)
        and spark.catalog.getTable(quoted_name).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{name} exists and is not an external table")


def replace_external_table(
    spark: SparkSession, name: str, schema: StructType, path: str
) -> None:
    """Create or replace the external table ``name`` at ``path`` without modifying its files.

    If the columns are unchanged, the replacement is atomic and queries never see a missing table.
    """
    require_external_or_absent(spark, name)
    if table_exists(spark, name) and _has_columns(spark, name, schema):
        spark.sql(
            f"ALTER TABLE {_quote_qualified_name(name)} SET LOCATION {_quote_literal(path)}"
        )
        spark.catalog.refreshTable(_quote_qualified_name(name))
    else:
        drop_external_table(spark, name)
        spark.sql(f"CREATE TABLE {_build_table_ddl(name, schema, path)}")


def drop_external_table(spark: SparkSession, name: str) -> None:
    require_external_or_absent(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {_quote_qualified_name(name)}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(_quote_qualified_name(name))


def _has_columns(spark: SparkSession, name: str, schema: StructType) -> bool:
    return _build_columns_ddl(read_table(spark, name).schema) == _build_columns_ddl(
        schema
    )


def ensure_bucketed_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
) -> str:
    """Create a table over existing bucketed files if needed, and return its quoted name."""
    if not table_exists(spark, name):
        bucket_clause = f"CLUSTERED BY ({', '.join(map(_quote_identifier, keys))}) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_build_table_ddl(name, schema, path)} {bucket_clause}"
        )
    return _quote_qualified_name(name)


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Atomically create or replace the view ``name``."""
    action = "ALTER VIEW" if table_exists(spark, name) else "CREATE VIEW"
    spark.sql(f"{action} {_quote_qualified_name(name)} AS {query}")


def ensure_partitioned_table(
    spark: SparkSession, name: str, schema: StructType, path: str, by: Sequence[str]
) -> None:
    """Create a partitioned table if it does not exist, recovering any partitions at ``path``."""
    if table_exists(spark, name):
        return
    path_existed = storage.exists(spark, path)
    storage.ensure_dir(spark, path)
    partition_clause = f"PARTITIONED BY ({', '.join(map(_quote_identifier, by))})"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_build_table_ddl(name, schema, path)} {partition_clause}"
    )
    if path_existed:
        sync_partitions(spark, name)


def add_columns(spark: SparkSession, name: str, target_schema: StructType) -> None:
    """Add the columns of ``target_schema`` that are missing from the table definition."""
    existing_columns = read_table(spark, name).columns
    if missing_fields := [
        field for field in target_schema if field.name not in existing_columns
    ]:
        spark.sql(
            f"ALTER TABLE {_quote_qualified_name(name)} ADD COLUMNS ({_build_columns_ddl(missing_fields)})"
        )


def sync_partitions(spark: SparkSession, name: str) -> None:
    """Discover and register new partitions in the table directory, without dropping any."""
    spark.sql(f"MSCK REPAIR TABLE {_quote_qualified_name(name)} ADD PARTITIONS")


def add_partitions(
    spark: SparkSession, name: str, by: Sequence[str], partitions: Iterable[Partition]
) -> None:
    """Register newly written partitions without listing the table directory."""

    def build_partition_spec(partition: Partition) -> str:
        values = (
            NULL_PARTITION if value in (None, "") else value for value in partition
        )
        pairs = (
            f"{_quote_identifier(column)} = {_quote_literal(value)}"
            for column, value in zip(by, values)
        )
        return f"PARTITION ({', '.join(pairs)})"

    specs = list(map(build_partition_spec, partitions))
    for start in range(0, len(specs), _PARTITIONS_PER_STATEMENT):
        batch = " ".join(specs[start : start + _PARTITIONS_PER_STATEMENT])
        spark.sql(
            f"ALTER TABLE {_quote_qualified_name(name)} ADD IF NOT EXISTS {batch}"
        )
    spark.catalog.refreshTable(_quote_qualified_name(name))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table through the catalog."""
    return spark.table(_quote_qualified_name(name))


def count_table_rows(spark: SparkSession, name: str) -> int:
    """Return the row count of a table, read through the catalog."""
    return read_table(spark, name).count()


def list_tables(spark: SparkSession, schemas: Sequence[str]) -> DataFrame:
    """List the tables in ``schemas`` with their column, registered partition and row counts."""

    def describe_table(schema: str, table: str) -> DataFrame:
        name = _quote_qualified_name(f"{schema}.{table}")
        df = spark.table(name)
        describe_labels = {
            row.col_name for row in spark.sql(f"DESCRIBE {name}").collect()
        }
        is_partitioned = "# Partition Information" in describe_labels
        partition_count = (
            spark.sql(f"SHOW PARTITIONS {name}").count() if is_partitioned else 0
        )
        metadata_columns = map(lit, (schema, table, len(df.columns)))
        return df.agg(*metadata_columns, lit(partition_count).cast(LONG), count("*"))

    summary_dfs = [
        describe_table(schema, table.tableName)
        for schema in schemas
        for table in spark.sql(
            f"SHOW TABLES IN {_quote_qualified_name(schema)}"
        ).collect()
        if not table.isTemporary
    ]
    return reduce(
        DataFrame.union, summary_dfs, create_empty_df(spark, TABLE_LISTING_SCHEMA)
    )


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """Return the data type, row count and null count for each column of a catalog table."""
    df = read_table(spark, name)
    stats_by_column = {
        column: {
            "table_name": lit(name),
            "data_type": lit(data_type),
            "row_count": count("*"),
            "null_count": count_if(isnull(_quote_identifier(column))),
        }
        for column, data_type in df.dtypes
    }
    return aggregate_as_rows(df, "column_name", stats_by_column)
