"""Read and write CSV exports as strings so that type inference cannot alter any value."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    monotonically_increasing_id,
)

from siltless.functions.csv_text import split_records
from siltless.operators.columns import normalize_headers
from siltless.runtime import limits


def _create_csv_reader(spark: SparkSession) -> DataFrameReader:
    # Quotes are escaped by doubling. The default charToEscapeQuoteEscaping drops NUL characters.
    # The random nullValue matches no field, so only unquoted empty fields are read as null.
    return spark.read.options(
        escape='"', charToEscapeQuoteEscaping='"', nullValue=uuid4().hex
    )


def scan_csv_strings(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read well-formed CSV files with a header and CRLF or LF line endings into string columns.

    The read fails on a record with the wrong field count or on mismatched headers. Disabling
    ``multiline`` makes large files splittable, but quoted fields must not contain line breaks.
    """
    reader = _create_csv_reader(spark).options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    # Disable column pruning: Spark only validates the field count when it parses every field.
    return normalize_headers(
        reader.option("columnPruning", False).csv(path, multiLine=multiline)
    )


def scan_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw CSV ``record`` with its source ``file`` and an increasing ``place`` id.

    The ids are consecutive within a file but not stable across reads, so materialize the result.
    Each file is streamed by a single task, so there is no limit on file size.
    """
    # No record matches this schema, so Spark returns each verbatim in the corrupt record column.
    reader = _create_csv_reader(spark).schema("never date, raw string")
    reader = reader.options(
        dateFormat=f"'{uuid4().hex}'", enableDateTimeParsingFallback=False
    )
    raw_df = reader.csv(
        path,
        multiLine=True,
        lineSep="\n",
        columnNameOfCorruptRecord="raw",
        recursiveFileLookup=True,
    )
    raw_text = coalesce("raw", col("never").cast("string"))
    records = raw_df.select("_metadata.file_path", explode(split_records(raw_text)))
    return records.toDF("file", "record").withColumn(
        "place", monotonically_increasing_id()
    )


def land_documents(documents: DataFrame, partition_col: str, path: str) -> None:
    """Write each non-null ``content`` as a file in a new ``path``, partitioned by ``partition_col``."""
    contents = documents.where(isnotnull("content")).select(partition_col, "content")
    contents.write.partitionBy(partition_col).text(path)


def land_raw_csv(export: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``export`` as CSV, preserving every value exactly.

    Rows per file are capped so that the output can be read back in parallel.
    """
    export.write.option(
        "maxRecordsPerFile", limits.FILE_ROWS.get(export.sparkSession)
    ).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
