"""Ingestion of CSV files stored whole in a ``content`` column, each parsed with its own header."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    exists,
    explode,
    get,
    isnotnull,
    lit,
    nullif,
    posexplode,
    sha2,
    size,
    transform,
    when,
)

from siltless.functions.csv_text import split_fields, split_records
from siltless.functions.text import null_if_in, strip
from siltless.operators.columns import aggregate_as_rows
from siltless.operators.joins import Lookup, lookup_join
from siltless.operators.skew import repartition_documents
from siltless.plans.transactions import rules
from siltless.runtime.limits import collect_bounded
from siltless.runtime.scratch import checkpoint
from siltless.schemas import (
    INT,
    LONG,
    RAW_TRANSACTIONS_SCHEMA,
    TEXT,
    columns,
    concat_schemas,
)
from siltless.tables.journal import Journal
from siltless.tables.lake import Lake
from siltless.tables.partitioned import PartitionedTable

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
REJECTED_FILES_SCHEMA = columns(file_id=LONG, file_name=TEXT, verdict=TEXT)

_DEFAULT_COLUMN_MAPPING = {name: name for name in rules.COLUMNS}
_SOURCE_METADATA = columns(file_id=LONG, record_no=INT, load=TEXT)
_HEADER_LOG_SCHEMA = columns(
    column_name=TEXT, first_file_id=LONG, file_count=LONG, load=TEXT
)


def parse_files(files: DataFrame) -> DataFrame:
    """Add each file's ``header``, ``records`` (arrays of fields) and validation ``verdict``."""
    header = col("header")
    required_columns = array(*map(lit, rules.COLUMNS))
    validation_status = (
        when(header.isNull(), "empty")
        .when(size(array_distinct(header)) < size(header), "repeated_column")
        .when(size(array_except(required_columns, header)) > 0, "missing_column")
        .when(
            exists("records", lambda fields: size(fields) > size(header)), "long_record"
        )
        .otherwise(ACCEPTED)
    )
    csv_rows = transform(split_records(coalesce("content", lit(""))), split_fields)
    return (
        repartition_documents(files, "file_id")
        .withColumn("table", csv_rows)
        .withColumn("header", transform(get("table", 0), strip))
        .withColumn("records", F.slice("table", 2, size("table")))
        .withColumn("verdict", validation_status)
        .drop("table")
    )


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("verdict") != ACCEPTED).select(*REJECTED_FILES_SCHEMA.names)


def extract_accepted_records(
    parsed: DataFrame, column_mapping: Mapping[str, str] = _DEFAULT_COLUMN_MAPPING
) -> DataFrame:
    """Explode accepted files into records with ``file_id``, ``record_no`` and the mapped columns.

    ``column_mapping`` maps the header names to extract to their output column names.
    Null tokens, missing trailing fields and columns absent from a file become null.
    """

    def get_header_index(name: Column) -> Column:
        return array_position("header", name).cast(INT) - 1

    def extract_field(index: int) -> Column:
        return null_if_in(get("fields", get("places", index)), rules.NULL_TOKENS)

    # Avoid a filter here: predicate pushdown would make Spark parse each file twice.
    records = when(col("verdict") == ACCEPTED, col("records"))
    return (
        parsed.withColumn(
            "places", transform(array(*map(lit, column_mapping)), get_header_index)
        )
        .select("file_id", "places", posexplode(records).alias("index", "fields"))
        .select(
            "file_id",
            (col("index") + 1).alias("record_no"),
            *(
                extract_field(index).alias(name)
                for index, name in enumerate(column_mapping.values())
            ),
        )
    )


def sanitize_column_name(header_name: str, existing_names: Iterable[str]) -> str:
    """Return ``header_name`` as a column name, encoding it if it is invalid or already in use.

    Headers are case-sensitive and may contain any character, while tables are case-insensitive
    and reserve metadata columns. Invalid or colliding names are hex-encoded with a prefix that
    unencoded names never have.
    """
    is_available = header_name.lower() not in {
        name.lower() for name in (*existing_names, *_SOURCE_METADATA.names)
    }
    if is_available and re.fullmatch("[A-Za-z][A-Za-z0-9_]*", header_name):
        return header_name
    return f"_x{header_name.encode().hex()}"


def load_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Return the records of well-formed files and publish the list of rejected files."""
    parsed = checkpoint(parse_files(files).drop("content"))
    if rejected_count := lake.publish(
        "transaction_files_refused", get_rejected_files(parsed)
    ).count():
        log.warning(
            "%d files were refused; see table transaction_files_refused", rejected_count
        )
    return extract_accepted_records(parsed)


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's validation status, field count mismatches and the file it duplicates."""
    column_count = size("header")
    digest = sha2("content", 256).alias("digest")
    audited = parse_files(files).select(
        "file_id",
        "verdict",
        size("records").cast(LONG).alias("record_count"),
        size(F.filter("records", lambda r: size(r) < column_count))
        .cast(LONG)
        .alias("short_records"),
        size(F.filter("records", lambda r: size(r) > column_count))
        .cast(LONG)
        .alias("long_records"),
        when(isnotnull("header"), digest).alias("digest"),
    )
    audited = checkpoint(audited)
    duplicate_groups = (
        audited.groupBy("digest")
        .agg(F.min("file_id").alias("original"), F.count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return (
        lookup_join(audited, Lookup.of(duplicate_groups, ["digest"], weight="copies"))
        .withColumn("duplicate_of", nullif("original", "file_id"))
        .drop("digest", "original", "copies")
    )


class EvolvingTable:
    """A published table of landed records whose schema evolves as files introduce new columns.

    Each load is a partition, so existing rows are never rewritten and read as null in new columns.
    """

    def __init__(self, lake: Lake, name: str = "transactions_landed") -> None:
        self._records = PartitionedTable(
            lake,
            name,
            concat_schemas(_SOURCE_METADATA, RAW_TRANSACTIONS_SCHEMA),
            ["load"],
        )
        self._headers = PartitionedTable(
            lake, f"{name}_columns", _HEADER_LOG_SCHEMA, ["load"]
        )
        self._journal = Journal(lake.spark, lake.path("_state", name, "column_names"))
        self._names = self._journal.load() or dict(_DEFAULT_COLUMN_MAPPING)
        self._add_columns(())

    def append(self, load_id: str, files: DataFrame) -> None:
        """Append the records of accepted files. Reusing a ``load_id`` overwrites that load."""
        parsed = checkpoint(parse_files(files).drop("content"))
        headers = (
            parsed.where(col("verdict") == ACCEPTED)
            .select("file_id", explode("header").alias("column_name"))
            .groupBy("column_name")
            .agg(
                F.min("file_id").alias("first_file_id"),
                F.count("*").alias("file_count"),
            )
        )
        sorted_headers = headers.orderBy("first_file_id", "column_name")
        header_rows = collect_bounded(sorted_headers.select("column_name"))
        self._add_columns(name for (name,) in header_rows)
        self._records.overwrite_partition(
            (load_id,), extract_accepted_records(parsed, self._names)
        )
        self._headers.overwrite_partition((load_id,), headers)

    def read(self) -> DataFrame:
        """Return all records, with column names as produced by ``sanitize_column_name``."""
        return self._records.read()

    def describe(self) -> DataFrame:
        """Return each column's source file statistics and stored non-null and null counts."""
        header_stats = (
            self._headers.read()
            .groupBy("column_name")
            .agg(
                F.min("first_file_id").alias("first_file_id"),
                F.sum("file_count").alias("file_count"),
            )
        )
        non_null_counts = {
            name: F.count(column) for name, column in self._names.items()
        }
        measures = {
            name: {"filled_rows": count, "null_rows": F.count("*") - count}
            for name, count in non_null_counts.items()
        }
        return header_stats.join(
            aggregate_as_rows(self.read(), "column_name", measures), "column_name"
        )

    def _add_columns(self, header_names: Iterable[str]) -> None:
        """Add columns for new header names, persisting the mapping so it is stable across runs."""
        if new_names := [name for name in header_names if name not in self._names]:
            for name in new_names:
                self._names[name] = sanitize_column_name(name, self._names.values())
            self._journal.save(self._names)
        self._records.add_columns(columns(**dict.fromkeys(self._names.values(), TEXT)))
