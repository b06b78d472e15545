"""Load a directory of unvalidated CSV files without silently truncating records."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    col,
    count,
    get,
    ifnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from siltless.functions.csv_text import split_fields
from siltless.functions.text import null_if_in, strip
from siltless.operators.joins import Lookup, lookup_join
from siltless.plans.transactions import rules
from siltless.runtime.scratch import scratch_tables
from siltless.schemas import (
    BOOLEAN,
    INT,
    LONG,
    RAW_TRANSACTIONS_SCHEMA,
    TEXT,
    columns,
    concat_schemas,
)
from siltless.sources.csv import scan_csv_records
from siltless.tables.lake import Lake
from siltless.tables.partitioned import PartitionedTable

log = logging.getLogger(__name__)

BAD_HEADER = "bad_header"
TOO_LONG = "too_long"
TOO_SHORT = "too_short"

_SOURCE_METADATA = columns(load=TEXT, file=TEXT, record_no=LONG)
ERROR_FIELDS = columns(
    problem=TEXT,
    quarantined=BOOLEAN,
    header_fields=INT,
    record_fields=INT,
    record_text=TEXT,
)


@dataclass(frozen=True)
class LoadCounts:
    """Record counts. ``loaded`` includes ``short``; ``quarantined`` includes ``bad_header``."""

    loaded: int
    short: int
    quarantined: int
    bad_header: int


class CsvLoads:
    """CSV loader with tables for loaded ``records``, ``quarantine`` and raw ``short`` records.

    Each file is parsed using its own header. A record is quarantined if it has too many fields, or
    if the header has duplicate or missing columns. Records with too few fields are null-padded.
    """

    def __init__(self, lake: Lake, name: str = "csv") -> None:
        self._spark = lake.spark
        schemas = {
            "records": RAW_TRANSACTIONS_SCHEMA,
            "quarantine": ERROR_FIELDS,
            "short": ERROR_FIELDS,
        }
        self.records, self.quarantine, self.short = (
            PartitionedTable(
                lake,
                f"{name}_{table}",
                concat_schemas(_SOURCE_METADATA, schema),
                ["load"],
            )
            for table, schema in schemas.items()
        )

    def ingest(self, path: str, load: str) -> LoadCounts:
        """Ingest the file or directory at ``path``, overwriting the partitions for ``load``."""
        with scratch_tables(self._spark) as materialize:
            validated = materialize(
                _validate_records(materialize(scan_csv_records(self._spark, path)))
            )
            self.records.overwrite_partition(
                (load,), validated.where("NOT quarantined")
            )
            self.quarantine.overwrite_partition((load,), validated.where("quarantined"))
            self.short.overwrite_partition(
                (load,), validated.where(col("problem") == TOO_SHORT)
            )
            counts_by_error = dict(validated.groupBy("problem").count().collect())
        valid, too_short, too_long, bad_header = (
            counts_by_error.get(error, 0)
            for error in (None, TOO_SHORT, TOO_LONG, BAD_HEADER)
        )
        counts = LoadCounts(
            valid + too_short, too_short, too_long + bad_header, bad_header
        )
        log.log(
            logging.WARNING if too_short + too_long + bad_header else logging.INFO,
            "%s: %s",
            path,
            counts,
        )
        return counts

    def problems(self) -> DataFrame:
        """Return the malformed records from all loads."""
        return self.quarantine.read().unionByName(self.short.read())


def _validate_records(records: DataFrame) -> DataFrame:
    header, fields = col("header"), col("fields")
    column_indices = array(
        *(array_position(header, name).cast(INT) - 1 for name in rules.COLUMNS)
    )
    is_bad_header = (size(array_distinct(header)) < size(header)) | (
        array_min(column_indices) < 0
    )
    headers = (
        records.groupBy("file")
        .agg(
            F.min(struct("place", "record")).alias("first"), count("*").alias("records")
        )
        .withColumn("header", transform(split_fields(col("first.record")), strip))
        .select(
            "file",
            "records",
            "first.place",
            size(header),
            column_indices,
            is_bad_header,
        )
        .toDF("file", "records", "header_place", "header_fields", "places", "is_bad")
    )
    error_type = (
        when(col("is_bad"), BAD_HEADER)
        .when(size(fields) > col("header_fields"), TOO_LONG)
        .when(size(fields) < col("header_fields"), TOO_SHORT)
    )
    value_cols = [
        null_if_in(get(fields, col("places")[index]), rules.NULL_TOKENS).alias(name)
        for index, name in enumerate(rules.COLUMNS)
    ]
    return (
        lookup_join(records, Lookup.of(headers, ["file"], weight="records"))
        .where(col("place") > col("header_place"))
        .withColumn("fields", split_fields(col("record")))
        .select(
            "file",
            (col("place") - col("header_place")).alias("record_no"),
            error_type.alias("problem"),
            ifnull(error_type != TOO_SHORT, lit(False)).alias("quarantined"),
            "header_fields",
            size(fields).alias("record_fields"),
            when(error_type.isNotNull(), col("record")).alias("record_text"),
            *value_cols,
        )
    )
