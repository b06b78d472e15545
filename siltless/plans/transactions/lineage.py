"""Column-level lineage of the master table, recorded for each job run."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, inline, lit, struct, when
from pyspark.sql.types import ArrayType

from siltless.functions.times import time_literal, utc_now
from siltless.plans.transactions import rules
from siltless.schemas import LONG, TEXT, columns
from siltless.tables.lake import Lake
from siltless.tables.partitioned import PartitionedTable

LINEAGE_TABLE = "column_lineage"

_GROUP_KEY_SOURCES = {"name": "group", "company_id": "group", "created_at": "group"}

# Maps each target column to its source columns and their roles: a 'value' is cleaned or
# aggregated; a 'repair' source imputes missing values; a 'condition' can nullify or filter out
# the value; 'group' columns determine the grouping key.
COLUMN_SOURCES = {
    "id": {"id": "value"},
    "name": {"name": "value", "company_id": "repair"},
    "company_id": {"company_id": "value", "name": "repair"},
    "amount": {"amount": "value"},
    "status": {"status": "value"},
    "created_at": {"created_at": "value"},
    "paid_at": {"paid_at": "value", "status": "condition", "created_at": "condition"},
    "tx_count_by_name_day": {"id": "condition", **_GROUP_KEY_SOURCES},
    "amount_sum_by_name_day": {
        "amount": "value",
        "id": "condition",
        **_GROUP_KEY_SOURCES,
    },
    "amount_avg_by_name_day": {
        "amount": "value",
        "id": "condition",
        **_GROUP_KEY_SOURCES,
    },
    "paid_count_by_name_day": {
        "status": "value",
        "id": "condition",
        **_GROUP_KEY_SOURCES,
    },
}

_EDGE_SCHEMA = columns(
    target_column=TEXT,
    source_column=TEXT,
    role=TEXT,
    source_values=LONG,
    target_values=LONG,
)


@dataclass(frozen=True)
class Dataset:
    """A run's source or target: its name, row count and per-column non-null counts (``values``)."""

    name: str
    rows: int
    values: Mapping[str, int]

    @classmethod
    def count(cls, name: str, df: DataFrame) -> Dataset:
        row_count, *non_null_counts = df.agg(
            F.count("*"), *map(F.count, df.columns)
        ).first()
        return cls(name, row_count, dict(zip(df.columns, non_null_counts)))


def add_presence_markers(raw: DataFrame) -> DataFrame:
    """Add a ``present`` struct whose fields are null where the raw text is null or a null token."""
    flags = [
        when(~col(name).isin(*rules.NULL_TOKENS), True).alias(name)
        for name in rules.COLUMNS
    ]
    return raw.withColumn("present", struct(*flags))


def record_lineage(lake: Lake, run_id: str, source: Dataset, target: Dataset) -> None:
    """Add a run of the master job to the lineage table.

    Each run has one row per target and source column pair, with the non-null counts of both.
    Earlier runs are retained so that a drop in a column's completeness can be detected.
    """
    edges = [
        dict(
            zip(
                _EDGE_SCHEMA.names,
                (
                    target_column,
                    source_column,
                    role,
                    source.values[source_column],
                    target.values[target_column],
                ),
            )
        )
        for target_column, source_roles in COLUMN_SOURCES.items()
        for source_column, role in source_roles.items()
    ]
    run_lineage = lake.spark.range(1, numPartitions=1).select(
        lit(run_id).alias("run_id"),
        time_literal(utc_now()).alias("recorded_at"),
        lit(source.name).alias("source_dataset"),
        lit(target.name).alias("target_dataset"),
        inline(from_json(lit(json.dumps(edges)), ArrayType(_EDGE_SCHEMA))),
    )
    table = PartitionedTable(lake, LINEAGE_TABLE, run_lineage.schema, by=["run_id"])
    table.overwrite_partition((run_id,), run_lineage)
