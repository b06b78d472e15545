"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from siltless.plans.specs import build_spec_sql
from siltless.runtime import limits
from siltless.schemas import INPUT_SCHEMAS

# Thresholds low enough that a few hundred rows exercise the code paths for large, skewed data.
LARGE_SCALE_CONF = {
    limits.BROADCAST_BYTES.setting: 0,
    limits.HOT_KEY_ROWS.setting: 5,
    limits.FILE_ROWS.setting: 60,
}

# Plan joins as if neither side can be broadcast, and write small pages to exercise page skipping.
NO_BROADCAST_CONF = {
    limits.BROADCAST_BYTES.setting: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
    "parquet.page.row.count.limit": 100,
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def hex_id(suffix) -> str:
    return str(suffix).rjust(40, "0")


def as_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def frame(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling omitted columns with null."""
    return spark.createDataFrame(as_arrow(table_name, rows), INPUT_SCHEMAS[table_name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(as_arrow(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def run_sql_spec(
    data_dir: str, name: str, select: str = "SELECT * FROM result"
) -> pa.Table:
    """Run the named SQL specification, optionally applying ``select`` to its result."""
    return run_sql(data_dir, f"WITH result AS ({build_spec_sql(name)}) {select}")


def as_tuples(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, in any order and within a float tolerance."""

    def sort_key(row: tuple):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted(as_tuples(actual), key=sort_key)
    expected = sorted(as_tuples(expected), key=sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def run_all(func, names) -> dict[str, Future]:
    """Run ``func`` to completion for each name, concurrently since tiny Spark jobs mostly wait."""
    with ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(func, name) for name in names}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows read by its Parquet scans. Requires AQE to be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    parquet_scans = [scan for scan in scans if "parquet" in scan.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


@contextmanager
def settings(spark, overrides: dict):
    original_conf = spark.conf.getAll
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in overrides:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


@contextmanager
def stopped_at(target, func_name: str, after_calls: int = 0, before_stop=lambda: None):
    """Patch ``func_name`` to raise ``Stopped`` after ``after_calls`` calls, and assert it does."""
    original, calls = getattr(target, func_name), []

    def inject_failure(*args, **kwargs):
        calls.append(args)
        if len(calls) <= after_calls:
            return original(*args, **kwargs)
        before_stop()
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(target, func_name, inject_failure)
        yield
