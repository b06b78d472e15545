"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from siltless.runtime.storage import allocate_unique_path

SHARED_DIR_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_step_materializer: ContextVar[Materializer | None] = ContextVar(
    "step_store", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        temp_dir = allocate_unique_path(
            spark, tempfile.gettempdir(), prefix="siltless-"
        )
        temp_dir.remove_at_exit()
        shared_dir = temp_dir.path
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_temp_dir(spark: SparkSession) -> str:
    """Create a directory on shared storage that is deleted when the application exits."""
    temp_dir = allocate_unique_path(spark, get_shared_dir(spark), prefix="siltless-")
    temp_dir.remove_at_exit()
    return temp_dir.path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` and return a DataFrame backed by the stored result."""
    if materialize := _step_materializer.get():
        return materialize(df)
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def short_lived_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Delete this block's checkpoints on exit, so that a recurring step does not accumulate them."""
    with scratch_tables(spark) as materialize:
        token = _step_materializer.set(materialize)
        try:
            yield
        finally:
            _step_materializer.reset(token)


def write_temp_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet that remains readable until the application exits."""
    return _store(create_temp_dir(df.sparkSession), df)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as Parquet, readable until the block exits.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size stats.
    """
    scratch_dir = allocate_unique_path(spark, get_shared_dir(spark), prefix="siltless-")
    try:
        yield partial(_store, scratch_dir.path)
    finally:
        scratch_dir.remove()


def _store(base_dir: str, df: DataFrame) -> DataFrame:
    path = f"{base_dir}/{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
