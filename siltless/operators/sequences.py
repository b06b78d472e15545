"""Skew-aware lag, lead and running aggregates that split hot keys across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    count,
    greatest,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from siltless.operators.skew import has_hot_key
from siltless.runtime import limits
from siltless.runtime.scratch import checkpoint


@dataclass(frozen=True)
class Sequences:
    """Window operations partitioned by ``keys`` and sorted by ``order``, which must have no ties.

    Without skew, each operation is a plain window over the key. If there is a hot key, the rows are
    range-partitioned first. Operations then run per slice (one key's rows in one range), and one
    summary row per slice propagates values across range boundaries. Both paths give the same result.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool
    # Whether the frame is already partitioned by range id, so later operations can skip the shuffle.
    placed: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Sequences:
        """Wrap ``df`` and check for skew. This adds a scan, so checkpoint expensive inputs first."""
        is_skewed = has_hot_key(df, keys)
        if is_skewed:
            partitioned_df = df.repartitionByRange(
                limits.get_shuffle_partitions(df.sparkSession), *keys, *order
            )
            df = checkpoint(partitioned_df.withColumn("_range", spark_partition_id()))
        return cls(df, tuple(keys), tuple(order), is_skewed)

    @property
    def rows(self) -> DataFrame:
        """The result DataFrame, including all added columns."""
        return self.frame.drop("_range")

    def where(self, condition: Column) -> Sequences:
        """Filter rows; subsequent window operations see only the remaining rows."""
        return replace(self, frame=self.frame.where(condition))

    def previous(self, name: str, value: Column | str) -> Sequences:
        """Add ``value`` from the previous row (lag); null for each key's first row."""
        return self._neighbour(name, value, lag, max_by)

    def following(self, name: str, value: Column | str) -> Sequences:
        """Add ``value`` from the next row (lead); null for each key's last row."""
        return self._neighbour(name, value, lead, min_by)

    def running_total(self, name: str, value: Column | str) -> Sequences:
        """Add the cumulative sum of ``value`` through the current row, ignoring nulls."""
        running_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_sum = F.sum(value).over(running_window)
        if not self.sliced:
            return self._with(name, local_sum)
        preceding_sum = F.sum("_summary").over(
            self._across.rowsBetween(Window.unboundedPreceding, -1)
        )
        running_sum = coalesce(local_sum + zeroifnull("_carry"), "_carry")
        return self._carry(F.sum(value), preceding_sum)._with(name, running_sum)

    def running_max(self, name: str, value: Column | str) -> Sequences:
        """Add the maximum non-null ``value`` through the current row, for as-of lookups."""
        running_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_max = F.max(value).over(running_window)
        if not self.sliced:
            return self._with(name, local_max)
        preceding_max = F.max("_summary").over(
            self._across.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._carry(F.max(value), preceding_max)._with(
            name, greatest(local_max, "_carry")
        )

    def total(self, name: str, value: Column | str) -> Sequences:
        """Add the per-key sum of ``value``, ignoring nulls."""
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        local_sum = F.sum(value).over(self._within.rowsBetween(*unbounded_frame))
        if not self.sliced:
            return self._with(name, local_sum)
        key_window = self._across.rowsBetween(*unbounded_frame)
        key_sum = when(
            count("*").over(key_window) > 1, F.sum("_summary").over(key_window)
        )
        return self._carry(F.sum(value), key_sum)._with(
            name, coalesce("_carry", local_sum)
        )

    @property
    def _within(self) -> WindowSpec:
        partition_cols = (*self.keys, "_range") if self.sliced else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_range")

    def _neighbour(
        self,
        name: str,
        value: Column | str,
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> Sequences:
        if not self.sliced:
            return self._with(name, offset_fn(value).over(self._within))
        # Wrap in an array to distinguish a null value from a missing adjacent row.
        wrapped = array(value)
        boundary_value = boundary_agg(wrapped, struct(*self.order))
        with_carry = self._carry(
            boundary_value, offset_fn("_summary").over(self._across)
        )
        return with_carry._with(
            name, coalesce(offset_fn(wrapped).over(self._within), "_carry")[0]
        )

    def _carry(self, summary_expr: Column, carry_expr: Column) -> Sequences:
        """Aggregate each slice, evaluate ``carry_expr`` across slices and join it as ``_carry``.

        Only keys that span a range boundary have a non-null carry, so at most two rows per range
        are broadcast.
        """
        slice_id = struct(*self.keys, "_range").alias("_slice")
        carry_df = (
            self.frame.groupBy(*self.keys, "_range")
            .agg(summary_expr.alias("_summary"))
            .select(slice_id, carry_expr.alias("_carry"))
            .where(isnotnull("_carry"))
        )
        df = self.frame
        if not self.placed:
            df = df.repartitionById(
                limits.get_shuffle_partitions(df.sparkSession), "_range"
            )
        joined_df = df.select("*", slice_id).join(broadcast(carry_df), "_slice", "left")
        return replace(self, frame=joined_df.drop("_slice"), placed=True)

    def _with(self, name: str, value: Column) -> Sequences:
        return replace(self, frame=self.frame.withColumn(name, value).drop("_carry"))
