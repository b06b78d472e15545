"""Daily aggregates per merchant name, and the rankings derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    row_number,
    when,
)

from siltless.functions.numbers import sum_or_zero
from siltless.functions.text import pack_hex, unpack_hex
from siltless.operators.cleaning import drop_null_keys
from siltless.operators.joins import Lookup, lookup_join
from siltless.operators.ranking import top_per_key
from siltless.plans.transactions.rules import is_paid
from siltless.schemas import DATE, DOUBLE, LONG, TEXT, columns

NAME_DAY_KEY = ("name", "created_at")

DAILY_AGGREGATES_SCHEMA = columns(
    name=TEXT,
    created_at=DATE,
    tx_count_by_name_day=LONG,
    amount_sum_by_name_day=DOUBLE,
    amount_avg_by_name_day=DOUBLE,
    paid_count_by_name_day=LONG,
)


def daily_aggregates(transactions: DataFrame) -> DataFrame:
    """Compute the row count, amount sum and mean, and paid count per name and day.

    The sum and mean cover all statuses. Groups with null keys are included.
    """
    return transactions.groupBy(*NAME_DAY_KEY).agg(
        count("*").alias("tx_count_by_name_day"),
        sum_or_zero("amount").alias("amount_sum_by_name_day"),
        avg("amount").alias("amount_avg_by_name_day"),
        count_if(is_paid()).alias("paid_count_by_name_day"),
    )


def build_daily_lookup(transactions: DataFrame) -> Lookup:
    """Build a lookup of the daily aggregates, weighted by row count to detect skewed join keys."""
    return Lookup.of(
        daily_aggregates(transactions), NAME_DAY_KEY, weight="tx_count_by_name_day"
    )


def attach_group_aggregates(
    transactions: DataFrame, aggregates: Lookup | None = None
) -> DataFrame:
    """Join the daily aggregates to each transaction; a null name or day yields null aggregates."""
    aggregates = aggregates or build_daily_lookup(transactions)
    if aggregates.fits_broadcast(transactions.sparkSession):
        return lookup_join(transactions, aggregates)
    # Pack the hex ids: they dominate the row size, and shuffle compression cannot shrink them.
    id_columns = [
        name for name in ("id", "company_id") if (name, "string") in transactions.dtypes
    ]
    packed = transactions.withColumns(
        {name: pack_hex(col(name)) for name in id_columns}
    )
    joined = lookup_join(packed, aggregates)
    return joined.withColumns({name: unpack_hex(col(name)) for name in id_columns})


def _amount_desc(amount_column: str) -> Column:
    """Sort descending, rounded to cents so floating-point summation order cannot affect ranks."""
    return F.round(amount_column, 2).desc_nulls_last()


def _top_days_order() -> list[Column]:
    return [_amount_desc("amount_sum_by_name_day"), *map(asc_nulls_last, NAME_DAY_KEY)]


def add_day_rank(df: DataFrame) -> DataFrame:
    """Add a 1-based ``day_rank`` column to a small top-N result."""
    return df.withColumn(
        "day_rank", row_number().over(Window.orderBy(*_top_days_order()))
    )


def top_days(aggregates: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N (name, day) groups by total amount, in descending order."""
    return aggregates.orderBy(*_top_days_order()).limit(top_n)


def top_days_from_master(master: DataFrame, top_n: int = 10) -> DataFrame:
    """Apply ``top_days`` to the master table's aggregate columns, which are null for null keys."""
    aggregates = master.select(
        *NAME_DAY_KEY, "amount_sum_by_name_day", "paid_count_by_name_day"
    )
    return top_days(aggregates.distinct(), top_n)


def get_top_master_days(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Compute the ``top_days_from_master`` result without joining aggregates to every row."""
    has_keys = isnotnull("name") & isnotnull("created_at")
    measures = ("amount_sum_by_name_day", "paid_count_by_name_day")
    masked_measures = [
        when(has_keys, col(measure)).alias(measure) for measure in measures
    ]
    return top_days(
        daily_aggregates(transactions).select(*NAME_DAY_KEY, *masked_measures), top_n
    )


def get_top_collected_days_per_name(
    transactions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top N days per name by paid amount, breaking ties by earliest day."""
    paid_totals = (
        transactions.where(is_paid())
        .groupBy(*NAME_DAY_KEY)
        .agg(sum_or_zero("amount").alias("paid_amount"), count("*").alias("paid_count"))
    )
    order = [_amount_desc("paid_amount"), asc("created_at")]
    ranked = top_per_key(
        drop_null_keys(paid_totals, NAME_DAY_KEY), ["name"], order, top_n, "day_rank"
    )
    return ranked.select("name", "day_rank", "created_at", "paid_amount", "paid_count")
