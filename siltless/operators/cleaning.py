"""Row-level cleaning transformations that never shuffle or raise on malformed values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, when

from siltless.functions import variants
from siltless.functions.dates import parse_date
from siltless.functions.numbers import finite, parse_number
from siltless.functions.text import is_unpadded, null_if_in, strip
from siltless.functions.times import from_epoch


def _transform_columns(
    df: DataFrame, columns: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns({name: func(col(name)) for name in columns})


def nullify_tokens(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str]
) -> DataFrame:
    """Replace the missing-value placeholders in ``tokens`` with null."""
    return _transform_columns(df, columns, lambda text: null_if_in(text, tokens))


def strip_whitespace(
    df: DataFrame, columns: Sequence[str], null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Trim Unicode whitespace. Values that match ``null_tokens`` before trimming become null."""

    def strip_column(name: str) -> Column:
        text = col(name)
        is_null_token = text.isin(list(null_tokens))
        return (
            when(is_null_token, None)
            .when(is_unpadded(name), text)
            .otherwise(strip(text))
        )

    return df.withColumns({name: strip_column(name) for name in columns})


def nullify_unless(
    df: DataFrame, columns: Sequence[str], is_valid: Callable[[Column], Column]
) -> DataFrame:
    """Nullify values that fail a predicate such as ``text.is_hex`` or ``text.matches``."""
    return _transform_columns(df, columns, lambda value: when(is_valid(value), value))


def nullify_if_contains(df: DataFrame, column: str, substring: str) -> DataFrame:
    """Nullify values that contain ``substring`` (case-sensitive)."""
    return nullify_unless(df, [column], lambda text: ~text.contains(substring))


def normalize_category(
    df: DataFrame, column: str, allowed: Sequence[str], fallback: str
) -> DataFrame:
    """Replace nulls and values with no exact match in ``allowed`` with ``fallback``."""
    return _transform_columns(
        df, [column], lambda text: when(text.isin(*allowed), text).otherwise(fallback)
    )


def parse_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse strings as doubles; unparseable and non-finite values become null."""
    return _transform_columns(
        _transform_columns(df, columns, parse_number), columns, finite
    )


def sanitize_number(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Nullify numbers outside ``[low, high)`` without dropping their rows."""
    return nullify_unless(
        df, [column], lambda number: (number >= low) & (number < high)
    )


def parse_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse dash-separated, compact and timestamp strings as dates; other values become null."""
    return _transform_columns(df, columns, parse_date)


def nullify_for_category(
    df: DataFrame, column: str, by: str, values: Sequence[str]
) -> DataFrame:
    """Nullify ``column`` in rows where column ``by`` is in ``values``."""
    return df.withColumn(
        column, when(col(by).isin(*values), None).otherwise(col(column))
    )


def nullify_if_before(df: DataFrame, column: str, start: str) -> DataFrame:
    """Nullify ``column`` where it is strictly before ``start``; keep it where ``start`` is null."""
    return _transform_columns(
        df, [column], lambda value: when(value < col(start), None).otherwise(value)
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for conditions on columns that are expensive to compute.

    Spark pushes a filter below earlier projections by inlining their expressions, so every value
    would be parsed twice. Exploding a null or single-element array filters rows without that.
    """
    return df.withColumn("_kept", explode(when(condition, expr("array(1)")))).drop(
        "_kept"
    )


def drop_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null after cleaning."""
    return filter_without_pushdown(
        df, expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
    )


def cast_lenient(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast variant columns to 'string' or an integer type; failed casts become null."""

    def cast_variant(value: Column, data_type: str) -> Column:
        if data_type == "string":
            return variants.as_identifier(value)
        return variants.as_integer(value, data_type)

    return df.withColumns(
        {name: cast_variant(col(name), data_type) for name, data_type in types.items()}
    )


def int_flags_to_boolean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert variant flags encoded as 8-bit integers to booleans: 0 is false, nonzero is true."""
    return _transform_columns(
        df, columns, lambda value: variants.as_integer(value, "tinyint") != 0
    )


def optional_flags_to_boolean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert variant flags encoded as booleans or numbers to boolean columns."""
    return _transform_columns(df, columns, variants.as_boolean)


def epoch_to_timestamp(df: DataFrame, column: str) -> DataFrame:
    """Convert epoch seconds to a timezone-naive UTC timestamp."""
    return _transform_columns(df, [column], from_epoch)
