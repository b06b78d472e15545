"""Strict number parsing and sums that default to zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from siltless.functions.text import matches

NUMBER_LITERAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; infinite on overflow, null if invalid.

    A plain cast would also accept padding, ``12d``, hexadecimal floats and ``Infinity``.
    """
    return when(matches(text, NUMBER_LITERAL), text.try_cast("double"))


def finite(number: Column) -> Column:
    """Replace infinities and NaN with null."""
    return when(F.abs(number) < float("inf"), number)


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null values in rows matching ``where``, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))
