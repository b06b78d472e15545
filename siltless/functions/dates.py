"""Expressions for parsing mixed-format dates and filtering by date."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, when

from siltless.functions.text import matches

# Supported formats: 2024-2-14, 20240214 and 2024-02-14T22:01:44. Year 0 is rejected.
DASHED_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
COMPACT_DATE_PATTERN = r"(?!0000)\d{8}"
DATETIME_PATTERN = DASHED_DATE_PATTERN + r"T(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a date, returning null for unsupported formats and invalid dates."""
    with_dashes = regexp_replace(text, "(....)(..)(..)", "$1-$2-$3")
    return (
        when(matches(text, f"{DASHED_DATE_PATTERN}|{DATETIME_PATTERN}"), text)
        .when(matches(text, COMPACT_DATE_PATTERN), with_dashes)
        .try_cast("date")
    )


def detect_date_format(text: Column) -> Column:
    """Return the format that ``parse_date`` recognizes in ``text``, or 'missing' or 'unparsed'."""
    return (
        when(text.isNull(), "missing")
        .when(parse_date(text).isNull(), "unparsed")
        .when(matches(text, DASHED_DATE_PATTERN), "dashed")
        .when(matches(text, COMPACT_DATE_PATTERN), "compact")
        .otherwise("with_time")
    )


def is_date_in(column: str, dates: Collection[date | None]) -> Column:
    """Check whether the date ``column`` is in ``dates``, where ``None`` matches null."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates if day) or "NULL"
    return expr(
        f"`{column}` IN ({date_literals}) OR ({None in dates} AND `{column}` IS NULL)"
    )
