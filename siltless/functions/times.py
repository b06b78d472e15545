"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

``date_trunc``, ``unix_micros`` and ``timestamp_seconds`` all convert through the session time zone,
which shifts values and breaks around DST transitions. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    hour,
    lit,
    pmod,
    timestamp_add,
    to_date,
    when,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def valid_epoch_or_null(seconds: Column) -> Column:
    """Return ``seconds`` if within years 1 to 9999, else null. This rejects epoch milliseconds."""
    return when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside years 1 to 9999."""
    return timestamp_add("SECOND", valid_epoch_or_null(seconds), expr(_EPOCH))


def to_micros(ts: Column | str) -> Column:
    """Convert a timestamp to integer epoch microseconds."""
    ts = col(ts) if isinstance(ts, str) else ts
    return call_function("div", ts - expr(_EPOCH), expr("INTERVAL '0.000001' SECOND"))


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of ``to_micros``."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def floor_to(micros: Column, step: int) -> Column:
    """Round ``micros`` down to a multiple of ``step``, including for values before 1970."""
    return micros - pmod(micros, lit(step))


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add("HOUR", hour(ts), to_date(ts).cast("timestamp_ntz"))


def time_literal(moment: date) -> Column:
    """Build a TIMESTAMP_NTZ literal from a date (at midnight) or a naive datetime."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all other timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
