"""Text expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    expr,
    isnotnull,
    lit,
    lower,
    octet_length,
    substr,
    substring,
    unhex,
    when,
)

# Code points with the Unicode White_Space property. Spark's built-in trim only removes spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The first byte of a packed value is a tag that identifies the payload encoding.
_VERBATIM, _PACKED = b"\x01", b"\x00"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITESPACE))


def is_unpadded(column: str) -> Column:
    """Check that the first and last bytes are visible ASCII, to skip the much slower ``strip``."""
    last_byte = f"substring(CAST(`{column}` AS BINARY), -1)"
    return expr(
        f"`{column}` >= '!' AND `{column}` < '~' AND {last_byte} BETWEEN X'21' AND X'7E'"
    )


def is_hex(text: Column, n_digits: int) -> Column:
    """Check whether ``text`` is exactly ``n_digits`` hex digits of either case; false for null."""
    return (octet_length(text) == n_digits) & isnotnull(unhex(text))


def null_if_in(text: Column, null_values: Sequence[str]) -> Column:
    """Replace ``text`` with null if it exactly matches one of ``null_values``."""
    return when(~text.isin(*null_values), text)


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def pack_hex(text: Column) -> Column:
    """Encode any string as binary for ``unpack_hex``; lowercase hex packs two digits per byte."""
    decoded = unhex(text)
    return when(lower(F.hex(decoded)) == text, concat(lit(_PACKED), decoded)).otherwise(
        concat(lit(_VERBATIM), text.cast("binary"))
    )


def unpack_hex(packed: Column) -> Column:
    """Decode the output of ``pack_hex`` back to the exact original string."""
    tag = substring(packed, 1, 1)
    payload = substr(packed, lit(2))
    return when(tag == lit(_PACKED), lower(F.hex(payload))).otherwise(
        payload.cast("string")
    )
