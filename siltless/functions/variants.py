"""Lenient casts for JSON values whose type varies between documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    schema_of_variant,
    substring,
    try_element_at,
    when,
)

from siltless.functions.text import matches

# The types Spark infers for a JSON string, an integer, and an integer that exceeds 64 bits.
_IDENTIFIER_TYPES = r"STRING|BIGINT|DECIMAL\((?:19|[23]\d),0\)"


def _string_or_null(value: Column) -> Column:
    """Return the value if it is a JSON string, else null. No other JSON type casts to binary."""
    return value.try_cast("binary").cast("string")


def as_identifier(value: Column) -> Column:
    """Cast a JSON string or integer to a string, returning null for any other type."""
    return when(
        matches(schema_of_variant(value), _IDENTIFIER_TYPES), value.try_cast("string")
    )


def as_integer(value: Column, data_type: str) -> Column:
    """Cast a number, quoted integer or boolean to ``data_type``, returning null on overflow.

    Numbers are truncated toward zero, and booleans become 1 or 0.
    """
    is_invalid_string = ~matches(_string_or_null(value), r"[+-]?\d+")
    return when(is_invalid_string, None).otherwise(value.try_cast(data_type))


def as_strict_integer(value: Column) -> Column:
    """Cast a JSON integer of at most 64 bits to bigint, returning null for anything else."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_boolean(value: Column) -> Column:
    """Cast a JSON boolean or number (true if nonzero) to boolean, returning null for strings."""
    return when(_string_or_null(value).isNull(), value.try_cast("boolean"))


def json_type(value: Column) -> Column:
    """Return the JSON type name: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    names = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "ARR": "array",
        "OBJ": "object",
    }
    name_by_prefix = create_map(
        *(lit(part) for entry in names.items() for part in entry)
    )
    prefix = substring(schema_of_variant(value), 1, 3)
    return coalesce(try_element_at(name_by_prefix, prefix), lit("number"))
