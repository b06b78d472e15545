"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    explode,
    from_json,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    shiftrightunsigned,
    transform,
    xxhash64,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def text_or_empty(text: str | Column) -> Column:
    """Return ``text`` as valid UTF-8, or an empty string if it is null."""
    return coalesce(make_valid_utf8(text), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    return text.rlike(f"[^{WHITESPACE_CHARS}]")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def normalized(numbers: Column) -> Column:
    """Divide each element of an array by the array's sum."""
    return let(
        total(numbers), lambda array_sum: transform(numbers, lambda x: x / array_sum)
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def deterministic_rand(*cols: Column | str) -> Column:
    """Hash ``cols`` to a pseudo-random number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns of the same name.

    The struct is wrapped in ``explode``. Spark cannot push filters on the new columns below a
    generator, so the struct is evaluated only once.
    """
    temp_col = f"fields_{uuid4().hex}"
    exploded = df.select("*", explode(array(struct_col)).alias(temp_col))
    field_names = exploded.schema[temp_col].dataType.names
    return exploded.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)
