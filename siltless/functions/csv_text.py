"""Expressions for parsing CSV documents stored in a column.

``from_csv`` parses a single record against a fixed schema. Here each input file has its own header,
and the field count of each record also needs to be validated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# An opening quote is only recognized at the start of a field. Possessive quantifiers prevent a
# stack overflow on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?[^,\n]*+'
_RECORD_PATTERN = rf"(?=[^\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_records(content: Column) -> Column:
    """Split a CSV document into records, dropping the BOM and empty lines; CRLF becomes LF."""
    without_bom = when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2)))
    text = replace(without_bom.otherwise(content), lit("\r\n"), lit("\n"))
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquoted = transform(fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
