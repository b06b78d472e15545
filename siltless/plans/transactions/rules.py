"""Cleaning and validation rules for transactions.

The steps are text normalization, type casting, validation and merchant imputation, in that order.
Columns other than the seven transaction columns pass through every step unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from siltless.functions.text import is_hex
from siltless.operators import cleaning, repair
from siltless.operators.joins import Lookup
from siltless.schemas import RAW_TRANSACTIONS_SCHEMA

# Strings that represent null in the export.
NULL_TOKENS = ("", "NULL", "null", "NaN", "nan")

# Length of transaction and company ids, in case-insensitive hex digits.
ID_DIGITS = 40

# Corrupted bytes appear in the export as strings containing this marker.
CORRUPTION_MARKER = "0x"

# Valid amounts are in the range [0, AMOUNT_LIMIT).
AMOUNT_LIMIT = 1e9

# The eight valid statuses, grouped by payment outcome, and the fallback for any other value.
PAID = "paid"
REVERSED_STATUSES = ("refunded", "partially_refunded", "charged_back")
UNPAID_STATUSES = ("voided", "pending_payment", "expired", "pre_authorized")
VALID_STATUSES = (PAID, *REVERSED_STATUSES, *UNPAID_STATUSES)
UNKNOWN_STATUS = "unknown"

COLUMNS = tuple(RAW_TRANSACTIONS_SCHEMA.names)
TEXT_COLUMNS = ("id", "name", "company_id", "status")
DATE_COLUMNS = ("created_at", "paid_at")
MERCHANT_COLUMNS = ("name", "company_id")


def is_valid_id(text: Column | str) -> Column:
    """Return whether ``text`` is a well-formed id; false for null."""
    return is_hex(col(text) if isinstance(text, str) else text, ID_DIGITS)


def is_paid() -> Column:
    return col("status") == PAID


def normalize_text(raw_df: DataFrame) -> DataFrame:
    """Convert null tokens to null, then trim the text columns; a padded ' NULL ' stays a string."""
    stripped_df = cleaning.strip_whitespace(raw_df, TEXT_COLUMNS, NULL_TOKENS)
    return cleaning.nullify_tokens(stripped_df, ["amount", *DATE_COLUMNS], NULL_TOKENS)


def cast_columns(raw_df: DataFrame) -> DataFrame:
    """Cast amounts and dates without validating or dropping rows. Unparseable values become null."""
    return (
        normalize_text(raw_df)
        .transform(cleaning.parse_numbers, ["amount"])
        .transform(cleaning.parse_dates, DATE_COLUMNS)
    )


def validate_merchant(df: DataFrame) -> DataFrame:
    """Set malformed company ids and corrupted names to null."""
    df = cleaning.nullify_unless(df, ["company_id"], is_valid_id)
    return cleaning.nullify_if_contains(df, "name", CORRUPTION_MARKER)


def validate_values(typed_df: DataFrame) -> DataFrame:
    """Apply the merchant, status, amount and payment date rules without dropping rows."""
    return (
        validate_merchant(typed_df)
        .transform(
            cleaning.normalize_category, "status", VALID_STATUSES, UNKNOWN_STATUS
        )
        .transform(cleaning.sanitize_number, "amount", 0, AMOUNT_LIMIT)
        .transform(cleaning.nullify_for_category, "paid_at", "status", UNPAID_STATUSES)
        .transform(cleaning.nullify_if_before, "paid_at", "created_at")
    )


def validate(typed_df: DataFrame) -> DataFrame:
    """Validate rows without imputing merchants. Only rows with an invalid id are dropped."""
    return validate_values(
        cleaning.filter_without_pushdown(typed_df, is_valid_id("id"))
    )


def count_merchant_pairs(raw_df: DataFrame) -> DataFrame:
    """Count each valid (name, company id) pair, including rows with an invalid transaction id."""
    return repair.pair_frequencies(
        validate_merchant(normalize_text(raw_df)), *MERCHANT_COLUMNS
    )


def build_merchant_lookup(
    typed_df: DataFrame, scope_cols: Sequence[str] = ()
) -> Lookup:
    """Map each name to its most frequent company id, and vice versa, per ``scope_cols`` group."""
    return repair.fit_repair_lookup(
        validate_merchant(typed_df), *MERCHANT_COLUMNS, scope_cols
    )


def clean(typed_df: DataFrame, merchant_lookup: Lookup | None = None) -> DataFrame:
    """Validate rows and impute merchants. By default, the lookup is built from ``typed_df``."""
    merchant_lookup = merchant_lookup or build_merchant_lookup(typed_df)
    return repair.impute_from_lookup(
        validate(typed_df), merchant_lookup, *MERCHANT_COLUMNS
    )


def clean_by_scope(typed_df: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Clean each ``scope_cols`` group independently, imputing only from its own rows."""
    return clean(typed_df, build_merchant_lookup(typed_df, scope_cols))
