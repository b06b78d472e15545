"""Data profiling of the raw export, used to justify the cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from siltless.functions.numbers import parse_number, sum_or_zero
from siltless.functions.text import matches
from siltless.operators import profiling, quantiles, sketches
from siltless.plans.transactions import rules

CANDIDATE_KEYS = {
    "id": ["id"],
    "compound": ["name", "company_id", "amount", "created_at"],
}


def _classify_amount(raw_amount: Column, parsed_amount: Column) -> Column:
    """Classify an amount as 'valid', 'null', 'outlier', 'negative' or 'unparsed'."""
    return (
        when(raw_amount.isNull(), "null")
        .when(parsed_amount >= rules.AMOUNT_LIMIT, "outlier")
        .when(parsed_amount < 0, "negative")
        .when(parsed_amount.isNotNull(), "valid")
        .when(matches(raw_amount, "(?i)[+-]?inf(?:inity)?"), "outlier")
        .otherwise("unparsed")
    )


def _with_amount_kind(raw_df: DataFrame) -> DataFrame:
    parsed_df = rules.normalize_text(raw_df).withColumn(
        "number", parse_number(col("amount"))
    )
    return parsed_df.withColumn("kind", _classify_amount(col("amount"), col("number")))


def summarize_columns(raw_df: DataFrame) -> DataFrame:
    """Return the null count and exact distinct count of each column."""
    return profiling.profile_columns(rules.normalize_text(raw_df))


def estimate_column_cardinality(raw_df: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column."""
    return sketches.approx_distinct_by_column(rules.normalize_text(raw_df))


def check_key_uniqueness(raw_df: DataFrame) -> DataFrame:
    """Check the uniqueness of the id and of the compound key (merchant, amount, date)."""
    return profiling.profile_key_uniqueness(
        rules.normalize_text(raw_df), CANDIDATE_KEYS
    )


def count_pattern_violations(raw_df: DataFrame) -> DataFrame:
    """Count malformed ids and corrupted names."""
    checks = {
        "id": rules.is_valid_id("id"),
        "company_id": rules.is_valid_id("company_id"),
        "name": ~col("name").contains(rules.CORRUPTION_MARKER),
    }
    return profiling.profile_patterns(rules.normalize_text(raw_df), checks)


def find_ambiguous_names(raw_df: DataFrame) -> DataFrame:
    """Return the names that map to more than one company id, valid or not."""
    ambiguous_df = profiling.profile_dependency(
        rules.normalize_text(raw_df),
        "name",
        "company_id",
        rules.is_valid_id("company_id"),
    )
    return ambiguous_df.toDF("name", "company_ids", "valid_company_ids", "row_count")


def summarize_amounts(raw_df: DataFrame) -> DataFrame:
    """Return one row with counts per amount kind and exact upper quantiles of valid amounts."""
    kind = col("kind")
    valid_amount = when(kind == "valid", col("number")).alias("amount")
    classified_df = _with_amount_kind(raw_df).select(kind, valid_amount)
    distribution_df = quantiles.cumulative_distribution(
        classified_df, ["kind"], "amount"
    )
    kinds = ("null", "outlier", "negative", "valid", "unparsed")
    return distribution_df.agg(
        *(
            sum_or_zero("frequency", kind == name).alias(f"{name}_rows")
            for name in kinds
        ),
        sum_or_zero("frequency", col("amount") == 0).alias("zero_rows"),
        quantiles.quantile("amount", 0.99).alias("p99"),
        quantiles.quantile("amount", 0.999).alias("p999"),
        F.max("amount").alias("max_amount"),
    )


def count_defects_by_status(raw_df: DataFrame) -> DataFrame:
    """Count outlier amounts and null payment dates per raw status."""
    defects = {
        "outlier_rows": col("kind") == "outlier",
        "null_paid_at_rows": isnull("paid_at"),
    }
    return profiling.profile_condition_by_group(
        _with_amount_kind(raw_df), "status", defects
    )


def profile_raw_statuses(raw_df: DataFrame) -> DataFrame:
    """Return each raw status with its frequency and a validity flag."""
    return profiling.profile_categories(
        rules.normalize_text(raw_df), "status", rules.VALID_STATUSES
    )


def date_spellings(raw_df: DataFrame) -> DataFrame:
    """Return the formats used in the two date columns and the date range of each format."""
    return profiling.profile_date_formats(
        rules.normalize_text(raw_df), rules.DATE_COLUMNS
    )


def find_frequent_names(raw_df: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return the names in at least ``min_support`` of the named rows, with approximate counts.

    The threshold is lowered by 10% so that an underestimated count cannot cause a false negative.
    """
    frequent_df = sketches.frequent_values(
        rules.normalize_text(raw_df), "name", 0.9 * min_support
    )
    return frequent_df.withColumnRenamed("filled_rows", "named_rows")
