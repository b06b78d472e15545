"""Company jobs and reports over a directory of input tables; jobs write to a temporary lake."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siltless.plans.companies import dimension, history, identity, lakehouse
from siltless.plans.transactions import rules
from siltless.sources.inputs import read_input
from siltless.tables.lake import Lake


def _read_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "companies")


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "company_changes")


def _read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_transactions")


def _load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.clean(rules.cast_columns(_read_export(spark, data_dir)))


def company_incremental_extract(
    spark: SparkSession, data_dir: str, cursor: datetime = datetime(2023, 7, 1)
) -> DataFrame:
    """Sync companies updated since ``cursor`` and return them with the next cursor value."""
    sync = dimension.CompanySync(Lake.temporary(spark))
    sync.set_cursor(cursor)
    return sync.sync(_read_companies(spark, data_dir))


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 company history, with a validity interval for each version."""
    versions = history.version_history(
        _read_companies(spark, data_dir), _read_changes(spark, data_dir)
    )
    return Lake.temporary(spark).publish("company_history", versions)


def company_change_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CDC events that indicate an earlier event is missing."""
    return history.change_gaps(
        _read_companies(spark, data_dir), _read_changes(spark, data_dir)
    )


def sector_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by point-in-time sector and territory."""
    return history.sector_revenue_as_of(
        _load_transactions(spark, data_dir),
        _read_companies(spark, data_dir),
        _read_changes(spark, data_dir),
    )


def merchant_pair_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each valid (name, company id) pair, most frequent first."""
    pair_counts = rules.count_merchant_pairs(_read_export(spark, data_dir))
    return pair_counts.orderBy(
        "freq", *rules.MERCHANT_COLUMNS, ascending=[False, True, True]
    )


def company_name_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name-to-id and id-to-name mappings used for imputation."""
    return identity.name_lookups(_read_export(spark, data_dir))


def company_master_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the merchants in transactions and the company master."""
    return identity.master_mismatches(
        _read_export(spark, data_dir), _read_companies(spark, data_dir)
    )


def merchant_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest fuzzy match for each export name missing from the company master."""
    return identity.name_suggestions(
        _read_export(spark, data_dir), _read_companies(spark, data_dir)
    )


def repair_from_company_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the company dimension and use it to impute merchants while cleaning the export."""
    companies = Lake.temporary(spark).publish(
        "dim_company", _read_companies(spark, data_dir)
    )
    return identity.repair_from_master(_read_export(spark, data_dir), companies)


def company_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve names and company ids into merchant entities, across renames and shared names."""
    return identity.identity_components(_read_export(spark, data_dir))


def company_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's ultimate parent and the total paid amount of its ownership group."""
    return identity.group_rollup(
        _read_companies(spark, data_dir), _load_transactions(spark, data_dir)
    )


def lakehouse_company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lakehouse pipeline on payment and company sources and publish the merchant summary."""
    return lakehouse.run_lakehouse(
        Lake.temporary(spark),
        _read_export(spark, data_dir),
        read_input(spark, data_dir, "transaction_updates"),
        _read_companies(spark, data_dir),
        _read_changes(spark, data_dir),
    )
