"""Transaction jobs and reports over a directory of input tables.

Jobs write to a temporary lake and return the published data. To persist the results, call the
underlying job with your own ``Lake``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from siltless.operators import columns
from siltless.operators.skew import repartition_documents
from siltless.plans.transactions import (
    change_feed,
    csv_loads,
    current,
    daily,
    deliveries,
    files,
    intervals,
    layers,
    lineage,
    master,
    merchants,
    profile,
    quality,
    rollback,
    rules,
)
from siltless.runtime.limits import collect_bounded
from siltless.sources.csv import land_documents
from siltless.sources.inputs import read_input
from siltless.tables.lake import Lake


def _read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_transactions")


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "transaction_updates")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "transaction_files")


def _read_typed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.cast_columns(_read_export(spark, data_dir))


def _read_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.clean(_read_typed_export(spark, data_dir))


def _seed_current_transactions(
    lake: Lake, data_dir: str
) -> current.CurrentTransactions:
    transactions = current.CurrentTransactions(lake)
    transactions.seed(_read_export(lake.spark, data_dir))
    return transactions


# Master table


def landed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export as CSV and read it back as is, to show that the round trip is lossless."""
    lake = Lake.temporary(spark)
    master.land_export(lake, _read_export(spark, data_dir))
    return master.read_landed_export(lake)


def transactions_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job (land, clean, enrich) and return the published master table."""
    lake = Lake.temporary(spark)
    master.run_master_job(lake, _read_export(spark, data_dir))
    return lake.table(master.MASTER_TABLE)


def transactions_master_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export, then run a full refresh using the updates as the new export."""
    lake = Lake.temporary(spark)
    master.run_master_job(lake, _read_export(spark, data_dir))
    master.run_master_job(lake, _read_updates(spark, data_dir))
    return lake.table(master.MASTER_TABLE)


def master_column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job and return the column-level lineage it recorded."""
    lake = Lake.temporary(spark)
    master.run_master_job(lake, _read_export(spark, data_dir))
    lineage_df = lake.table(lineage.LINEAGE_TABLE)
    return lineage_df.select("run_id", *lineage_df.drop("run_id").columns)


def top_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchant-days by total amount."""
    return daily.top_days(daily.daily_aggregates(_read_clean_export(spark, data_dir)))


def top_days_from_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchant-days using the aggregates denormalized into the master rows."""
    return daily.get_top_master_days(_read_clean_export(spark, data_dir))


# Quality checks. Those that ignore the merchant skip its imputation, which affects no other column.


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean transactions per status, most frequent first."""
    return master.status_distribution(
        rules.validate(_read_typed_export(spark, data_dir))
    )


def null_amount_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean transactions with a null amount."""
    return master.count_null_amounts(
        rules.validate(_read_typed_export(spark, data_dir))
    )


def date_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows where ``paid_at`` precedes ``created_at``, after and before cleaning."""
    typed_df = _read_typed_export(spark, data_dir)
    return master.count_date_order_violations(rules.validate(typed_df), typed_df)


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input, output and discarded row counts of the cleaning step."""
    return quality.compute_cleaning_row_counts(_read_typed_export(spark, data_dir))


def cleaning_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes made by cleaning, per column and change type."""
    return quality.compute_cleaning_change_counts(_read_typed_export(spark, data_dir))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily counts and amounts of retained and dropped rows against the source."""
    typed_df = _read_typed_export(spark, data_dir)
    return quality.reconcile_with_source(typed_df, rules.validate(typed_df))


def transactions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export and return the quarantined rows with their rejection reasons."""
    lake = Lake.temporary(spark)
    return quality.load_with_quarantine(
        lake, _read_export(spark, data_dir), load="full_load"
    )


def transactions_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block the deliveries that fail the quality gate and return metrics for every delivery."""
    return deliveries.run_quality_gate(
        Lake.temporary(spark), _read_updates(spark, data_dir)
    )


def status_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each delivery's status distribution from earlier deliveries."""
    return deliveries.status_share_drift(_read_updates(spark, data_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's arrival lag and count its updates superseded by earlier deliveries."""
    return deliveries.delivery_lateness(_read_updates(spark, data_dir))


# Medallion layers


def transactions_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bronze layer, a typed but otherwise unmodified copy of the export."""
    return layers.publish_bronze(Lake.temporary(spark), _read_export(spark, data_dir))


def transactions_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bronze layer, then validate and impute it to publish the silver layer."""
    lake = Lake.temporary(spark)
    layers.publish_bronze(lake, _read_export(spark, data_dir))
    return layers.publish_silver(lake)


def transactions_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three layers and return the daily aggregates."""
    return layers.run_layers(Lake.temporary(spark), _read_export(spark, data_dir))


def layers_atomic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize four layers via SQL before a refresh, after an interrupted one and after a rerun."""
    lake = Lake.temporary(spark)
    next_export_df = _read_updates(spark, data_dir)

    def summarize_phase(phase: str) -> DataFrame:
        summary_df = layers.summarize_layers(lake)
        return summary_df.select(
            "layer", lit(phase).alias("phase"), *summary_df.columns[1:]
        )

    layers.refresh_layers(lake, _read_export(spark, data_dir))
    before_df = summarize_phase("before")
    layers.stage_layers(lake, next_export_df)
    interrupted_df = summarize_phase("stopped")
    layers.refresh_layers(lake, next_export_df)
    return before_df.union(interrupted_df).union(summarize_phase("after"))


def transactions_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean transactions partitioned by year, month and day of creation."""
    return layers.publish_by_day(
        Lake.temporary(spark), _read_clean_export(spark, data_dir)
    )


# Incremental loads


def union_common_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the export and the updates on their common columns."""
    return columns.union_common_columns(
        _read_export(spark, data_dir), _read_updates(spark, data_dir)
    )


def transactions_interval_load(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Load the deliveries from ``start_date`` to ``end_date`` into daily partitions."""
    loader = intervals.IntervalLoader(Lake.temporary(spark))
    loader.load(_read_updates(spark, data_dir), start_date, end_date)
    return loader.read()


def transactions_merge_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into the clean export, keeping the latest record for each id."""
    transactions = _seed_current_transactions(Lake.temporary(spark), data_dir)
    transactions.merge(_read_updates(spark, data_dir))
    return transactions.table.read()


def transactions_time_travel(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 4, 6)
) -> DataFrame:
    """Merge the deliveries day by day, then read the table snapshot at timestamp ``as_of``."""
    transactions = _seed_current_transactions(Lake.temporary(spark), data_dir)
    transactions.merge_daily(_read_updates(spark, data_dir))
    return transactions.table.read_as_of(as_of)


def transactions_version_expiry(
    spark: SparkSession, data_dir: str, keep: int = 3
) -> DataFrame:
    """Merge the deliveries day by day, retain only ``keep`` versions and summarize them."""
    transactions = _seed_current_transactions(Lake.temporary(spark), data_dir)
    transactions.merge_daily(_read_updates(spark, data_dir))
    transactions.table.expire(keep)
    return transactions.summarize_daily_versions()


def gold_daily_incremental(
    spark: SparkSession, data_dir: str, num_increments: int = 2
) -> DataFrame:
    """Aggregate the export, then refresh incrementally after each of ``num_increments`` merges."""
    lake = Lake.temporary(spark)
    transactions = _seed_current_transactions(lake, data_dir)
    gold = current.DailyGold(lake, transactions.table)
    gold.refresh()
    updates_df = _read_updates(spark, data_dir)
    for increment_df in intervals.split_by_range(
        updates_df, "batch_id", num_increments
    ).values():
        transactions.merge(increment_df)
        gold.refresh()
    return gold.read()


def transactions_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries day by day and publish a change feed of the daily inserts and updates."""
    lake = Lake.temporary(spark)
    transactions = _seed_current_transactions(lake, data_dir)
    transactions.merge_daily(_read_updates(spark, data_dir))
    feed = change_feed.ChangeFeed(lake, transactions.table)
    feed.publish()
    return feed.table.read().drop("version")


def delivery_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries, roll back those that fail the quality gate and return per-id outcomes."""
    lake = Lake.temporary(spark)
    updates_df = _read_updates(spark, data_dir)
    transactions = _seed_current_transactions(lake, data_dir)
    transactions.merge(updates_df)
    failed_df = (
        deliveries.compute_delivery_metrics(updates_df)
        .where("NOT passed")
        .select("batch_id")
    )
    rollback_job = rollback.Rollback(lake, transactions)
    rollback_job.withdraw(
        [batch_id for (batch_id,) in collect_bounded(failed_df)], updates_df
    )
    return rollback_job.outcomes()


def open_payment_aging(
    spark: SparkSession, data_dir: str, report_date: date = date(2024, 4, 11)
) -> DataFrame:
    """Upsert all deliveries and return an aging report of open payments per merchant."""
    transactions = _seed_current_transactions(Lake.temporary(spark), data_dir)
    transactions.upsert(_read_updates(spark, data_dir))
    return merchants.open_payment_aging(transactions.table.read(), report_date)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transaction status transitions caused by the deliveries."""
    return current.status_transitions(
        _read_export(spark, data_dir), _read_updates(spark, data_dir)
    )


# File ingestion


def transaction_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of all well-formed CSV files as string columns."""
    return files.load_files(Lake.temporary(spark), _files(spark, data_dir))


def csv_safe_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the files, ingest them with per-record validation and return the malformed records."""
    lake = Lake.temporary(spark)
    landing_dir = lake.path("landing", "files")
    loader = csv_loads.CsvLoads(lake)
    land_documents(
        repartition_documents(_files(spark, data_dir), "file_id"),
        "file_id",
        landing_dir,
    )
    loader.ingest(landing_dir, load="delivered")
    file_id = (
        regexp_extract("file", r"file_id=(-?\d+)/[^/]+$", 1)
        .cast("bigint")
        .alias("file_id")
    )
    record_no = col("record_no").cast("int")
    return loader.problems().select(file_id, record_no, *csv_loads.ERROR_FIELDS.names)


def transaction_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the structure of each CSV file and flag duplicate deliveries."""
    return files.audit_files(_files(spark, data_dir))


def transaction_files_schema_evolution(
    spark: SparkSession, data_dir: str, num_loads: int = 2
) -> DataFrame:
    """Append the files to one table in ``num_loads`` batches and describe the evolved schema."""
    table = files.EvolvingTable(Lake.temporary(spark))
    batches = intervals.split_by_range(_files(spark, data_dir), "file_id", num_loads)
    for first_id, batch_df in batches.items():
        table.append(f"from_{first_id}", batch_df)
    return table.describe()


# Raw export profiling


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and exact distinct count of each column."""
    return profile.summarize_columns(_read_export(spark, data_dir))


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in a single pass."""
    return profile.estimate_column_cardinality(_read_export(spark, data_dir))


def profile_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the uniqueness of the id and of the compound key."""
    return profile.check_key_uniqueness(_read_export(spark, data_dir))


def profile_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed ids and corrupted names."""
    return profile.count_pattern_violations(_read_export(spark, data_dir))


def profile_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names that map to more than one company id."""
    return profile.find_ambiguous_names(_read_export(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid amounts by kind and compute exact upper quantiles of valid amounts."""
    return profile.summarize_amounts(_read_export(spark, data_dir))


def profile_condition_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outlier amounts and null payment dates per raw status."""
    return profile.count_defects_by_status(_read_export(spark, data_dir))


def profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw status with its frequency and a validity flag."""
    return profile.profile_raw_statuses(_read_export(spark, data_dir))


def profile_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formats used in the two date columns."""
    return profile.date_spellings(_read_export(spark, data_dir))


def frequent_names_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find the names that appear in at least 0.5% of the named rows."""
    return profile.find_frequent_names(_read_export(spark, data_dir))


# Merchant reports


def company_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's monthly amounts by payment outcome, with a running collected total."""
    return merchants.build_monthly_statement(_read_clean_export(spark, data_dir))


def top_collected_days_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's top ten days by collected amount."""
    return daily.get_top_collected_days_per_name(_read_clean_export(spark, data_dir))


def payment_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment delay statistics per company."""
    return merchants.profile_payment_delays(_read_clean_export(spark, data_dir))


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate charges."""
    return merchants.find_duplicate_charges(_read_clean_export(spark, data_dir))


def amount_outliers_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that are valid but unusually large for their company."""
    return merchants.find_amount_outliers(_read_clean_export(spark, data_dir))


def profile_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of amounts, per company and overall."""
    return merchants.estimate_amount_quantiles(_read_clean_export(spark, data_dir))


def active_companies_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of daily, weekly and monthly active companies."""
    return merchants.estimate_active_companies(_read_clean_export(spark, data_dir))


def company_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into five segments by payment behaviour."""
    return merchants.segment_companies(_read_clean_export(spark, data_dir))
