"""Merchant reports built from cleaned transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    log1p,
    stddev_pop,
    trunc,
    when,
    zeroifnull,
)

from siltless.functions.numbers import sum_or_zero
from siltless.operators import clustering, quantiles, sketches
from siltless.operators.cleaning import drop_null_keys, filter_without_pushdown
from siltless.operators.joins import Lookup, lookup_join
from siltless.plans.transactions import rules
from siltless.runtime.scratch import checkpoint


def build_monthly_statement(transactions: DataFrame) -> DataFrame:
    """Sum amounts by status group per company and month, with a running total of paid amounts."""
    status_groups = {
        "paid_amount": [rules.PAID],
        "reversed_amount": rules.REVERSED_STATUSES,
        "unpaid_amount": rules.UNPAID_STATUSES,
        "unknown_amount": [rules.UNKNOWN_STATUS],
    }
    amount_sums = [
        sum_or_zero("amount", col("status").isin(*statuses)).alias(name)
        for name, statuses in status_groups.items()
    ]
    cumulative_window = Window.partitionBy("company_id").orderBy("month")
    return (
        drop_null_keys(transactions, ["company_id", "created_at"])
        .groupBy("company_id", trunc("created_at", "month").alias("month"))
        .agg(count("*").alias("tx_count"), *amount_sums)
        .withColumn("paid_to_date", F.sum("paid_amount").over(cumulative_window))
    )


def profile_payment_delays(transactions: DataFrame) -> DataFrame:
    """Compute each company's mean, exact quantiles and maximum of days from creation to payment."""
    delays = transactions.select(
        "company_id", datediff("paid_at", "created_at").alias("days")
    )
    days = col("days")
    return (
        quantiles.cumulative_distribution(
            drop_null_keys(delays, ["days"]), ["company_id"], "days"
        )
        .groupBy("company_id")
        .agg(
            F.sum("frequency").alias("payment_count"),
            sum_or_zero("frequency", days == 0).alias("same_day_count"),
            (F.sum(days * col("frequency")) / F.sum("frequency")).alias("mean_days"),
            quantiles.quantile("days", 0.5).alias("median_days"),
            quantiles.quantile("days", 0.9).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def find_duplicate_charges(transactions: DataFrame) -> DataFrame:
    """Find possible duplicate charges: multiple ids with the same merchant, amount and day."""
    # The second aggregation sorts by this key, which is fastest with the highest cardinality first.
    charge_key = ["amount", "created_at", "company_id", "name"]
    per_id = (
        drop_null_keys(transactions, charge_key)
        .groupBy(*charge_key, "id")
        .agg(count("*").alias("rows"), F.max(rules.is_paid()).alias("was_paid"))
    )
    measures = {
        "id_count": count("*"),
        "row_count": F.sum("rows"),
        "paid_id_count": count_if("was_paid"),
        "first_id": F.min("id"),
    }
    return (
        per_id.groupBy(*charge_key)
        .agg(*(expr.alias(name) for name, expr in measures.items()))
        .where(col("id_count") > 1)
        .select(*rules.MERCHANT_COLUMNS, "amount", "created_at", *measures)
    )


def open_payment_aging(transactions: DataFrame, report_date: date) -> DataFrame:
    """Sum pending and pre-authorized amounts per company and aging bucket (days since creation)."""
    open_statuses = {
        "pending_amount": "pending_payment",
        "pre_authorized_amount": "pre_authorized",
    }
    status = col("status")
    age = datediff(lit(report_date), "created_at")
    age_bucket = (
        when(age.isNull(), "undated")
        .when(age < 0, "future")
        .when(age <= 7, "0-7")
        .when(age <= 30, "8-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("over_90")
    )
    return (
        transactions.where(status.isin(*open_statuses.values()))
        .groupBy("company_id", age_bucket.alias("age_band"))
        .agg(
            count("*").alias("open_count"),
            count_if(isnull("amount")).alias("null_amount_count"),
            *(
                sum_or_zero("amount", status == open_status).alias(name)
                for name, open_status in open_statuses.items()
            ),
            sum_or_zero("amount").alias("open_amount"),
            F.max(age).alias("max_age_days"),
        )
    )


def find_amount_outliers(transactions: DataFrame) -> DataFrame:
    """Return transactions whose amount exceeds their company's exact 99th percentile."""
    df = transactions.select("id", "company_id", "amount", "status")
    df = drop_null_keys(df, ["company_id", "amount"])
    thresholds = (
        quantiles.cumulative_distribution(df, ["company_id"], "amount")
        .groupBy("company_id")
        .agg(
            quantiles.quantile("amount", 0.99).alias("company_p99"),
            F.sum("frequency").alias("company_rows"),
            F.max("amount").alias("largest"),
        )
        .where(col("largest") > col("company_p99"))
        .drop("largest")
    )
    joined = lookup_join(
        df, Lookup.of(thresholds, ["company_id"], weight="company_rows")
    )
    return filter_without_pushdown(joined, col("amount") > col("company_p99"))


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute median and upper amount quantiles per company and overall (null ``company_id``).

    Rows are pre-aggregated map-side into counts per amount. Amounts in cents have low cardinality,
    so the frequency table is small and the quantiles computed from it are exact.
    """
    with_amount = drop_null_keys(transactions, ["amount"])
    counts = quantiles.value_counts(with_amount, ["company_id"], "amount")
    overall_counts = checkpoint(
        counts.groupBy("amount").agg(F.sum("frequency").alias("frequency"))
    )
    combined_counts = counts.where(isnotnull("company_id")).unionByName(
        overall_counts, allowMissingColumns=True
    )
    probabilities = {"p50": 0.5, "p99": 0.99, "p999": 0.999}
    return (
        quantiles.accumulate_counts(combined_counts, ["company_id"], "amount")
        .groupBy("company_id")
        .agg(
            F.sum("frequency").alias("amount_count"),
            *(
                quantiles.quantile("amount", p).alias(name)
                for name, p in probabilities.items()
            ),
            F.max("amount").alias("max_amount"),
        )
    )


def estimate_active_companies(transactions: DataFrame) -> DataFrame:
    """Count daily transactions and estimate distinct companies over trailing 1, 7 and 30 days."""
    activity = drop_null_keys(transactions, ["company_id", "created_at"])
    estimates = sketches.trailing_distinct(
        activity, "created_at", "company_id", spans=[1, 7, 30]
    )
    return estimates.toDF(
        "created_at", "tx_count", "companies_1d", "companies_7d", "companies_30d"
    )


def segment_companies(transactions: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster companies by transaction amount, paid rate and payment delay, weighted equally."""
    features = {
        "log_amount": log1p("amount"),
        "paid_share": rules.is_paid().cast("int"),
        "mean_delay_days": datediff("paid_at", "created_at"),
    }
    means = [zeroifnull(avg(expr)).alias(name) for name, expr in features.items()]
    with_company = drop_null_keys(transactions, ["company_id"])
    companies = checkpoint(with_company.groupBy("company_id").agg(*means))
    stddevs = companies.agg(*(stddev_pop(name) for name in features)).first()
    epsilon = 10**-clustering.DECIMALS
    scaled_features = [
        col(name) / stddev if stddev and stddev > epsilon else lit(0.0)
        for name, stddev in zip(features, stddevs)
    ]
    return clustering.assign_clusters(
        companies, array(*scaled_features), num_clusters, "segment"
    )
