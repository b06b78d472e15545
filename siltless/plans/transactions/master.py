"""The batch job that builds the master table from a raw export, and its data quality checks."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    zeroifnull,
)

from siltless.functions.times import utc_now
from siltless.operators.columns import conform_to_schema
from siltless.operators.skew import repartition_by_size
from siltless.plans.transactions import daily, lineage, rules
from siltless.plans.transactions.csv_loads import CsvLoads
from siltless.runtime.scratch import checkpoint, scratch_tables
from siltless.schemas import DATE, DOUBLE, INT, LONG, TEXT, columns
from siltless.sources.csv import land_raw_csv, scan_csv_strings
from siltless.tables.catalog import read_table, count_table_rows
from siltless.tables.lake import Lake

log = logging.getLogger(__name__)

MASTER_TABLE = "tbl_data"

CHECKS_SCHEMA = columns(
    check_name=TEXT, item=TEXT, created_at=DATE, day_rank=INT, amount_sum=DOUBLE, n=LONG
)


@dataclass(frozen=True)
class MasterRunResult:
    """Summary of a single master job run."""

    run_id: str
    rows_in: int
    rows_out: int
    top_days: list[Row]

    @property
    def rows_discarded(self) -> int:
        return self.rows_in - self.rows_out


def get_landing_dir(lake: Lake) -> str:
    return lake.path("landing", "transactions")


def land_export(lake: Lake, export: DataFrame) -> None:
    """Replace the landed CSV. An export that lacks a column is refused before that."""
    land_raw_csv(
        repartition_by_size(export.select(*rules.COLUMNS)), get_landing_dir(lake)
    )


def read_landed_export(lake: Lake) -> DataFrame:
    """Read the most recently landed export with all columns as strings."""
    return scan_csv_strings(lake.spark, get_landing_dir(lake))


def run_master_job(lake: Lake, export: DataFrame) -> MasterRunResult:
    """Land ``export`` as CSV, overwriting the previous load, and publish the master table from it.

    Every step overwrites its previous output, so an interrupted run can safely be rerun.
    """
    land_export(lake, export)
    return publish_master(lake)


def run_master_job_on_csv(lake: Lake, path: str) -> MasterRunResult:
    """Call ``run_master_job`` on a CSV file or directory that may contain malformed records.

    Records that cannot be parsed safely are quarantined and counted. Records under an invalid
    header fail the run instead, since a whole file would be missing from the table.
    """
    loads, load_id = CsvLoads(lake), "export"
    if loads.ingest(path, load_id).bad_header:
        raise ValueError(
            f"A header repeats a name or lacks a column; see {loads.quarantine.name}"
        )
    return run_master_job(lake, loads.records.read_partitions([(load_id,)]))


def publish_master(lake: Lake) -> MasterRunResult:
    """Clean the landed export, join the daily aggregates, publish the result and record lineage."""
    run_id = f"{utc_now():%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    with scratch_tables(lake.spark) as materialize:
        # Materialize to parse the CSV only once: imputation, aggregation and the write all read it.
        typed = materialize(
            rules.cast_columns(lineage.add_presence_markers(read_landed_export(lake)))
        )
        source = lineage.Dataset.count(get_landing_dir(lake), typed.select("present.*"))
        transactions = rules.clean(typed.drop("present"))
        aggregates = daily.build_daily_lookup(transactions)
        master = lake.publish(
            MASTER_TABLE, daily.attach_group_aggregates(transactions, aggregates)
        )
    target = lineage.Dataset.count(lake.qualified(MASTER_TABLE), master)
    lineage.record_lineage(lake, run_id, source, target)
    result = MasterRunResult(
        run_id,
        rows_in=source.rows,
        rows_out=count_table_rows(lake.spark, target.name),
        top_days=daily.top_days(aggregates.rows).collect(),
    )
    log.info(
        "%d rows in, %d out, %d discarded",
        result.rows_in,
        result.rows_out,
        result.rows_discarded,
    )
    for rank, day in enumerate(result.top_days, start=1):
        log.info("Largest day %d: %s", rank, day.asDict())
    return result


def status_distribution(master: DataFrame) -> DataFrame:
    """Count rows per status, most frequent first."""
    return (
        master.groupBy("status").agg(count("*").alias("n")).orderBy(desc("n"), "status")
    )


def count_null_amounts(master: DataFrame) -> DataFrame:
    """Return a single row with the null amount count and the total row count."""
    return master.agg(
        count_if(isnull("amount")).alias("null_amount_rows"),
        count("*").alias("total_rows"),
    )


def count_date_order_violations(
    master: DataFrame, typed_source: DataFrame
) -> DataFrame:
    """Return a single row counting payments dated before their creation in each input."""
    paid_before_created = col("paid_at") < col("created_at")
    checks = master.select(paid_before_created.alias("in_master")).unionByName(
        typed_source.select(paid_before_created.alias("in_source")),
        allowMissingColumns=True,
    )
    return checks.agg(
        count("in_master").alias("checked_rows"),
        count_if("in_master").alias("violations"),
        count_if("in_source").alias("source_violations"),
    )


def check_published_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Run the four standard data quality checks on a master table without modifying it.

    ``check_name`` identifies the rows: ten for ``top_day``, one per ``status``, and one each for
    ``null_amount`` and ``date_order``. A missing table or column raises immediately.
    """
    master = read_table(spark, table_name)
    top_days = daily.add_day_rank(daily.top_days_from_master(master))
    top_days = top_days.toDF("item", "created_at", "amount_sum", "n", "day_rank")
    error_conditions = {
        "null_amount": isnull("amount"),
        "date_order": expr("paid_at < created_at"),
    }
    error_counts = [
        count_if(is_invalid).alias(name)
        for name, is_invalid in error_conditions.items()
    ]
    status_counts = master.groupBy(col("status").alias("item")).agg(
        count("*").alias("n"), *error_counts
    )
    checks = {"top_day": top_days, "status": checkpoint(status_counts)}
    checks |= {
        name: checks["status"].agg(zeroifnull(F.sum(name)).alias("n"))
        for name in error_conditions
    }
    results = (df.withColumn("check_name", lit(name)) for name, df in checks.items())
    return reduce(
        DataFrame.union, (conform_to_schema(df, CHECKS_SCHEMA) for df in results)
    )
