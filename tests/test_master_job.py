"""Tests for the batch job that builds and publishes the master table from a CSV export."""

import re
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from siltless.plans.transactions import (
    daily,
    deliveries,
    layers,
    lineage,
    master,
    quality,
    rules,
)
from siltless.sources.csv import land_raw_csv, scan_csv_strings
from siltless.sources.inputs import read_input
from siltless.sources.parquet import sink_parquet_overwrite
from siltless.tables import catalog
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    frame,
    hex_id,
    stopped_at,
    as_tuples,
)

# Synthetic test data, including the corrupt values. {x} expands to x zero-padded to 40 digits.
EXPORT_CSV = """\
id, name ,company_id,amount,status,created_at,paid_at
{1},Alder,{a},10.50,paid,2020-03-01,2020-03-01
 {2} , Alder ,{a},20, paid ,20200301,2020-02-28
{3},Al0xFF,{a},inf,voided,2020-03-01T08:30:00,2020-03-02
{4},Alder,####,0,PAID,2020-03-01,2020-03-05
,Birch,{b},5,paid,2020-03-02,2020-03-02
{6},NULL,{b},1e9,refunded,2020-03-02,2020-03-03
{7},Birch,nan,-1,,2020-03-02,
{8},,,7,paid,2020-03-02,2020-03-02
{9},Alder,{a},99,paid,2020-02-30,2020-03-01
{10},Aldr,{a},12d,expired,2020-03-03,
{11}, NULL ,{a},3,paid,2020-03-03,2020-03-04
xyz,Alder,{a},8,paid,2020-03-01,2020-03-01
"""


def march(day):
    return date(2020, 3, day)


A, B = hex_id("a"), hex_id("b")
ALDER_DAY = (4, 30.5, 30.5 / 3, 2)
BIRCH_DAY = (2, 0.0, None, 0)
NO_DAY = (None,) * 4
EXPECTED_MASTER_ROWS = [
    (hex_id(1), "Alder", A, 10.5, "paid", march(1), march(1), *ALDER_DAY),
    (hex_id(2), "Alder", A, 20.0, "paid", march(1), None, *ALDER_DAY),
    (hex_id(3), "Alder", A, None, "voided", march(1), None, *ALDER_DAY),
    (hex_id(4), "Alder", A, 0.0, "unknown", march(1), march(5), *ALDER_DAY),
    (hex_id(6), "Birch", B, None, "refunded", march(2), march(3), *BIRCH_DAY),
    (hex_id(7), "Birch", B, None, "unknown", march(2), None, *BIRCH_DAY),
    (hex_id(8), None, None, 7.0, "paid", march(2), march(2), *NO_DAY),
    (hex_id(9), "Alder", A, 99.0, "paid", None, march(1), *NO_DAY),
    (hex_id(10), "Aldr", A, None, "expired", march(3), None, 1, 0.0, None, 0),
    (hex_id(11), "NULL", A, 3.0, "paid", march(3), march(4), 1, 3.0, 3.0, 1),
]


@pytest.fixture
def export(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        re.sub(r"\{(\w+)\}", lambda match: hex_id(match[1]), EXPORT_CSV), newline="\r\n"
    )
    return scan_csv_strings(spark, str(path))


def test_builds_master_table_from_dirty_export(lake, export):
    run = master.run_master_job(lake, export)

    assert_same_rows(
        lake.spark.sql(f"SELECT * FROM {lake.schema}.tbl_data"), EXPECTED_MASTER_ROWS
    )
    assert (run.rows_in, run.rows_out, run.rows_discarded) == (12, 10, 2)
    expected_top_days = [
        ("Alder", None, 1, 99.0, 99.0, 1),
        ("Alder", march(1), *ALDER_DAY),
    ]
    assert as_tuples(run.top_days[:2]) == expected_top_days
    (file,) = list_data_files(lake.path(master.MASTER_TABLE))
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_missing_or_incomplete_export_leaves_table_unchanged(
    spark, lake, export, tmp_path
):
    master.run_master_job(lake, export)

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        master.run_master_job(
            lake, scan_csv_strings(spark, str(tmp_path / "absent.csv"))
        )
    with pytest.raises(AnalysisException, match="amount"):
        master.run_master_job(lake, export.drop("amount"))

    assert_same_rows(lake.table(master.MASTER_TABLE), EXPECTED_MASTER_ROWS)


def test_rerun_recovers_from_interruption_before_publish(lake, export):
    master.run_master_job(lake, export.limit(1))
    with stopped_at(catalog, "replace_external_table"):
        master.run_master_job(lake, export)

    master.run_master_job(lake, export)

    assert_same_rows(lake.table(master.MASTER_TABLE), EXPECTED_MASTER_ROWS)


def test_landing_preserves_raw_values(spark, awkward_dir, tmp_path):
    export = read_input(spark, awkward_dir, "raw_transactions")

    land_raw_csv(export, str(tmp_path / "landed"))

    assert_same_rows(scan_csv_strings(spark, str(tmp_path / "landed")), export)


def test_csv_reader_fails_on_extra_fields_instead_of_truncating(spark, tmp_path):
    (tmp_path / "export.csv").write_text("id,amount,status\n1,1,000,paid\n")

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_csv_strings(spark, str(tmp_path)).select("amount").collect()


def test_failed_write_leaves_existing_rows_queryable(spark, lake):
    lake.publish("numbers", spark.range(3))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('x')) id"
    )

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        lake.publish("numbers", failing_df)

    assert lake.table("numbers").count() == 3


def test_running_query_keeps_snapshot_and_interrupted_table_swap_recovers(spark, lake):
    snapshot_rdd = lake.publish("numbers", spark.range(3)).rdd
    lake.publish("numbers", spark.range(5))
    assert snapshot_rdd.count() == 3

    with stopped_at(catalog, "replace_external_table", after_calls=1):
        lake.publish("numbers", spark.range(7))
    assert lake.table("numbers").count() == 5
    lake.stage("numbers", spark.range(9))

    assert lake.table("numbers").count() == 7
    assert lake.publish("numbers", spark.range(1).toDF("renamed")).columns == [
        "renamed"
    ]


def test_quality_checks_detect_corrupted_master_table(spark, lake, export):
    master.run_master_job(lake, export)
    typed_df = rules.cast_columns(export)
    published_df = lake.table(master.MASTER_TABLE)
    early_paid_at = expr(f"if(id = '{hex_id(1)}', DATE '2020-02-29', paid_at)")
    corrupted_df = published_df.where(col("id") != hex_id(2)).withColumn(
        "paid_at", early_paid_at
    )
    lake.publish("damaged", corrupted_df.replace("voided", None, "status"))

    checks = master.check_published_table(spark, lake.qualified("damaged"))

    count_checks = checks.where("check_name <> 'top_day'").select(
        "check_name", "item", "n"
    )
    status_counts = {"paid": 4, "unknown": 2, "refunded": 1, "expired": 1, None: 1}
    status_rows = [("status", *entry) for entry in status_counts.items()]
    assert_same_rows(
        count_checks, [*status_rows, ("null_amount", None, 4), ("date_order", None, 1)]
    )
    assert as_tuples(checks.where("day_rank = 1")) == [
        ("top_day", "Alder", march(1), 1, 30.5, 2)
    ]
    assert (
        master.count_date_order_violations(corrupted_df, typed_df).first().violations
        == 1
    )
    reconciliation = quality.reconcile_with_source(typed_df, corrupted_df).where(
        col("created_at") == march(1)
    )
    assert as_tuples(reconciliation) == [(march(1), 5, 3, 1, 3, 38.5, 10.5, 8.0)]


def test_table_check_raises_on_missing_table_or_column(spark, lake):
    lake.publish("incomplete", spark.range(1))

    for name, error in (
        ("absent", "TABLE_OR_VIEW_NOT_FOUND"),
        ("incomplete", "UNRESOLVED_COLUMN"),
    ):
        with pytest.raises(AnalysisException, match=error):
            master.check_published_table(spark, lake.qualified(name))


def test_csv_reader_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("id,name\n1,a\n")
    (tmp_path / "2.csv").write_text("name,id\nb,2\n")

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_csv_strings(spark, str(tmp_path)).collect()


def test_table_can_be_written_as_single_file(spark, tmp_path):
    sink_parquet_overwrite(
        spark.range(100, numPartitions=4), str(tmp_path / "one"), files=1
    )

    assert len(list_data_files(str(tmp_path))) == 1


def test_publish_does_not_drop_managed_table(spark, lake):
    lake.create_schema()
    spark.range(3).write.saveAsTable(lake.qualified("owned"))

    with pytest.raises(ValueError, match="not an external table"):
        lake.publish("owned", spark.range(1))

    assert lake.table("owned").count() == 3


def test_pipeline_resumes_from_last_published_layer(lake, export):
    with stopped_at(layers, "publish_silver"):
        layers.run_layers(lake, export)

    assert_same_rows(
        layers.publish_silver(lake), [row[:7] for row in EXPECTED_MASTER_ROWS]
    )
    assert layers.publish_gold(lake).agg(F.sum("tx_count_by_name_day")).first()[
        0
    ] == len(EXPECTED_MASTER_ROWS)


def test_overwriting_one_day_leaves_other_partitions_untouched(lake, export):
    clean_df = rules.clean(rules.cast_columns(export))
    layers.publish_by_day(lake, clean_df)
    files_before = list_data_files(lake.path(layers.PARTITIONED_TABLE))

    table = layers.publish_by_day(lake, clean_df.where(col("created_at") == march(2)))

    (replaced_file,) = files_before - list_data_files(
        lake.path(layers.PARTITIONED_TABLE)
    )
    assert replaced_file.parts[-4:-1] == ("year=2020", "month=03", "day=02")
    assert_same_rows(table.drop(*layers.DATE_PARTS), clean_df)
    assert table.where("month = 3 AND day = 1").count() == 4


def test_load_rerun_replaces_only_its_own_quarantined_rows(spark, lake, export):
    quality.load_with_quarantine(lake, export, "2020-03-04T06:00")
    quality.load_with_quarantine(lake, export, "second")

    quality.load_with_quarantine(
        lake, frame(spark, "raw_transactions", [{"id": " "}]), "second"
    )

    assert_same_rows(
        lake.table("transactions_quarantine").select("load", "id", "reason"),
        [
            ("2020-03-04T06:00", None, "missing_id"),
            ("2020-03-04T06:00", "xyz", "malformed_id"),
            ("second", " ", "malformed_id"),
        ],
    )


def test_quality_gate_routes_entire_deliveries_to_bronze_or_quarantine(
    spark, lake, awkward_dir
):
    updates = read_input(spark, awkward_dir, "transaction_updates")

    metrics = deliveries.run_quality_gate(lake, updates)

    passed = col("batch_id").isin(
        [row.batch_id for row in metrics.where("passed").collect()]
    )
    assert 0 < updates.where(passed).count() < updates.count()
    bronze = lake.table("deliveries_bronze")
    quarantine = lake.table("deliveries_quarantine")
    assert_same_rows(
        bronze.select(*updates.columns), rules.cast_columns(updates.where(passed))
    )
    assert_same_rows(quarantine.select(*updates.columns), updates.where(~passed))

    corrected_df = updates.where(passed).withColumn("batch_id", lit(0).cast("bigint"))
    deliveries.run_quality_gate(lake, corrected_df)

    assert (
        lake.table("deliveries_bronze").where("batch_id = 0").count()
        == corrected_df.count()
    )
    assert lake.table("deliveries_quarantine").where("batch_id = 0").isEmpty()


@pytest.mark.parametrize("source", rules.COLUMNS)
def test_declared_lineage_matches_columns_affected_by_source(spark, source):
    def build_master_by_label(rows):
        raw_df = spark.createDataFrame(pa.Table.from_pylist(rows))
        master_df = daily.attach_group_aggregates(
            rules.clean(rules.cast_columns(raw_df))
        )
        return {row.row: row.asDict() for row in master_df.collect()}

    days = ["2020-03-01", "2020-03-02"]
    base_row = dict(zip(rules.COLUMNS, [hex_id(1), "Alder", A, "1", "paid", *days]))
    overrides = dict(
        zip(
            rules.COLUMNS,
            ["bad", "Birch", B, "9", "voided", "2020-03-09", "2020-03-03"],
        )
    )
    rows = [
        {**base_row, "row": "changed", "amount": "5"},
        {**base_row, "row": "without name", "name": None},
        {**base_row, "row": "without company", "company_id": None},
    ]

    before = build_master_by_label(rows)
    after = build_master_by_label([{**rows[0], source: overrides[source]}, *rows[1:]])

    affected = {
        name
        for label in after
        for name, _ in after[label].items() - before[label].items()
    }
    declared = {
        target
        for target, sources in lineage.COLUMN_SOURCES.items()
        if source in sources
    }
    assert affected | {source} == declared


def test_lineage_records_value_counts_for_every_run(lake, export):
    first_run_id, second_run_id = (
        master.run_master_job(lake, export).run_id for _ in range(2)
    )

    lineage_df = lake.table(lineage.LINEAGE_TABLE)

    assert {row.target_column for row in lineage_df.collect()} == set(
        lake.table("tbl_data").columns
    )
    amount_lineage = lineage_df.where("target_column = 'amount'")
    assert_same_rows(
        amount_lineage.select("run_id", "source_values", "target_values"),
        [(first_run_id, 12, 6), (second_run_id, 12, 6)],
    )
