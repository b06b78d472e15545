"""Tests for incremental loads and their checkpointing."""

from datetime import date, datetime

import pytest

from siltless.plans.companies import lakehouse
from siltless.plans.companies.dimension import CompanySync, CurrentCompanies
from siltless.plans.transactions import current as current_module
from siltless.plans.transactions.change_feed import ChangeFeed, get_changes_between
from siltless.plans.transactions.current import CurrentTransactions, DailyGold
from siltless.plans.transactions.daily import daily_aggregates
from siltless.plans.transactions.intervals import IntervalLoader
from siltless.plans.transactions.rollback import Rollback, RollbackCounts
from siltless.sources.inputs import read_input
from siltless.tables.partitioned import PartitionedTable
from siltless.tables.versioned import MergeCounts, VersionedTable
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    list_data_files,
    frame,
    hex_id,
    count_scanned_rows,
    settings,
    run_sql_spec,
    stopped_at,
)


@pytest.fixture
def updates(spark, awkward_dir):
    return read_input(spark, awkward_dir, "transaction_updates")


def april(day):
    return date(2024, 4, day)


def test_interrupted_backfill_resumes_with_pending_days(lake, updates, awkward_dir):
    assert IntervalLoader(lake).load(updates, april(6), april(6)) == [april(6)]
    with stopped_at(PartitionedTable, "overwrite", after_calls=1):
        IntervalLoader(lake, days_per_job=2).load(updates, april(1), april(30))

    loader = IntervalLoader(lake)

    assert loader.load(updates, april(1), april(30)) == [april(7), april(9), april(15)]
    assert_same_rows(
        loader.read(), run_sql_spec(awkward_dir, "transactions_interval_load")
    )


def test_reload_overwrites_only_requested_partitions_including_empty_days(
    lake, updates
):
    loader = IntervalLoader(lake, "loaded")
    loader.load(updates, april(5), april(7))
    unaffected_files = list_data_files(lake.path("loaded", "load_date=2024-04-05"))

    loader.load(
        updates.where("received_at < '2024-04-07'"), april(6), april(7), reload=True
    )

    assert unaffected_files < list_data_files(lake.path("loaded"))
    assert {row.load_date for row in loader.read().collect()} == {april(5), april(6)}


def test_merges_out_of_order_batches_across_runs(spark, lake, updates, awkward_dir):
    CurrentTransactions(lake).seed(read_input(spark, awkward_dir, "raw_transactions"))

    for batch_filter in ("batch_id >= 30", "batch_id <= 30"):
        CurrentTransactions(lake).merge(updates.where(batch_filter))

    current = CurrentTransactions(lake)
    assert current.merge(updates) == MergeCounts(0, 0)
    assert_same_rows(
        current.table.read(), run_sql_spec(awkward_dir, "transactions_merge_by_id")
    )


def test_daily_aggregates_update_when_transaction_date_changes(spark, lake):
    def make_transaction(id_number, day):
        return {
            "id": hex_id(id_number),
            "name": "Alder",
            "amount": "2",
            "created_at": day,
        }

    def update_date(id_number, day, record_id):
        update = {**make_transaction(id_number, day), "record_id": record_id}
        current.merge(frame(spark, "transaction_updates", [update]))

    current = CurrentTransactions(lake)
    days = ["2024-04-01", "2024-04-02", None]
    current.seed(
        frame(
            spark, "raw_transactions", [make_transaction(*x) for x in enumerate(days)]
        )
    )
    gold = DailyGold(lake, current.table, "gold")
    gold.refresh()
    unaffected_files = list_data_files(lake.path("gold", "created_at=2024-04-01"))

    update_date(1, "2024-04-03", record_id=1)
    update_date(2, "2024-04-03", record_id=2)
    gold.refresh()

    assert unaffected_files < list_data_files(lake.path("gold"))
    assert_same_rows(
        gold.read(),
        [("Alder", april(1), 1, 2.0, 2.0, 0), ("Alder", april(3), 2, 4.0, 2.0, 0)],
    )

    update_date(0, None, record_id=3)
    current.table.expire(keep=1)
    gold.refresh()

    assert_same_rows(gold.read(), daily_aggregates(current.table.read()))


def test_sync_cursor_advances_only_after_successful_upsert(spark, lake):
    def make_company(key, name, day):
        return {
            "company_id": key,
            "name": name,
            "updated_at": day and datetime(2024, 4, day),
        }

    rows = [
        make_company("a", "Alder", 1),
        make_company("b", "Birch", 2),
        make_company("c", "Cedar", None),
    ]
    sync = CompanySync(lake)
    sync.sync(frame(spark, "companies", rows))
    updated_df = frame(spark, "companies", [*rows[:2], make_company("c", "Cherry", 3)])

    with stopped_at(VersionedTable, "upsert"):
        sync.sync(updated_df)
    assert sync.cursor() == datetime(2024, 4, 2)
    extracted_df = CompanySync(lake).sync(updated_df)

    assert_same_rows(extracted_df.select("name"), [("Birch",), ("Cherry",)])
    assert_same_rows(
        sync.table.read().select("name"), [("Alder",), ("Birch",), ("Cherry",)]
    )
    assert sync.cursor() == datetime(2024, 4, 3)


def test_lakehouse_rerun_recovers_from_failure_between_layers(spark, lake, awkward_dir):
    names = ("raw_transactions", "transaction_updates", "companies", "company_changes")
    sources = [read_input(spark, awkward_dir, name) for name in names]
    with stopped_at(CurrentCompanies, "apply"):
        lakehouse.run_lakehouse(lake, *sources)

    summary_df = lakehouse.run_lakehouse(lake, *sources)

    assert_same_rows(summary_df, run_sql_spec(awkward_dir, "lakehouse_company_summary"))
    assert_same_rows(lake.table("bronze_export"), sources[0])


def test_lakehouse_rerun_appends_to_bronze_and_rejects_different_export(
    spark, lake, awkward_dir
):
    names = ("raw_transactions", "transaction_updates", "companies", "company_changes")
    export, updates, companies, changes = (
        read_input(spark, awkward_dir, name) for name in names
    )

    for bound in ("< 30", ">= 30"):
        batch_df = updates.where(f"batch_id {bound}")
        cdc_df = changes.where(f"change_id {bound}")
        summary_df = lakehouse.run_lakehouse(lake, export, batch_df, companies, cdc_df)

    assert_same_rows(summary_df, run_sql_spec(awkward_dir, "lakehouse_company_summary"))
    assert_same_rows(lake.table("bronze_updates").select(*updates.columns), updates)
    assert_same_rows(lake.table("bronze_company_changes").drop("load"), changes)
    with pytest.raises(ValueError, match="started from other rows"):
        lakehouse.run_lakehouse(lake, export.limit(5), batch_df, companies, cdc_df)
    assert_same_rows(lake.table("bronze_export"), export)


def test_partially_loaded_day_picks_up_later_rows(spark, lake):
    rows = [
        {
            "record_id": hour,
            "id": hex_id(hour),
            "received_at": datetime(2024, 4, 2, hour),
        }
        for hour in (1, 20)
    ]
    IntervalLoader(lake).load(
        frame(spark, "transaction_updates", rows[:1]), april(1), april(3)
    )
    loader = IntervalLoader(lake)
    full_day_df = frame(spark, "transaction_updates", rows)

    assert loader.load(full_day_df, april(1), april(3)) == [april(2)]
    assert loader.load(full_day_df, april(1), april(3)) == []
    assert_same_rows(loader.read().select("record_id"), [(1,), (20,)])


def test_single_day_refresh_avoids_full_table_scan(spark, lake, monkeypatch):
    created_at_expr = "date_add(DATE '2024-01-01', int(id % 100)) AS created_at"
    seed_df = spark.range(40_000).selectExpr("string(id) AS id", created_at_expr)
    table = CurrentTransactions(lake).table
    scanned_row_counts = []
    with settings(spark, NO_BROADCAST_CONF):
        table.seed(seed_df)
        gold = DailyGold(lake, table)
        gold.refresh()
        table.merge(
            table.read().where("id = '7'").fillna({"record_id": 1, "amount": 2.0})
        )

        def aggregation_spy(transactions):
            scanned_row_counts.append(count_scanned_rows(transactions))
            return daily_aggregates(transactions)

        monkeypatch.setattr(current_module, "daily_aggregates", aggregation_spy)
        gold.refresh()
        assert count_scanned_rows(table.clusters_touched_since(0)) <= 2

    assert 400 <= sum(scanned_row_counts) < 2000
    assert (
        gold.read().where("amount_sum_by_name_day = 2").first().tx_count_by_name_day
        == 400
    )


@pytest.fixture
def deliveries(spark):
    """Return three batches. Batch 2 updates ids 1 and 2, inserts 3, and is superseded on 4."""
    changes = [
        (1, 1, 1, "11"),
        *((2, id_number, 5, "bad") for id_number in (1, 2, 3, 4)),
    ]
    changes += [(3, 1, 3, "13"), (3, 4, 7, "47")]
    rows = [
        {
            "record_id": record_id,
            "batch_id": batch_id,
            "received_at": datetime(2024, 4, batch_id),
            "id": hex_id(id_number),
            "updated_at": datetime(2024, 3, updated_day),
            "amount": amount,
        }
        for record_id, (batch_id, id_number, updated_day, amount) in enumerate(changes)
    ]
    return frame(spark, "transaction_updates", rows)


@pytest.fixture
def merged(spark, lake, deliveries):
    current = CurrentTransactions(lake)
    current.seed(frame(spark, "raw_transactions", [{"id": hex_id(2), "amount": "20"}]))
    current.merge_daily(deliveries)
    return current


def test_interrupted_rollback_completes_on_retry_and_survives_replay(
    lake, merged, deliveries
):
    with stopped_at(VersionedTable, "force"):
        Rollback(lake, merged).withdraw([2], deliveries)
    assert merged.table.published().count() == 4
    rollback = Rollback(lake, CurrentTransactions(lake))

    assert rollback.withdraw([2], deliveries) == RollbackCounts(restored=2, removed=1)
    assert rollback.withdraw([2], deliveries) == RollbackCounts()
    assert merged.merge(deliveries) == MergeCounts(0, 0)
    assert_same_rows(
        rollback.outcomes().selectExpr(
            "int(id)", "action", "withdrawn_record_id", "amount"
        ),
        [
            (1, "restored", 1, 13.0),
            (2, "restored", 2, 20.0),
            (3, "removed", 3, None),
            (4, "kept", None, 47.0),
        ],
    )
    assert rollback.withdraw([3], deliveries) == RollbackCounts(restored=1, removed=1)
    assert_same_rows(merged.table.published().select("amount"), [(11.0,), (20.0,)])


def test_change_feed_supports_version_ranges_and_publishes_idempotently(
    lake, merged, deliveries
):
    select_exprs = ("version_date", "change_type", "int(id)", "amount")
    feed = ChangeFeed(lake, merged.table)
    feed.publish()
    feed.publish(since=1)

    first_day_df = get_changes_between(merged.table, 0, 1)
    assert_same_rows(
        first_day_df.selectExpr(*select_exprs), [(april(1), "insert", 1, 11.0)]
    )
    assert_same_rows(
        feed.table.read()
        .where("version = 3 AND int(id) = 4")
        .selectExpr(*select_exprs),
        [(april(3), "update_before", 4, None), (april(3), "update_after", 4, 47.0)],
    )
    Rollback(lake, merged).withdraw([2], deliveries)
    feed.publish()
    assert_same_rows(feed.table.read(), get_changes_between(merged.table, 0))
    assert feed.table.read().where("change_type = 'delete'").first().id == hex_id(3)
