"""Tests for snapshot ingestion into the partitioned history table, including failure recovery."""

import json
import re
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from siltless import Lake
from siltless.plans.stations import history
from siltless.plans.stations.snapshots import extract_station_elements
from siltless.runtime import limits, storage
from siltless.sources.inputs import read_input
from siltless.tables import catalog
from siltless.tables.partitioned import UpsertCounts
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    frame,
    get_physical_plan,
    settings,
    run_sql_spec,
    stopped_at,
    as_tuples,
)

MIDNIGHT_EPOCH = 1704153600
LAST_REPORTED_EPOCH = MIDNIGHT_EPOCH - 1500


def make_station(station_id, bikes, docks, **fields):
    counts = {"num_bikes_available": bikes, "num_docks_available": docks}
    return {
        "station_id": station_id,
        **counts,
        "last_reported": LAST_REPORTED_EPOCH,
        **fields,
    }


def make_snapshot(snapshot_id, last_updated, *stations):
    payload = json.dumps({"last_updated": last_updated, "data": {"stations": stations}})
    return {
        "snapshot_id": snapshot_id,
        "feed_id": 1,
        "fetched_at": datetime.min,
        "payload": payload,
    }


SNAPSHOTS = [
    make_snapshot(
        1,
        MIDNIGHT_EPOCH - 1200,
        make_station(2, 5, 5, is_renting=1),
        make_station(
            "10",
            "7",
            0,
            num_bikes_disabled=-1,
            is_renting=300,
            is_charging=True,
            extra="x",
        ),
        make_station("3", -1, 4),
        make_station(None, 1, 4),
    ),
    make_snapshot(
        2,
        MIDNIGHT_EPOCH - 600,
        make_station("2", 6, 4, is_renting=1),
        make_station("2", 4, 6, is_renting=0),
        make_station("4", 1, 9, is_renting=2, last_reported=86400),
        make_station("5", 1, None),
    ),
    make_snapshot(3, MIDNIGHT_EPOCH, make_station("2", 4, 6, is_renting=0)),
]
HISTORY_COLUMNS = (
    "dt, station_id, num_bikes_available, num_bikes_disabled, is_renting, is_charging"
)
EXPECTED_HISTORY_ROWS = [
    ("2024-01-01", "4", 1, None, True, None, datetime(2024, 1, 1, 23, 50)),
    ("2024-01-01", "10", 7, -1, None, True, datetime(2024, 1, 1, 23, 40)),
    ("2024-01-01", "2", 4, None, False, None, datetime(2024, 1, 1, 23, 50)),
    ("2024-01-02", "2", 4, None, False, None, datetime(2024, 1, 2)),
]


def ingest(lake, rows, **options):
    """Run the ingestion job once, sharing only persisted state with earlier runs."""
    snapshots_df = frame(lake.spark, "station_snapshots", rows)
    return history.ingest(history.daily_history(lake), snapshots_df, **options)


def read_station_history(lake):
    return lake.spark.sql(
        f"SELECT {HISTORY_COLUMNS}, snapshot_ts FROM {lake.schema}.station_status"
    )


def get_first_partition_path(lake):
    return lake.path(history.HISTORY_TABLE, "dt=2024-01-01")


def simulate_interrupted_partition_swap(path):
    """Fail at the worst point: after deleting the old partition, before moving in the new one."""
    return stopped_at(
        storage, "move", before_stop=lambda: shutil.rmtree(path, ignore_errors=True)
    )


def test_ingest_writes_one_sorted_deduplicated_file_per_partition(lake):
    ingest(lake, SNAPSHOTS)

    assert_same_rows(read_station_history(lake), EXPECTED_HISTORY_ROWS)
    (file,) = list_data_files(get_first_partition_path(lake))
    assert pq.read_table(file)["station_id"].to_pylist() == ["4", "10", "2"]


def test_ingest_is_idempotent_and_order_independent(lake):
    for index in (2, 1, 0, 1):
        ingest(lake, [SNAPSHOTS[index]])

    assert_same_rows(read_station_history(lake), EXPECTED_HISTORY_ROWS)


def test_upsert_reports_and_rewrites_only_affected_partitions(lake):
    ingest(lake, SNAPSHOTS[::2])
    unaffected_files = list_data_files(
        lake.path(history.HISTORY_TABLE, "dt=2024-01-02")
    )

    report = ingest(lake, [SNAPSHOTS[1]])

    assert report.partitions == {("2024-01-01",): UpsertCounts(2, 3, 3)}
    assert list_data_files(lake.root) == unaffected_files | list_data_files(
        get_first_partition_path(lake)
    )


def test_invalid_snapshots_are_counted_or_raise_in_strict_mode(lake):
    invalid_rows = [
        make_snapshot(4, MIDNIGHT_EPOCH),
        {**make_snapshot(5, MIDNIGHT_EPOCH), "payload": "<html>"},
    ]

    with pytest.raises(history.RejectedSnapshotsError):
        ingest(lake, SNAPSHOTS + invalid_rows, strict=True)
    assert read_station_history(lake).isEmpty()

    assert ingest(lake, SNAPSHOTS + invalid_rows).refused == {
        "no_stations": 1,
        "unreadable": 1,
    }
    assert_same_rows(read_station_history(lake), EXPECTED_HISTORY_ROWS)


def test_corrupt_partition_fails_ingest_and_is_not_overwritten(spark, lake):
    ingest(lake, SNAPSHOTS[:1])
    (file,) = list_data_files(get_first_partition_path(lake))
    file.write_bytes(b"damaged on purpose")

    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            ingest(lake, SNAPSHOTS[1:])

    assert file.read_bytes() == b"damaged on purpose"


def test_retry_recovers_partition_after_interrupted_swap(lake):
    ingest(lake, SNAPSHOTS[:1])

    with simulate_interrupted_partition_swap(get_first_partition_path(lake)):
        ingest(lake, SNAPSHOTS[1:])
    ingest(lake, SNAPSHOTS[1:])

    assert_same_rows(read_station_history(lake), EXPECTED_HISTORY_ROWS)


def test_next_run_registers_partitions_missing_from_catalog(lake):
    with stopped_at(catalog, "add_partitions"):
        ingest(lake, SNAPSHOTS)

    ingest(lake, [])

    assert_same_rows(read_station_history(lake), EXPECTED_HISTORY_ROWS)


def test_new_catalog_discovers_existing_partitions(spark, lake):
    ingest(lake, SNAPSHOTS[:2])
    reopened_lake = Lake(spark, lake.root, f"{lake.schema}_again")

    ingest(reopened_lake, SNAPSHOTS[2:])

    assert_same_rows(read_station_history(reopened_lake), EXPECTED_HISTORY_ROWS)


def test_hourly_upsert_rewrites_only_affected_partitions(spark, lake, awkward_dir):
    snapshots_df = read_input(spark, awkward_dir, "station_snapshots")
    table = history.hourly_history(lake)
    history.ingest(table, snapshots_df.where("snapshot_id < 110"))
    first_hour_files = list_data_files(f"{table.path}/dt=2024-03-09/hr=22")

    history.ingest(table, snapshots_df.where("snapshot_id >= 105"))

    assert first_hour_files and first_hour_files < list_data_files(table.path)
    assert_same_rows(table.read(), run_sql_spec(awkward_dir, "station_history_hourly"))


def test_large_partition_is_written_by_multiple_tasks(spark, lake, sample_dir):
    archive_df = read_input(spark, sample_dir, "station_archive")
    table = history.daily_history(lake)

    with settings(spark, {limits.FILE_ROWS.setting: 500}):
        table.overwrite(archive_df)

    assert (
        max(pq.read_metadata(file).num_rows for file in list_data_files(table.path))
        < 600
    )
    assert_same_rows(table.read(), archive_df)


def test_compaction_of_empty_history_is_noop(lake):
    assert history.compact_history(history.daily_history(lake)).isEmpty()


def test_compaction_recovers_from_interruption_and_is_idempotent(
    spark, lake, awkward_dir
):
    archive_df = read_input(spark, awkward_dir, "station_archive")
    path = lake.path(history.HISTORY_TABLE)
    archive_df.repartition(3).write.parquet(path, partitionBy="dt")

    with simulate_interrupted_partition_swap(f"{path}/dt=2024-04-01"):
        history.daily_history(lake).compact()
    table = history.daily_history(lake)
    files = list_data_files(path)

    assert table.compact() == []
    assert list_data_files(path) == files
    assert len(files) == len(list(Path(path).glob("dt=*")))
    assert_same_rows(table.read(), archive_df)
    for file in files:
        keys = as_tuples(pq.read_table(file, columns=list(history.READING_KEY)))
        assert keys == sorted(keys)


@pytest.mark.parametrize("files, file_bytes", [(1, 2**27), (2, 2**12)])
def test_compaction_sorts_single_or_large_files_only_once(
    spark, lake, sample_dir, files, file_bytes
):
    archive_df = read_input(spark, sample_dir, "station_archive").where(
        "dt < '2024-03-27'"
    )
    path = lake.path(history.HISTORY_TABLE)
    archive_df.repartition(files).write.parquet(path, partitionBy="dt")

    with settings(spark, {limits.FILE_BYTES.setting: file_bytes}):
        assert len(history.daily_history(lake).compact()) == 2
        compacted_files = list_data_files(path)
        assert history.daily_history(lake).compact() == []

    assert list_data_files(path) == compacted_files
    assert_same_rows(lake.table(history.HISTORY_TABLE), archive_df)
    for file in compacted_files:
        keys = as_tuples(pq.read_table(file, columns=list(history.READING_KEY)))
        assert keys == sorted(keys)


def test_upsert_uses_single_shuffle_sort_and_write(
    spark, lake, sample_dir, monkeypatch
):
    archive_df = read_input(spark, sample_dir, "station_archive")
    table = history.daily_history(lake)
    table.overwrite(archive_df)
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        write_plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with settings(spark, {limits.FILE_ROWS.setting: 2000}):
        table.upsert(archive_df, history.READING_KEY, history.FETCH_ORDER.names)

    (plan,) = write_plans
    assert (
        len(re.findall(r"\bExchange\b", plan))
        == len(re.findall(r"\bSort\b", plan))
        == 1
    )
    assert_same_rows(table.read(), archive_df)


def test_accepts_valid_payloads_exceeding_fast_parser_limits(spark):
    oversized_fields = [
        '"number": ' + "7" * 1100,
        '"nested": ' + "[" * 1100 + "]" * 1100,
        '"' + "k" * 60_000 + '": 1',
        '"text": "' + "x" * 21_000_000 + '"',
    ]
    valid_json = make_snapshot(1, MIDNIGHT_EPOCH, make_station("2", 4, 6))["payload"]
    payloads = [
        valid_json.replace("{", f"{{{extra}, ", 1) for extra in oversized_fields
    ]
    payloads += [
        valid_json.replace('"station_id"', f'{extra}, "station_id"')
        for extra in oversized_fields
    ]
    # Deliberately malformed variants of an oversized payload.
    large = payloads[0]
    malformed = [
        large[:-1],
        f"{large} x",
        f"{large},{large}",
        large.replace('"2"', "'2'"),
    ]
    malformed += [
        large.replace(": 4", ": NaN"),
        large.replace("77,", "77,,"),
        large.replace("]", ""),
    ]
    rows = [
        {"snapshot_id": i, "payload": payload}
        for i, payload in enumerate(payloads + malformed)
    ]

    elements_df = extract_station_elements(frame(spark, "station_snapshots", rows))

    actual = sorted(
        as_tuples(elements_df.select("snapshot_id", "verdict", "num_bikes_available"))
    )
    assert [row[1:] for row in actual] == [("accepted", 4)] * 8 + [
        ("unreadable", None)
    ] * 7
