"""Tests that streaming output is independent of input order, batching, restarts and replays."""

import json
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from siltless import Lake
from siltless.functions.times import HOUR
from siltless.registry import QUERIES
from siltless.schemas import INPUT_SCHEMAS
from siltless.sources.inputs import read_input, stream_input
from siltless.streaming.companies import ChangeStream
from siltless.streaming.enrichment import EnrichmentStream, union_streams
from siltless.streaming.stations import (
    AVAILABILITY_FIELDS,
    EmptySessionStream,
    HistoryStream,
    LatestStatusStream,
    OccupancyStream,
)
from siltless.streaming.transactions import DriftAlerts, FileStream, MergeStream
from siltless.tables.versioned import MAX_CHANGE_DIRS
from tests.helpers import (
    NO_BROADCAST_CONF,
    Stopped,
    as_arrow,
    assert_same_rows,
    list_data_files,
    frame,
    hex_id,
    read_rows,
    count_scanned_rows,
    run_all,
    settings,
    run_sql_spec,
)

# Query name -> (job class, streaming source table, *initial tables).
JOBS = {
    "transaction_files_stream": (FileStream, "transaction_files"),
    "transactions_merge_stream": (
        MergeStream,
        "transaction_updates",
        "raw_transactions",
    ),
    "catalog_drift_stream": (DriftAlerts, "transaction_updates", "raw_transactions"),
    "company_changes_stream": (ChangeStream, "company_changes", "companies"),
    "station_history_stream": (HistoryStream, "station_snapshots"),
    "station_latest_status_stream": (LatestStatusStream, "station_snapshots"),
    "feed_occupancy_stream": (OccupancyStream, "station_snapshots"),
    "station_empty_sessions_stream": (EmptySessionStream, "station_snapshots"),
}


def write_landing_file(landing_dir, table_name, rows):
    table_dir = landing_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        as_arrow(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def count_invalid_input_rows(spark, query_name, data_dir):
    def count_spec_rows(spec_name, condition):
        return len(
            run_sql_spec(data_dir, spec_name, f"SELECT * FROM result WHERE {condition}")
        )

    if JOBS[query_name][1] == "station_snapshots":
        return count_spec_rows("snapshot_sizes", "verdict <> 'accepted'")
    if query_name == "transactions_merge_stream":
        return count_spec_rows("validated_records", "origin = 'update' AND id IS NULL")
    if query_name == "transaction_files_stream":
        audit_df = QUERIES["transaction_files_audit"](spark, data_dir)
        return audit_df.where("verdict != 'accepted'").count()
    return 0


def inject_failure_before_checkpoint(job):
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise Stopped

    job.apply = apply_and_fail
    return job


def run_with_restarts(spark, query_name, data_dir, landing_dir):
    """Process shuffled input over three runs, failing the second, and return the final job."""
    job_class, source_table, *initial_tables = JOBS[query_name]
    lake = Lake.temporary(spark)
    rows = read_rows(data_dir, source_table)
    Random(5).shuffle(rows)

    def create_job():
        return job_class(
            lake, *(read_input(spark, data_dir, name) for name in initial_tables)
        )

    def stream_batch(batch_index):
        write_landing_file(landing_dir, source_table, rows[batch_index::3])
        return stream_input(spark, str(landing_dir), source_table)

    create_job().catch_up(stream_batch(0))
    with pytest.raises(StreamingQueryException, match="Stopped"):
        inject_failure_before_checkpoint(create_job()).catch_up(stream_batch(1))
    final_job = create_job()
    final_job.catch_up(stream_batch(2))
    return final_job


@pytest.fixture(scope="module")
def restarted(spark, awkward_dir, tmp_path_factory):
    landing_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}
    with settings(spark, {MAX_CHANGE_DIRS.setting: 1}):
        return run_all(
            lambda name: run_with_restarts(
                spark, name, awkward_dir, landing_dirs[name]
            ),
            JOBS,
        )


@pytest.mark.parametrize("data_dir", ["awkward"], indirect=True)
@pytest.mark.parametrize(
    "name", [pytest.param(job, marks=pytest.mark.query(job)) for job in JOBS]
)
def test_out_of_order_batches_with_restarts_match_single_batch(
    spark, restarted, result, data_dir, name
):
    job = restarted[name].result()

    assert_same_rows(job.read(), result)
    assert sum(job.rejections().values()) == count_invalid_input_rows(
        spark, name, data_dir
    )


def test_rejected_files_are_quarantined(spark, lake, awkward_dir):
    job = FileStream(lake)

    job.catch_up(stream_input(spark, awkward_dir, "transaction_files"))

    audit_df = QUERIES["transaction_files_audit"](spark, awkward_dir).select(
        "file_id", "verdict"
    )
    rejected_df = job.refused.read().select(*audit_df.columns)
    assert_same_rows(rejected_df, audit_df.where("verdict != 'accepted'"))


def test_running_stream_appends_raw_input_to_bronze(spark, lake, awkward_dir, tmp_path):
    changes = read_rows(awkward_dir, "company_changes")
    job = ChangeStream(lake, read_input(spark, awkward_dir, "companies"))
    write_landing_file(tmp_path, "company_changes", changes[:100])

    query = job.start(
        stream_input(spark, str(tmp_path), "company_changes"), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert job.bronze.read().count() == 100
        write_landing_file(tmp_path, "company_changes", changes[100:])
        query.processAllAvailable()
    finally:
        query.stop()

    assert_same_rows(
        job.bronze.read().drop("batch"), as_arrow("company_changes", changes)
    )


def test_enrichment_matches_spec_when_sources_arrive_separately_and_out_of_order(
    spark, lake, awkward_dir, tmp_path
):
    change_logs = {
        name: read_rows(awkward_dir, name)
        for name in ("transaction_updates", "company_changes")
    }
    initial_dfs = [
        read_input(spark, awkward_dir, name)
        for name in ("raw_transactions", "companies")
    ]

    def stream_batch(*row_slices):
        for (name, rows), row_slice in zip(change_logs.items(), row_slices):
            write_landing_file(
                tmp_path, name, Random(5).sample(rows, len(rows))[row_slice]
            )
        return union_streams(
            *(stream_input(spark, str(tmp_path), name) for name in change_logs)
        )

    EnrichmentStream(lake, *initial_dfs).catch_up(
        stream_batch(slice(0, None, 2), slice(0))
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        failing_job = inject_failure_before_checkpoint(
            EnrichmentStream(lake, *initial_dfs)
        )
        failing_job.catch_up(stream_batch(slice(1, None, 2), slice(0, None, 2)))
    result_df = EnrichmentStream(lake, *initial_dfs).catch_up(
        stream_batch(slice(0), slice(1, None, 2))
    )

    assert_same_rows(result_df, run_sql_spec(awkward_dir, "enriched_updates"))


def test_daily_version_is_retained_after_thirty_micro_batches(spark, lake, tmp_path):
    def make_update(record_id):
        return {
            "record_id": record_id,
            "id": hex_id(1),
            "received_at": datetime(2024, 4, 1),
        }

    job = MergeStream(lake, frame(spark, "raw_transactions", []))
    job.transactions.merge_daily(frame(spark, "transaction_updates", [make_update(0)]))
    for record_id in range(1, 31):
        write_landing_file(tmp_path, "transaction_updates", [make_update(record_id)])
    reader = spark.readStream.schema(INPUT_SCHEMAS["transaction_updates"])
    stream_df = reader.option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/*.parquet")

    assert job.catch_up(stream_df).first().record_id == 30

    table = job.transactions.table
    assert table.read_as_of(datetime(2024, 4, 2)).first().record_id == 0
    assert len(table.versions()) == 32
    assert len(table.versions()[-1].changes) <= MAX_CHANGE_DIRS.default


def test_micro_batch_leaves_no_files_in_shared_checkpoint_dir(spark, lake, awkward_dir):
    def list_checkpoint_files():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))

    job = FileStream(lake)
    files_before = list_checkpoint_files()

    job.catch_up(stream_input(spark, awkward_dir, "transaction_files"))

    assert list_checkpoint_files() <= files_before


def test_duplicate_readings_skip_old_partition_writes_but_supersede_earlier_corrections(
    spark, lake
):
    job = OccupancyStream(lake)
    batch_ids = iter(range(9))

    def apply_and_get_bikes_sum(snapshot_id, stale_bikes):
        """Apply a snapshot and return the earliest hour's bike total.

        One station is live, while the other is stale and may repeat the previous day's reading.
        """
        readings = [("live", 1, 90_000 + snapshot_id), ("silent", stale_bikes, 5)]
        stations = [
            {
                "station_id": station_id,
                "last_reported": ts,
                **dict.fromkeys(AVAILABILITY_FIELDS.names, count),
            }
            for station_id, count, ts in readings
        ]
        payload = json.dumps({"last_updated": 90_100, "data": {"stations": stations}})
        row = {"snapshot_id": snapshot_id, "feed_id": 1, "payload": payload}
        job.apply(frame(spark, "station_snapshots", [row]), next(batch_ids))
        return job.read().orderBy("hour_start").first().bikes_sum

    assert apply_and_get_bikes_sum(10, 4) == 4
    old_partition_files = list_data_files(f"{job.readings.path}/hour=0")
    assert apply_and_get_bikes_sum(30, 4) == 4
    assert list_data_files(f"{job.readings.path}/hour=0") == old_partition_files
    assert job.table.changed_since(1).count() == 1

    assert apply_and_get_bikes_sum(50, None) == 4
    assert apply_and_get_bikes_sum(20, 9) == 4
    assert apply_and_get_bikes_sum(40, 7) == 7
    assert old_partition_files < list_data_files(f"{job.readings.path}/hour=0")


def test_nearby_session_lookup_avoids_full_table_scan(spark, lake):
    job = EmptySessionStream(lake)
    time_exprs = [f"id * {HOUR} AS {name}" for name in ("start", "end")]
    history_df = spark.range(20_000).selectExpr(
        "'7' station_id", *time_exprs, "1L weight", "true is_live"
    )

    with settings(spark, NO_BROADCAST_CONF):
        job.table.upsert(
            history_df.where(f"start % {2 * HOUR} = 0").selectExpr("*", "0L AS batch")
        )
        job.table.expire(keep=1)
        job.table.upsert(
            history_df.where(f"start % {2 * HOUR} > 0").selectExpr("*", "1L AS batch")
        )
        nearby_df = job.sessions_near(19_998 * HOUR, 19_999 * HOUR)

        assert count_scanned_rows(nearby_df) < 1500
        assert nearby_df.count() == 2
