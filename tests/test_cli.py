"""End-to-end CLI tests, from input files to output tables."""

import json

import pyarrow.parquet as pq
import pytest

from siltless import Lake, cli
from siltless.plans.transactions.master import run_master_job
from siltless.sources.inputs import read_input
from tests.helpers import assert_same_rows, hex_id


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, conf: spark)


def run(lake, *args):
    cli.main([*map(str, args), "--lake", lake.root, "--schema", lake.schema])


def land_snapshot(landing_dir, snapshot_id, bikes):
    counts = {"num_bikes_available": bikes, "num_docks_available": 1}
    station = {"station_id": 7, **counts, "last_reported": 5}
    path = landing_dir / "feed_id=3" / f"{snapshot_id}.json"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        json.dumps(
            {"last_updated": snapshot_id, "data": {"stations": [station]}}, indent=2
        )
    )


def test_loads_transactions_from_csv(lake, tmp_path):
    header = "name,id,company_id,amount,status,created_at,paid_at"
    (tmp_path / "export.csv").write_text(
        f'{header}\n"Alder,\n""North""",{hex_id(1)},,2.5,paid,,\n'
    )

    run(lake, "transactions", tmp_path / "export.csv")

    assert_same_rows(
        lake.table("tbl_data").select("name", "amount"), [('Alder,\n"North"', 2.5)]
    )


def test_quarantines_record_with_extra_fields_and_fails_on_invalid_header(
    lake, tmp_path, caplog
):
    export_path = tmp_path / "export.csv"
    header = "id,name,company_id,amount,status,created_at,paid_at"
    long_record = f"{hex_id(2)},Alder,,1,000,paid,,"
    export_path.write_text(f"{header}\n{hex_id(1)},Alder,,5\n{long_record}\n")
    run(lake, "transactions", export_path)
    assert_same_rows(
        lake.table("csv_quarantine").select("record_text"), [(long_record,)]
    )
    assert "loaded=1, short=1, quarantined=1" in caplog.text

    export_path.write_text(f"id,name\n{hex_id(3)},Birch\n")
    with pytest.raises(ValueError, match="lacks a column"):
        run(lake, "transactions", export_path)

    assert_same_rows(lake.table("tbl_data").select("amount"), [(5.0,)])


def test_check_master_validates_published_data_from_new_catalog(
    spark, lake, awkward_dir, capsys
):
    run_master_job(lake, read_input(spark, awkward_dir, "raw_transactions"))

    run(Lake(spark, lake.root, f"{lake.schema}_later"), "check-master")

    assert "check_name=date_order n=0" in capsys.readouterr().out


@pytest.mark.parametrize("name", ["2024-04-01_09-50", "latest"])
def test_rejects_snapshot_file_not_named_by_id(lake, tmp_path, name):
    land_snapshot(tmp_path / "landed", name, bikes=1)

    with pytest.raises(Exception, match=f"{name}.json is not"):
        run(lake, "stations", tmp_path / "landed")


def test_ingests_station_json_in_batch_and_streaming_modes(lake, tmp_path, capsys):
    landing_dir = tmp_path / "landed"
    land_snapshot(landing_dir, 9, bikes=1)
    run(lake, "stations", landing_dir, "--strict")
    assert_same_rows(lake.table("station_status").select("num_bikes_available"), [(1,)])

    land_snapshot(landing_dir, 10, bikes=2)
    run(lake, "follow-stations", landing_dir, "--once")
    run(lake, "compact-stations")

    assert_same_rows(lake.table("station_status").select("num_bikes_available"), [(2,)])
    assert "Compacted 0 days" in capsys.readouterr().out
    run(lake, "unused")
    (superseded_path,) = capsys.readouterr().out.split()
    assert pq.read_table(superseded_path)["num_bikes_available"].to_pylist() == [1]


def test_lists_queries_and_writes_report_to_output_dir(awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    cli.main(
        ["query", "profile_patterns", awkward_dir, "--output", str(tmp_path / "report")]
    )

    assert "profile_patterns: " in capsys.readouterr().out
    assert pq.read_table(tmp_path / "report").num_rows == 3
