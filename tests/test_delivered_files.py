"""Tests for CSV file ingestion, using Python's csv module as the reference parser."""

import csv
import io
from datetime import datetime
from random import Random

import pytest

from siltless.functions.text import WHITESPACE
from siltless.plans.transactions import files, rules
from siltless.plans.transactions.csv_loads import CsvLoads, LoadCounts
from siltless.sources.csv import scan_csv_records
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    frame,
    read_rows,
    run_sql_spec,
    as_tuples,
    write_tables,
)


def split(content):
    text = (
        (content or "")
        .removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        .replace("\r\n", "\n")
    )
    header, *records = [row for row in csv.reader(io.StringIO(text)) if row] or [[]]
    return [name.strip(WHITESPACE) for name in header], records


def verdict(header, records):
    problems = {
        "empty": not header,
        "repeated_column": len(set(header)) < len(header),
        "missing_column": not set(rules.COLUMNS) <= set(header),
        "long_record": any(len(record) > len(header) for record in records),
    }
    return next((name for name, detected in problems.items() if detected), "accepted")


def read_accepted_files(data_dir):
    """Yield (file_id, header, records) per accepted file. Records are dicts that omit null tokens."""
    for file in read_rows(data_dir, "transaction_files"):
        header, records = split(file["content"])
        if verdict(header, records) == "accepted":
            record_dicts = [
                {
                    name: text
                    for name, text in zip(header, record)
                    if text not in rules.NULL_TOKENS
                }
                for record in records
            ]
            yield file["file_id"], header, record_dicts


@pytest.mark.query("transaction_files_load")
def test_load_returns_records_from_well_formed_files(result, data_dir):
    expected = [
        (file_id, record_no, *map(record.get, rules.COLUMNS))
        for file_id, _, records in read_accepted_files(data_dir)
        for record_no, record in enumerate(records, start=1)
    ]

    assert_same_rows(result, expected)


@pytest.mark.query("transaction_files_audit")
def test_audit_validates_every_file_and_detects_duplicates(result, data_dir):
    expected, first_id_by_content = [], {}
    for file in sorted(
        read_rows(data_dir, "transaction_files"), key=lambda file: file["file_id"]
    ):
        header, records = split(file["content"])
        short_count = sum(len(record) < len(header) for record in records)
        long_count = sum(len(record) > len(header) for record in records)
        duplicate_of = first_id_by_content.get(file["content"]) if header else None
        first_id_by_content.setdefault(file["content"], file["file_id"])
        counts = (len(records), short_count, long_count)
        expected.append(
            (file["file_id"], verdict(header, records), *counts, duplicate_of)
        )

    assert_same_rows(result, expected)


@pytest.mark.query("transaction_files_schema_evolution")
def test_schema_evolution_adds_columns_from_all_accepted_files(result, data_dir):
    accepted_files = list(read_accepted_files(data_dir))
    records = [
        record for _, _, file_records in accepted_files for record in file_records
    ]
    expected = []
    for name in {name for _, header, _ in accepted_files for name in header}:
        file_ids = [file_id for file_id, header, _ in accepted_files if name in header]
        non_null_count = sum(name in record for record in records)
        expected.append(
            (
                name,
                min(file_ids),
                len(file_ids),
                non_null_count,
                len(records) - non_null_count,
            )
        )

    assert_same_rows(result, expected)


def make_single_file_df(spark, file_id, content):
    row = {
        "file_id": file_id,
        "file_name": "a.csv",
        "arrived_at": datetime.min,
        "content": content,
    }
    return frame(spark, "transaction_files", [row])


def test_adding_column_does_not_rewrite_existing_files(spark, lake):
    header = ",".join(rules.COLUMNS)
    table = files.EvolvingTable(lake, "landed")
    table.append("first", make_single_file_df(spark, 1, f"{header}\na"))
    files_before = list_data_files(lake.path("landed"))

    for _ in range(2):
        table.append(
            "second", make_single_file_df(spark, 2, f"currency,{header}\nEUR,b")
        )

    assert files_before < list_data_files(lake.path("landed"))
    assert_same_rows(table.read().select("id", "currency"), [("a", None), ("b", "EUR")])


def test_million_character_field_is_not_truncated(spark):
    name = 'a,"\n' * 250_000
    content = ",".join(rules.COLUMNS) + '\n1,"' + name.replace('"', '""') + '",2'

    (record,) = files.extract_accepted_records(
        files.parse_files(make_single_file_df(spark, 1, content))
    ).collect()

    assert (record.name, record.company_id) == (name, "2")


@pytest.mark.query("transaction_files_stream")
def test_stream_cleans_each_file_independently(result, data_dir, tmp_path):
    # The interval load also cleans each day independently, so model each file as one day of updates.
    updates, source_keys = [], []
    for day, (file_id, _, records) in enumerate(read_accepted_files(data_dir), start=1):
        for record_no, record in enumerate(records, start=1):
            ingest_metadata = {
                "record_id": len(source_keys),
                "received_at": datetime.fromordinal(day),
            }
            updates.append({**record, **ingest_metadata})
            source_keys.append((file_id, record_no))
    updates_dir = write_tables(tmp_path, transaction_updates=updates)
    expected = [
        (*source_keys[row["record_id"]], *map(row.get, rules.COLUMNS))
        for row in run_sql_spec(updates_dir, "transactions_interval_load").to_pylist()
    ]

    assert_same_rows(result, expected)


@pytest.mark.query("csv_safe_ingest")
def test_safe_ingest_reports_every_malformed_record(result, data_dir):
    expected = []
    for file in read_rows(data_dir, "transaction_files"):
        header, records = split(file["content"])
        for record_no, fields in enumerate(records, start=1):
            problems = {
                "bad_header": verdict(header, []) != "accepted",
                "too_long": len(fields) > len(header),
                "too_short": len(fields) < len(header),
            }
            for problem in [name for name in problems if problems[name]][:1]:
                record_key = (file["file_id"], record_no)
                field_counts = (len(header), len(fields))
                expected.append(
                    (
                        *record_key,
                        problem,
                        problem != "too_short",
                        *field_counts,
                        fields,
                    )
                )

    actual = [
        (*metadata, split(f"x\n{text}")[1][0]) for *metadata, text in as_tuples(result)
    ]
    assert_same_rows(actual, expected)


def test_scan_preserves_raw_records_in_large_files(spark, tmp_path):
    rng = Random(1)
    fields = ["", " ", "\t", "é日", "a\\", "#", "\0", 'x"y', "z" * 300]
    fields += ['""', '"a,b"', '"a\n\nb"', '" "" "']
    records = [
        ",".join(rng.choices(fields, k=rng.randint(1, 4))) for _ in range(40_000)
    ]
    records = [record for record in records if record]
    for name, line_ending in (("lf", "\n"), ("crlf", "\r\n")):
        content = "\N{ZERO WIDTH NO-BREAK SPACE}head\n\n" + "\n".join(records)
        (tmp_path / name).write_text(content, newline=line_ending)

    scanned_rows = as_tuples(scan_csv_records(spark, str(tmp_path)))

    for name in ("/lf", "/crlf"):
        assert [record for file, record, _ in scanned_rows if file.endswith(name)] == [
            "head",
            *records,
        ]


def test_safe_ingest_accounts_for_every_record_and_is_idempotent(lake, tmp_path):
    input_dir = tmp_path / "files"
    header = ",".join(rules.COLUMNS)
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        f'{header}\n1,"two\nlines",NULL,,,,\n2\n3,"x",,,,,,extra\n'
    )
    (input_dir / "b.csv").write_text("id,id\n4,4\n")
    loads = CsvLoads(lake)

    for _ in range(2):
        assert loads.ingest(str(input_dir), "monday") == LoadCounts(2, 1, 2, 1)

    loaded_df = loads.records.read().select("record_no", "id", "name", "company_id")
    assert_same_rows(loaded_df, [(1, "1", "two\nlines", None), (2, "2", None, None)])
    assert_same_rows(
        loads.quarantine.read().select("problem", "record_text"),
        [("too_long", '3,"x",,,,,,extra'), ("bad_header", "4,4")],
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        loads.ingest(str(tmp_path / "absent"), "monday")


def test_encodes_only_invalid_or_conflicting_column_names(spark, lake):
    header = ",".join(rules.COLUMNS)
    files.EvolvingTable(lake).append(
        "first", make_single_file_df(spark, 1, f"Currency,{header}\nEUR")
    )
    table = files.EvolvingTable(lake)

    table.append(
        "second",
        make_single_file_df(spark, 2, f"currency,a b,Currency,{header}\nusd,x,MXN"),
    )

    extra_columns_df = table.read().select("Currency", "_x63757272656e6379", "_x612062")
    assert_same_rows(extra_columns_df, [("EUR", None, None), ("MXN", "usd", "x")])
