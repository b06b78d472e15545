"""Tests for report boundary conditions, using small inputs and hand-calculated results."""

import json
from datetime import date, datetime, timedelta

import pytest

from siltless.registry import QUERIES
from tests.helpers import assert_same_rows, hex_id, write_tables

A, B = hex_id("a"), hex_id("b")


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def timestamp_from_seconds(seconds):
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def april(day, hour=0):
    return day and datetime(2024, 4, day, hour)


def add_record_and_batch_ids(rows):
    return [
        {"record_id": record_id, "batch_id": 1, **row}
        for record_id, row in enumerate(rows)
    ]


def test_feed_gap_exceeds_900_seconds_and_counts_rejected_snapshots_strictly_inside(
    report,
):
    times = (1801, 0, 900, 0)
    valid_payloads = [
        json.dumps({"last_updated": time, "data": {"stations": [1]}}) for time in times
    ]
    fetches = [(payload, 0) for payload in valid_payloads] + [
        (None, seconds) for seconds in (900, 901, 1801, 5000)
    ]
    rows = [
        {
            "snapshot_id": snapshot_id,
            "feed_id": 1,
            "payload": payload,
            "fetched_at": timestamp_from_seconds(seconds),
        }
        for snapshot_id, (payload, seconds) in enumerate(fetches)
    ]

    gaps = report("feed_gaps", station_snapshots=rows)

    assert_same_rows(
        gaps, [(1, timestamp_from_seconds(900), timestamp_from_seconds(1801), 901, 1)]
    )


def test_company_change_at_midnight_applies_to_revenue_from_next_day(report):
    changes = [
        {
            "change_id": 1,
            "op": "u",
            "changed_at": april(2),
            "after_row": {"sector": "new"},
        },
        {"change_id": 2, "op": "d", "changed_at": april(3, 23)},
    ]
    paid_row = {"id": hex_id(1), "company_id": A, "status": "paid"}

    revenue = report(
        "sector_revenue_as_of",
        companies=[{"company_id": A, "sector": "old"}],
        company_changes=[{"company_id": A, **change} for change in changes],
        raw_transactions=[
            {**paid_row, "amount": str(day), "created_at": f"2024-4-{day}"}
            for day in range(1, 5)
        ],
    )

    expected = [
        ("old", None, 2, 3.0, 1),
        ("new", None, 1, 3.0, 1),
        (None, None, 1, 4.0, 1),
    ]
    assert_same_rows(revenue, [(date(2024, 4, 1), *row) for row in expected])


def test_outage_spans_midnight_and_uses_reading_from_latest_partition(report):
    readings = [
        (1, april(1, 22), 5, 5, True),
        (2, april(1, 22), 0, 5, None),
        (2, april(2, 9), 0, 0, True),
        (2, april(2, 10), 0, 5, False),
        (2, april(2, 11), 1, 1, True),
        (3, april(3), 9, 0, True),
    ]
    columns = (
        "last_reported",
        "num_bikes_available",
        "num_docks_available",
        "is_renting",
    )
    rows = [
        {"station_id": "7", "dt": f"2024-04-0{day}", **dict(zip(columns, values))}
        for day, *values in readings
    ]

    assert_same_rows(
        report("station_outage_episodes", station_archive=rows),
        [
            ("7", april(1, 22), april(2, 10), "empty", 2),
            ("7", april(2, 10), april(2, 11), "offline", 1),
            ("7", april(3), None, "full", 1),
        ],
    )


def test_detects_each_cdc_gap_type_and_ignores_duplicates(report):
    changes = [
        (1, A, "u", {"name": "Alder"}, {"name": "Aspen"}),
        (1, A, "u", {"name": "Alder"}, {"name": "Aspen"}),
        (2, A, "u", {"name": "aspen"}, None),
        (3, A, "d", {}, None),
        (4, A, "u", None, {"name": "Ash"}),
        (5, B, "c", None, {"name": "Birch"}),
        (6, B, "c", None, {"name": "Birch"}),
    ]
    columns = ("change_id", "company_id", "op", "before_row", "after_row")

    gaps = report(
        "company_change_gaps",
        companies=[{"company_id": A, "name": "Alder"}],
        company_changes=[dict(zip(columns, change)) for change in changes],
    )

    expected = [
        (2, A, 1, "before_mismatch"),
        (4, A, 3, "not_found"),
        (6, B, 5, "already_exists"),
    ]
    assert_same_rows(gaps, expected)


def test_status_transitions_are_ordered_by_updated_at_nulls_first(report):
    changes = [(A, 2, "refunded"), (A, None, "paid"), (A, 2, "refunded")]
    changes += [(B, 1, "?"), ("x", 1, "paid")]
    updates = [
        {"id": tx_id, "updated_at": april(day), "status": status, "amount": "2"}
        for tx_id, day, status in changes
    ]

    transitions = report(
        "status_transitions",
        raw_transactions=[
            {"id": A, "status": "pending_payment"},
            {"id": A, "status": "expired"},
        ],
        transaction_updates=add_record_and_batch_ids(updates),
    )

    expected_pairs = [
        ("pending_payment", "paid"),
        ("paid", "refunded"),
        ("refunded", "refunded"),
    ]
    expected_pairs += [(None, "unknown")]
    assert_same_rows(transitions, [(*pair, 1, 2.0) for pair in expected_pairs])


def test_status_share_drift_is_flagged_only_above_five_percentage_points(report):
    rows = [
        {"batch_id": batch_id, "status": "paid" if index < paid_count else "voided"}
        for batch_id, paid_count, batch_size in ((1, 3, 20), (2, 4, 20), (3, 23, 100))
        for index in range(batch_size)
    ]

    drift = report(
        "status_share_drift", transaction_updates=add_record_and_batch_ids(rows)
    )

    assert drift.count() == 27
    assert_same_rows(
        drift.where("status = 'paid'").drop("status"),
        [
            (1, 3, 0.15, None, False),
            (2, 4, 0.2, 0.15, False),
            (3, 23, 0.23, 0.175, True),
        ],
    )


def test_delivery_lateness_uses_same_ordering_as_merge(report):
    changes = [
        (1, A, 5),
        (1, B, None),
        (2, A, 5),
        (2, A, 4),
        (2, A, None),
        (2, A, 6),
        (2, B, None),
    ]
    rows = [
        {
            "batch_id": batch_id,
            "id": tx_id,
            "updated_at": april(day),
            "received_at": april(5 + batch_id),
        }
        for batch_id, tx_id, day in changes
    ]

    lateness = report(
        "delivery_lateness", transaction_updates=add_record_and_batch_ids(rows)
    )

    assert_same_rows(lateness, [(1, 2, 1, 0, 0, 0, 1), (2, 5, 2, 2, 2, 2, 3)])


def test_open_payment_aging_bands_have_inclusive_bounds(report):
    ages = (-1, 0, 7, 8, 30, 31, 60, 61, 90, 91, 5)
    days = [None, *(str(date(2024, 4, 11) - timedelta(age)) for age in ages)]
    rows = [
        {
            "id": hex_id(tx_id),
            "status": "pending_payment",
            "amount": "1",
            "created_at": day,
        }
        for tx_id, day in enumerate(days)
    ]

    aging = report(
        "open_payment_aging",
        raw_transactions=rows,
        transaction_updates=add_record_and_batch_ids([{**rows[-1], "status": "paid"}]),
    )

    bounded_bands = [
        (band, 2.0, int(band.split("-")[1]))
        for band in ("0-7", "8-30", "31-60", "61-90")
    ]
    other_bands = [("undated", 1.0, None), ("future", 1.0, -1), ("over_90", 1.0, 91)]
    assert_same_rows(
        aging.select("age_band", "open_amount", "max_age_days"),
        bounded_bands + other_bands,
    )


def test_landing_preserves_whitespace_null_tokens_and_empty_strings(report):
    row = {
        "id": " 1\t",
        "name": 'a,"b"\r\nc',
        "company_id": "",
        "amount": "NULL",
        "status": None,
    }

    landed_df = report("landed_export", raw_transactions=[row, {}])

    assert_same_rows(landed_df, [(*row.values(), None, None), (None,) * 7])
