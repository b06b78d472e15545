"""Small input tables with edge-case values, ties, duplicates and hot keys.

All data is synthetic, and the corrupted text is intentional.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta, timezone
from random import Random

from siltless.schemas import RAW_TRANSACTIONS_SCHEMA
from tests.helpers import hex_id

NULL_LIKE_VALUES = [None, "", "NULL", "null", "NaN", "nan", " NULL ", " "]
WHITESPACE = [
    " ",
    "\t",
    "\r\n",
    "\n",
    "\xa0",
    "\x85",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
NON_WHITESPACE = ["\N{ZERO WIDTH SPACE}", "\x1f", "\x00"]
EDGE_CASE_IDS = [
    "a" * 39,
    "a" * 41,
    "g" * 40,
    "*******",
    "A" * 40,
    "a" * 40,
    "é" * 20,
    "٣" * 40,
]
EDGE_CASE_NAMES = [
    "Sh0xFF",
    "Sh0XFF",
    "N/A",
    'A, "B"',
    "A\r\nB",
    "A\\",
    '\\"',
    "#A",
    "é",
    "Ａ",
    "🚲",
]
EDGE_CASE_AMOUNTS = (
    "0 -0 -1 5. .5 +7 1e2 1E-2 1e9 999999999.99 4e999 -4e999 inf -INF +Infinity "
    "12d 12f 0x1p3 1,000 . e5 1e 1_0 ٣ 20 20.00"
).split() + [" 12", "12 ", "12\n"]
EDGE_CASE_STATUSES = ["PAID", "p&0xid", "unknown", "paid paid"]
EDGE_CASE_DATES = (
    "2024-3-1 20240301 2024-03-01T8:5:3 2024-03-01T23:59:59 2024-03-01T24:00:00 2024-03-01T1:60:0 "
    "2024-03-01T00:00:60 2024-03-01T08:30:00Z 2024-03-01T 2024-02-29 2023-02-29 2024-13-01 2024 "
    "2024-03 20241301 0000-01-01 00000101 0001-01-01 1582-10-10 9999-12-31 12024-01-01 01/03/2024"
).split() + ["2024-03-01 ", "2024-03-01\n", "2024-03-01 08:30:00"]
STATUSES = ["paid"] * 6 + (
    "refunded partially_refunded charged_back voided pending_payment expired pre_authorized"
).split()
DAYS = ["2024-02-28", "2024-02-29", "2024-03-01", "2024-03-10", "2024-04-02"]

EDGE_CASE_JSON_VALUES = [
    None,
    -1,
    0,
    2,
    300,
    -128,
    3.7,
    -0.5,
    1e2,
    2**31,
    2**31 - 1,
    2**63,
    True,
    False,
] + [
    *("7", "+7", "-7", " 7", "7\n", "3.7", "true", "1", "", "n/a"),
    [1],
    {"station_id": "9"},
]
EDGE_CASE_PAYLOADS = [
    *(None, "", "<html>", "null", "[]", "{}", '{"last_updated": 1'),
    '{"last_updated": 1, "data": {"stations": []}}',
    '{"last_updated": 1, "data": {"stations": {"a": 1}}}',
    '{"last_updated": 1, "data": "none"}',
    '{"last_updated": 1, "data": {"stations": [1]}} trailing',
    '{"last_updated": 1, "data": {"stations": [1]}}]',
    '{"last_updated": 1, "data": {"stations": [1]}}, 1',
    '{"last_updated": 1, "data": {"stations": [1]}}\n{}',
    "{'last_updated': 1, 'data': {'stations': [1]}}",
    '[{"last_updated": 1, "data": {"stations": [1]}}]',
    '{"Last_Updated": 1, "data": {"stations": [null, 1, "a", [], {}]}}',
    *(
        f'{{"last_updated": {time}, "data": {{"stations": [1]}}}}'
        for time in ('"1"', "1.0", "1e3", "true", "null", "1710000000000", "-1")
    ),
]

# DST starts in New York on the following day: clocks skip from 02:00 to 03:00.
BASE_TIME = datetime(2024, 3, 9, 22)


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    raw_rows = [_make_transaction(rng) for _ in range(900)]
    rename_chain = [
        {
            **raw_rows[0],
            "name": f"Chain {link}",
            "company_id": hex_id(f"c{(link + end) * 7 % 23}"),
        }
        for link in range(20)
        for end in (0, 1)
    ]
    return {
        "raw_transactions": raw_rows
        + rename_chain
        + raw_rows[:30]
        + raw_rows[:1] * 60
        + [{}],
        "transaction_updates": _make_updates(rng),
        "transaction_files": _make_files(rng),
        "companies": _make_companies(rng),
        "company_changes": _make_changes(rng),
        "station_snapshots": _make_snapshots(rng),
        "station_archive": _make_archive(rng),
    }


def _pick_skewed_index(rng: Random, size: int) -> int:
    """Return a random index below ``size``, skewed so that about half the draws are 0."""
    return 0 if rng.random() < 0.45 else rng.randrange(size)


def _maybe_pick_edge_case(
    rng: Random, default, edge_cases: list, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_dirty_value(
    rng: Random, clean_value: str, edge_cases: list[str]
) -> str | None:
    pads = WHITESPACE + NON_WHITESPACE + [""] * 4
    padded = rng.choice(pads) + clean_value + rng.choice(pads)
    options = [
        clean_value,
        padded,
        rng.choice(NULL_LIKE_VALUES),
        rng.choice(edge_cases),
    ]
    return rng.choices(options, weights=[75, 5, 7, 13])[0]


def _make_transaction(rng: Random) -> dict:
    merchant = _pick_skewed_index(rng, 14)
    return {
        "id": _make_dirty_value(
            rng, hex_id(_pick_skewed_index(rng, 500)), EDGE_CASE_IDS
        ),
        "name": _make_dirty_value(rng, f"Shop {merchant % 12}", EDGE_CASE_NAMES),
        "company_id": _make_dirty_value(rng, hex_id(f"b{merchant}"), EDGE_CASE_IDS),
        "amount": _make_dirty_value(
            rng, f"{rng.randrange(400) / 4:.2f}", EDGE_CASE_AMOUNTS
        ),
        "status": _make_dirty_value(rng, rng.choice(STATUSES), EDGE_CASE_STATUSES),
        "created_at": _make_dirty_value(
            rng, DAYS[_pick_skewed_index(rng, 4)], EDGE_CASE_DATES
        ),
        "paid_at": _make_dirty_value(rng, rng.choice(DAYS), EDGE_CASE_DATES),
    }


def _make_updates(rng: Random) -> list[dict]:
    midnight = datetime(2024, 4, 6)
    arrival_times = [
        midnight + timedelta(hours=hours) for hours in (-50, -1e-9, 0, 5, 30, 80)
    ]
    rows = [
        {
            **_make_transaction(rng),
            "record_id": i,
            "batch_id": 10 * (i // 50),
            "received_at": arrival_times[i // 50],
            "updated_at": rng.choice(
                [None, BASE_TIME, midnight, midnight + timedelta(0, 0.5)]
            ),
        }
        for i in range(300)
    ]
    values = [hex_id(1), "New", hex_id(2), "1", "paid", DAYS[0]]
    valid_row = dict(zip(RAW_TRANSACTIONS_SCHEMA.names, values))
    return [
        *rows,
        {
            **valid_row,
            "record_id": 300,
            "batch_id": 51,
            "received_at": arrival_times[-1],
        },
        {"record_id": 301, "batch_id": 52, "received_at": midnight + timedelta(days=9)},
    ]


def _make_files(rng: Random) -> list[dict]:
    columns = RAW_TRANSACTIONS_SCHEMA.names
    headers = [columns] * 4 + [
        columns[::-1],
        [f" {name}\xa0" for name in columns],
        columns[1:],
        [*columns, " id"],
        [*columns, "currency"],
        ["channel", *columns, "Currency", "ID", "file_id", "a.b `c`", ""],
    ]

    def make_csv(header: list[str]) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, quoting=quoting)
        writer.writerow(header)
        for _ in range(rng.choice([0, 3, 25])):
            values = _make_transaction(rng)
            fields = [
                values.get(name.strip(), rng.choice(["x", "nan"])) for name in header
            ]
            writer.writerow(
                _maybe_pick_edge_case(
                    rng, fields, [[], fields[:3], [""], [" "], fields[:6]]
                )
            )
        if rng.random() < 0.1:
            writer.writerow([*header, ""])
        text = (
            buffer.getvalue()
            if rng.random() < 0.5
            else buffer.getvalue()[:-2].replace("\r", "")
        )
        return (
            _maybe_pick_edge_case(
                rng, "", ["\N{ZERO WIDTH NO-BREAK SPACE}", "\n\r\n"], 0.3
            )
            + text
        )

    contents = [make_csv(header) for header in headers * 4]
    contents += [None, "", "", "\n\n", *contents[:3], *contents[:1] * 20]
    return [
        {
            "file_id": 1000 - i,
            "file_name": f"charges_{i % 7}.csv",
            "arrived_at": BASE_TIME + timedelta(hours=i),
            "content": text,
        }
        for i, text in enumerate(contents)
    ]


def _make_row_image(rng: Random) -> dict:
    return {
        "name": rng.choice([None, "Shop 1", "Shop 2"]),
        "parent_company_id": None,
        "sector": rng.choice([None, "food", "travel"]),
        "territory": _maybe_pick_edge_case(rng, "north", [None, "North"]),
    }


def _make_companies(rng: Random) -> list[dict]:
    chain = {i: i + 1 for i in range(5, 45)}
    cycles = {1: 1, 2: 3, 3: 4, 4: 2, 50: 2, 51: 50}
    parents = {0: None, **chain, **cycles, **dict.fromkeys(range(60, 100), 0)}
    return [
        {
            **_make_row_image(rng),
            "company_id": hex_id(f"b{company}"),
            "name": _maybe_pick_edge_case(
                rng, f"Shop {company % 91}", [None, " Shop 3", ""], 0.2
            ),
            "parent_company_id": None if parent is None else hex_id(f"b{parent}"),
            "updated_at": rng.choice(
                [None, datetime(2020, 1, 1), datetime(2023, 7, 1), BASE_TIME]
            ),
        }
        for company, parent in parents.items()
    ]


def _make_changes(rng: Random) -> list[dict]:
    changes = [
        {
            "change_id": 3 * i - 20,
            "company_id": hex_id(f"b{_pick_skewed_index(rng, 14) * 4}"),
            "op": rng.choice("cuuuuddD"),
            "changed_at": datetime(2024, 2, 27)
            + timedelta(hours=12 * rng.randrange(10)),
            "before_row": _maybe_pick_edge_case(
                rng, _make_row_image(rng), [None, {}], 0.3
            ),
            "after_row": _maybe_pick_edge_case(
                rng, _make_row_image(rng), [None, {}], 0.3
            ),
        }
        for i in range(150)
    ]
    return rng.sample(changes + changes[:20] + changes[:1] * 70, 240)


def _to_epoch_seconds(time: datetime) -> int:
    return int(time.replace(tzinfo=timezone.utc).timestamp())


def _make_station(rng: Random) -> dict:
    return {
        "station_id": ["2", "10", "02", "7-B", " 2", "3"][_pick_skewed_index(rng, 6)],
        "num_bikes_available": rng.choice([0, 0, 1, 9]),
        "num_bikes_disabled": rng.choice([None, -1, 2]),
        "num_docks_available": rng.choice([0, 4, 11]),
        **{
            flag: _maybe_pick_edge_case(rng, True, [False, None], 0.2)
            for flag in ("is_installed", "is_renting", "is_returning", "is_charging")
        },
        "eightd_has_available_keys": False,
    }


def _make_snapshots(rng: Random) -> list[dict]:
    def make_station_entry(now: int):
        edge_case_times = [
            86400,
            -5,
            now * 1000,
            now + 90,
            _to_epoch_seconds(BASE_TIME),
        ]
        fields = _make_station(rng)
        fields["last_reported"] = _maybe_pick_edge_case(
            rng, now // 1500 * 1500, edge_case_times
        )
        dirty_fields = {
            _maybe_pick_edge_case(
                rng, name, [name.upper()], 0.02
            ): _maybe_pick_edge_case(rng, value, EDGE_CASE_JSON_VALUES)
            for name, value in fields.items()
        }
        return _maybe_pick_edge_case(rng, dirty_fields, [None, 5, "text", [], {}], 0.04)

    rows = []
    for i in range(120):
        fetched_at = BASE_TIME + timedelta(minutes=5 * (i // 2))
        now = _to_epoch_seconds(fetched_at) - _maybe_pick_edge_case(rng, 0, [300, 7200])
        stations = [make_station_entry(now) for _ in range(rng.randrange(1, 9))]
        document = {"last_updated": now, "data": {"stations": stations}}
        payload = " " + json.dumps(document, indent=rng.choice([None, 1])) + "\r\n"
        rows.append(
            {
                "snapshot_id": i,
                "feed_id": _pick_skewed_index(rng, 3),
                "fetched_at": fetched_at,
                "payload": EDGE_CASE_PAYLOADS[i // 5] if i % 5 == 2 else payload,
            }
        )
    return rows


def _make_archive(rng: Random) -> list[dict]:
    rows_by_key = {}
    for _ in range(700):
        start = rng.choice(
            [BASE_TIME, datetime(2024, 3, 31, 20), datetime(2024, 4, 1, 15)]
        )
        offset = timedelta(
            seconds=600 * rng.randrange(36) + rng.choice([0, 0, 0.5, 59])
        )
        reported_at = _maybe_pick_edge_case(
            rng, start + offset, [datetime(1969, 12, 31, 23, 35)], 0.03
        )
        snapshot_ts = (
            start
            + offset
            + timedelta(seconds=rng.choice([-9.5, 60, 3600.5, 3601, 90000]))
        )
        row = {
            **_make_station(rng),
            "last_reported": reported_at,
            "snapshot_ts": snapshot_ts,
        }
        rows_by_key[row["station_id"], reported_at, snapshot_ts.date()] = {
            **row,
            "dt": str(snapshot_ts.date()),
        }
    return list(rows_by_key.values())
