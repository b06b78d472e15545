"""Tests for versioned table merges, time travel, version expiry and the underlying journal."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, sha1

from siltless import Lake
from siltless.schemas import INT, TEXT, TIMESTAMP_NTZ, columns
from siltless.tables.journal import Journal
from siltless.tables.versioned import MergeCounts, VersionedTable, VersionUnavailable
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    list_data_files,
    settings,
    stopped_at,
    as_tuples,
)

SCHEMA = columns(key=TEXT, edit=INT, value=TEXT)
SEED_ROWS = [("a", None, "seeded"), ("b", None, "seeded")]


def open_table(lake):
    return VersionedTable(lake, "things", SCHEMA, ["key"], ["edit"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


@pytest.fixture
def table(lake, rows):
    seeded_table = open_table(lake)
    seeded_table.seed(rows(*SEED_ROWS))
    return seeded_table


def day(number):
    return datetime(2024, 1, number)


def merge_four_days(table):
    """Merge four daily batches, where day 2 has only a stale update and day 3 is empty."""
    updates = [
        ("a", 5, "day 1", day(1)),
        ("a", 4, "late", day(2)),
        ("c", 1, "day 4", day(4)),
    ]
    updates_df = table.spark.createDataFrame(
        updates, columns(key=TEXT, edit=INT, value=TEXT, at=TIMESTAMP_NTZ)
    )
    return table.merge_in_steps(updates_df, col("at"), map(day, (1, 2, 3, 4)))


def test_merge_inserts_updates_and_ignores_stale_rows(table, rows):
    seed_files = list_data_files(table.path)

    first_counts = table.merge(rows(("a", 2, None), ("a", 1, "older"), ("c", 1, "new")))
    merged_files = list_data_files(table.path)
    second_counts = table.merge(rows(("a", 2, None), ("c", 0, "older")))

    assert (first_counts, second_counts) == (
        MergeCounts(inserted=1, updated=1),
        MergeCounts(0, 0),
    )
    assert_same_rows(table.read(), [("a", 2, None), SEED_ROWS[1], ("c", 1, "new")])
    assert [version.number for version in table.versions()] == [0, 1]
    assert seed_files < merged_files == list_data_files(table.path)


def test_interrupted_merge_is_not_visible_until_retried(lake, table, rows):
    with stopped_at(Journal, "save"):
        table.merge(rows(("a", 1, "edited")))
    assert_same_rows(open_table(lake).read(), SEED_ROWS)

    reopened_table = open_table(lake)
    reopened_table.seed(rows(("z", None, "not seeded twice")))
    reopened_table.merge(rows(("a", 1, "edited")))

    assert_same_rows(reopened_table.read(), [("a", 1, "edited"), SEED_ROWS[1]])


def test_time_travel_reads_earlier_versions_by_timestamp(table):
    assert merge_four_days(table) == MergeCounts(inserted=1, updated=1)
    assert merge_four_days(table) == MergeCounts(0, 0)

    assert [version.time for version in table.versions()] == [
        datetime.min,
        *map(day, (1, 2, 3, 4)),
    ]
    assert_same_rows(table.read_as_of(datetime(2023, 1, 1)), SEED_ROWS)
    assert_same_rows(table.read_as_of(day(3)), [("a", 5, "day 1"), SEED_ROWS[1]])
    assert_same_rows(table.changed_since(1), [("c", 1, "day 4")])


def test_expire_deletes_files_not_referenced_by_retained_versions(table):
    merge_four_days(table)
    files_before = list_data_files(table.path)

    assert table.expire(keep=2) == []

    files_after = list_data_files(table.path)
    assert {file.parent.name for file in files_before & files_after} == {"step=4"}
    assert_same_rows(table.read(3), [("a", 5, "day 1"), SEED_ROWS[1]])
    assert_same_rows(table.read(), [("a", 5, "day 1"), SEED_ROWS[1], ("c", 1, "day 4")])
    with pytest.raises(VersionUnavailable, match="keeps 3 to 4"):
        table.read(2)
    with pytest.raises(VersionUnavailable):
        table.read_as_of(day(2))
    table.expire(keep=2)
    assert list_data_files(table.path) == files_after


def test_expire_reports_but_does_not_delete_directories_from_other_runs(
    lake, table, rows
):
    table.merge(rows(("a", 1, "edited")))
    files_before = list_data_files(table.path)

    unused_dirs = open_table(lake).expire(keep=1)

    assert {
        file for directory in unused_dirs for file in list_data_files(directory)
    } == files_before
    assert Lake(lake.spark, lake.root, lake.schema).unused_folders() == unused_dirs
    assert_same_rows(table.read(), [("a", 1, "edited"), SEED_ROWS[1]])


def test_stale_upsert_does_not_overwrite_newer_compacted_row(table, rows):
    table.upsert(rows(("a", 5, "newer")))
    table.expire(keep=1)

    table.upsert(rows(("a", 4, "late"), ("b", 1, "edited")))

    assert_same_rows(table.read(), [("a", 5, "newer"), ("b", 1, "edited")])


def test_expire_compacts_small_changes_without_rewriting_large_base(spark, lake, rows):
    table = open_table(lake)
    table.seed(spark.range(2000).select(sha1(col("id").cast("string")).alias("key")))
    base_files = list_data_files(table.path)
    for edit in (1, 3, 2):
        table.upsert(rows(("a", edit, f"edit {edit}")))

    table.expire(keep=1)

    assert base_files < list_data_files(table.path)
    assert len({file.parent for file in list_data_files(table.path) - base_files}) == 1
    assert table.read().count() == 2001
    assert_same_rows(table.read().where("key = 'a'"), [("a", 3, "edit 3")])


def find_shuffled_scans(node, is_shuffled=False):
    """Yield the names of scan nodes below an Exchange in the physical plan."""
    children = [node.children().apply(index) for index in range(node.children().size())]
    if is_shuffled and not children:
        yield node.nodeName()
    for child in children:
        yield from find_shuffled_scans(
            child, is_shuffled or "Exchange" in node.nodeName()
        )


@pytest.mark.parametrize("folded", [False, True])
def test_read_shuffles_only_changes_even_with_new_catalog(
    spark, lake, table, rows, folded
):
    table.upsert(rows(("a", 2, "edited")))
    if folded:
        table.expire(keep=1)
    table.upsert(rows(("a", 1, "late"), ("c", 1, "new")))
    reopened_table = open_table(Lake(spark, lake.root, f"{lake.schema}_later"))

    with settings(spark, NO_BROADCAST_CONF):
        for df in (
            reopened_table.read(),
            spark.sql(f"SELECT * FROM {reopened_table.name}"),
        ):
            shuffled_scans = list(
                find_shuffled_scans(df._jdf.queryExecution().executedPlan())
            )
            assert shuffled_scans and not any(
                "_bases." in scan for scan in shuffled_scans
            )
            assert_same_rows(df, [("a", 2, "edited"), SEED_ROWS[1], ("c", 1, "new")])


def test_sql_reads_only_committed_changes(spark, lake, table, rows):
    query = f"SELECT * FROM {lake.schema}.things"
    with stopped_at(Journal, "save"):
        table.upsert(rows(("a", 1, "unfinished")))
    assert_same_rows(spark.sql(query), SEED_ROWS)

    table.merge(rows(("c", 1, "new")))

    assert_same_rows(spark.sql(query), [*SEED_ROWS, ("c", 1, "new")])


@pytest.mark.parametrize("removed", ["b", "c"])
def test_force_overrides_newer_rows_and_records_transitions(table, rows, removed):
    table.upsert(rows(("a", 5, "bad"), ("c", 5, "bad")))
    table.force(
        rows(("a", 1, "good"), (removed, None, None)), removed=col("key") == removed
    )
    table.upsert(rows(("a", 2, "next")))
    table.upsert(rows(("a", 0, "late")))

    transitions_df = table.transitions(1).select(
        "version", "before.value", "after.value"
    )
    deleted_value, remaining_row = (
        ("seeded", ("c", 5, "bad")) if removed == "b" else ("bad", SEED_ROWS[1])
    )
    assert_same_rows(
        transitions_df,
        [(2, "bad", "good"), (2, deleted_value, None), (3, "good", "next")],
    )
    assert_same_rows(table.read(), [("a", 2, "next"), remaining_row])
    assert ("a", 5, "bad") in as_tuples(table.read(1))


def test_journal_rejects_conflicting_concurrent_write(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    assert first_writer.load() == second_writer.load() == {}
    for step in (1, 2, 3):
        first_writer.save({"step": step})

    with pytest.raises(RuntimeError, match="Another writer"):
        second_writer.save({"step": 9})

    assert second_writer.load() == {"step": 3}
    assert {file.name for file in tmp_path.glob("*.json")} == {"2.json", "3.json"}
