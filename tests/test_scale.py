"""Tests for the query plan properties that jobs need to scale on a cluster."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from siltless.operators import quantiles
from siltless.operators.joins import Lookup, lookup_join
from siltless.operators.ranking import dedup_keep_last
from siltless.operators.sequences import Sequences
from siltless.plans.transactions import daily, intervals, rules
from siltless.registry import QUERIES
from siltless.runtime import limits, scratch
from siltless.sources.inputs import read_input
from siltless.sources.parquet import count_by_partition
from tests.helpers import (
    NO_BROADCAST_CONF,
    list_data_files,
    get_physical_plan,
    settings,
)


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows share one hot key and a third have a null key."""
    skew_conf = {
        limits.BROADCAST_BYTES.setting: 0,
        limits.HOT_KEY_ROWS.setting: 500,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 16,
    }
    key = expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END")
    with settings(spark, skew_conf):
        yield spark.range(30_000, numPartitions=32).select(key.alias("key"), "id")


def test_large_join_distributes_hot_and_null_keys_across_partitions(skewed):
    lookup = Lookup.of(skewed.groupBy("key").count(), ["key"])

    assert get_largest_partition_fraction(lookup_join(skewed.drop("id"), lookup)) < 0.2


def test_window_distributes_hot_key_across_partitions(skewed):
    totals = Sequences.of(skewed, ["key"], ["id"]).running_total("so_far", "id").rows

    assert get_largest_partition_fraction(totals.where("so_far >= 0")) < 0.2


def test_duplicates_are_dropped_before_shuffle(skewed):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(dedup_keep_last(skewed, ["key"], ["id"])),
    )


def test_cleaning_avoids_shuffles_and_python_udfs(spark, sample_dir):
    export = read_input(spark, sample_dir, "raw_transactions")

    plan = get_physical_plan(rules.clean(rules.cast_columns(export)))

    assert not re.search("Exchange hash|Python|Cartesian|NestedLoop", plan)
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "name", ["top_days", "repair_from_company_master", "station_readings"]
)
def test_codegen_methods_stay_under_jit_size_limit(
    spark, awkward_dir, at_any_scale, capsys, name
):
    """A filter that inlines the cleaning expressions exceeds the JIT limit and runs much slower."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        QUERIES[name](spark, awkward_dir).explain("codegen")

    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_each_snapshot_is_parsed_once(spark, sample_dir):
    assert (
        get_physical_plan(QUERIES["station_readings"](spark, sample_dir)).count(
            "parseJson"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("status_distribution", "id:string,status:string"),
        ("profile_date_formats", "created_at:string,paid_at:string"),
        ("company_name_lookups", "name:string,company_id:string"),
    ],
)
def test_reports_prune_unused_columns(spark, sample_dir, name, columns):
    assert f"ReadSchema: struct<{columns}>" in get_physical_plan(
        QUERIES[name](spark, sample_dir)
    )


def test_quantiles_preserve_scan_parallelism(spark, sample_dir, monkeypatch):
    checkpoint_plans = []
    monkeypatch.setattr(
        quantiles,
        "checkpoint",
        lambda df: checkpoint_plans.append(get_physical_plan(df)) or df,
    )

    result = QUERIES["profile_numeric_approx"](spark, sample_dir)

    assert checkpoint_plans and not re.search(
        "Coalesce|Expand", "".join([*checkpoint_plans, get_physical_plan(result)])
    )


def test_top_master_days_plan_has_no_join(spark, sample_dir):
    export = read_input(spark, sample_dir, "raw_transactions")
    transactions = rules.validate(rules.cast_columns(export))

    with settings(spark, NO_BROADCAST_CONF):
        assert "Join" not in get_physical_plan(daily.get_top_master_days(transactions))


def test_count_by_partition_raises_when_partitions_exceed_collect_limit(spark):
    with settings(spark, {limits.MAX_COLLECT_ROWS.setting: 9}):
        with pytest.raises(ValueError, match=limits.MAX_COLLECT_ROWS.setting):
            count_by_partition(spark.range(10), ["id"])


def test_date_range_filter_is_pushed_down_to_scan(spark, sample_dir):
    updates = read_input(spark, sample_dir, "transaction_updates")

    single_day_df = intervals.filter_date_range(
        updates, "received_at", date(2024, 4, 3), date(2024, 4, 3)
    )

    assert "GreaterThanOrEqual(received_at,2024-04-03T00:00)" in get_physical_plan(
        single_day_df
    )


def test_scratch_tables_use_shared_dir_and_are_deleted_on_exit(spark):
    shared_dir = spark.conf.get(scratch.SHARED_DIR_SETTING)
    files_before = list_data_files(shared_dir)

    with scratch.scratch_tables(spark) as materialize:
        assert materialize(spark.range(3)).count() == 3
        assert list_data_files(shared_dir) > files_before

    assert list_data_files(shared_dir) == files_before


def test_shared_dir_setting_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match=scratch.SHARED_DIR_SETTING):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
