"""Tests for storage size and shuffle volume when publishing the layers."""

from datetime import date

from pyspark.sql.functions import lit

from siltless.operators.joins import lookup_join
from siltless.plans.transactions import daily, layers, rules
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    list_data_files,
    hex_id,
    settings,
)


def export(spark, num_rows, merchants):
    """Generate synthetic payments with ids as random as real ones."""
    merchant_expr = f"pmod(xxhash64(id), {merchants})"
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "sha1(string(id)) AS id",
        f"concat('Merchant ', {merchant_expr}) AS name",
        f"sha1(concat('company ', {merchant_expr})) AS company_id",
        "'12.50' AS amount",
        "'paid' AS status",
        "'2020-03-01' AS created_at",
        "'2020-03-02' AS paid_at",
    )


def get_table_size_bytes(lake, table):
    return sum(file.stat().st_size for file in list_data_files(lake.path(table)))


def measure_shuffle_write_bytes(df):
    """Execute ``df`` and return its total shuffle write bytes. It must be planned with AQE off."""

    def sum_shuffle_bytes(node):
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        node_bytes = metric.get().value() if metric.isDefined() else 0
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def test_bronze_and_silver_compress_rows_below_id_length(spark, lake):
    layers.refresh_layers(lake, export(spark, 5_000, merchants=100))

    for table in (layers.BRONZE_TABLE, layers.SILVER_TABLE):
        assert lake.table(table).count() == 5_000
        assert get_table_size_bytes(lake, table) < 5_000 * 0.75 * rules.ID_DIGITS
    (master_file,) = list_data_files(lake.path(layers.MASTER_TABLE))
    assert master_file.name.endswith(".snappy.parquet")


def test_high_cardinality_company_ids_are_dictionary_encoded(spark, lake):
    lake.publish(
        "payers", export(spark, 300_000, merchants=40_000).select("company_id")
    )

    assert (
        get_table_size_bytes(lake, "payers")
        < 40_000 * (rules.ID_DIGITS + 4) + 300_000 * 3
    )


def test_attaching_large_aggregates_shuffles_fewer_bytes_than_plain_join(spark):
    transactions = rules.cast_columns(export(spark, 10_000, merchants=2_000))
    aggregates = daily.build_daily_lookup(transactions)

    with settings(spark, NO_BROADCAST_CONF):
        enriched_df = daily.attach_group_aggregates(transactions, aggregates)
        plain_join_df = lookup_join(transactions, aggregates)

        assert measure_shuffle_write_bytes(
            enriched_df
        ) < 0.8 * measure_shuffle_write_bytes(plain_join_df)
        assert enriched_df.dtypes == plain_join_df.dtypes
        assert_same_rows(enriched_df, plain_join_df)


def test_attaching_aggregates_preserves_ids(spark, at_any_scale):
    # Synthetic test data, including the corrupt values.
    id_strings = [
        hex_id("ab"),
        hex_id("AB"),
        hex_id("aB"),
        "00",
        "01",
        "abc",
        "",
        " ab",
        "\x00a",
        "商店",
    ]
    ids = [*(text.encode() for text in id_strings), b"\xff\xfe", None]
    input_df = spark.createDataFrame(zip(ids), "given binary").withColumns(
        {"name": lit("Alder"), "created_at": lit(date(2020, 3, 1))}
    )
    transactions = input_df.selectExpr(
        "*",
        "string(given) id",
        "string(given) company_id",
        "1D amount",
        "'paid' status",
    )

    enriched_df = daily.attach_group_aggregates(transactions)

    actual = enriched_df.selectExpr(
        "given", "binary(id)", "binary(company_id)", "tx_count_by_name_day"
    )
    assert_same_rows(actual, [(raw_id, raw_id, raw_id, len(ids)) for raw_id in ids])
