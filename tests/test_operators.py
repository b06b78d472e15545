"""Tests for generic operators against plain Python, on both default and large-scale code paths."""

from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, expr, when

from siltless.functions.times import DAY, HOUR
from siltless.operators import columns, graphs, quantiles
from siltless.operators.joins import Lookup, lookup_join
from siltless.operators.sequences import Sequences
from siltless.operators.timeline import merge_intervals, with_next_within
from siltless.schemas import BOOLEAN, INT
from siltless.schemas import columns as schema
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("sparse", [False, True])
def test_lookup_join_returns_each_input_row_exactly_once(spark, at_any_scale, sparse):
    keys = ["hot"] * 90 + [None] * 40 + ["cold", "unknown", ""]
    values = {"hot": 1, "cold": None, "": 3, "unused": 4, None: 5}
    lookup_df = spark.createDataFrame(list(values.items()), "key string, value int")
    lookup = Lookup.of(lookup_df, ["key"])

    joined_df = lookup_join(
        spark.createDataFrame(zip(keys), "key string"), lookup, sparse
    )

    assert_same_rows(
        joined_df, [(key, None if key is None else values.get(key)) for key in keys]
    )


def test_sequence_operations_span_slices_of_hot_key(spark, at_any_scale):
    rng = Random(2)
    sizes = {"hot": 150, None: 70, "single": 1, "pair": 2}
    series = {key: rng.choices([None, 1, 5], k=size) for key, size in sizes.items()}
    rows = [
        (key, *entry) for key, values in series.items() for entry in enumerate(values)
    ]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, step int, value int")

    result = (
        Sequences.of(df, ["key"], ["step"])
        .previous("before", "value")
        .following("after", "value")
        .running_total("so_far", "step")
        .total("overall", "step")
    )

    expected = []
    for key, values in series.items():
        steps = range(len(values))
        window_rows = zip(
            steps, values, [None, *values], [*values[1:], None], accumulate(steps)
        )
        expected += [(key, *row, sum(steps)) for row in window_rows]
    assert_same_rows(result.rows, expected)


def test_sequence_operations_span_empty_and_all_null_slices(spark, at_any_scale):
    has_value = col("id").isin(3, 198)
    df = spark.range(200).withColumn("value", when(has_value, col("id")))

    result = Sequences.of(df, [], ["id"]).running_total("so_far", "value")

    assert_same_rows(
        result.rows.groupBy("so_far").count(), [(None, 3), (3, 195), (201, 2)]
    )
    with_lag = result.where(has_value).previous("before", "id")
    assert_same_rows(with_lag.rows, [(3, 3, 3, None), (198, 198, 201, 3)])


def test_running_max_propagates_across_slices(spark, at_any_scale):
    df = spark.range(200).withColumn("value", expr("map(3L, 7, 90L, 2, 198L, 9)[id]"))

    result = Sequences.of(df, [], ["id"]).running_max("so_far", "value")

    assert_same_rows(
        result.rows.groupBy("so_far").count(), [(None, 3), (7, 195), (9, 2)]
    )


def test_quantiles_are_exact_despite_floating_point_rank_error(spark, at_any_scale):
    assert 0.07 * 100 > 7
    distribution = quantiles.cumulative_distribution(spark.range(1, 101), [], "id")

    actual = distribution.agg(
        *(quantiles.quantile("id", q) for q in (0.07, 0.5, 0.999))
    ).first()

    assert tuple(actual) == (7, 50, 100)


def test_finds_next_row_across_midnight_within_max_gap(spark):
    times = [
        -1,
        0,
        DAY - HOUR,
        DAY,
        2 * DAY - 1,
        2 * DAY + HOUR - 1,
        3 * DAY - 1,
        3 * DAY + HOUR,
    ]
    duplicated_rows = [(time, copy) for time in times for copy in (1, 2)]
    df = spark.createDataFrame(duplicated_rows, "at long, copy int")

    with_next = with_next_within(df, [], "at", HOUR, prefer="copy", values=["copy"])

    next_times = {
        time: next_time
        for time, next_time in zip(times, times[1:])
        if next_time - time <= HOUR
    }
    expected = [
        (time, 2, next_times.get(time), 2 if time in next_times else None)
        for time in times
    ]
    assert_same_rows(with_next.select("at", "copy", "next.*"), expected)


def test_merges_multi_day_and_nested_intervals(spark):
    first_end = 3 * DAY
    intervals = [
        (0, first_end),
        (5, 6),
        (DAY, DAY),
        (first_end + 10, first_end + 10),
        (first_end + 21, 4 * DAY),
    ]
    df = spark.createDataFrame(
        [(*interval, 1) for interval in intervals], "start long, end long, weight int"
    )

    assert_same_rows(
        merge_intervals(df, [], gap=10),
        [(0, first_end + 10, 4), (first_end + 21, 4 * DAY, 1)],
    )


def test_find_roots_handles_deep_chains_wide_trees_and_cycles(spark, at_any_scale):
    chain = {node: node + 1 for node in range(150)}
    ring = {300 + offset: 300 + (offset + 1) % 8 for offset in range(8)}
    cycles = {200: 200, 201: 202, 202: 201, 203: 201, **ring}
    parents = {**chain, **cycles, 400: None, **dict.fromkeys(range(401, 500), 400)}

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots = graphs.find_roots(
        spark.createDataFrame(list(parents.items()), "node int, parent int")
    )

    assert_same_rows(roots, [(node, *find_root_and_depth(node)) for node in parents])


def test_connected_components_handles_chain_star_and_random_graphs(spark, at_any_scale):
    rng = Random(3)
    chain = rng.sample(range(120), 120)
    edges = [*zip(chain, chain[1:]), *((260, leaf) for leaf in range(200, 320))]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(110)]
    component_by_node = defaultdict(set)
    for a, b in edges:
        merged_component = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged_component, merged_component))

    components = graphs.connected_components(
        spark.createDataFrame(edges * 2, "a int, b int")
    )

    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]
    assert_same_rows(components, expected)


def test_union_and_conform_resolve_columns_by_name(spark):
    old_df = spark.createDataFrame([(1, 2, 3)], "a int, b int, only_old int")
    new_df = spark.createDataFrame([(4, 5, 6)], "only_new int, b int, a int")

    assert columns.union_common_columns(old_df, new_df).columns == ["b", "a"]
    assert_same_rows(columns.union_common_columns(old_df, new_df), [(2, 1), (5, 6)])
    assert_same_rows(
        columns.conform_to_schema(old_df, schema(b=INT, absent=BOOLEAN)), [(2, None)]
    )
