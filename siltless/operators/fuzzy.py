"""Fuzzy join on strings within edit distance two, using blocking keys to avoid a cross join.

Each reference string is split into even segments, of which two edits can affect at most two. It is
indexed under one blocking key per pair of omitted segments, and each query string generates the
same keys for every length and shift possible within two edits. A key covers two thirds of the
string, so a common word does not create one huge block. Based on Li et al., "Pass-Join" (2011).

When many strings do share a key, such as branch names of a retail chain, the omitted third is
segmented recursively until the keys distinguish them.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    floor,
    isnotnull,
    isnull,
    length,
    levenshtein,
    lit,
    substring,
    xxhash64,
)

from siltless.operators.joins import Lookup, lookup_join
from siltless.runtime.scratch import checkpoint

MAX_EDIT_DISTANCE = 2
_SEGMENTS = 6

# Pairs of (query length minus reference length, shift of the part between the omitted segments).
_ALIGNMENTS = [
    (length_diff, shift)
    for length_diff in range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    for shift in range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    if abs(shift) + abs(length_diff - shift) <= MAX_EDIT_DISTANCE
]


def fuzzy_join(
    query_df: DataFrame, reference_df: DataFrame, max_block_size: int = 512
) -> DataFrame:
    """Return distinct matches as ``sought`` (query), ``listed`` (reference) and ``distance``.

    Each input has one string column. An edit inserts, deletes or replaces one code point. Blocks
    with over ``max_block_size`` reference strings are subdivided, which does not affect the result.
    """
    distance = levenshtein("sought", "listed", MAX_EDIT_DISTANCE)
    return (
        _find_candidate_pairs(
            _init_blocking_keys(query_df),
            _init_blocking_keys(reference_df),
            max_block_size,
        )
        .withColumn("distance", explode(array(distance)))
        .where(col("distance") >= 0)
        .distinct()
    )


def _init_blocking_keys(df: DataFrame) -> DataFrame:
    """Give each distinct ``text`` a constant ``key``, with the whole string left in ``rest``."""
    distinct_df = df.toDF("text").dropna().distinct()
    return distinct_df.withColumns({"key": lit(0).cast("long"), "rest": col("text")})


def _find_candidate_pairs(
    query_df: DataFrame, reference_df: DataFrame, max_block_size: int
) -> DataFrame:
    def join_on_key(left: DataFrame, right: DataFrame) -> DataFrame:
        queries = left.select("key", col("text").alias("sought"))
        return queries.join(
            right.select("key", col("text").alias("listed")), "key"
        ).drop("key")

    candidate_dfs = []
    while True:
        query_df, reference_df = _refine_blocking_keys(
            query_df, _ALIGNMENTS
        ), _refine_blocking_keys(reference_df, [(0, 0)])
        block_sizes = (
            reference_df.where(length("rest") > MAX_EDIT_DISTANCE)
            .groupBy("key")
            .count()
        )
        hot_keys = Lookup.of(
            block_sizes.where(col("count") > max_block_size), ["key"], weight="count"
        )
        if not hot_keys.size_bytes:
            return reduce(
                DataFrame.union, candidate_dfs, join_on_key(query_df, reference_df)
            )
        sides = [lookup_join(side, hot_keys) for side in (query_df, reference_df)]
        candidate_dfs.append(
            join_on_key(*(side.where(isnull("count")) for side in sides))
        )
        query_df, reference_df = (
            checkpoint(side.where(isnotnull("count")).distinct()) for side in sides
        )


def _refine_blocking_keys(
    df: DataFrame, alignments: list[tuple[int, int]]
) -> DataFrame:
    """For each alignment and segment pair kept in ``rest``, hash the other segments into ``key``."""
    splits_sql = ", ".join(
        f"named_struct('one', {gap1}, 'two', {gap2}, 'longer', {length_diff}, 'shift', {shift})"
        for gap1, gap2 in combinations(range(_SEGMENTS), 2)
        for length_diff, shift in alignments
    )
    gap1, gap2, length_diff, shift = map(col, ("one", "two", "longer", "shift"))
    ref_length = col("own_length") - length_diff

    def segment_boundary(segment, offset):
        return floor(ref_length * segment / _SEGMENTS).cast("int") + offset

    split_points = (
        (0, 0),
        (gap1, 0),
        (gap1 + 1, shift),
        (gap2, shift),
        (gap2 + 1, length_diff),
        (_SEGMENTS, length_diff),
    )
    boundaries = [segment_boundary(*point) for point in split_points]
    parts = [
        substring("rest", start + 1, stop - start)
        for start, stop in pairwise(boundaries)
    ]
    key_parts, omitted_parts = parts[::2], parts[1::2]
    return (
        df.withColumn("own_length", length("rest"))
        .selectExpr("*", f"inline(array({splits_sql}))")
        .where(ref_length >= 0)
        .select(
            "text",
            xxhash64("key", ref_length, gap1, gap2, *key_parts),
            concat(*omitted_parts),
        )
        .toDF("text", "key", "rest")
    )
