import math

import numpy as np
import pytest

from siltless.llm import queries
from siltless.llm.neighbours import nearest_neighbours
from tests.helpers import assert_same_rows, read_rows, as_tuples
from tests.llm.corpora import table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def assert_near_brute_force(neighbours_df, vectors, stride):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors[::stride] @ unit_vectors.T
    exact_top_k = np.argsort(-similarities, axis=1)[:, 1:6]
    rows = as_tuples(neighbours_df)

    assert len(rows) == exact_top_k.size
    assert all(
        score == pytest.approx(similarities[q // stride, v], abs=1e-12)
        for q, _, v, score in rows
    )
    assert (
        sum(v in exact_top_k[q // stride] for q, _, v, _ in rows)
        >= 0.9 * exact_top_k.size
    )


@pytest.mark.parametrize("block_rows", [16384, 150])
def test_recall_on_unclustered_vectors(spark, block_rows):
    vectors = np.random.default_rng(1).standard_normal((3000, 48))
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df.where("vec_id % 15 = 0"), vectors_df, block_rows=block_rows
    )

    assert_near_brute_force(neighbours_df, vectors, 15)


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors_df = table(
        spark, [(vec_id, [0.3, -0.7, 0.1]) for vec_id in range(500)], VECTORS_SCHEMA
    )
    neighbours_df = nearest_neighbours(
        vectors_df.where("vec_id = 2"), vectors_df, count=3, block_rows=40
    )

    assert sorted(as_tuples(neighbours_df.select("rank", "vec_id"))) == [
        (1, 0),
        (2, 1),
        (3, 3),
    ]


def test_handles_few_candidates_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [3e200, 4e200]),
        (2, [-1e-200, 0.0]),
        (3, [0.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    rows = [
        *valid_rows,
        *valid_rows,
        (3, [-5.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = table(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS score", "3 AS block"
    )
    neighbours_df = nearest_neighbours(
        vectors_df.where("vec_id NOT IN (1, 2, 3)"), vectors_df
    )

    assert_same_rows(neighbours_df, [(0, 1, 1, 0.6), (0, 2, 3, 0.0), (0, 3, 2, -1.0)])
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()


def test_embedding_neighbours_query_recall(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])

    assert_near_brute_force(
        queries.embedding_neighbours(spark, sample_dir), vectors, 50
    )
