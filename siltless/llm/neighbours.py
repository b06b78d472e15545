"""Approximate nearest neighbour search by cosine similarity, using collision-counting LSH.

Based on Gan et al., "Locality-Sensitive Hashing Scheme Based on Dynamic Collision Counting" (2012)
and Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015). The corpus is partitioned into
blocks of bounded size. Each query block searches each corpus block within a task, and the top
results are merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
)

from siltless.operators.ranking import dedup_keep_last, top_per_key
from siltless.runtime.scratch import checkpoint

# Window half-width as a multiple of the search radius. This value best separates near from far.
_SEARCH_RADIUS_FACTOR = 1.15

# Radii are Euclidean distances between unit vectors, so they never exceed 2.
_FIRST_RADIUS, _LAST_RADIUS = 0.25, 2.0


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters. A vector at the search radius becomes a candidate with probability ``recall``,
    and closer ones more often. More ``projections`` take longer but give fewer false positives.
    """

    projections: int = 96
    recall: float = 0.95
    seed: int = 0

    @property
    def least_collisions(self) -> int:
        collision_prob = math.erf(_SEARCH_RADIUS_FACTOR / math.sqrt(2))
        mean = self.projections * collision_prob
        return math.floor(
            NormalDist(mean, math.sqrt(mean * (1 - collision_prob))).inv_cdf(
                1 - self.recall
            )
        )


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    count: int = 5,
    lsh_config: LshConfig = LshConfig(),
    block_rows: int = 16384,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return the top ``count`` neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the exact cosine similarity in double precision, with ties broken by smallest id.
    Self-matches are excluded. If there are at most ``count`` candidates, all are returned.

    Only vectors of the same dimension are compared. A row is skipped if its integer id is null, or
    its vector is null, zero, or contains a null or non-finite value. Rows are deduplicated by id,
    keeping the vector that sorts last. Other columns are ignored.
    """
    if count < 1:
        raise ValueError("Ask for at least one neighbour")
    query_df, corpus_df = (
        checkpoint(_prepare_vectors(df, vec_id, vector)) for df in (queries, corpus)
    )
    n_query_blocks, n_blocks = (
        math.ceil(df.count() / block_rows) or 1 for df in (query_df, corpus_df)
    )
    query_df = query_df.withColumn(
        "query_block", _assign_block(n_query_blocks)
    ).withColumn("block", _explode_blocks(n_blocks))
    corpus_df = corpus_df.withColumn("block", _assign_block(n_blocks))
    corpus_df = corpus_df.withColumn("query_block", _explode_blocks(n_query_blocks))
    tile_keys = ["length", "query_block", "block"]
    candidates = (
        query_df.groupBy(*tile_keys)
        .cogroup(corpus_df.groupBy(*tile_keys))
        .applyInArrow(
            lambda left, right: _search_tile(left, right, count, lsh_config),
            "query_id long, vec_id long, score double",
        )
    )
    top_k = top_per_key(
        candidates, ["query_id"], [desc("score"), col("vec_id")], count, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_nonzero = exists(vector, lambda x: x != 0)
    valid_df = df.where(isnotnull(vec_id) & is_finite & is_nonzero).select(
        col(vec_id).cast("long").alias("id"), col(vector).alias("vector")
    )
    return dedup_keep_last(valid_df, ["id"], ["vector"]).withColumn(
        "length", size("vector")
    )


def _assign_block(n_blocks: int) -> Column:
    return pmod(F.hash("id"), lit(n_blocks))


def _explode_blocks(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


class CollisionIndex:
    """An LSH index with one sorted array of projected values per random projection."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, lsh_config: LshConfig
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._norms = _norm(vectors)
        self._least_collisions = lsh_config.least_collisions
        rng = np.random.default_rng(lsh_config.seed)
        self._lines = rng.standard_normal((lsh_config.projections, vectors.shape[1]))
        projected = self._lines @ vectors.T / self._norms
        order = projected.argsort(axis=1)
        # Shift the projections into disjoint ranges so that one searchsorted call covers them all.
        span = 2 * (_norm(self._lines).max() + _SEARCH_RADIUS_FACTOR * _LAST_RADIUS)
        self._shifts = span * np.arange(len(order))
        self._sorted = (
            np.take_along_axis(projected, order, 1) + self._shifts[:, None]
        ).ravel()
        self._members = order.ravel()

    def search(
        self, query_id: int, query: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the top verified candidates.

        Each round widens the windows around the query instead of rehashing, and counts only new
        collisions. The search stops once the top ``count`` results all lie within the radius.
        """
        norm = _norm(query)
        centres = self._lines @ query / norm + self._shifts
        lows = highs = self._sorted.searchsorted(centres)
        collisions = np.zeros(len(self._ids), np.int64)
        unverified = self._ids != query_id
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        radius = _FIRST_RADIUS / 2
        stop_radius = _LAST_RADIUS
        while radius < stop_radius:
            radius = min(2 * radius, stop_radius)
            new_lows = self._sorted.searchsorted(
                centres - _SEARCH_RADIUS_FACTOR * radius
            )
            new_highs = self._sorted.searchsorted(
                centres + _SEARCH_RADIUS_FACTOR * radius
            )
            collisions += self._count(
                np.append(new_lows, highs), np.append(lows, new_highs)
            )
            lows, highs = new_lows, new_highs

            min_collisions = self._least_collisions if radius < _LAST_RADIUS else 0
            candidates = np.flatnonzero(unverified & (collisions >= min_collisions))
            unverified[candidates] = False
            cosines = (self._vectors[candidates] * query).sum(axis=1) / (
                self._norms[candidates] * norm
            )
            top_ids = np.append(top_ids, self._ids[candidates])
            scores = np.append(scores, cosines)
            top_k = np.lexsort((top_ids, -scores))[:count]
            top_ids, scores = top_ids[top_k], scores[top_k]
            if len(top_ids) == count:
                stop_radius = min(math.sqrt(max(2 - 2 * scores[-1], 0)), _LAST_RADIUS)
        return top_ids, scores

    def _count(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        slices = [
            self._members[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.bincount(np.concatenate(slices), minlength=len(self._ids))


def _norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as float64. Power-of-two scaling avoids overflow and preserves cosines."""
    values = table["vector"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(table), -1)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _search_tile(
    queries: pa.Table, block: pa.Table, count: int, lsh_config: LshConfig
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(block):
        index = CollisionIndex(
            block["id"].to_numpy(), _to_scaled_matrix(block), lsh_config
        )
        for query_id, query in zip(
            queries["id"].to_numpy(), _to_scaled_matrix(queries)
        ):
            ids, scores = index.search(query_id, query, count)
            results.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
