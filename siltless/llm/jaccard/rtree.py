"""Per-task similarity join: index a block of sets in a count-vector R-tree, then filter and verify.

Based on Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure
Indexes" (2017).

Each row in a block has an ``id``, its packed ``shingles``, and a ``label`` shared by rows known to
be connected. ``indexed`` rows are loaded into the tree, and ``asking`` rows query it.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

_FANOUT = 16
_LEAST_DIMENSIONS, _MOST_DIMENSIONS = 32, 1024


def to_count_vector(shingles: np.ndarray, dimensions: int) -> np.ndarray:
    """Count shingles per hash bucket. The element-wise minimum bounds the overlap of two sets."""
    buckets = (shingles % dimensions).view(np.int64)
    return np.bincount(buckets, minlength=dimensions).astype(np.int32)


def meets_threshold(threshold: Fraction, overlap, union):
    """Check ``overlap / union >= threshold`` using exact integer arithmetic."""
    return overlap * threshold.denominator >= union * threshold.numerator


class CountVectorTree:
    """A bulk-loaded R-tree. Each node stores its upper bounding corner and minimum set size."""

    def __init__(self, points: np.ndarray) -> None:
        sizes = points.sum(axis=1)
        self._order = _order_for_bulk_load(
            np.column_stack((sizes, points)), np.arange(len(points))
        )
        corners = points[self._order]
        sizes = sizes[self._order]
        self._levels = [(corners, sizes)]
        while len(corners) > _FANOUT:
            starts = np.arange(0, len(corners), _FANOUT)
            corners = np.maximum.reduceat(corners, starts)
            sizes = np.minimum.reduceat(sizes, starts)
            self._levels.insert(0, (corners, sizes))

    def search(self, point: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return indices of points whose Jaccard upper bound with ``point`` meets ``threshold``."""
        size, nodes = point.sum(), np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            max_overlap = np.minimum(corners[nodes], point).sum(axis=1)
            min_union = size + np.maximum(min_sizes[nodes] - max_overlap, 0)
            nodes = nodes[meets_threshold(threshold, max_overlap, min_union)]
        return self._order[nodes]


def _order_for_bulk_load(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points so nearby ones share a leaf, splitting recursively on the widest dimension."""
    if len(indices) <= _FANOUT:
        return indices
    split_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[points[indices, split_dim].argsort(kind="stable")]
    mid = _FANOUT * max(len(indices) // (2 * _FANOUT), 1)
    return np.concatenate(
        (
            _order_for_bulk_load(points, indices[:mid]),
            _order_for_bulk_load(points, indices[mid:]),
        )
    )


class _Block:
    """A block's shingle sets and their index, with query-only rows sorted first."""

    def __init__(self, rows: pa.Table, threshold: Fraction) -> None:
        self.rows = rows.sort_by([("indexed", "ascending"), ("id", "ascending")])
        self.indexed = self.rows["indexed"].to_numpy()
        self.asking = np.flatnonzero(self.rows["asking"].to_numpy())
        self._threshold = threshold
        self._sets = [
            np.frombuffer(packed.as_buffer(), np.uint64)
            for packed in self.rows["shingles"]
        ]
        self._first_indexed = np.count_nonzero(~self.indexed)
        indexed_sets = self._sets[self._first_indexed :]
        # About two buckets per shingle keep the upper bound close to the true overlap.
        target_dimensions = 2 * sum(map(len, indexed_sets)) // len(indexed_sets)
        self._dimensions = min(
            max(target_dimensions, _LEAST_DIMENSIONS), _MOST_DIMENSIONS
        )
        self._tree = CountVectorTree(
            np.stack([to_count_vector(s, self._dimensions) for s in indexed_sets])
        )

    def candidates(self, row: int) -> np.ndarray:
        """Return the indices of candidate matches for ``row`` among the rows after it."""
        point = to_count_vector(self._sets[row], self._dimensions)
        indices = self._tree.search(point, self._threshold) + self._first_indexed
        return indices[indices > row]

    def verify(self, row: int, candidate: int) -> float | None:
        """Return the exact Jaccard similarity of two rows, or None if it is below the threshold."""
        left = self._sets[row]
        right = self._sets[candidate]
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        union = len(left) + len(right) - overlap
        return (
            overlap / union
            if meets_threshold(self._threshold, overlap, union)
            else None
        )


def connect(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Map each indexed or newly linked label ``a`` to the first label ``b`` in its component.

    Pairs that are already connected are skipped, so near-duplicates cost one verification each.
    """
    block = _Block(rows, threshold)
    labels = block.rows["label"].to_numpy()
    _, first_indices, inverse = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_indices[inverse]
    for row in block.asking:
        if not roots.any():
            break
        candidates = block.candidates(row)
        for candidate in candidates[roots[candidates] != roots[row]]:
            low, high = sorted((roots[row], roots[candidate]))
            if low != high and block.verify(row, candidate):
                roots[roots == high] = low
    output_rows = np.unique(
        first_indices[inverse][block.indexed | (labels[roots] != labels)]
    )
    return pa.table({"a": labels[output_rows], "b": labels[roots[output_rows]]})


def list_links(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Return all similar (query, indexed) row pairs as ids ``a < b`` with their ``jaccard``."""
    block = _Block(rows, threshold)
    ids = block.rows["id"].to_pylist()
    links = [
        {
            "a": min(ids[row], ids[candidate]),
            "b": max(ids[row], ids[candidate]),
            "jaccard": jaccard,
        }
        for row in block.asking
        for candidate in block.candidates(row)
        if ids[row] != ids[candidate] and (jaccard := block.verify(row, candidate))
    ]
    return pa.Table.from_pylist(
        links, pa.schema({"a": "int64", "b": "int64", "jaccard": "double"})
    )
