"""Vectorized byte-pair encoding (BPE) merges over a batch of words in one flat symbol array."""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from siltless.llm.batches import lengths_to_offsets, run_starts

_NO_RANK = np.iinfo(np.int32).max

# For words up to this length, searching for split points costs more than it saves.
_MAX_UNSPLIT_LENGTH = 32

# Vectorized merging takes one round per merge and scans the whole word each round, which is
# quadratic. Words longer than this use a heap instead, which produces the same merges.
_MAX_VECTORIZED_LENGTH = 256


class MergeTable:
    """Maps symbol pairs to their merged piece and rank. The highest score has the lowest rank."""

    def __init__(self, vocab: Mapping[str, tuple[int, float]]) -> None:
        """Build the merge rules from ``vocab``, which maps each piece to its id and score."""
        scores = sorted({score for _, score in vocab.values()}, reverse=True)
        rank_by_score = {score: rank for rank, score in enumerate(scores)}
        merges = sorted(
            (
                vocab[piece[:split]][0] << 32 | vocab[piece[split:]][0],
                rank_by_score[score],
                piece_id,
            )
            for piece, (piece_id, score) in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        pairs, ranks, results = zip(*merges)
        self._pairs = np.array(pairs, np.int64)
        self._ranks = np.array(ranks, np.int32)
        self._results = np.array(results, np.int32)
        adjacent = {
            vocab[left][0] << 32 | vocab[right][0]
            for piece in vocab
            for left, right in pairwise(piece)
            if left in vocab and right in vocab
        }
        self._adjacent = np.array(sorted(adjacent), np.int64)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges within each word and return the new symbols and word offsets.

        Words are the non-empty slices between ``offsets``. Negative symbols are never merged.
        """
        boundaries = self._cut_at_seams(symbols, offsets)
        lengths = np.diff(boundaries)
        merged = symbols.copy()
        keep_mask = np.ones(len(symbols), bool)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        positions = np.flatnonzero(is_short.repeat(lengths))
        self._merge_in_rounds(merged, keep_mask, positions, lengths[is_short])
        if not is_short.all():
            outcomes = zip(self._ranks.tolist(), self._results.tolist())
            rules = dict(zip(self._pairs.tolist(), outcomes))
            for start, end in zip(
                boundaries[:-1][~is_short], boundaries[1:][~is_short]
            ):
                _merge_from_heap(merged[start:end], keep_mask[start:end], rules)
        return merged[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _cut_at_seams(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Add boundaries in long words between characters that are not adjacent in any piece.

        No merge can cross these, so unspaced text such as Chinese splits safely into short words.
        """
        lengths = np.diff(offsets)
        positions = np.flatnonzero((lengths > _MAX_UNSPLIT_LENGTH).repeat(lengths))
        pairs = symbols[positions - 1].astype(np.int64) << 32 | symbols[positions]
        nearest = self._adjacent.take(self._adjacent.searchsorted(pairs), mode="clip")
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[positions] = nearest != pairs
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merge rank and resulting piece id for each pair."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.minimum(self._pairs.searchsorted(pairs), len(self._pairs) - 1)
        ranks = np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_RANK)
        return ranks, self._results[indices]

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        keep_mask: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Merge the leftmost lowest-rank pair of every unfinished word in each round.

        ``positions`` indexes the words' symbols. Each position tracks the rank and result of the
        pair starting there. Consumed symbols and finished words are dropped after every round.
        """
        ranks, results = self._look_up(
            symbols[positions], np.roll(symbols[positions], -1)
        )
        ranks[lengths.cumsum() - 1] = _NO_RANK
        while len(positions):
            ends = lengths.cumsum()
            starts = ends - lengths
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_active = min_ranks < _NO_RANK
            candidates = np.flatnonzero(
                ranks == np.where(is_active, min_ranks, -1).repeat(lengths)
            )
            merge_idx = candidates[run_starts(ends.searchsorted(candidates, "right"))]

            merged = results[merge_idx]
            symbols[positions[merge_idx]] = merged
            keep_mask[positions[merge_idx + 1]] = False
            ranks[merge_idx] = _NO_RANK
            in_bounds = merge_idx > starts[is_active]
            prev_idx = merge_idx[in_bounds] - 1
            ranks[prev_idx], results[prev_idx] = self._look_up(
                symbols[positions[prev_idx]], merged[in_bounds]
            )
            in_bounds = merge_idx + 2 < ends[is_active]
            next_symbols = symbols[positions[merge_idx[in_bounds] + 2]]
            ranks[merge_idx[in_bounds]], results[merge_idx[in_bounds]] = self._look_up(
                merged[in_bounds], next_symbols
            )

            is_pending = is_active.repeat(lengths)
            is_pending[merge_idx + 1] = False
            positions = positions[is_pending]
            ranks = ranks[is_pending]
            results = results[is_pending]
            lengths = lengths[is_active] - 1


def _merge_from_heap(
    word: np.ndarray, keep_mask: np.ndarray, rules: Mapping[int, tuple[int, int]]
) -> None:
    """Merge one word in place in O(n log n), lowest rank first and leftmost on ties."""
    symbols = [*word.tolist(), -1]
    next_idx = list(range(1, len(symbols) + 1))
    prev_idx = list(range(-1, len(word)))
    heap: list[tuple[int, int, int]] = []

    def get_rule(left: int) -> tuple[int, int] | None:
        return (
            rules.get(symbols[left] << 32 | symbols[next_idx[left]])
            if left >= 0
            else None
        )

    def push_candidate(left: int) -> None:
        if rule := get_rule(left):
            heapq.heappush(heap, (rule[0], left, rule[1]))

    for position in range(len(word)):
        push_candidate(position)
    while heap:
        rank, left, result = heapq.heappop(heap)
        if get_rule(left) == (rank, result):
            right = next_idx[left]
            symbols[left], symbols[right], keep_mask[right] = result, -1, False
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            push_candidate(prev_idx[left])
            push_candidate(left)
    word[:] = symbols[:-1]
