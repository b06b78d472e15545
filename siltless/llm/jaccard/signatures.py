"""Shingle sets, and the signatures used as blocking keys to send similar sets to the same task.

A set's shingles are hashed into buckets, and each signature is a hash of one bucket's contents. Two
sets that differ in ``d`` shingles differ in at most ``d`` buckets. If each emits signatures for its
``d + 1 + spare`` largest buckets, they share at least ``1 + spare`` signatures, and still share one
after each drops the ``spare`` that are most frequent in the corpus. This prunes the signatures of
boilerplate and common phrases.

Both sets must use the same buckets. These are determined by the larger set's level (log2 of its
size, rounded up), so a set emits signatures at every level where it could have a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from siltless.llm.batches import (
    hash_ngrams,
    hash_words,
    to_list_array,
    lengths_to_offsets,
    mix_hashes,
    sorted_unique,
    to_struct_array,
)

SKETCH_SCHEMA = "struct<n_shingles: long, fingerprint: binary, signatures: array<long>>"

# Each signature encodes its level as signature % LEVELS.
LEVELS = 32

_MIN_LEVEL = 5


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words produces a single
    shingle, and a text with no words produces none.
    """
    words, offsets = hash_words(texts, pc.ascii_lower)
    shingles = hash_ngrams(words, range(width))
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            yield sorted_unique(shingles[start : end - width + 1])
        else:
            yield hash_ngrams(words[start:end], range(max(end - start, 1)))


class SignatureGenerator:
    """Generates signatures of ``width``-word shingle sets for a Jaccard join at ``threshold``."""

    def __init__(self, width: int, threshold: Fraction) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]"
            )
        self.width = width
        self.threshold = threshold
        self._layouts: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def spare(self, level: int) -> int:
        """Return how many of a set's signatures at ``level`` can safely be dropped."""
        return 12 + self._most_differences(2 * 2**level) // 8

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit shingle set fingerprint, and signatures."""
        sets = list(shingle_sets(texts, self.width))
        signatures = [self.sign(shingles) for shingles in sets]
        return to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            fingerprint=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            signatures=to_list_array(
                np.concatenate(signatures),
                lengths_to_offsets(list(map(len, signatures))),
            ),
        )

    def pack(self, texts: pa.Array) -> pa.Array:
        """Serialize each text's shingle set to bytes."""
        return pa.array(
            (shingles.tobytes() for shingles in shingle_sets(texts, self.width)),
            pa.binary(),
        )

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        if not size:
            return np.empty(0, np.int64)
        max_match_size = size * self.threshold.denominator // self.threshold.numerator
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(shingles, out=prefix_sums[1:])
        selected = []
        for level in range(_size_level(size), _size_level(max_match_size) + 1):
            lower_bounds, salts = self._layout(level)
            # Each bucket is a hash range, so it maps to a contiguous slice of the sorted set.
            offsets = np.append(shingles.searchsorted(lower_bounds), size)
            sums = prefix_sums[offsets]
            signatures = mix_hashes(sums[1:] - sums[:-1] + salts) * LEVELS + level
            largest_first = np.lexsort((signatures, offsets[:-1] - offsets[1:]))
            max_differences = self._most_differences(
                size + min(max_match_size, 2**level)
            )
            selected.append(
                signatures[largest_first[: max_differences + 1 + self.spare(level)]]
            )
        return np.concatenate(selected).view(np.int64)

    def _most_differences(self, combined_size: int) -> int:
        """Return the maximum size of the symmetric difference of two similar sets."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return combined_size * (denominator - numerator) // (denominator + numerator)

    def _layout(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each bucket's lower bound at ``level``, and a salt to tell buckets apart."""
        if level not in self._layouts:
            max_signatures = (
                self._most_differences(2 * 2**level) + 1 + self.spare(level)
            )
            # Use 25% extra buckets so that the smallest, least selective ones can be skipped.
            buckets = np.arange(max_signatures * 5 // 4, dtype=np.uint64)
            self._layouts[level] = buckets * np.uint64(
                2**64 // len(buckets)
            ), mix_hashes(buckets)
        return self._layouts[level]


def _size_level(size: int) -> int:
    return max((size - 1).bit_length(), _MIN_LEVEL)
