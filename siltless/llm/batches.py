"""Working on Arrow batches inside a task, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Working memory is a small multiple of this, plus that of the longest single value.
SLICE_LENGTH = 2 * 1024 * 1024

Kernel = Callable[[pa.Array], pa.Array]


def map_slices(
    values: Column, result_type: str, make_kernel: Callable[[], Kernel]
) -> Column:
    """Apply a kernel to non-null texts or lists. Each task calls ``make_kernel`` once."""

    def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            yield from map(kernel, _iter_slices(batch))

    return arrow_udf(in_slices, result_type)(values)


def _iter_slices(batch: pa.Array) -> Iterator[pa.Array]:
    measure = (
        pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
    )
    slice_of = lengths_to_offsets(measure(batch).to_numpy())[:-1] // SLICE_LENGTH
    for start, end in pairwise([*np.flatnonzero(run_starts(slice_of)), len(batch)]):
        yield batch[start:end]


def to_struct_array(**fields: object) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """``np.unique``, several times faster for integers that seldom repeat."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit numbers that spreads each bit: the SplitMix64 finalizer."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def replace_with_spaces(texts: pa.Array, characters: str) -> pa.Array:
    """Replace each of some ASCII ``characters`` by a space."""
    validity, offsets, data = pa.concat_arrays([texts]).buffers()
    blanks = bytes.maketrans(characters.encode("ascii"), b" " * len(characters))
    blanked = pa.py_buffer(data.to_pybytes().translate(blanks))
    return pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, blanked])


def hash_words(texts: pa.Array, normalize: Kernel) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words in order, and the offsets of each text's words among them.

    Only distinct words are normalized and hashed. Those that end up empty are left out.
    """
    split = pc.ascii_split_whitespace(texts)
    words = pc.dictionary_encode(split.flatten())
    distinct = normalize(words.dictionary).cast(pa.large_binary())
    spellings = distinct.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(distinct)
    )
    numbers = words.indices.to_numpy()
    real = (pc.binary_length(distinct).to_numpy() > 0)[numbers]
    return hashes[numbers[real]], lengths_to_offsets(real)[split.offsets.to_numpy()]


def hash_ngrams(words: np.ndarray, shape: Sequence[int]) -> np.ndarray:
    """For each position that has room, the hash of the words at the distances ``shape`` from it."""
    count = max(len(words) - shape[-1], 0)
    hashes = np.full(count, sum(1 << distance for distance in shape) % 2**64, np.uint64)
    for distance in shape:
        hashes = mix_hashes(hashes + words[distance : distance + count])
    return hashes
