"""Vectorized SentencePiece BPE encoding and decoding. Each merge round processes a whole batch.

The sentencepiece library is only used to load the model file. Tasks receive the vocabulary as a
few arrays, and no shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, forall, struct, when

from siltless.llm.batches import (
    to_list_array,
    map_slices,
    lengths_to_offsets,
    to_struct_array,
)
from siltless.llm.expressions import text_or_empty, with_struct_fields
from siltless.llm.merges import MergeTable

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")

# Detects models that normalize text, or trim or collapse whitespace: they encode this differently.
_PROBE_TEXT = "  Ａ ﬁne  café,\té 1984\r\n日本語 \U0001f9ff "


@dataclass(frozen=True)
class PieceModel:
    """A BPE tokenizer. ``character_ids`` is indexed by code point, and ``byte_ids`` by byte."""

    merges: MergeTable
    character_ids: np.ndarray
    byte_ids: np.ndarray
    spellings: pa.Array
    unknown_id: int
    start_id: int
    end_id: int

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Tokenize each text. Pieces never span words, so each distinct word is encoded once."""
        words, offsets = _split_before_spaces(texts)
        word_dict = pc.dictionary_encode(words)
        ids = self._encode_words(word_dict.dictionary).take(word_dict.indices)
        return to_list_array(ids.flatten(), ids.offsets.to_numpy()[offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        piece_bytes = self.spellings.take(flat_ids)
        joined = pc.binary_join(to_list_array(piece_bytes, offsets), b"")
        is_byte = np.isin(np.arange(len(self.spellings)), self.byte_ids)
        # Strip the prefix space added during encoding, but only if it comes from a normal piece.
        nonempty = np.flatnonzero(pc.binary_length(piece_bytes).to_numpy())
        first_ids = np.append(flat_ids[nonempty], 0)[
            nonempty.searchsorted(offsets[:-1])
        ]
        is_normal = ~is_byte[first_ids] & (first_ids != self.unknown_id)
        has_prefix_space = pc.and_(pc.starts_with(joined, " "), is_normal)
        # An empty piece between two byte tokens prevents them from combining into one character.
        has_byte_gap = is_byte[flat_ids[nonempty[1:][np.diff(nonempty) > 1]]].any()
        texts = None if has_byte_gap else _try_decode_utf8(joined)
        if texts is None:
            texts = pa.array(
                [self._spell(row, is_byte) for row in ids.to_pylist()], pa.string()
            )
        return pc.if_else(
            has_prefix_space, pc.utf8_replace_slice(texts, 0, 1, ""), texts
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        text = "".join(words.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        char_ids = self.character_ids.take(code_points, mode="clip")
        # Represent an out-of-vocabulary character as the bitwise complement of its code point.
        symbols = np.where(char_ids >= 0, char_ids, ~code_points)
        symbols, offsets = self.merges.apply(
            symbols, lengths_to_offsets(pc.utf8_length(words).to_numpy())
        )
        is_oov = symbols < 0
        fallback_bytes = (~symbols[is_oov]).tobytes().decode("utf-32-le").encode()
        widths = 1 + np.digitize(~symbols, [0x80, 0x800, 0x10000])
        ids = symbols.repeat(widths)
        ids[ids < 0] = self.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return to_list_array(ids, lengths_to_offsets(widths)[offsets])

    def _spell(self, ids: Sequence[int], is_byte: np.ndarray) -> str:
        """Decode token ids, emitting one replacement character per invalid UTF-8 byte."""
        runs = (
            self.spellings.take(list(run))
            for _, run in groupby(ids, is_byte.__getitem__)
        )
        text = "".join(
            b"".join(run.to_pylist()).decode(errors="surrogateescape") for run in runs
        )
        return _ESCAPED_BYTE.sub("�", text)


def _try_decode_utf8(raw_bytes: pa.Array) -> pa.Array | None:
    try:
        return raw_bytes.cast(pa.string())
    except pa.ArrowInvalid:
        return None


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including their leading spaces, and the word offsets of each text."""
    plain = pc.replace_substring(texts, _SPACE_MARK, " ").cast(pa.large_string())
    padded = pc.if_else(
        pc.equal(plain, ""), plain, pc.binary_replace_slice(plain, 0, 0, " ")
    )
    _, _, data = padded.buffers()
    text_offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    is_space = np.frombuffer(data, np.uint8, text_offsets[-1]) == ord(" ")
    is_word_start = np.append(is_space, True)
    is_word_start[1:] &= ~is_space
    is_word_start[text_offsets] = True
    starts = np.flatnonzero(is_word_start)
    words = pa.Array.from_buffers(
        padded.type, len(starts) - 1, [None, pa.py_buffer(starts), data]
    )
    return words, starts.searchsorted(text_offsets)


def load_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback and no normalization, or raise ``ValueError``.

    The model file only needs to exist on the machine that submits the job.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids, scores, piece_bytes = {}, {}, []
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            byte_ids[int(piece[1:-1], 16)] = piece_id
            piece_bytes.append(bytes.fromhex(piece[3:-1]))
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            piece_bytes.append(processor.decode([piece_id]).encode())
        else:
            scores[piece.replace(_SPACE_MARK, " ")] = piece_id, processor.get_score(
                piece_id
            )
            piece_bytes.append(piece.replace(_SPACE_MARK, " ").encode())
    if len(byte_ids) < 256 or any(" " in piece.lstrip(" ") for piece in scores):
        raise ValueError(f"{path} lacks byte fallback or has pieces that span words")

    char_to_id = {
        ord(piece): piece_id
        for piece, (piece_id, _) in scores.items()
        if len(piece) == 1
    }
    character_ids = np.full(max(char_to_id) + 2, -1, np.int32)
    character_ids[list(char_to_id)] = list(char_to_id.values())
    model = PieceModel(
        MergeTable(scores),
        character_ids,
        np.array([byte_ids[value] for value in range(256)], np.int32),
        pa.array(piece_bytes, pa.binary()),
        processor.unk_id(),
        processor.bos_id(),
        processor.eos_id(),
    )
    probes = [_PROBE_TEXT, *scores]
    if model.encode(pa.array(probes)).to_pylist() != processor.encode(
        probes, num_threads=1
    ):
        raise ValueError(f"{path} is not a plain BPE model without normalization")
    return model


def encode(
    docs: DataFrame,
    model: PieceModel,
    add_start: bool = False,
    add_end: bool = True,
    decode_again: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add an ``ids`` column of token ids, matching the sentencepiece library with sampling off.

    If ``decode_again`` is set, also add the round-tripped text as ``decoded`` in the same pass.
    It matches the input except that U+2581 decodes to a space.
    Null text is treated as empty and yields only the requested BOS/EOS ids. No rows are dropped.
    """

    def encode_slice(texts: pa.Array) -> pa.StructArray:
        ids = model.encode(texts)
        if add_start:
            ids = _insert_into_lists(ids, model.start_id, ids.offsets[:-1])
        if add_end:
            ids = _insert_into_lists(ids, model.end_id, ids.offsets[1:])
        return (
            to_struct_array(ids=ids, decoded=model.decode(ids))
            if decode_again
            else to_struct_array(ids=ids)
        )

    schema = "ids array<int>, decoded string" if decode_again else "ids array<int>"
    return with_struct_fields(
        docs, map_slices(text_or_empty(text_col), schema, lambda: encode_slice)
    )


def decode(docs: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Decode ``ids_col`` into a new ``decoded`` column, matching the sentencepiece library.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    max_id = len(model.spellings) - 1
    is_valid = forall(ids_col, lambda token_id: token_id.between(0, max_id))
    valid_ids = when(is_valid, col(ids_col)).otherwise(array()).cast("array<int>")
    decoded = when(is_valid, map_slices(valid_ids, "string", lambda: model.decode))
    return with_struct_fields(docs, struct(decoded.alias("decoded")))


def _insert_into_lists(
    lists: pa.ListArray, value: int, positions: pa.Array
) -> pa.ListArray:
    """Insert ``value`` into each list. ``positions`` are indices into the flattened values."""
    values = np.insert(lists.flatten().to_numpy(), positions.to_numpy(), value)
    return to_list_array(values, lists.offsets.to_numpy() + np.arange(len(lists) + 1))
