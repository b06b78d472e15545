"""Language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    octet_length,
    sort_array,
    struct,
)

from siltless.llm.batches import (
    Kernel,
    replace_with_spaces,
    to_list_array,
    map_slices,
    lengths_to_offsets,
    to_struct_array,
)
from siltless.llm.expressions import text_or_empty, with_struct_fields
from siltless.llm.sampling import collect_per_label, sample_per_label

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "language string, best_language string, confidence double, margin double"
)
_NON_LETTERS = string.punctuation + string.digits

# Compress in chunks, or a long text would mostly match against itself instead of the dictionary.
_CHUNK_BYTES = 4096

# Zstandard stores incompressible chunks raw, so without padding all languages tie on short texts.
_PADDING = b" " * 64

# Softmax temperature: saving this many bytes makes a language e times as likely.
_BYTES_PER_NAT = 2.0


def fit_dictionaries(
    labelled: DataFrame,
    lang: str = "lang",
    text: str = "text",
    examples_per_language: int = 1000,
    dictionary_bytes: int = 96 * 1024,
) -> dict[str, bytes]:
    """Build a raw-content dictionary per language from up to ``examples_per_language`` full texts.

    Each holds the words with the highest document frequency. The most frequent come last, where
    back-references are cheapest, and ties are broken lexicographically. Rows with a null language
    or text are ignored, and duplicate texts count once.
    """
    sample = sample_per_label(labelled, text, lang, examples_per_language)
    words = array_distinct(
        map_slices(col("text"), "array<string>", lambda: _normalized_words)
    )
    counts = (
        sample.select("label", explode(words).alias("word"))
        .groupBy("label", "word")
        .count()
    )
    frequency_window = Window.partitionBy("label").orderBy(desc("count"), "word")
    ranked_words = counts.where(octet_length("word") < _CHUNK_BYTES).withColumn(
        "depth", F.sum(octet_length("word") + 1).over(frequency_window)
    )
    sorted_words = sort_array(collect_list(struct("depth", "word")), asc=False)["word"]
    top_words = ranked_words.where(col("depth") < dictionary_bytes)
    contents = top_words.groupBy("label").agg(array_join(sorted_words, " "))
    return {
        language: f" {content} ".encode()
        for language, content in collect_per_label(contents)
    }


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    min_saved_bytes: int = 2,
    text: str = "text",
) -> DataFrame:
    """Compress each full text with every dictionary and append the prediction columns.

    - ``best_language``: the language with the smallest compressed size, with ties broken by name.
    - ``margin``: the fraction of bytes it saves over the runner-up, or 1 if there is no runner-up.
    - ``confidence``: its probability among all languages, from 0 to 1.
    - ``language``: the best language, or ``und`` if it misses ``min_margin`` or ``min_saved_bytes``.

    Case, digits and punctuation are ignored. A text that is null or has no letters gets ``und`` in
    both language columns, with margin and confidence 0, as does every text if there are no
    dictionaries. All rows are preserved, and no shuffle is needed.
    """
    languages = np.array([*sorted(dictionaries), UNDETERMINED])

    def make_classifier() -> Kernel:
        compressors = [
            _build_compressor(dictionaries[language]) for language in languages[:-1]
        ]

        def classify(texts: pa.Array) -> pa.Array:
            normalized = (
                pc.binary_join(_normalized_words(texts), " ")
                .cast(pa.binary())
                .to_pylist()
            )
            sizes = np.array(
                [
                    [_size(doc, compressor) for compressor in compressors] or [0]
                    for doc in normalized
                ]
            )
            is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
                False
            ) & bool(compressors)
            sorted_sizes = np.sort(sizes, axis=1)
            runner_up = sorted_sizes[:, min(1, sorted_sizes.shape[1] - 1)]
            saved_bytes = (
                runner_up - sorted_sizes[:, 0] if len(compressors) > 1 else runner_up
            )
            margin = saved_bytes / np.maximum(runner_up, 1)
            confidence = 1 / np.exp(
                (sorted_sizes[:, :1] - sorted_sizes) / _BYTES_PER_NAT
            ).sum(axis=1)
            best_index = np.where(is_classifiable, sizes.argmin(axis=1), -1)
            is_confident = (margin >= min_margin) & (saved_bytes >= min_saved_bytes)
            return to_struct_array(
                language=pa.array(
                    languages[np.where(is_confident, best_index, -1)].tolist()
                ),
                best_language=pa.array(languages[best_index].tolist()),
                confidence=confidence * is_classifiable,
                margin=margin * is_classifiable,
            )

        return classify

    return with_struct_fields(
        docs, map_slices(text_or_empty(text), _PREDICTION_SCHEMA, make_classifier)
    )


def _normalized_words(texts: pa.Array) -> pa.ListArray:
    lowered = pc.utf8_lower(replace_with_spaces(texts, _NON_LETTERS)).cast(pa.string())
    tokenized = pc.ascii_split_whitespace(lowered)
    words = tokenized.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return to_list_array(
        words.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[tokenized.offsets.to_numpy()],
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=_CHUNK_BYTES, dict_size=len(content), min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    chunks = (
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    )
    return sum(len(compressor.compress(b" " + chunk + _PADDING)) for chunk in chunks)
