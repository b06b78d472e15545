"""Quality filters based on repetition counts and histogram distances from language profiles.

Scoring is a single expression per row, with no shuffle or Python UDF.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    desc,
    get,
    greatest,
    ifnull,
    least,
    length,
    lit,
    log2,
    map_values,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from siltless.llm.expressions import (
    WHITESPACE_CHARS,
    nested_literal,
    has_word,
    let,
    normalized,
    text_or_empty,
    total,
    with_struct_fields,
    split_words,
)
from siltless.llm.sampling import collect_per_label
from siltless.operators.ranking import top_per_key
from siltless.runtime.scratch import scratch_tables

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# Each character is whitespace, a lowercase or caseless letter, or in one of the rarer classes. A
# run of digits counts once; otherwise a single phone number could get a short text rejected.
_LOWERCASE_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
_UPPERCASE_LETTERS = r"\p{Lu}\p{Lt}"
_PUNCTUATION = r""".,;:?!'"()¡¿。、，\p{Pd}\p{Pi}\p{Pf}"""
_RARER_CLASSES = (
    f"[{_UPPERCASE_LETTERS}]",
    r"\p{N}+",
    f"[{_PUNCTUATION}]",
    rf"[^{_UPPERCASE_LETTERS}\p{{N}}{_PUNCTUATION}]",
)
_CLASS_NAMES = [f"class {i}" for i in range(2 + len(_RARER_CLASSES))]


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of character classes and top words in a language's reference text."""

    lang: str
    characters: list[float]
    words: dict[str, float]


_PROFILES_SCHEMA = (
    "array<struct<lang: string, characters: array<double>, words: map<string, double>>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. Jensen-Shannon distances range from 0 to 1.

    Small samples give noisy histograms, so distance checks are skipped below ``least_*_compared``.
    Otherwise the squared threshold is raised by ``noise_allowance`` times the divergence expected
    from sampling noise.
    """

    least_words: int = 10
    most_repeated_percent: int = 20
    most_character_distance: float = 0.17
    most_word_distance: float = 0.28
    least_characters_compared: int = 100
    least_words_compared: int = 50
    noise_allowance: float = 4.0


def fit_profiles(
    reference_docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    vocab_size: int = 20,
    min_words: int = 1000,
) -> list[LanguageProfile]:
    """Fit a profile for each language with at least ``min_words`` words in ``reference_docs``.

    Rows with a null language are ignored, and the input is not deduplicated. Ties in word
    frequency are broken lexicographically.
    """
    df = reference_docs.select(
        col(lang_col).alias("lang"), text_or_empty(text_col).alias("text")
    ).dropna()
    with scratch_tables(reference_docs.sparkSession) as materialize:
        counts = materialize(_count_words_and_classes(df))
        class_aggs = [
            F.sum(when(col("word") == name, col("count"))) for name in _CLASS_NAMES
        ]
        word_counts = counts.where(~col("word").isin(_CLASS_NAMES))
        class_counts = dict(
            collect_per_label(counts.groupBy("lang").agg(array(*class_aggs)))
        )
        word_totals = collect_per_label(word_counts.groupBy("lang").agg(F.sum("count")))
        order_by = [desc("count"), col("word")]
        top_words = top_per_key(
            word_counts, ["lang"], order_by, vocab_size, "rank"
        ).collect()
    return [
        LanguageProfile(
            lang,
            [count / sum(class_counts[lang]) for count in class_counts[lang]],
            {
                word: count / n_words
                for word_lang, word, count, _ in top_words
                if word_lang == lang
            },
        )
        for lang, n_words in word_totals
        if n_words >= min_words
    ]


def _count_words_and_classes(df: DataFrame) -> DataFrame:
    """Count words and character classes in one pass. Class names cannot collide with words."""

    def build_entries(words: Column) -> Column:
        return struct(
            concat(lit(_CLASS_NAMES), words).alias("entries"),
            _class_counts(col("text"), words).alias("classes"),
        )

    return (
        with_struct_fields(df, let(split_words(col("text")), build_entries))
        .select("lang", "classes", posexplode("entries").alias("place", "word"))
        .groupBy("lang", "word")
        .agg(F.sum(coalesce(get("classes", "place"), lit(1))).alias("count"))
    )


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Add each document's counts, distances from the nearest profile, and quality verdict.

    - ``n_words``, ``word_chars``, ``n_symbols``: the number of words, code points in words, and
      ``#*$%&|<>`` symbols.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by 5-grams that occur more than once.
    - ``nearest_lang``, ``character_distance``, ``word_distance``: the profile minimizing the sum of
      both distances, with ties broken by name. Null if there are no words or no profiles.
    - ``base_failed``: whether the document has too few words or too many repeated words.
    - ``kept``, ``reject_reason``: whether all rules passed and, if not, the first that failed.

    Null text is treated as empty and rejected as too short. The word distance check is skipped for
    languages without a profile, but applies when the language is null. Duplicate rows get the
    same result.
    """
    text_expr = text_or_empty(text_col)
    known_langs = [profile.lang for profile in profiles]
    has_profile = (
        ifnull(col(lang_col).isin(known_langs), lit(True)) if lang_col else lit(True)
    )

    def evaluate(text: Column, words: Column) -> Column:
        metrics_expr = struct(
            _quality_counts(text, words).alias("counts"),
            _nearest_profile(text, words, profiles).alias("nearest"),
            length(text).alias("length"),
        )
        return let(
            metrics_expr,
            lambda metrics: _build_verdict(metrics, has_profile, thresholds),
        )

    fields = let(
        text_expr,
        lambda text: let(split_words(text), lambda words: evaluate(text, words)),
    )
    return with_struct_fields(docs, fields)


def _quality_counts(text: Column, words: Column) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(F.filter(split(text, "\n"), has_word), _count_duplicates),
        "n_repeat_words": let(_window_hashes(words), _count_words_in_repeats),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def _window_hashes(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    return transform(
        start_words,
        lambda word, i: xxhash64(
            word, *(words[i + k] for k in range(1, REPEAT_WINDOW))
        ),
    )


def _count_words_in_repeats(ngram_hashes: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent. Each span is cut off at the start of the next, so
    overlapping words count once.
    """

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                *(get(sorted_ngrams, i + step)["hash"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def span_length(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))

        return total(transform(starts, span_length))

    indexed = transform(
        ngram_hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
    )
    n_repeat_words = let(
        let(sort_array(indexed), find_repeat_starts), count_covered_words
    )
    return when(_count_duplicates(ngram_hashes) > 0, n_repeat_words).otherwise(0)


def _class_counts(text: Column, words: Column) -> Column:
    """Count characters per class, stripping the two most common classes first to scan less text."""

    def count_classes(remaining: Column) -> Column:
        word_chars = length(array_join(words, ""))
        rare_counts = [
            regexp_count(remaining, lit(pattern)) for pattern in _RARER_CLASSES
        ]
        return array(
            length(text) - word_chars, word_chars - length(remaining), *rare_counts
        )

    return let(
        regexp_replace(text, f"[{_LOWERCASE_LETTERS}{WHITESPACE_CHARS}]+", ""),
        count_classes,
    )


def _common_word_shares(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return each ``vocabulary`` word found in ``words`` and its relative frequency, ``share``."""

    def compute_frequencies(vocab_words: Column) -> Column:
        def build_entry(word: Column) -> Column:
            count = size(vocab_words) - size(array_remove(vocab_words, word))
            return struct(word.alias("word"), (count / size(words)).alias("share"))

        return transform(array_distinct(vocab_words), build_entry)

    return let(F.filter(words, lambda word: word.isin(vocabulary)), compute_frequencies)


def _js_similarity_term(p: Column, q: Column) -> Column:
    """Return one bin's contribution to 1 - Jensen-Shannon divergence, or 0 if either input is 0."""
    bits = p * log2((p + q) / p) + q * log2((p + q) / q)
    return when((p > 0) & (q > 0), bits / 2).otherwise(0.0)


def _js_distance(left: Column, right: Column) -> Column:
    """Compute the Jensen-Shannon distance. Bins empty in either histogram can be omitted."""
    return sqrt(
        greatest(1 - total(zip_with(left, right, _js_similarity_term)), lit(0.0))
    )


def _word_distance(observed: Column, expected: Column) -> Column:
    """Compute the word distance, using one bin per profile word and one for all other words."""

    def add_other_bin(freqs: Column, vocab_freqs: Column) -> Column:
        return array_append(freqs, 1 - total(vocab_freqs))

    def compute_distance(matched: Column) -> Column:
        expected_freqs = transform(matched, lambda entry: expected[entry["word"]])
        return _js_distance(
            add_other_bin(matched["share"], matched["share"]),
            add_other_bin(expected_freqs, map_values(expected)),
        )

    return let(
        F.filter(observed, lambda entry: expected[entry["word"]].isNotNull()),
        compute_distance,
    )


def _nearest_profile(
    text: Column, words: Column, profiles: Sequence[LanguageProfile]
) -> Column:
    vocabulary = sorted({word for profile in profiles for word in profile.words})
    class_freqs = let(_class_counts(text, words), normalized)
    histograms = struct(
        class_freqs.alias("characters"),
        _common_word_shares(words, vocabulary).alias("words"),
    )

    def find_nearest(observed: Column) -> Column:
        def compute_distances(profile: Column) -> Column:
            return struct(
                profile["lang"].alias("lang"),
                _js_distance(observed["characters"], profile["characters"]).alias(
                    "characters"
                ),
                _word_distance(observed["words"], profile["words"]).alias("words"),
                (size(profile["words"]) + 1).alias("word_bins"),
            )

        distances = transform(
            nested_literal(list(map(asdict, profiles)), _PROFILES_SCHEMA),
            compute_distances,
        )
        scored = transform(
            distances, lambda x: struct(x["characters"] + x["words"], x.alias("match"))
        )
        return array_min(scored)["match"]

    return when(size(words) > 0, let(histograms, find_nearest))


def _build_verdict(
    metrics: Column, has_profile: Column, thresholds: QualityThresholds
) -> Column:
    counts = metrics["counts"]
    nearest = metrics["nearest"]
    n_words = counts["n_words"]

    def is_outlier(
        distance: Column,
        max_distance: float,
        n_bins: Column,
        n_obs: Column,
        min_obs: int,
    ) -> Column:
        sampling_noise = try_divide(n_bins - 1, 8 * math.log(2) * n_obs)
        return (n_obs >= min_obs) & (
            distance**2 > max_distance**2 + thresholds.noise_allowance * sampling_noise
        )

    too_short = n_words < thresholds.least_words
    repetitive = (
        100 * counts["n_repeat_words"] > thresholds.most_repeated_percent * n_words
    )
    is_character_outlier = is_outlier(
        nearest["characters"],
        thresholds.most_character_distance,
        lit(len(_CLASS_NAMES)),
        metrics["length"],
        thresholds.least_characters_compared,
    )
    is_word_outlier = has_profile & is_outlier(
        nearest["words"],
        thresholds.most_word_distance,
        nearest["word_bins"],
        n_words,
        thresholds.least_words_compared,
    )
    reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(is_character_outlier, "odd_characters")
        .when(is_word_outlier, "odd_words")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return struct(
        *(counts[name].alias(name) for name in count_cols),
        (too_short | repetitive).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reject_reason"),
        nearest["lang"].alias("nearest_lang"),
        nearest["characters"].alias("character_distance"),
        nearest["words"].alias("word_distance"),
    )
