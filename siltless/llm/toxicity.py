"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

FTRL-proximal training produces sparse weights, so the model serialized to each task is only a few
kilobytes. Scoring requires no shuffle.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from siltless.llm.batches import (
    Kernel,
    replace_with_spaces,
    hash_ngrams,
    hash_words,
    to_list_array,
    map_slices,
    lengths_to_offsets,
    run_starts,
    sorted_unique,
)
from siltless.llm.expressions import text_or_empty, with_struct_fields
from siltless.llm.ftrl import Ftrl, logistic
from siltless.llm.sampling import sample_per_label
from siltless.runtime.scratch import scratch_tables

# Word offsets within a feature: unigram, bigram, and bigrams that skip one or two words.
NGRAM_SHAPES = ((0,), (0, 1), (0, 2), (0, 3))

_UNICODE_PUNCTUATION = "¡¿«»‘’“”„…–— "
_EXAMPLES_PER_SHARD = 2500

# Smoothing strength: the number of pseudo-examples, at the base toxic rate, added to each feature.
_PRIOR_EXAMPLES = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted ``features`` hashes, their ``weights`` and a ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    labelled_df: DataFrame,
    label_col: str = "toxic",
    text_col: str = "text",
    examples_per_label: int = 5000,
    min_doc_freq: int = 3,
    max_features: int = 2**16,
    epochs: int = 5,
    optimizer: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train on up to ``examples_per_label`` distinct, untruncated texts per label (0 and 1).

    Among features found in at least ``min_doc_freq`` texts, up to ``max_features`` are selected by
    their association with the toxic label. Benign words therefore get no weight and cannot dilute
    a toxic score. Each epoch runs FTRL on every shard in parallel and averages the states.

    Rows with a null text or any other label are ignored. If either label is missing, the model has
    no features and predicts the smoothed toxic rate for every text.
    """
    input_df = labelled_df.select(
        col(text_col).alias("text"), col(label_col).cast("int").alias("label")
    )
    sample = sample_per_label(
        input_df.where("label IN (0, 1)"), "text", "label", examples_per_label
    )
    sample = sample.select("text", col("label").cast("int").alias("toxic"))
    num_examples, num_toxic = sample.agg(count("*"), zeroifnull(F.sum("toxic"))).first()
    if num_toxic in (0, num_examples):
        bias = math.log(
            (num_toxic + 1) / (num_examples - num_toxic + _PRIOR_EXAMPLES - 1)
        )
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), bias)

    features, feature_values = _select_features(
        sample, num_toxic / num_examples, min_doc_freq, max_features
    )
    # Model the bias as an extra feature present in every example.
    feature_values = np.append(feature_values, 1.0)
    feature_indices = map_slices(
        col("text"), "array<int>", lambda: _make_feature_lookup_kernel(features)
    )
    examples = sample.select(
        xxhash64("text").alias("order"),
        array_append(feature_indices, len(features)).alias("features"),
        "toxic",
    )
    num_shards = math.ceil(num_examples / _EXAMPLES_PER_SHARD)
    state = np.zeros((2, len(feature_values)))
    with scratch_tables(labelled_df.sparkSession) as materialize:
        examples = materialize(
            examples.withColumn("shard", pmod("order", lit(num_shards)))
        )
        for epoch in range(epochs):
            state = _run_epoch(examples, optimizer, state, feature_values, epoch)
    weights = optimizer.weights(*state) * feature_values
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(features[nonzero], weights[nonzero], float(weights[-1]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` column with the probability that the text is toxic.

    Features are binary, so repeated occurrences count once. Null or empty texts are scored on the
    bias alone. All rows are preserved, and identical texts get identical scores.
    """

    def make_scorer() -> Kernel:
        lookup_features = _make_feature_lookup_kernel(model.features)

        def score(texts: pa.Array) -> pa.Array:
            matches = lookup_features(texts)
            row_ids = matches.value_parent_indices().to_numpy()
            feature_indices = matches.flatten().to_numpy()
            margins = (
                np.bincount(row_ids, model.weights[feature_indices], len(texts))
                + model.bias
            )
            return pa.array(logistic(margins))

        return score

    toxicity = map_slices(text_or_empty(text_col), "double", make_scorer)
    return with_struct_fields(docs, struct(toxicity.alias("toxicity")))


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every n-gram occurrence, ignoring case and punctuation."""
    word_hashes, offsets = hash_words(
        replace_with_spaces(texts, string.punctuation),
        lambda vocabulary: pc.utf8_lower(
            pc.utf8_trim(vocabulary, _UNICODE_PUNCTUATION)
        ),
    )
    word_row_ids = np.arange(len(texts)).repeat(np.diff(offsets))
    row_ids, hashes = [], []
    for shape in NGRAM_SHAPES:
        ngrams = hash_ngrams(word_hashes, shape)
        within_row = np.flatnonzero(
            word_row_ids[: len(ngrams)] == word_row_ids[shape[-1] :]
        )
        row_ids.append(word_row_ids[within_row])
        hashes.append(ngrams[within_row])
    return np.concatenate(row_ids), np.concatenate(hashes).view(np.int64)


def _distinct_ngrams(texts: pa.Array) -> pa.Array:
    row_ids, hashes = _extract_ngrams(texts)
    order = np.lexsort((hashes, row_ids))
    unique_idx = order[run_starts(hashes[order]) | run_starts(row_ids[order])]
    return to_list_array(
        hashes[unique_idx],
        lengths_to_offsets(np.bincount(row_ids[unique_idx], minlength=len(texts))),
    )


def _make_feature_lookup_kernel(features: np.ndarray) -> Kernel:
    """Build a kernel that maps each text to the indices of the ``features`` it contains."""
    # A prefilter on the low hash bits rejects nearly all n-grams before the binary search.
    hash_mask = 2 ** (32 * len(features)).bit_length() - 1
    prefilter = np.zeros(hash_mask + 1, bool)
    prefilter[features & hash_mask] = True

    def lookup_features(texts: pa.Array) -> pa.Array:
        row_ids, hashes = _extract_ngrams(texts)
        candidates = np.flatnonzero(prefilter[hashes & hash_mask])
        positions = features.searchsorted(hashes[candidates])
        is_match = features.take(positions, mode="clip") == hashes[candidates]
        pairs = sorted_unique((row_ids[candidates] << 32 | positions)[is_match])
        features_per_row = np.bincount(pairs >> 32, minlength=len(texts))
        return to_list_array(
            pairs.astype(np.int32), lengths_to_offsets(features_per_row)
        )

    return lookup_features


def _select_features(
    sample: DataFrame, toxic_rate: float, min_doc_freq: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted feature hashes to train on and the log odds ratios used as their values.

    Scaling by this ratio (Wang and Manning, 2012) lets a few predictive words outweigh thousands.
    """
    ngrams = map_slices(col("text"), "array<long>", lambda: _distinct_ngrams)
    doc_freq = col("seen")
    toxic_count = col("toxic")
    smoothed_rate = (toxic_count + _PRIOR_EXAMPLES * toxic_rate) / (
        doc_freq + _PRIOR_EXAMPLES
    )
    log_odds_ratio = log(smoothed_rate / (1 - smoothed_rate)) - math.log(
        toxic_rate / (1 - toxic_rate)
    )
    selected = (
        sample.select("toxic", explode(ngrams).alias("feature"))
        .groupBy("feature")
        .agg(count("*").alias("seen"), F.sum("toxic").alias("toxic"))
        .where((doc_freq >= min_doc_freq) & (log_odds_ratio > 0))
        .orderBy(desc(log_odds_ratio * sqrt(doc_freq)), "feature")
        .limit(max_features)
        .select("feature", log_odds_ratio.alias("value"))
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["value"].to_numpy()


def _run_epoch(
    examples: DataFrame,
    optimizer: Ftrl,
    state: np.ndarray,
    feature_values: np.ndarray,
    epoch: int,
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order").take(
            np.random.default_rng(epoch).permutation(len(shard))
        )
        features = shard["features"].to_numpy(zero_copy_only=False)
        new_state = optimizer.learn(
            state, zip(features, shard["toxic"].to_pylist()), feature_values
        )
        return pa.table({"shard": shard["shard"][:1], "state": [new_state.tobytes()]})

    states_df = examples.groupBy("shard").applyInArrow(
        train_shard, "shard long, state binary"
    )
    states = [
        np.frombuffer(row.state).reshape(state.shape)
        for row in sorted(states_df.collect())
    ]
    return np.mean(states, axis=0)
