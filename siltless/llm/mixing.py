"""Resample a corpus to match target domain weights, using soft domain assignments.

A document with ``t`` tokens and posterior ``p``, sampled at rate ``r``, contributes an expected
``r * t * p[d]`` tokens to domain ``d``. The rates are fitted so that these sum to the targets.
Row-level work uses only built-in expressions, and only per-domain vectors are collected.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from siltless.llm.expressions import (
    nested_literal,
    deterministic_rand,
    let,
    normalized,
    text_or_empty,
    total,
    with_struct_fields,
    split_words,
)
from siltless.llm.sampling import collect_per_label, sample_per_label
from siltless.runtime.scratch import write_temp_table

# Weight of the pooled word distribution when it is interpolated with each domain's own.
_SMOOTHING = 0.1

# Regularization that keeps steps finite when the posteriors cannot distinguish two domains.
_RIDGE = 1e-3


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed words.

    ``evidence`` holds the log-likelihood ratio for each domain and hash bucket.
    """

    domains: list[str]
    evidence: list[list[float]]
    buckets: int

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        domain: str,
        text: str = "text",
        examples_per_domain: int = 1000,
        buckets: int = 8192,
    ) -> DomainClassifier:
        """Train on up to ``examples_per_domain`` texts for each non-null ``domain``."""
        sample = sample_per_label(labelled, text, domain, examples_per_domain)
        words = sample.select(
            "label", explode(_hash_to_buckets(col("text"), buckets)).alias("bucket")
        )
        count_map = map_from_entries(collect_list(struct("bucket", "count")))
        counts_df = (
            words.groupBy("label", "bucket").count().groupBy("label").agg(count_map)
        )
        counts = dict(collect_per_label(counts_df))
        freqs = np.zeros((len(counts), buckets))
        for domain_freqs, bucket_counts in zip(freqs, counts.values()):
            domain_freqs[list(bucket_counts)] = np.array(
                list(bucket_counts.values())
            ) / sum(bucket_counts.values())
        pooled = freqs.sum(axis=0) / max(len(counts), 1)
        lift = np.divide(freqs, pooled, out=np.ones_like(freqs), where=pooled > 0)
        evidence = np.log((1 - _SMOOTHING) * lift + _SMOOTHING)
        return cls(list(counts), evidence.round(3).tolist(), buckets)

    def classify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Append ``n_tokens`` (word count) and ``posterior`` (a map from domain to probability).

        Words are not independent, so scores are divided by the square root of the word count. Null
        or empty texts get zero tokens and a uniform posterior. With no domains, the map is empty.
        """
        domains = nested_literal(self.domains, "array<string>")
        evidence = nested_literal(self.evidence, "array<array<double>>")

        def predict(words: Column) -> Column:
            def score(log_ratios: Column) -> Column:
                raw_score = aggregate(
                    words, lit(0.0), lambda acc, word: acc + log_ratios[word]
                )
                return raw_score / sqrt(size(words) + 1)

            posterior = map_from_arrays(
                domains, let(transform(evidence, score), _softmax)
            )
            n_tokens = size(words).cast("long")
            return struct(n_tokens.alias("n_tokens"), posterior.alias("posterior"))

        return with_struct_fields(
            docs, let(_hash_to_buckets(text_or_empty(text), self.buckets), predict)
        )


def _hash_to_buckets(text: Column, buckets: int) -> Column:
    return transform(split_words(text), lambda word: pmod(F.hash(word), lit(buckets)))


def _softmax(scores: Column) -> Column:
    exp_scores = let(
        array_max(scores),
        lambda max_score: transform(scores, lambda x: exp(x - max_score)),
    )
    return let(exp_scores, normalized)


@dataclass(frozen=True)
class Mixture:
    """Documents with sampling rates (``rated``), plus target and expected tokens per domain."""

    rated: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    steps: int

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each document repeated ``copies`` times, indexed by ``copy``."""
        sampled = self.rated.where(col("copies") > 0)
        return sampled.withColumn("copy", explode(sequence(lit(1), "copies")))


def mix_to_targets(
    classified: DataFrame,
    weights: Mapping[str, float],
    tokens: float | None = None,
    most_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
    seed: int = 0,
    doc_id: str = "doc_id",
) -> Mixture:
    """Add a sampling ``rate`` and integer ``copies`` to the output of ``DomainClassifier.classify``.

    Rates lie between 0 and ``most_rate`` and minimize the squared error between each domain's
    expected tokens and its share of ``tokens`` under ``weights``. That budget defaults to the corpus
    size, or less if the scarcest domain cannot fill its share. Domains without a weight have a zero
    target, and the weights of domains absent from the corpus are redistributed. If no weight
    remains, all rates are equal. Infeasible targets are approximated as closely as possible.

    Fitting uses projected gradient descent from uniform rates, with one aggregation over two
    materialized columns per step. It stops after ``max_steps``, or once all domain totals are within
    ``tolerance`` times ``tokens`` of their targets or of their values at the previous step.

    ``copies`` is the rate after stochastic rounding, seeded by ``seed``, id and token count.
    Duplicate rows are all counted and get the same result. Documents without words get rate 0.
    """
    if most_rate <= 0 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "The highest rate must be positive, and weights finite and not negative"
        )
    materialized = write_temp_table(classified)
    probs = _posterior_array(list(weights))
    posteriors = materialized.select("n_tokens", explode(array(probs)).alias("chances"))
    overlap = _overlap_matrix(posteriors, len(weights) + 1)
    available = overlap.sum(axis=1)
    targets = _target_tokens(
        available, np.array([*weights.values(), 0.0]), tokens, most_rate
    )
    initial_rate = (
        min(targets.sum() / available.sum(), most_rate) if available.any() else 0.0
    )

    # With this preconditioner, a unit step is exact unless the rates are clipped.
    preconditioner = np.linalg.inv(overlap + np.diag(_RIDGE * np.maximum(available, 1)))
    gradients = []
    expected = initial_rate * available
    previous = np.inf
    abs_tolerance = tolerance * targets.sum()
    while len(gradients) < max_steps:
        if (
            min(np.abs(expected - targets).max(), np.abs(expected - previous).max())
            <= abs_tolerance
        ):
            break
        gradients.append((preconditioner @ (expected - targets)).tolist())
        rate = _sampling_rate(col("chances"), initial_rate, gradients, most_rate)
        previous = expected
        expected = _expected_tokens(posteriors, rate, len(available))

    rate = let(
        probs,
        lambda doc_probs: _sampling_rate(doc_probs, initial_rate, gradients, most_rate),
    )
    random_draw = deterministic_rand(lit(seed), doc_id, "n_tokens")
    fields = let(
        when(col("n_tokens") > 0, rate).otherwise(0.0),
        lambda doc_rate: struct(
            doc_rate.alias("rate"), floor(doc_rate + random_draw).alias("copies")
        ),
    )
    return Mixture(
        with_struct_fields(materialized, fields),
        dict(zip(weights, targets.tolist())),
        dict(zip(weights, expected.tolist())),
        len(gradients),
    )


def _posterior_array(domains: Sequence[str]) -> Column:
    """Return the posterior as an array: one entry per given domain, then one for all the others."""
    domain_probs = transform(
        nested_literal(domains, "array<string>"),
        lambda name: zeroifnull(col("posterior")[name]),
    )
    return let(
        domain_probs,
        lambda probs: array_append(probs, greatest(1 - total(probs), lit(0.0))),
    )


def _overlap_matrix(posteriors: DataFrame, n_domains: int) -> np.ndarray:
    """Sum ``t * p[d] * p[e]`` over all documents for each pair of domains ``(d, e)``."""
    exploded = posteriors.select("*", posexplode("chances").alias("domain", "chance"))
    domain_tokens = col("n_tokens") * col("chance")
    sums = [
        zeroifnull(F.sum(domain_tokens * col("chances")[other]))
        for other in range(n_domains)
    ]
    overlap = np.zeros((n_domains, n_domains))
    for domain, *row in exploded.groupBy("domain").agg(*sums).collect():
        overlap[domain] = row
    return overlap


def _target_tokens(
    available: np.ndarray, weights: np.ndarray, tokens: float | None, most_rate: float
) -> np.ndarray:
    is_eligible = (weights > 0) & (available >= 1)
    if not is_eligible.any():
        weights, is_eligible = available, available >= 1
    shares = np.where(is_eligible, weights, 0) / (weights[is_eligible].sum() or 1)
    if tokens is None:
        tokens = np.min(
            most_rate * available[is_eligible] / shares[is_eligible],
            initial=available.sum(),
        )
    return tokens * shares


def _sampling_rate(
    probs: Column, initial_rate: float, gradients: list[list[float]], most_rate: float
) -> Column:
    """Replay the gradient steps for one document, to avoid materializing rates after each step."""

    def apply_step(rate: Column, gradient: Column) -> Column:
        updated_rate = rate - total(zip_with(probs, gradient, lambda p, grad: p * grad))
        return least(greatest(updated_rate, lit(0.0)), lit(float(most_rate)))

    return aggregate(
        nested_literal(gradients, "array<array<double>>"),
        lit(float(initial_rate)),
        apply_step,
    )


def _expected_tokens(posteriors: DataFrame, rate: Column, n_domains: int) -> np.ndarray:
    sampled = posteriors.select("chances", (rate * col("n_tokens")).alias("tokens"))
    sums = [
        F.sum(col("tokens") * col("chances")[domain]) for domain in range(n_domains)
    ]
    return np.array(sampled.agg(*sums).first())
