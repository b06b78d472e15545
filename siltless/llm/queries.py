"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, when, zeroifnull

from siltless.llm import (
    jaccard,
    language_id,
    line_dedup,
    mixing,
    pieces,
    quality,
    url_filter,
)
from siltless.llm.corpus import read_documents, read_table
from siltless.llm.neighbours import nearest_neighbours
from siltless.llm.sampling import join_label_sample
from siltless.llm.toxicity import fit_toxicity, score_toxicity
from siltless.operators.joins import broadcast_if_small

LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
DOMAIN_EXAMPLES_PER_LABEL = 10_000

TOXICITY_THRESHOLD = 0.3
TOXICITY_EXAMPLES_PER_LABEL = 5000

SITE_RULES = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def language_profiles(
    spark: SparkSession, data_dir: str
) -> list[quality.LanguageProfile]:
    """Fit language profiles on all documents labelled as high quality."""
    high_quality_ids = (
        read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    )
    docs = read_documents(spark, data_dir)
    return quality.fit_profiles(
        docs.join(broadcast_if_small(high_quality_ids), "doc_id", "left_semi")
    )


def piece_model(model_dir: str | None = None) -> pieces.PieceModel:
    """Load the 32,000-piece BPE model from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    model_dir = model_dir or os.environ["TOKENIZER_DIR"]
    return pieces.load_model(os.path.join(model_dir, "piece_bpe_32k.model"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling rates that give each language's high-quality text its target token share.

    The domain classifier is trained on labelled documents. The domain is the language for
    high-quality documents and ``junk`` otherwise.
    """
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    labelled = join_label_sample(docs, labels, "quality", DOMAIN_EXAMPLES_PER_LABEL)
    domain = when(col("quality") == 1, col("lang")).otherwise("junk")
    classifier = mixing.DomainClassifier.fit(
        labelled.withColumn("domain", domain), "domain"
    )
    classified = classifier.classify(docs).select(
        "doc_id", "source", "n_tokens", "posterior"
    )
    weights = {**LANGUAGE_WEIGHTS, "junk": 0.0}
    posteriors = [
        zeroifnull(col("posterior")[name]).alias(f"p_{name}") for name in weights
    ]
    rates = mixing.mix_to_targets(classified, weights).rated
    return rates.select("doc_id", "source", "n_tokens", *posteriors, "rate", "copies")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _fold(4) == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    labelled = join_label_sample(docs, labels, "toxic", TOXICITY_EXAMPLES_PER_LABEL)
    model = fit_toxicity(labelled, examples_per_label=TOXICITY_EXAMPLES_PER_LABEL)
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, language profile distances and quality verdict."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return quality.evaluate_quality(docs, language_profiles(spark, data_dir)).drop(
        "text", "lang"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(docs)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = read_documents(spark, data_dir)
    return jaccard.similarity_components(docs, shingle_words=3, threshold=0.9)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = pieces.encode(
        read_documents(spark, data_dir), piece_model(), decode_again=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where(col("vec_id") % 50 == 0), vectors, count=5)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _fold(5) == 0
    dictionaries = language_id.fit_dictionaries(docs.where(~held_out))
    return language_id.identify_language(docs, dictionaries).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_language").alias("lang_pred"),
        col("confidence").alias("score"),
        "margin",
        (col("language") == language_id.UNDETERMINED).alias("rejected"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL. A site ``rule`` takes precedence over a blocklist ``pattern``."""
    rules = [
        url_filter.site_rule(verdict, site) for site, verdict in SITE_RULES.items()
    ]
    for pattern in url_filter.UNWANTED_PATTERNS:
        rules.append(url_filter.pattern_rule(url_filter.BLOCK, pattern))
    classified = url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)
    matched_rule = col("rule")
    is_site_rule = matched_rule.isin(*SITE_RULES)
    return classified.select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, matched_rule).alias("rule"),
        "verdict",
        when(~is_site_rule, matched_rule).alias("pattern"),
    )
