"""Deterministic stratified sampling of training data, capped per label."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, isnotnull

from siltless.llm.expressions import nested_literal, deterministic_rand, text_or_empty
from siltless.operators.joins import broadcast_if_small
from siltless.operators.ranking import top_per_key
from siltless.runtime.scratch import checkpoint

# Models store parameters per label, so capping the label count bounds the model size.
MAX_LABELS = 500

_EXAMPLES_PER_TASK = 500


def collect_per_label(df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per label, sorted by label; raise above ``MAX_LABELS``."""
    rows = df.limit(MAX_LABELS + 1).collect()
    if len(rows) > MAX_LABELS:
        raise ValueError(f"A model may have at most {MAX_LABELS} labels")
    return sorted(rows)


def sample_per_label(
    labelled: DataFrame, text_col: str, label_col: str, max_per_label: int
) -> DataFrame:
    """Sample up to ``max_per_label`` distinct, untruncated texts per label.

    Returns a checkpointed DataFrame of ``label`` (cast to string) and ``text``. Rows with a null
    label or text are dropped. Texts are sampled by content hash before any shuffle, so the sample
    is independent of ids and partitioning, and duplicate texts count once.
    """
    df = labelled.where(isnotnull(label_col) & isnotnull(text_col)).select(
        col(label_col).cast("string").alias("label"),
        text_or_empty(text_col).alias("text"),
    )
    counts = _count_per_label(labelled, label_col)
    n_partitions = math.ceil(
        sum(min(count, max_per_label) for count in counts.values()) / _EXAMPLES_PER_TASK
    )
    return checkpoint(
        _sample_keys_per_label(df, "text", counts, max_per_label).repartition(
            max(n_partitions, 1)
        )
    )


def join_label_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_per_label: int,
    id_col: str = "doc_id",
) -> DataFrame:
    """Sample up to ``max_per_label`` ids per non-null label and return their labelled documents.

    Ids are sampled before the join to avoid shuffling text, even with a corpus-sized labels table.
    """
    df = (
        labels.select(id_col, label_col)
        .dropna()
        .withColumn("label", col(label_col).cast("string"))
    )
    sampled = _sample_keys_per_label(
        df, id_col, _count_per_label(labels, label_col), max_per_label
    ).select(id_col, label_col)
    return docs.drop(label_col).join(broadcast_if_small(checkpoint(sampled)), id_col)


def _count_per_label(df: DataFrame, label_col: str) -> dict[str, int]:
    labels = df.select(col(label_col).cast("string").alias("label")).dropna()
    return dict(collect_per_label(labels.groupBy("label").count()))


def _sample_keys_per_label(
    df: DataFrame, key_col: str, counts: dict[str, int], max_per_label: int
) -> DataFrame:
    # Oversample by 2x so that enough rows remain after deduplication.
    fractions = {label: 2 * max_per_label / count for label, count in counts.items()}
    sampled = df.where(
        deterministic_rand(key_col)
        < nested_literal(fractions, "map<string, double>")[col("label")]
    )
    return top_per_key(
        sampled.distinct(),
        ["label"],
        [deterministic_rand(key_col)],
        max_per_label,
        "rank",
    ).drop("rank")
