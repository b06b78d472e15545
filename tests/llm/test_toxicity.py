import math
import zlib

import numpy as np
import pytest

from siltless.llm import queries
from siltless.llm.ftrl import Ftrl
from siltless.llm.sampling import join_label_sample, sample_per_label
from siltless.llm.toxicity import fit_toxicity, score_toxicity
from tests.helpers import assert_same_rows, read_rows, as_tuples
from tests.llm.corpora import (
    documents,
    collect_in_id_order,
    get_physical_plan,
    prose,
    table,
    with_edge_case_rows,
)

LABELLED_SCHEMA = "text string, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    # Synthetic insults: a unigram, and a skip-gram (one-word gap) that is toxic only in this order.
    rows = [(f"{prose(n, 40)} grobnik", 1) for n in range(40)]
    rows += [(f"you x{n} turnip {prose(n, 40)}", 1) for n in range(40, 80)]
    rows += [(f"turnip {prose(n, 40)} you", 0) for n in range(80, 400)]
    return fit_toxicity(
        table(spark, [*rows, (None, 1), ("grobnik", None), ("a", 7)], LABELLED_SCHEMA)
    )


def test_learns_sparse_unigram_and_skip_gram_features(spark, model):
    texts = [
        f"{prose('a')} «GROBNIK!»",
        f"{prose('b')} you utter turnip",
        f"{prose('c')} turnip for you",
        prose("d"),
        "you utter",
        "turnip",
        "",
        None,
    ]
    scores = collect_in_id_order(
        score_toxicity(documents(spark, texts).coalesce(1), model), "toxicity"
    )

    assert [score >= 0.3 for score in scores] == [True] * 2 + [False] * 6
    assert scores[-1] == scores[-2] == pytest.approx(1 / (1 + math.exp(-model.bias)))
    assert len(model.features) < 20


def test_detects_toxic_word_in_padded_text(spark, model):
    padded_df = documents(spark, ["harmless words " * 200_000 + "grobnik"])

    assert score_toxicity(padded_df, model).first().toxicity > 0.5


def test_ftrl_update_matches_published_formula():
    learner = Ftrl(alpha=1.0, beta=1.0, l1=0.25, l2=0.0)
    state = learner.learn(np.zeros((2, 2)), [(np.array([0]), 1)] * 2, np.ones(2))

    weight = 0.25 / 1.5
    gradient = 1 / (1 + math.exp(-weight)) - 1
    n = 0.25 + gradient**2
    z = -0.5 + gradient - (math.sqrt(n) - 0.5) * weight
    assert state == pytest.approx(np.array([[z, 0], [n, 0]]))


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    rows = [(f"text {n}", int(n < 5)) for n in range(400)] + [("text 0", 1)] * 10
    labelled_df = table(spark, rows, LABELLED_SCHEMA)
    sample_df = sample_per_label(labelled_df, "text", "toxic", 20)

    assert_same_rows(sample_df.groupBy("label").count(), [("0", 20), ("1", 5)])
    assert_same_rows(
        sample_df, sample_per_label(labelled_df.repartition(7), "text", "toxic", 20)
    )


def test_labels_are_sampled_before_joining_documents(spark):
    docs_df = documents(spark, [f"text {i}" for i in range(300)])
    labels_df = spark.range(300).selectExpr(
        "id AS doc_id", "nullif(least(id DIV 4, 2), 1) AS toxic"
    )

    labelled_df = join_label_sample(
        docs_df, labels_df.union(labels_df.limit(2)), "toxic", 20
    )

    assert_same_rows(labelled_df.groupBy("toxic").count(), [(0, 4), (2, 20)])
    assert "Exchange hash" not in get_physical_plan(labelled_df)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs_df = documents(spark, ["grobnik"])
    scored_df = score_toxicity(with_edge_case_rows(docs_df, "toxicity"), model)

    assert (
        as_tuples(scored_df.selectExpr("toxicity > 0.5", "row")) == [(True, "old")] * 3
    )
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("rows", [[], [("fine", 0)], [("fine", 0), ("grobnik", 1)]])
def test_too_few_examples_produce_model_without_features(spark, rows):
    model = fit_toxicity(table(spark, rows, LABELLED_SCHEMA), epochs=1)

    assert not len(model.features)
    assert (
        0 < score_toxicity(documents(spark, ["grobnik"]), model).first().toxicity <= 0.5
    )


def test_toxicity_scores_query_detects_held_out_toxic_documents(spark, sample_dir):
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    label_prediction_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]

    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows
    )
    assert label_prediction_pairs.count((1, 1)) > label_prediction_pairs.count((1, 0))
    assert label_prediction_pairs.count((0, 1)) <= 0.03 * len(label_prediction_pairs)
