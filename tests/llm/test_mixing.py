import numpy as np
import pytest

from siltless.llm import queries
from siltless.llm.mixing import DomainClassifier, mix_to_targets
from tests.helpers import as_tuples
from tests.llm.corpora import (
    documents,
    collect_in_id_order,
    get_physical_plan,
    prose,
    table,
    with_edge_case_rows,
)


def make_memberships(spark, rows):
    records = [
        (i, n_tokens, list(probs.items())) for i, (n_tokens, probs) in enumerate(rows)
    ]
    return table(
        spark, records, "doc_id long, n_tokens long, posterior map<string, double>"
    )


@pytest.fixture(scope="module")
def classifier(spark):
    langs = ["en", "de"] * 30
    texts = [prose(i, lang=lang) for i, lang in enumerate(langs)]
    train_df = documents(
        spark, [*texts, None, "unlabelled"], [*langs, "en", None].__getitem__
    )
    return DomainClassifier.fit(train_df, "lang", examples_per_domain=20)


def test_posteriors_reflect_text_language(spark, classifier):
    texts = [prose(99), prose(99, 100_000, "de"), "the der of die", "", None]
    classified_df = classifier.classify(documents(spark, texts))
    english_probs = [
        dict(probs)["en"] for probs in collect_in_id_order(classified_df, "posterior")
    ]

    assert 0.3 < english_probs.pop(2) < 0.7
    assert english_probs == pytest.approx([1, 0, 0.5, 0.5], abs=0.001)
    assert collect_in_id_order(classified_df, "n_tokens") == [120, 100_000, 4, 0, 0]
    assert "Python" not in get_physical_plan(classified_df)


def test_sampling_rates_meet_targets_with_soft_assignments(spark):
    rng = np.random.default_rng(0)
    n_tokens = rng.integers(1, 500, 2000)
    probs = rng.dirichlet([2, 1, 0.5], 2000)
    rows = [(int(t), dict(zip("abc", p.tolist()))) for t, p in zip(n_tokens, probs)]
    mixture = mix_to_targets(make_memberships(spark, rows), {"a": 4, "b": 3, "c": 3})
    rates, copies = np.array(collect_in_id_order(mixture.rated, "rate", "copies")).T

    target_tokens = n_tokens.sum() * np.array([0.4, 0.3, 0.3])
    assert rates.min() == 0 and rates.max() <= 4
    assert (rates * n_tokens) @ probs == pytest.approx(target_tokens, rel=2e-3)
    assert (rates * n_tokens) @ probs == pytest.approx(
        list(mixture.expected_tokens.values())
    )
    assert (copies * n_tokens) @ probs == pytest.approx(target_tokens, rel=0.05)
    assert np.abs(copies - rates).max() < 1
    assert mixture.documents().count() == copies.sum()


@pytest.mark.parametrize(
    "weights, options, rates",
    [
        ({"a": 1, "b": 1}, {"most_rate": 1}, [1 / 9, 1, 0]),
        ({"a": 1, "b": 1}, {"most_rate": 2, "tokens": 1000}, [5 / 9, 2, 0]),
        ({"b": 1, "absent": 5}, {"tokens": 200}, [0, 2, 0]),
        ({"absent": 1}, {}, [1, 1, 0]),
    ],
)
def test_handles_underrepresented_unweighted_and_missing_domains(
    spark, weights, options, rates
):
    rows = [(900, {"a": 1.0}), (100, {"b": 1.0}), (0, {"a": 0.5, "b": 0.5})]
    mixture = mix_to_targets(make_memberships(spark, rows), weights, **options)

    assert collect_in_id_order(mixture.rated, "rate") == pytest.approx(rates, abs=2e-3)


def test_handles_edge_case_rows_and_empty_input(spark, classifier):
    docs_df = documents(spark, [prose(1)])
    classified_df = classifier.classify(
        with_edge_case_rows(docs_df, "rate", "posterior", "chances")
    )
    rates_df = mix_to_targets(classified_df, {"en": 1}).rated
    untrained = DomainClassifier.fit(docs_df.limit(0), "lang")

    assert as_tuples(rates_df.select("copies", "chances")) == [(1, "old")] * 3
    assert collect_in_id_order(
        mix_to_targets(untrained.classify(docs_df), {"en": 1}).rated, "rate"
    ) == [1]
    assert mix_to_targets(classified_df.limit(0), {"en": 1}).documents().isEmpty()
    with pytest.raises(ValueError):
        mix_to_targets(classified_df, {"en": -1})


def test_query_meets_language_weights(spark, sample_dir):
    rates_pdf = queries.mixing_rates(spark, sample_dir).toPandas()

    for lang, weight in queries.LANGUAGE_WEIGHTS.items():
        lang_tokens = (
            rates_pdf.rate * rates_pdf.n_tokens * rates_pdf[f"p_{lang}"]
        ).sum()
        assert lang_tokens == pytest.approx(weight * rates_pdf.n_tokens.sum(), rel=2e-3)
