import math
import re
from collections import Counter

import pytest

from siltless.llm import queries
from siltless.llm.quality import LanguageProfile, fit_profiles, evaluate_quality
from siltless.llm.specs import QUALITY_COUNTS_SQL
from tests.helpers import assert_same_rows, read_rows, as_tuples
from tests.llm.corpora import (
    run_corpus_sql,
    documents,
    collect_in_id_order,
    get_physical_plan,
    prose,
    with_edge_case_rows,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@pytest.fixture(scope="module")
def profiles(spark):
    langs = ["en", "de"] * 20 + ["fr", None]
    texts = [prose(seed, lang=lang or "en") for seed, lang in enumerate(langs)]
    return fit_profiles(documents(spark, [*texts, None], [*langs, "en"].__getitem__))


def counted(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def jensen_shannon_distance(left, right):
    def kl_term(p, q):
        return p * math.log2(2 * p / (p + q)) if p else 0

    return math.sqrt(
        sum(kl_term(p, q) + kl_term(q, p) for p, q in zip(left, right)) / 2
    )


def test_counts_match_brute_force(spark, profiles):
    texts = [
        None,
        "",
        " \t\n\n \n\x0b\x0c\r",
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e f y b c d e f",
        "ab c d e f a bc d e f",
        "x <y>\nx <y>\r\nx <y>\n \n \n😀\u00a0é #",
        prose(1, 60_000) + "\n" + prose(1, 40_000),
        "z" * 500_000,
    ]
    quality_df = evaluate_quality(documents(spark, texts), profiles)

    assert collect_in_id_order(quality_df, *COUNT_COLUMNS) == list(map(counted, texts))


def test_distances_match_jensen_shannon(spark):
    profile = LanguageProfile(
        "en", [0.2, 0.7, 0.04, 0.01, 0.05, 0.0], {"the": 0.2, "of": 0.1}
    )
    row = evaluate_quality(documents(spark, ["the Cat, the 42 #"]), [profile]).first()

    char_class_freqs = [count / 16 for count in (4, 8, 1, 1, 1, 1)]
    assert row.character_distance == pytest.approx(
        jensen_shannon_distance(char_class_freqs, profile.characters)
    )
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance([0.4, 0, 0.6], [0.2, 0.1, 0.7])
    )


def test_each_rule_sets_expected_reject_reason(spark, profiles):
    keywords = [word for word in prose(7, 900).split() if len(word) > 5]
    cases = [
        (prose(100), "en", None),
        (prose(100, lang="de"), None, None),
        (prose(100, 500, "fr"), "fr", None),
        (prose(100, 9), "en", "too_short"),
        (prose(100, 10), "en", None),
        (f"{prose(100, 30)} " * 4, "en", "repetitive"),
        (prose(100).upper(), "en", "odd_characters"),
        (prose(100).replace(" ", "### "), "en", "odd_characters"),
        (" ".join(keywords), "en", "odd_words"),
        (" ".join(keywords[:40]), "en", None),
    ]
    texts, langs, reasons = zip(*cases)
    quality_df = evaluate_quality(documents(spark, texts, langs.__getitem__), profiles)

    assert [profile.lang for profile in profiles] == ["de", "en"]
    assert collect_in_id_order(quality_df, "reject_reason", "kept") == [
        (reason, not reason) for reason in reasons
    ]
    assert collect_in_id_order(quality_df, "nearest_lang")[:2] == ["en", "de"]


def test_handles_edge_case_rows_and_empty_input(spark, profiles):
    docs_df = documents(spark, [prose(1)])
    quality_df = evaluate_quality(
        with_edge_case_rows(docs_df, "kept", "N_WORDS"), profiles
    )

    assert (
        as_tuples(quality_df.select("n_words", "kept", "`a.b`"))
        == [(120, True, "old")] * 3
    )
    assert fit_profiles(docs_df.limit(0)) == []
    assert collect_in_id_order(
        evaluate_quality(docs_df, []), "kept", "word_distance"
    ) == [(True, None)]
    assert evaluate_quality(docs_df.limit(0), profiles).isEmpty()


def test_filtering_splits_each_text_once_without_shuffle_or_python_udfs(
    spark, sample_dir, profiles
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_physical_plan(evaluate_quality(docs_df, profiles).where("kept"))

    assert plan.count("make_valid") + plan.count("makeValid") == 1
    assert not re.search("Exchange|Python|from_json", plan)


def test_quality_verdicts_query_matches_sql_spec_and_labels(spark, sample_dir):
    result = queries.quality_verdicts(spark, sample_dir).toArrow()
    expected_kept = {
        row["doc_id"]: row["quality"] == 1 for row in read_rows(sample_dir, "labels")
    }
    labelled_rows = [
        row
        for row in result.to_pylist()
        if row["doc_id"] in expected_kept and not row["base_failed"]
    ]

    assert_same_rows(
        result.select(range(7)), run_corpus_sql(sample_dir, QUALITY_COUNTS_SQL)
    )
    assert sum(
        row["kept"] == expected_kept[row["doc_id"]] for row in labelled_rows
    ) >= 0.98 * len(labelled_rows)
