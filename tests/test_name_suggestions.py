"""Tests for fuzzy name matching, checked against brute-force pairwise edit distances."""

import re
from collections import Counter
from random import Random

import pytest

from siltless.functions.text import WHITESPACE
from siltless.operators import fuzzy
from tests.helpers import assert_same_rows, read_rows, run_sql_spec


def edit_distance(left, right):
    if abs(len(left) - len(right)) > 2:
        return 3
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("most_per_key", [512, 0])
def test_fuzzy_join_finds_all_pairs_within_two_edits(spark, most_per_key):
    rng, alphabet = Random(3), "abé😀"
    references = {
        "".join(rng.choices(alphabet, k=length))
        for length in range(22)
        for _ in range(3)
    }
    queries = set()
    for text in sorted(references) * 8:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            replacement = rng.choice(["", *alphabet])
            text = text[:pos] + replacement + text[pos + rng.randint(0, 1) :]
        queries.add(text)
    input_dfs = (
        spark.createDataFrame(zip([*texts, None]), "text string")
        for texts in (queries, references)
    )

    pairs = [
        (query, ref, edit_distance(query, ref))
        for query in queries
        for ref in references
    ]
    actual = fuzzy.fuzzy_join(*input_dfs, most_per_key)
    assert_same_rows(actual, [pair for pair in pairs if pair[2] <= 2])


def test_blocking_limits_candidate_pairs_for_names_with_common_prefix(spark):
    # Synthetic names that differ only in their suffix.
    name_expr = "concat('corner market and bakery, branch ', left(md5(string(id)), 8))"
    reference_df, query_df = (
        spark.range(300).selectExpr(expr)
        for expr in (name_expr, f"substr({name_expr}, 2)")
    )

    candidates = fuzzy._find_candidate_pairs(
        fuzzy._init_blocking_keys(query_df), fuzzy._init_blocking_keys(reference_df), 16
    ).distinct()

    pairs = candidates.collect()
    assert sum(row.sought == row.listed[1:] for row in pairs) == 300
    assert len(pairs) < 10 * 300


@pytest.mark.query("merchant_name_suggestions")
def test_suggests_closest_company_for_each_unmatched_name(result, data_dir):
    def normalize(name):
        return re.sub(f"[{WHITESPACE}]+", " ", name.lower().strip(WHITESPACE))

    companies = [
        row for row in read_rows(data_dir, "companies") if row["name"] is not None
    ]
    references = [
        (normalize(row["name"]), row["company_id"], row["name"]) for row in companies
    ]
    expected = []
    names = run_sql_spec(data_dir, "transactions_bronze")["name"].to_pylist()
    for name, row_count in Counter(names).items():
        if name and "0x" not in name and all(name != row["name"] for row in companies):
            candidates = sorted(
                (edit_distance(normalize(name), text), *company)
                for text, *company in references
            )
            best_matches = [
                match for match in candidates if match[0] == min(candidates[0][0], 2)
            ]
            distance, company_id, suggested_name = (
                best_matches[0] if best_matches else (None, None, None)
            )
            expected.append(
                (
                    name,
                    row_count,
                    company_id,
                    suggested_name,
                    distance,
                    len(best_matches),
                )
            )

    assert_same_rows(result, expected)
