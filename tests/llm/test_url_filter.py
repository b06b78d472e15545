"""Tests for URL filtering. All URLs are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siltless.llm import queries
from siltless.llm.specs import URL_VERDICTS_SQL
from siltless.llm.url_filter import RuleIndex, classify_urls, pattern_rule, site_rule
from tests.helpers import assert_same_rows, as_tuples
from tests.llm.corpora import (
    run_corpus_sql,
    collect_in_id_order,
    table,
    with_edge_case_rows,
)

RULES = [
    *(site_rule(verdict, site) for site, verdict in queries.SITE_RULES.items()),
    pattern_rule("block", "^casino^"),
    pattern_rule("block", "track*pixel"),
    pattern_rule("allow", "^casino^history^"),
]


def strings_from_parts(*parts):
    return st.lists(st.sampled_from(parts), min_size=1, max_size=6).map("".join)


def make_pages(spark, urls):
    return table(spark, enumerate(urls), "doc_id long, url string")


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://WWW.Example.ORG/en/17?q#f": (
            "www.example.org",
            "/en/17",
            "example.org/en/1",
        ),
        "http://example.org/EN/17": ("example.org", "/EN/17", "org/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://a.net/x.example.org/es/": ("a.net", "/x.example.org/es/", None),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/"),
        "http://É.net/?to=http://Casino.com": ("É.net", "/", "^casino^"),
        "http://a.net/casino-history": ("a.net", "/casino-history", "^casino^history^"),
        "http://casinoroyale.net/#casino": ("casinoroyale.net", "/", None),
        "x://a.net/mytracker/pixels": ("a.net", "/mytracker/pixels", "track*pixel"),
        "http://a.net/" + "a/" * 200_000: ("a.net", "/" + "a/" * 200_000, None),
        "casino.com/de/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    verdicts = {rule.name: rule.verdict for rule in RULES}
    classified_df = classify_urls(make_pages(spark, cases), RULES)

    expected = [(*parts, verdicts.get(parts[2], "allow")) for parts in cases.values()]
    assert (
        collect_in_id_order(classified_df, "host", "path", "rule", "verdict")
        == expected
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(strings_from_parts("a", "b", "1", ".", "/", "*", "^")),
    st.lists(strings_from_parts("a", "B", "1", ".", "/")),
    strings_from_parts("a", "B", "b", "1", ".", "/", "?"),
)
def test_index_candidates_include_all_matching_rules(patterns, sites, url):
    rules = [pattern_rule("block", pattern) for pattern in patterns]
    rules += [site_rule("allow", site) for site in sites]
    candidates = {rule for rule, _ in RuleIndex(rules, {"a": 5}).candidates(url)}

    assert {rule for rule in rules if re.search(rule.regex, url)} <= candidates


@settings(max_examples=1000, deadline=None, database=None)
@given(
    strings_from_parts("a", "b", ".", "*", "^"),
    strings_from_parts("", "a", "B", ".", "/"),
)
def test_wildcard_pattern_is_equivalent_to_backtracking_regex(pattern, url):
    wildcards = {"*": ".*", "^": "([^a-z0-9]|^|$)"}
    reference_regex = "".join(wildcards.get(char, re.escape(char)) for char in pattern)

    match = re.search(pattern_rule("block", pattern).regex, url)
    assert bool(match) == bool(re.search(reference_regex, url.lower()))


def test_wildcards_avoid_catastrophic_backtracking_on_long_url():
    rule = pattern_rule("block", "/a*/a*/a*/a*/b")
    index = RuleIndex([rule], {})
    url = "a.net" + "/a" * 200_000

    assert (index.decide(url), index.decide(f"{url}/b")) == (None, rule)


def test_index_looks_up_candidates_by_rare_tokens_only():
    rules = [site_rule("block", f"www.site{i}.com/") for i in range(5000)]
    index = RuleIndex(rules, {"www": 900, "com": 900, "site7": 1})

    assert [rule.name for rule, _ in index.candidates("www.site7.com/")] == [
        "www.site7.com/"
    ]


def test_handles_edge_case_rows_ties_and_empty_input(spark):
    pages_df = make_pages(spark, ["http://a.net/"])
    tied_rules = [site_rule("allow", "a.net"), site_rule("block", "a.net")]
    classified_df = classify_urls(
        with_edge_case_rows(pages_df, "host", "verdict", "token"), tied_rules
    )

    assert (
        as_tuples(classified_df.select("host", "verdict", "token"))
        == [("a.net", "block", "old")] * 3
    )
    assert collect_in_id_order(
        classify_urls(pages_df, [], default="block"), "verdict"
    ) == ["block"]
    assert classify_urls(pages_df.limit(0), RULES).isEmpty()


def test_raises_when_rules_are_too_large_to_broadcast(spark, as_if_huge):
    with pytest.raises(ValueError):
        classify_urls(make_pages(spark, []), RULES)


def test_url_verdicts_query_matches_sql_spec(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, URL_VERDICTS_SQL)

    assert_same_rows(queries.url_verdicts(spark, sample_dir), expected)
