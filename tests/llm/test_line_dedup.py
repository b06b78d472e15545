from siltless.llm import queries
from siltless.llm.line_dedup import find_boilerplate, remove_boilerplate
from siltless.llm.specs import TEXTS_WITHOUT_BOILERPLATE_SQL
from tests.helpers import assert_same_rows, as_tuples
from tests.llm.corpora import (
    run_corpus_sql,
    documents,
    collect_in_id_order,
    with_edge_case_rows,
)


def make_site_documents(spark, pages):
    return documents(
        spark, [text for _, text in pages], source=lambda doc_id: pages[doc_id][0]
    )


def test_removes_only_lines_meeting_distinct_site_threshold(spark, at_any_scale):
    pages = [
        ("a", "menu\nown 0\n\nmenu\nfooter"),
        ("a", "footer\nown 1\n\nfooter"),
        ("b", "own 2\n\nmenu\nfooter\n"),
        ("c", "menu"),
        ("d", "Menu\nmenu \n\n"),
        (None, "menu\nfooter"),
        ("e", None),
        ("f", ""),
    ]
    cleaned_df = remove_boilerplate(make_site_documents(spark, pages), least_sites=3)

    assert collect_in_id_order(cleaned_df, "text", "n_removed_lines") == [
        ("own 0\n\nfooter", 2),
        ("footer\nown 1\n\nfooter", 0),
        ("own 2\n\nfooter\n", 1),
        ("", 1),
        ("Menu\nmenu \n\n", 0),
        ("footer", 1),
        (None, 0),
        ("", 0),
    ]


def test_optionally_keeps_first_occurrence_of_duplicated_article(spark):
    pages = [("a", "menu\nown"), *((site, "menu\nheadline\nstory") for site in "abc")]
    cleaned_df = remove_boilerplate(
        make_site_documents(spark, pages), least_sites=3, spare_originals=True
    )

    assert collect_in_id_order(cleaned_df, "text") == ["own", "headline\nstory", "", ""]


def test_site_counts_near_threshold_are_exact(spark):
    site_counts = [20, *range(290, 311), 900]
    pages = [
        (str(i), "\n".join(f"on {n}" for n in site_counts if i < n)) for i in range(900)
    ]
    boilerplate_df = find_boilerplate(
        make_site_documents(spark, pages), least_sites=300, sketch_bits=7
    )

    rows = sorted(
        as_tuples(boilerplate_df.select("occurrences", "n_sites", "is_exact"))
    )
    assert rows[:-1] == [(n_sites, n_sites, True) for n_sites in range(300, 311)]
    assert (rows[-1][0], rows[-1][2]) == (900, False)


def test_handles_edge_case_rows_long_texts_and_empty_input(spark):
    long_text = "\n".join(f"menu\nown {i}" for i in range(30_000))
    docs_df = make_site_documents(spark, [("a", long_text), ("b", "menu\nrest")])
    cleaned_df = remove_boilerplate(
        with_edge_case_rows(docs_df, "positions", "n_removed_lines"), 2
    )

    expected = [
        (long_text.replace("menu\n", ""), 30_000, "old", "old"),
        ("rest", 1, "old", "old"),
    ]
    assert_same_rows(
        cleaned_df.select("text", "n_removed_lines", "positions", "`a.b`"), expected * 3
    )
    assert remove_boilerplate(docs_df.limit(0)).isEmpty()


def test_query_matches_sql_spec(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, TEXTS_WITHOUT_BOILERPLATE_SQL)

    assert_same_rows(queries.texts_without_boilerplate(spark, sample_dir), expected)
