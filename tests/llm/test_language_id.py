import pytest

from siltless.llm import queries
from siltless.llm.language_id import fit_dictionaries, identify_language
from tests.helpers import read_rows, as_tuples
from tests.llm.corpora import documents, collect_in_id_order, prose, with_edge_case_rows

RESULT_COLUMNS = ("language", "best_language", "confidence", "margin")


@pytest.fixture(scope="module")
def dictionaries(spark):
    langs = ["en", "de", "fr"] * 20
    texts = [prose(i, lang=lang) for i, lang in enumerate(langs)]
    train_df = documents(
        spark, [*texts, None, "unlabelled"], [*langs, "en", None].__getitem__
    )
    return fit_dictionaries(train_df, dictionary_bytes=4096)


def test_dictionaries_respect_size_limit_and_end_with_most_frequent_words(dictionaries):
    assert list(dictionaries) == ["de", "en", "fr"]
    assert all(4000 < len(content) <= 4096 for content in dictionaries.values())
    assert b"the" in dictionaries["en"].split()[-8:]


def test_identifies_language_from_full_text(spark, dictionaries):
    texts = [
        prose("new", 12, "fr"),
        prose("new", 50, "de").upper(),
        f"{prose('new', 2000, 'de')} {prose('new', 100_000, 'en')}",
    ]
    result_df = identify_language(documents(spark, texts), dictionaries)

    assert collect_in_id_order(result_df, "language") == ["fr", "de", "en"]
    assert min(collect_in_id_order(result_df, "confidence")) > 0.9


def test_low_margin_is_undetermined_and_ties_break_alphabetically(spark, dictionaries):
    identical_dictionaries = {"b": dictionaries["en"], "a": dictionaries["en"]}
    tied_df = identify_language(
        documents(spark, [prose("new")]), identical_dictionaries
    )
    unknown_df = identify_language(documents(spark, ["Привет, как дела"]), dictionaries)

    assert collect_in_id_order(tied_df, *RESULT_COLUMNS) == [("und", "a", 0.5, 0)]
    assert collect_in_id_order(unknown_df, "language") == ["und"]


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    result_df = identify_language(
        documents(spark, [None, "", "12 + 3 €", "\n"]), dictionaries
    )

    assert collect_in_id_order(result_df, *RESULT_COLUMNS) == [("und", "und", 0, 0)] * 4


def test_handles_edge_case_rows_and_empty_input(spark, dictionaries):
    docs_df = documents(spark, [prose("new")])
    result_df = identify_language(
        with_edge_case_rows(docs_df, "language", "margin"), dictionaries
    )
    single_lang_df = identify_language(docs_df, {"en": dictionaries["en"]})

    assert as_tuples(result_df.select("language", "row")) == [("en", "old")] * 3
    assert collect_in_id_order(single_lang_df, *RESULT_COLUMNS) == [("en", "en", 1, 1)]
    assert fit_dictionaries(docs_df.limit(0)) == {}
    assert collect_in_id_order(identify_language(docs_df, {}), *RESULT_COLUMNS) == [
        ("und", "und", 0, 0)
    ]
    assert identify_language(docs_df.limit(0), dictionaries).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    langs = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = queries.language_predictions(spark, sample_dir).where("held_out").collect()

    assert (
        sum(row.lang_pred == langs[row.doc_id] for row in rows) >= 0.98 * len(rows) > 0
    )
