import pytest

import corpus_pipeline
from siltless.llm.queries import LANGUAGE_WEIGHTS
from siltless.tables.lake import Lake
from tests.helpers import read_rows, stopped_at
from tests.llm.corpora import (
    documents,
    collect_in_id_order,
    prose,
    with_edge_case_rows,
    split_words,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_line_dedup_removes_boilerplate_and_drops_emptied_duplicates(spark, sample_dir):
    texts = [f"{prose(i)}\nShare this page" for i in range(5)] + [prose("story")] * 5
    cleaned_df = STAGES["line_dedup"](
        spark, documents(spark, texts, source=str), sample_dir
    )

    expected = [*map(prose, range(5)), prose("story")]
    assert collect_in_id_order(cleaned_df, "text", "n_chars") == [
        (text, len(text)) for text in expected
    ]


@pytest.mark.parametrize(
    "name, rows_out",
    [
        ("quality_rules", 3),
        ("line_dedup", 9),
        ("near_duplicates", 6),
        ("mixing", 3),
        ("sentencepiece", 9),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, name, rows_out
):
    long_text = " ".join(
        f"{word}{'abcdefg'[i % 7]}" for i, word in enumerate(prose(1, 50_000).split())
    )
    docs_df = documents(
        spark, [long_text, "", None], ["xx", None, None].__getitem__, source=None
    )
    result_df = STAGES[name](
        spark, with_edge_case_rows(docs_df, "kept", "copies", "ids"), sample_dir
    )

    assert result_df.count() == rows_out
    assert name == "sentencepiece" or result_df.dtypes == docs_df.dtypes
    assert STAGES[name](spark, docs_df.limit(0), sample_dir).isEmpty()


def test_interrupted_publish_resumes_after_last_completed_stage(
    spark, lake, monkeypatch
):
    documents(spark, [prose(1), None]).write.parquet(
        lake.path("input", "documents.parquet")
    )
    calls = []

    def drop_nulls(spark, docs_df, sf_dir):
        calls.append(sf_dir)
        return docs_df.dropna()

    stages = [("present", drop_nulls), ("sentencepiece", STAGES["sentencepiece"])]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with stopped_at(Lake, "switch", after_calls=1):
        corpus_pipeline.publish(lake, lake.path("input"))
    reopened_lake = Lake(spark, lake.root, f"{lake.schema}_reopened")
    tokens_df = corpus_pipeline.publish(reopened_lake, lake.path("input"))

    assert collect_in_id_order(tokens_df, "doc_id", "round_trips") == [(0, True)]
    assert reopened_lake.table("present").count() == len(calls) == 1


def test_pipeline_output_is_deduplicated_meets_language_weights_and_round_trips(
    spark, sample_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    rows = corpus_pipeline.run(spark, sample_dir).drop("ids").collect()
    word_counts = {row.doc_id: len(split_words(texts[row.doc_id])) for row in rows}

    assert len({texts[row.doc_id] for row in rows}) == len(rows) > 0.4 * len(texts)
    assert min(word_counts.values()) >= 10
    assert all(row.round_trips for row in rows)
    for lang, weight in LANGUAGE_WEIGHTS.items():
        lang_word_count = sum(
            word_counts[row.doc_id] for row in rows if row.lang == lang
        )
        assert lang_word_count / sum(word_counts.values()) == pytest.approx(
            weight, abs=0.05
        )
