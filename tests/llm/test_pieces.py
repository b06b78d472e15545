import hashlib
import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from siltless.llm import merges, pieces, queries
from tests.helpers import assert_same_rows, read_rows, as_tuples
from tests.llm.corpora import (
    documents,
    collect_in_id_order,
    prose,
    table,
    with_edge_case_rows,
)

FRAGMENTS = st.sampled_from(
    [" ", "  ", "▁", "\n", "\r", "th", "e", "ing", "=", "<s>", "日本", "🧿"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=40).map("".join)

# Token IDs of control, space and byte pieces (including both bytes of "é"), plus arbitrary IDs.
IDS = st.sampled_from([0, 1, 2, 35, 198, 172, 259, 28705]) | st.integers(0, 31_999)


@pytest.fixture(scope="module")
def model():
    return queries.piece_model()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=path)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_encoding_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(["first", *texts])[1:]).to_pylist() == library.encode(
        texts
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.lists(IDS, max_size=6), min_size=1, max_size=3))
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, rows):
    decoded = model.decode(pa.array([[5], *rows], pa.list_(pa.int32()))[1:])

    assert decoded.to_pylist() == [library.decode([*row, 2]) for row in rows]


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(FRAGMENTS | st.text(max_size=3), st.integers(1, 300)), max_size=6
    )
)
def test_encoding_long_words_matches_sentencepiece(model, library, runs):
    texts = ["".join(fragment * repeats for fragment, repeats in runs), "short words"]

    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_text_without_spaces_is_encoded_without_heap_merge(model, library, monkeypatch):
    monkeypatch.delattr(merges, "_merge_from_heap")
    texts = ["今天天气很好，我们去公园散步。" * 500, prose(1, 2000).replace(" ", "\n")]

    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_long_and_edge_case_texts_round_trip(spark, model, library):
    texts = [
        None,
        "",
        "\0",
        "a" * 100_000,
        " " * 3001 + "x",
        prose(1, 5000).replace(" ", ""),
    ]
    texts += [prose(seed, 200_000) for seed in range(2)] + ["last"]
    encoded_df = pieces.encode(
        documents(spark, texts).coalesce(1), model, add_start=True
    )
    expected_texts = [text or "" for text in texts]

    expected = zip(
        library.encode(expected_texts, add_bos=True, add_eos=True), expected_texts
    )
    assert collect_in_id_order(
        pieces.decode(encoded_df, model), "ids", "decoded"
    ) == list(expected)


def test_handles_edge_case_rows_and_empty_input(spark, model, library):
    docs_df = documents(spark, ["Hello"])
    encoded_df = pieces.encode(
        with_edge_case_rows(docs_df, "ids", "decoded"), model, decode_again=True
    )
    id_lists = [None, [None], [32_000], [-1], []]
    decoded_df = pieces.decode(
        table(spark, enumerate(id_lists), "doc_id long, ids array<long>"), model
    )

    expected = (library.encode("Hello", add_eos=True), "Hello", "old")
    assert as_tuples(encoded_df.select("ids", "decoded", "row")) == [expected] * 3
    assert collect_in_id_order(decoded_df, "decoded") == [None, None, None, None, ""]
    assert pieces.encode(docs_df.limit(0), model).isEmpty()


def test_token_digests_query_matches_sentencepiece(spark, sample_dir, library):
    def compute_digests(row):
        ids = library.encode(row["text"], add_eos=True)
        hash_inputs = " ".join(map(str, ids)), library.decode(ids)
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
        )

    expected = map(compute_digests, read_rows(sample_dir, "documents"))
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)
