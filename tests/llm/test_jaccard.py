import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from siltless.llm import queries
from siltless.llm.jaccard import (
    drop_near_duplicates,
    join,
    rtree,
    similar_pairs,
    similarity_components,
)
from siltless.llm.jaccard.signatures import LEVELS, SignatureGenerator
from tests.helpers import assert_same_rows, as_tuples
from tests.llm.corpora import (
    documents,
    collect_in_id_order,
    prose,
    table,
    with_edge_case_rows,
    split_words,
)


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    edges = [
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right)
    ]
    components = list(range(len(sets)))
    for a, b, _ in edges:
        low, high = sorted((components[a], components[b]))
        components = [low if label == high else label for label in components]
    return sets, edges, components


def make_near_duplicate_clusters():
    """Generate star, chain and exact-duplicate clusters of varied length near the thresholds."""
    rng = random.Random(0)
    texts = [None, "", " \n", "Hi", "hi", "hi there", "É a", "é a"]
    for length in (3, 8, 14, 30, 35, 62, 70, 130, 260):
        base = chain_tail = prose(length, length).split()
        texts += [
            " ".join(base),
            "\t".join(base).upper(),
            " ".join(base[: length * 9 // 10]),
        ]
        for i in range(20):
            edited = list(base if i % 2 else chain_tail)
            for _ in range(rng.randint(1, 1 + length // 60)):
                position = rng.randrange(len(edited) + 1)
                edited[position : position + rng.randint(0, 1)] = [
                    f"new{i}"
                ] * rng.randint(0, 1)
            chain_tail = chain_tail if i % 2 else edited
            texts.append(" ".join(edited))
    texts += [f"{prose('passage', 80)} {prose(i, 8 + i)}" for i in range(30)]
    rng.shuffle(texts)
    return texts


def random_set(rng, size):
    return rng.integers(0, 2**64, size, np.uint64)


@pytest.mark.parametrize("width, threshold, block_rows", [(3, 0.9, 512), (5, 0.8, 3)])
def test_components_match_brute_force(spark, width, threshold, block_rows):
    texts = make_near_duplicate_clusters()
    sets, _, components = brute_force(texts, width, threshold)
    result_df = similarity_components(
        documents(spark, texts), width, threshold, block_rows
    )

    assert collect_in_id_order(result_df, "n_shingles", "component_id") == list(
        zip(map(len, sets), components)
    )


def test_query_similarity_threshold_is_inclusive(spark, tmp_path):
    texts = [prose(1, 102), prose(1, 92), prose(2, 102), prose(2, 91), None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    result_df = queries.near_duplicate_components(spark, str(tmp_path))

    assert sorted(as_tuples(result_df)) == [
        (0, 100, 0),
        (1, 90, 0),
        (2, 100, 2),
        (3, 89, 3),
        (4, 0, 4),
    ]


def test_empty_texts_with_duplicate_ids_do_not_merge_components(spark):
    rows = [(0, prose(1, 102)), (1, prose(1, 91)), (0, ""), (1, None)] * 2

    result_df = similarity_components(
        table(spark, rows, "doc_id long, text string"), 3, 0.9
    )

    assert collect_in_id_order(result_df, "component_id") == [0] * 4 + [1] * 4


def test_large_near_duplicate_cluster_skips_cross_block_search(spark, monkeypatch):
    probe_counts = []
    original = join._BlockAssignment._visits

    def count_probes(assignment, labelled_df):
        probes_df = original(assignment, labelled_df)
        probe_counts.append(probes_df.count())
        return probes_df

    monkeypatch.setattr(join._BlockAssignment, "_visits", count_probes)
    docs_df = documents(spark, [f"{prose(1)} copy {i}" for i in range(1500)])

    assert set(
        collect_in_id_order(
            similarity_components(docs_df, block_rows=20), "component_id"
        )
    ) == {0}
    assert probe_counts == [0]


def test_hot_key_is_salted_without_losing_edges(spark, monkeypatch):
    salts = set()
    original = join._BlockAssignment._visitors

    def record_salts(assignment, labelled_df):
        salts.update(salt for (salt,) in as_tuples(labelled_df.select("lane")))
        return original(assignment, labelled_df)

    monkeypatch.setattr(join._BlockAssignment, "_visitors", record_salts)
    members = [f"{prose('common', 200)} {prose(i, 20)}" for i in range(50)]
    # Each leaf is similar only to its own member, so one missed edge would split the component.
    leaves = [f"{member} {prose(member, 45)}" for member in members]
    result_df = similarity_components(documents(spark, members + leaves), block_rows=3)

    assert collect_in_id_order(result_df, "component_id") == [0] * 100
    assert len(salts) > 1


def test_finds_all_edges_between_distinct_sets_under_skew(spark, as_if_huge):
    texts = make_near_duplicate_clusters()
    sets, edges, _ = brute_force(texts, 5, 0.8)
    duplicates = {
        i: sets.index(s) for i, s in enumerate(sets) if s and sets.index(s) < i
    }
    expected = [
        edge
        for edge in edges
        if edge[0] not in duplicates and edge[1] not in duplicates
    ]
    pairs = similar_pairs(documents(spark, texts), block_rows=4)

    assert_same_rows(pairs.copies, duplicates.items())
    assert_same_rows(pairs.links, expected)
    assert sum(count for _, count in as_tuples(pairs.link_counts())) == 2 * len(
        expected
    )


def test_keeps_one_row_per_component_with_edge_case_rows(spark):
    long_text = prose(1, 150_000)
    docs_df = documents(spark, [long_text, f"{long_text} and more", None, ""])
    duplicate_id_df = table(
        spark, [(3, "another text", "en", "site", 0)], docs_df.schema
    )
    input_df = with_edge_case_rows(
        docs_df.union(duplicate_id_df), "id", "stays", "component_id"
    )
    deduped_df = drop_near_duplicates(input_df)

    assert deduped_df.columns == input_df.columns
    with_id_df = deduped_df.where("doc_id IS NOT NULL")
    assert collect_in_id_order(with_id_df, "doc_id", "text") == [
        (0, long_text),
        (2, None),
        (3, "another text"),
    ]
    assert deduped_df.count() == 3 + 5


def test_empty_input_has_no_components(spark):
    assert similarity_components(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (5, 8, 9, 10)]
)
def test_sets_at_threshold_share_more_signatures_than_can_be_pruned(threshold):
    rng = np.random.default_rng(0)
    generator = SignatureGenerator(1, threshold)
    for union_size in [*range(1, 300), 1024, 1025, 5000]:
        union = random_set(rng, union_size)
        diff_size = int(union_size * (1 - threshold))
        for n_left_only in {0, diff_size // 2}:
            left = union[: union_size - (diff_size - n_left_only)]
            right = union[n_left_only:]
            shared = np.intersect1d(
                generator.sign(np.sort(left)), generator.sign(np.sort(right))
            )
            level_counts = enumerate(np.bincount(shared % LEVELS))
            assert any(count > generator.spare(level) for level, count in level_counts)


def test_tree_search_returns_exactly_the_points_within_bound():
    rng = np.random.default_rng(0)
    sets = [random_set(rng, size) for size in rng.integers(50, 400, 700)]
    points = np.stack([rtree.to_count_vector(hashes, 16) for hashes in sets])
    tree = rtree.CountVectorTree(points)

    for point in points[:50]:
        within_bound = 5 * np.minimum(points, point).sum(1) >= 4 * np.maximum(
            points, point
        ).sum(1)
        assert (
            sorted(tree.search(point, Fraction(4, 5)))
            == np.flatnonzero(within_bound).tolist()
        )


def test_near_duplicates_need_one_verification_each(monkeypatch):
    rng, calls = np.random.default_rng(0), []
    base = random_set(rng, 200)
    verify = rtree._Block.verify
    monkeypatch.setattr(
        rtree._Block, "verify", lambda *args: calls.append(1) or verify(*args)
    )
    sets = [np.sort(np.append(base, random_set(rng, 2))).tobytes() for _ in range(300)]
    role_flags = {"indexed": [True] * 300, "asking": [True] * 300}
    rows = pa.table(
        {"id": range(300), "label": range(300), "shingles": sets, **role_flags}
    )

    assert rtree.connect(rows, Fraction(9, 10))["b"].to_pylist() == [0] * 300
    assert len(calls) == 299
