"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st

from answerlake.llm.jaccard import JaccardJoin, drop_near_duplicates
from answerlake.llm.prefix_filters import PrefixFilters
from tests.lakes import collect_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    prose,
    shingles,
)


def make_near_duplicate_texts():
    """Build duplicates, near duplicates around the threshold, an overlap chain and boilerplate."""
    original = prose(1, 120)
    boilerplate = prose(2, 60)
    chain = prose(3, 400).split()
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[original] * 15]
    texts += [replace_random_words(original, seed, seed % 7) for seed in range(50)]
    texts += [f"{prose(100 + n_words, n_words)} {boilerplate}" for n_words in range(40)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 12)]
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    texts += [prose(4, 20_000), replace_random_words(prose(4, 20_000), 0, 300)]
    return random.Random(0).sample(texts, len(texts))


def brute_force_similar_pairs(sets, threshold):
    return {
        (left_id, right_id): len(left & right) / len(left | right)
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if left and len(left & right) >= threshold * len(left | right)
    }


def components(n_nodes, edges):
    labels = list(range(n_nodes))
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge[:2])
        labels = [min_label if label == max_label else label for label in labels]
    return labels


@hypothesis.given(
    st.lists(st.frozensets(st.integers(-6, 6), min_size=1), min_size=1, max_size=25),
    st.sampled_from([Fraction(1, 10), Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
)
@hypothesis.settings(deadline=None)
def test_prefix_filters_have_no_false_negatives(sets, threshold):
    sets = sorted(sets, key=len)
    arrays = [np.array(sorted(tokens)) for tokens in sets]
    filters = PrefixFilters(np.array([-2, 0, 3]), np.array([1, 9, 4]), 4, threshold)
    expected = brute_force_similar_pairs(sets, threshold)
    assert {edge[:2]: edge[2] for edge in filters.links(arrays)} == expected
    spanning_edges = list(filters.links(arrays, list(range(len(sets)))))
    assert components(len(sets), spanning_edges) == components(len(sets), expected)
    assert len(spanning_edges) < len(sets)


@hypothesis.given(
    st.integers(1, 300), st.floats(0, 1), st.fractions(0, Fraction(99, 100))
)
@hypothesis.settings(deadline=None)
def test_tolerant_prefix_overlap_exceeds_combined_slack(
    n_shared, split_ratio, tolerance
):
    # Worst case: the similarity just meets the threshold and all shared tokens sort last.
    shared = np.arange(n_shared)
    exclusive = np.arange(n_shared, n_shared * 4 // 3)
    filters = PrefixFilters(shared, np.ones_like(shared), 1, Fraction(3, 4))
    (left_prefix, left_slack), (right_prefix, right_slack) = (
        filters.tolerant_prefix(np.concatenate([shared, part]), tolerance)
        for part in np.split(exclusive, [round(split_ratio * len(exclusive))])
    )
    assert len({*left_prefix} & {*right_prefix}) > left_slack + right_slack


def test_each_additional_token_ordering_prunes_candidates():
    rng = np.random.default_rng(0)
    empty = np.empty(0, np.int64)
    sets = [np.sort(rng.choice(400, 40, replace=False)) for _ in range(100)]
    filters = (PrefixFilters(empty, empty, n, Fraction(3, 4)) for n in (1, 2, 3))
    count_1, count_2, count_3 = (
        sum(map(int.bit_count, f.candidates(sets))) for f in filters
    )
    assert count_1 > 1.5 * count_2 > 2.25 * count_3


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_shingles=1500),
        JaccardJoin(0.5, 3, 2, 3000, max_frequent=0),
    ],
    ids=["default", "many blocks", "no frequencies"],
)
def test_connected_components_match_brute_force(spark, join):
    sets = [shingles(text, join.width) for text in make_near_duplicate_texts()]
    labels = components(len(sets), brute_force_similar_pairs(sets, join.threshold))
    actual = collect_tuples(
        join.components(make_documents_df(spark, make_near_duplicate_texts()))
    )
    assert actual == list(zip(range(len(sets)), map(len, sets), labels))


def test_pairs_include_all_matches_between_distinct_texts(spark):
    texts = [*make_near_duplicate_texts(), "", "", " ", " "]
    canonical_ids = [
        texts.index(text) if shingles(text) else i for i, text in enumerate(texts)
    ]
    expected = brute_force_similar_pairs(list(map(shingles, texts)), 0.75)
    edges_df, membership_df = JaccardJoin(block_shingles=3000).pairs(
        make_documents_df(spark, texts)
    )
    assert collect_tuples(membership_df) == list(enumerate(canonical_ids))
    assert collect_tuples(edges_df) == [
        (*ids, expected[ids]) for ids in expected if {*ids} <= {*canonical_ids}
    ]


def test_keeps_one_row_per_duplicate_group(spark):
    first, second = prose(1, 80), prose(2, 80)
    expected = [(None, first), (-4, first), (2, second), (5, None), (6, "")]
    duplicates = [
        (1, replace_random_words(first, 0, 1)),
        (2, second),
        (3, second),
        (3, second),
        (5, None),
    ]
    assert (
        collect_tuples(
            drop_near_duplicates(
                spark.createDataFrame(duplicates + expected, DOCUMENT_SCHEMA)
            )
        )
        == expected
    )


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(make_documents_df(spark, [])).collect() == []
