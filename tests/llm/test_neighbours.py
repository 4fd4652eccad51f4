"""Test Hilbert curve properties and compare k-nearest-neighbour search with brute force."""

from itertools import product

import numpy as np
import pytest

from answerlake.llm.hilbert import hilbert_index
from answerlake.llm.neighbours import HilbertKnnSearch
from tests.lakes import collect_tuples
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


@pytest.mark.parametrize(("n_axes", "n_bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(n_axes, n_bits):
    cells = np.array(list(product(range(1 << n_bits), repeat=n_axes)))
    index = hilbert_index(cells, n_bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    ("noise", "max_reach"), [(0.05, 20), (100, 300)], ids=["clusters", "none"]
)
def test_recall_against_brute_force(spark, caplog, noise, max_reach):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(150, 32)).repeat(20, axis=0) + noise * rng.normal(
        size=(3000, 32)
    )
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(enumerate(matrix.tolist()), VECTOR_SCHEMA)
    )
    search = HilbertKnnSearch(window_rows=16, n_probes=100)
    with caplog.at_level("INFO", "answerlake.llm.neighbours"):
        actual = collect_tuples(
            search.nearest(vectors_df, vectors_df.filter("vec_id % 10 = 0"))
        )

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    exact_knn = {
        query_id: cosines[query_id].argsort()[-6:-1] for query_id in range(0, 3000, 10)
    }
    assert [row[:2] for row in actual] == list(product(range(0, 3000, 10), range(1, 6)))
    assert [row[3] for row in actual] == pytest.approx(
        [cosines[row[0], row[2]] for row in actual]
    )
    assert np.mean([row[2] in exact_knn[row[0]] for row in actual]) >= 0.9
    assert caplog.records[-1].args[-1] <= max_reach


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [*enumerate(invalid), (None, [3.0, 4.0]), (8, [6.0, 8.0]), (9, [1e300])]
    rows += [(vec_id, [3.0, 4.0]) for vec_id in range(10, 60)] * 2
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = HilbertKnnSearch(k=3).nearest(
        vectors_df, vectors_df.filter("vec_id < 11 OR vec_id = 50")
    )
    expected = {8: [10, 11, 12], 9: [8, 10, 11], 10: [8, 11, 12], 50: [8, 10, 11]}
    assert collect_tuples(result_df) == [
        (query_id, rank, neighbour_id, pytest.approx(0.6 if query_id == 9 else 1))
        for query_id, neighbour_ids in expected.items()
        for rank, neighbour_id in enumerate(neighbour_ids, 1)
    ]


def test_returns_all_candidates_when_fewer_than_k_and_handles_empty_input(spark):
    vectors_df = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [0.0, -1.0])], VECTOR_SCHEMA
    )
    queries_df = spark.createDataFrame([(7, [0.0, 2.0])], VECTOR_SCHEMA)
    empty_df = vectors_df.limit(0)
    assert collect_tuples(HilbertKnnSearch().nearest(vectors_df, queries_df)) == [
        (7, 1, 1, 0),
        (7, 2, 2, -1),
    ]
    assert HilbertKnnSearch().nearest(vectors_df, empty_df).collect() == []
    assert HilbertKnnSearch().nearest(empty_df, empty_df).collect() == []
