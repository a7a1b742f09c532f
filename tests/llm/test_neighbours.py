from itertools import product

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, create_df
from tidemark.llm.hilbert import hilbert_keys
from tidemark.llm.neighbours import CurveSearch, nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<double>"


def table(vectors: np.ndarray):
    return create_df(SCHEMA, *enumerate(vectors.tolist()))


def measure_recall(vectors: np.ndarray, k: int, search: CurveSearch) -> float:
    """Query with every tenth vector, verify the scores and ranks, and return recall@k."""
    vectors_df = table(vectors)
    results = (
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 10 = 0"), k, search)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [(row.query_id, row.rank) for row in results] == list(
        product(range(0, len(vectors), 10), range(1, k + 1))
    )
    hits = 0
    for start in range(0, len(results), k):
        query_id, neighbours = results[start].query_id, results[start : start + k]
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        assert [(-row.score, row.neighbour_id) for row in neighbours] == sorted(
            (-scores[vec_id], vec_id) for _, _, vec_id, _ in neighbours
        )
        scores[query_id] = -np.inf
        hits += len(
            {row.neighbour_id for row in neighbours}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / len(results)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_small_window_meets_recall_target_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 32))[
        rng.integers(100, size=4000)
    ] + 0.15 * rng.normal(size=(4000, 32))
    assert (
        measure_recall(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
            10,
            CurveSearch(window=40),
        )
        >= 0.9
    )


def test_calibrated_window_generalises_to_other_queries_on_random_vectors(any_scale):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.2, 3, size=(3000, 1))
    assert measure_recall(vectors, 10, CurveSearch(calibration_queries=60)) >= 0.9


def test_breaks_ties_between_duplicate_vectors_by_smallest_id():
    vectors = np.random.default_rng(2).normal(size=(3, 8))[np.arange(3000) % 3]
    assert (
        measure_recall(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
            5,
            CurveSearch(window=8),
        )
        == 1
    )


def test_returns_k_neighbours_for_clustered_out_of_distribution_queries():
    rng = np.random.default_rng(3)
    queries_df = table(-1 + 1e-6 * rng.normal(size=(300, 4))).selectExpr(
        "vec_id + 1000 AS vec_id", "embedding"
    )
    result = nearest_neighbours(
        table(5 + rng.normal(size=(50, 4))), queries_df, 3, CurveSearch(window=4)
    )
    assert result.count() == 3 * 300


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k():
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0]),
        (3, [0.5, 9.0]),
        (3, [7.0, 7.0]),
        (4, [0.5, -1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    vectors_df = create_df(
        SCHEMA, *valid_rows, *enumerate(invalid_vectors, 5), (None, [3.0, 3.0])
    ).selectExpr("*", "0 AS id", "0 AS vector")
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id > 4"), 20
    )
    assert_rows_equal(result, (1, 1, 3, 0.5), (1, 2, 4, 0.5), (1, 3, 2, -2.0))


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["empty", "only the query"])
def test_returns_empty_result_without_candidates(rows):
    result = nearest_neighbours(
        create_df(SCHEMA, *rows), create_df(SCHEMA, (1, [1.0])), 3
    )
    assert result.collect() == [] and result.columns == [
        "query_id",
        "rank",
        "neighbour_id",
        "score",
    ]
