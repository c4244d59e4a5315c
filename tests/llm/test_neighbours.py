from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import neighbours
from tests.builders import table
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import with_conflicting_columns


def search(spark, rows, every: int = 50):
    vectors_df = with_conflicting_columns(
        table(spark, "vec_id long, embedding array<float>", rows)
    )
    return neighbours.find_nearest_neighbours(vectors_df, F.col("vec_id") % every == 0)


@pytest.mark.parametrize("clustered", [True, False])
def test_recall_and_exact_scores(spark, clustered, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 32))
    if clustered:
        vectors = (
            0.2 * vectors + rng.normal(size=(200, 32))[rng.integers(200, size=4000)] + 2
        )
    vectors = vectors.astype(np.float32).astype(float)
    windows = []
    original_merge = neighbours._merge_windows
    monkeypatch.setattr(
        neighbours,
        "_merge_windows",
        lambda *args: windows.append(args[3]) or original_merge(*args),
    )
    actual = to_tuples(search(spark, enumerate(vectors.tolist()), every=5))

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors[::5] @ unit_vectors.T
    expected = {
        (5 * q, int(v))
        for q, row in enumerate(similarities)
        for v in np.argsort(-row)[1:6]
    }
    assert len(actual) == len(expected)
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.93 * len(expected)
    assert all(
        abs(score - similarities[query_id // 5, vec_id]) < 1e-12
        for query_id, _, vec_id, score in actual
    )
    assert (windows == [neighbours.CurveSettings.min_window]) == clustered


def test_recall_with_thousands_of_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=64) + 0.003 * rng.normal(size=(3000, 64))
    vectors = vectors.astype(np.float32).astype(float)
    actual = to_tuples(search(spark, enumerate(vectors.tolist())))

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors[::50] @ unit_vectors.T
    expected = {
        (50 * q, int(v))
        for q, row in enumerate(similarities)
        for v in np.argsort(-row)[1:6]
    }
    recall = len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(expected)
    assert recall >= 0.93


def test_breaks_ties_by_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        *([1.0, x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = [
        *((n, [3.0, 4.0]) for n in range(1, 100)),
        *[(0, [2.0])] * 2,
        (None, [1.0, 0.0]),
        (101, [-1.0, 0.0]),
        *((200 + 50 * n, vector) for n, vector in enumerate(invalid_vectors)),
    ]
    expected = [
        (query_id, n, n, score)
        for query_id, score in [(0, 0.6), (50, 1.0)]
        for n in range(1, 6)
    ]
    assert_same_rows(search(spark, rows), expected)


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 5.0])]
    assert_same_rows(search(spark, rows), [(0, 1, 2, 0.0), (0, 2, 1, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_result_is_empty_without_queries_or_candidates(spark, rows):
    assert search(spark, rows).isEmpty()
