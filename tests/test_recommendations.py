"""Recommendations computed with candidate pruning match brute-force, all-pairs results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.operators import co_views, ranking_quality, recommendations, retrieval
from shelfwise.operators.co_views import find_co_viewed_products
from shelfwise.operators.factors import EXPLICIT_SETTINGS, FACTOR_SCHEMA, FactorModel
from shelfwise.operators.ranking_quality import (
    compute_ranking_metrics,
    compute_list_diversity,
    recommend_popular_unseen,
)
from shelfwise.operators.retrieval import search_top_products
from tests.builders import ids, table, make_views_df
from tests.comparison import assert_same_rows, sum_shuffle_metric, to_tuples


def factors(spark, vectors):
    return table(
        spark, FACTOR_SCHEMA, enumerate(np.asarray(vectors, dtype=np.float32).tolist())
    )


def clustered(count: int, seed: int) -> np.ndarray:
    """Generate clustered non-negative vectors, of which one is zero and a third are duplicates."""
    rng = np.random.default_rng(seed)
    directions = np.eye(6)[rng.integers(6, size=count)]
    vectors = (directions + 0.3 * rng.random((count, 6))) * rng.random((count, 1))
    vectors[::3] = vectors[0]
    vectors[1] = 0
    return vectors.astype(np.float32).astype(float)


def collect_ranked_lists(ranked_df) -> dict[int, list[tuple]]:
    ranked_lists = defaultdict(list)
    for key, rank, *entry in sorted(to_tuples(ranked_df)):
        ranked_lists[key].append(tuple(entry))
        assert rank == len(ranked_lists[key])
    return ranked_lists


def test_top_products_are_highest_scoring_after_exclusions(spark):
    users = clustered(80, 1)
    products = clustered(900, 2)
    scores = users @ products.T
    top_items = np.argsort(-scores)[:40, :3].tolist()
    excluded = [(user, item) for user, items in enumerate(top_items) for item in items]
    excluded += [(50, item) for item in range(2, 900)] + [
        (53, item) for item in range(900)
    ]
    scores[tuple(zip(*excluded))] = -np.inf

    result_df = search_top_products(
        factors(spark, users),
        factors(spark, products),
        5,
        table(spark, "id int, product_id int", excluded),
    )
    recs = collect_ranked_lists(result_df)
    for user, user_scores in enumerate(scores):
        expected_scores = [
            score for score in np.sort(user_scores)[::-1][:5] if score >= 0
        ]
        rec_scores = dict(recs[user])
        assert list(rec_scores.values()) == pytest.approx(expected_scores)
        assert user_scores[list(rec_scores)] == pytest.approx(expected_scores)


def test_exclusions_are_limited_to_probed_cells(spark, monkeypatch):
    products = 1 + 0.01 * np.random.default_rng(8).random((3000, 6))
    products[:6] = np.arange(7, 1, -1)[:, None]
    exclusion_counts = []
    original_score = retrieval._score

    def score_spy(visits, cells, excluded, count):
        exclusion_counts.append(excluded.count())
        return original_score(visits, cells, excluded, count)

    monkeypatch.setattr(retrieval, "_score", score_spy)
    viewed_pairs = [(user, item) for user in range(10) for item in range(0, 3000, 6)]
    excluded_df = table(spark, "id int, product_id int", viewed_pairs)
    result_df = search_top_products(
        factors(spark, np.ones((10, 6))), factors(spark, products), 5, excluded_df
    )
    expected = [(item, 6 * (7 - item)) for item in range(1, 6)]
    assert collect_ranked_lists(result_df) == dict.fromkeys(range(10), expected)
    assert sum(exclusion_counts) < len(viewed_pairs) / 4


def test_most_cells_are_pruned_when_few_products_dominate(spark, monkeypatch):
    rng = np.random.default_rng(5)
    users, products = 1 + 0.01 * rng.random((2, 3000, 6))
    products[::400] *= 1.02
    probe_counts = []
    original_score = retrieval._score

    def score_spy(probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_score(probes_df, *args)

    monkeypatch.setattr(retrieval, "_score", score_spy)
    result_df = search_top_products(factors(spark, users), factors(spark, products), 5)
    assert result_df.filter("product_id % 400 = 0").count() == 5 * len(users)
    assert sum(probe_counts) <= 2 * len(users)


def test_user_factors_are_not_materialized_per_probed_cell(spark, monkeypatch):
    users, products = np.random.default_rng(7).random((2, 1000, 50), np.float32)
    materialized_dfs = []
    original_materialize = retrieval.materialize

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(retrieval, "materialize", materialize_spy)
    recs = collect_ranked_lists(
        search_top_products(factors(spark, users), factors(spark, products), 5)
    )
    expected = np.argsort(-users.astype(float) @ products.T)[:, :5].tolist()
    assert [[item for item, _ in recs[user]] for user in range(len(users))] == expected
    first_pass_df, second_pass_df = (
        df for df in materialized_dfs if "bar" in df.columns
    )
    assert 0 < second_pass_df.count() <= first_pass_df.count() == len(users)
    assert dict(second_pass_df.dtypes)["features"] == "array<float>"


def test_approx_top_products_have_exact_scores_and_high_recall(spark):
    users = clustered(200, 3)
    products = clustered(6000, 4)
    model = FactorModel(
        factors(spark, users), factors(spark, products), EXPLICIT_SETTINGS
    )
    recs = collect_ranked_lists(recommendations.recommend_top_products_approx(model))
    top_k_hits = 0
    for user, user_scores in enumerate(users @ products.T):
        rec_scores = dict(recs[user])
        assert len(rec_scores) == 5
        assert list(rec_scores.values()) == pytest.approx(user_scores[list(rec_scores)])
        top_k_hits += np.sum(user_scores[list(rec_scores)] >= np.sort(user_scores)[-5])
    assert top_k_hits / (5 * len(users)) > 0.95


def test_unseen_recommendations_exclude_viewed_and_banned_products(spark):
    model = FactorModel(
        factors(spark, [[1], [1]]),
        factors(spark, [[4], [3], [2], [1]]),
        EXPLICIT_SETTINGS,
    )
    views_df = make_views_df(spark, [(0, 0), (0, 0), (1, 0), (1, 2), (1, 3)])
    recs_df = recommendations.recommend_unseen_products(
        model, views_df, ids(spark, " 001", "x", None)
    )
    assert collect_ranked_lists(recs_df) == {0: [(2, 2.0), (3, 1.0)]}


def test_similar_products_rank_by_cosine_similarity_and_exclude_self(spark):
    factors_df = factors(spark, [[3, 4], [6, 8], [1, 0], [0, 0]])
    recs = collect_ranked_lists(
        recommendations.find_similar_products(
            FactorModel(factors_df, factors_df, EXPLICIT_SETTINGS)
        )
    )
    assert recs[0] == [(1, pytest.approx(1)), (2, pytest.approx(0.6)), (3, 0)]
    assert recs[3] == [(0, 0), (1, 0), (2, 0)]


def test_cold_start_ranks_allowed_products_by_distinct_viewers(spark):
    views_df = make_views_df(
        spark, [(1, 9), (2, 9), (1, 8), (2, 8), (1, 7), (1, 6), *[(1, 10)] * 5]
    )
    requests_df = table(
        spark, "user_id string", [("01",), ("3",), ("3",), ("guest",), (None,)]
    )
    recs_df = recommendations.recommend_cold_start(
        requests_df, views_df, ids(spark, "08"), count=3
    )
    assert collect_ranked_lists(recs_df) == dict.fromkeys(
        ["3", "guest"], [(9, 2), (6, 1), (7, 1)]
    )


@pytest.fixture(scope="module")
def baskets() -> dict[int, set[int]]:
    """Map users to viewed products, with a hot key, crawlers, an isolated user and boundary IDs."""
    rng = random.Random(12)
    products = [-(2**31), -5, *range(1, 90), 2**31 - 1]
    regular_users = {
        user: {0, *rng.sample(products, rng.randint(1, 6))} for user in range(150)
    }
    crawlers = {
        -user: set(rng.sample(products, 50 + user // 2)) for user in range(1, 71)
    }
    return {**regular_users, **crawlers, 999: {999}}


@pytest.mark.parametrize(
    "options",
    [{}, {"heavy_above": 20}, {"heavy_above": 20, "items_per_task": 300}],
    ids=["plain", "heavy users", "heavy users and products"],
)
def test_co_viewed_products_match_brute_force(spark, baskets, options):
    viewers = defaultdict(set)
    for user, basket in baskets.items():
        for item in basket:
            viewers[item].add(user)
    expected = []
    for item, item_viewers in viewers.items():
        candidates = sorted(
            (-len(item_viewers & other_viewers), other)
            for other, other_viewers in viewers.items()
        )
        top_items = [
            (other, -count) for count, other in candidates if count and other != item
        ][:5]
        expected += [
            (item, rank, other, overlap, overlap / len(item_viewers | viewers[other]))
            for rank, (other, overlap) in enumerate(top_items, start=1)
        ]
    pairs = [(user, item) for user, basket in baskets.items() for item in basket]
    assert_same_rows(
        find_co_viewed_products(make_views_df(spark, pairs * 2), **options), expected
    )


def test_crawlers_do_not_cause_pair_explosion(spark, monkeypatch):
    pair_counts = []
    original_best_partners = co_views._best_partners

    def best_partners_spy(left_df, right_df, *args):
        pair_counts.append(
            left_df.join(right_df.toDF("user_id", "other"), "user_id").count()
        )
        return original_best_partners(left_df, right_df, *args)

    monkeypatch.setattr(co_views, "_best_partners", best_partners_spy)
    views_df = spark.range(300_000).selectExpr(
        "int(id % 100) user_id", "int(id / 100) product_id"
    )
    assert (
        find_co_viewed_products(views_df)
        .filter("common_viewers = 100 and other_id < 6")
        .count()
        == 5 * 3000
    )
    assert sum(pair_counts) == 100 * 6


def test_baskets_are_not_shuffled_once_per_product(spark):
    views_df = spark.range(20_000).selectExpr(
        "int(id % 200) user_id", "int(id / 200) product_id"
    )
    result_df = find_co_viewed_products(views_df)
    pairwise_id_bytes = 200 * 100 * 100 * 4
    assert sum_shuffle_metric(result_df, "dataSize") < pairwise_id_bytes
    assert [row.common_viewers for row in result_df.collect()] == [200] * 500


def test_co_viewed_products_with_null_ids_duplicates_and_empty_input(spark):
    pairs = [(1, 7), (1, 7), (1, 8), (1, None), (2, 7), (2, None), (None, 8), (None, 9)]
    result_df = find_co_viewed_products(make_views_df(spark, [*pairs, (None, None)]))
    assert_same_rows(result_df, [(7, 1, 8, 1, 1 / 3), (8, 1, 7, 1, 1 / 3)])
    assert find_co_viewed_products(make_views_df(spark, [])).isEmpty()


def test_popular_unseen_products_match_brute_force(spark, baskets):
    viewer_counts = Counter(item for basket in baskets.values() for item in basket)
    by_popularity = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    views_df = make_views_df(
        spark, [(user, item) for user, basket in baskets.items() for item in basket]
    )
    assert collect_ranked_lists(
        recommend_popular_unseen(
            views_df, recommendations.count_product_viewers(views_df)
        )
    ) == {
        user: [(item,) for item in by_popularity if item not in basket][:5]
        for user, basket in baskets.items()
    }


def test_long_tail_views_do_not_increase_popular_candidate_count(spark, monkeypatch):
    candidate_counts = []
    original_top_per_key = ranking_quality.top_per_key

    def top_per_key_spy(df, *args):
        candidate_counts.append(df.count())
        return original_top_per_key(df, *args)

    monkeypatch.setattr(ranking_quality, "top_per_key", top_per_key_spy)
    viewer_counts_df = spark.range(1000).selectExpr(
        "int(id) product_id", "1000 - id viewers"
    )
    pairs = [(user, item) for user in range(10) for item in (user, *range(500, 600))]
    assert collect_ranked_lists(
        recommend_popular_unseen(make_views_df(spark, pairs), viewer_counts_df)
    ) == {
        user: [(item,) for item in range(6) if item != user][:5] for user in range(10)
    }
    assert sum(candidate_counts) <= 10 * 6


def test_ranking_metrics_are_averaged_over_users_with_targets(spark):
    recs_df = make_views_df(spark, [(1, 10), (1, 11), (1, 12), (3, 10)])
    targets_df = make_views_df(spark, [(1, 10), (1, 11), (1, 13), (1, 14), (2, 10)])
    assert_same_rows(
        compute_ranking_metrics(recs_df, targets_df), [(2, 0.5, 0.2, 0.25)]
    )


def test_list_diversity_deduplicates_lists_with_same_products(spark):
    recs_df = make_views_df(
        spark, [(1, 10), (1, 11), (2, 11), (2, 10), (3, 10), (3, 12), (4, 13)]
    )
    assert to_tuples(compute_list_diversity(recs_df)) == [(4, 3, 0.5, 4)]
