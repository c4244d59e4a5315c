"""Check invariants and error bounds of the built-in model-based and approximate queries."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from shelfwise.operators import als
from shelfwise.operators.factors import EXPLICIT_SETTINGS, IMPLICIT_SETTINGS
from shelfwise.plans import activity, catalog, moderation, recommender
from shelfwise.plans.common_sql import (
    FEED_CTE,
    EFFECTIVE_CATALOG_CTE,
    LATEST_ALLOWED_CTE,
    REQUESTS_CTE,
    try_cast_int,
    select_valid_views,
    utc_day,
    words,
)
from shelfwise.plans.moderation_sql import STREAM_MODERATION
from tests.comparison import run_sql

PAIR = ["user_id", "product_id"]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_ranked_lists(
    recs, expected_keys, products, columns=("user_id", "product_id", "rating")
):
    """Assert each key has five distinct products with finite, non-negative, non-increasing scores."""
    key_col, item_col, score_col = columns
    assert set(recs[key_col]) == set(expected_keys)
    assert set(recs[item_col]) <= set(products)
    assert np.isfinite(recs[score_col]).all() and (recs[score_col] >= 0).all()
    for _, group in recs.sort_values("rank").groupby(key_col):
        assert list(group["rank"]) == [1, 2, 3, 4, 5]
        assert group[item_col].is_unique and group[score_col].is_monotonic_decreasing


def assert_counts_match(
    df: pd.DataFrame, count_col: str, key_col: str, occurrences: pd.Series
) -> None:
    """Assert that ``count_col`` equals the frequency of each row's key in ``occurrences``."""
    assert (df[count_col] == df[key_col].map(occurrences.value_counts())).all()


@pytest.fixture(scope="module")
def sql(data_dir):
    return lambda statement: run_sql(statement, data_dir).to_pandas()


@pytest.fixture(scope="module")
def views(sql):
    return sql(f"FROM {select_valid_views('request_log')}")


@pytest.fixture(scope="module")
def later(sql):
    return sql(f"WITH {REQUESTS_CTE} FROM {select_valid_views('requests')}")


@pytest.fixture(scope="module")
def categories(sql):
    products = sql(
        f"WITH {EFFECTIVE_CATALOG_CTE} SELECT {try_cast_int('product_id')} AS id, category FROM in_force"
    )
    return products.dropna().groupby("id").category.min()


def test_als_fit(spark, data_dir, views):
    weights = to_pandas(recommender.als_fit(spark, data_dir))
    assert (weights.weight >= 0).all()
    factors = []
    for side in ("user", "product"):
        side_weights = weights[weights.side == side]
        ids = views[f"{side}_id"]
        assert_counts_match(side_weights, "views", "id", ids)
        matrix = side_weights.pivot(index="id", columns="factor_no", values="weight")
        assert list(matrix.columns) == list(range(1, 11))
        factors.append(matrix.loc[ids].to_numpy())
    assert np.sqrt(np.mean((np.einsum("vf,vf->v", *factors) - 1) ** 2)) <= 0.15


def test_als_predict_later_views(spark, data_dir, views, later):
    predictions = to_pandas(recommender.als_predict_later_views(spark, data_dir))
    known_views = later[
        later.user_id.isin(views.user_id) & later.product_id.isin(views.product_id)
    ]
    assert (
        predictions.set_index(PAIR).later_views.to_dict()
        == known_views.value_counts().to_dict()
    )
    assert np.sqrt(((predictions.prediction - 1) ** 2).mean(skipna=False)) <= 0.2


def test_als_grid_metrics(spark, data_dir, views):
    grid = to_pandas(recommender.als_grid_metrics(spark, data_dir)).sort_values(
        "candidate"
    )
    settings = list(zip(grid.model_rank, grid.iterations, grid.regularization))
    assert settings == [
        (r, i, p) for r in (10, 50) for i in (5, 10) for p in (0.01, 0.1)
    ]
    assert (grid.views == len(views)).all()
    assert (grid.training_views / grid.views).between(0.75, 0.85).all()
    assert grid.scored_views.between(1, grid.views - grid.training_views).all()
    assert (grid.rmse < 0.3).all()
    assert list(grid.index[grid.is_best]) == [grid.rmse.idxmin()]


def test_als_best_model(spark, data_dir, views):
    (best,) = recommender.als_best_model(spark, data_dir).collect()
    assert (best.users, best.products, best.views) == (*views.nunique(), len(views))
    assert max(best.validation_rmse, best.training_rmse) < 0.15


def test_als_top_products(spark, data_dir, views):
    recs = to_pandas(recommender.als_top_products(spark, data_dir))
    assert_ranked_lists(recs, views.user_id, views.product_id)
    assert_counts_match(recs, "user_views", "user_id", views.user_id)
    assert (
        recs.seen == recs.set_index(PAIR).index.isin(views.set_index(PAIR).index)
    ).all()
    assert recs.rating.median() > 0.7
    assert compute_top_k_agreement(spark, views, recs, EXPLICIT_SETTINGS) == 1


def compute_top_k_agreement(spark, views, recs, settings) -> float:
    """Return the fraction of recommendations that reach the user's exact fifth-best score.

    Exact scores come from a model fitted on ``views`` with ``settings``.
    """
    model = als.fit(
        spark.createDataFrame(views, "user_id int, product_id int"), settings
    )
    factor_dfs = model.users, model.products
    users, products = (to_pandas(df).set_index("id").features for df in factor_dfs)
    scores = np.stack(users[recs.user_id]).astype(float) @ np.stack(products).T
    product_indices = products.index.get_indexer(recs.product_id)
    assert np.allclose(recs.rating, scores[recs.index, product_indices])
    return np.mean(recs.rating >= np.sort(scores)[:, -5] - 1e-9)


def test_approx_top_products(spark, data_dir, views):
    recs = to_pandas(recommender.approx_top_products(spark, data_dir))
    assert_ranked_lists(recs, views.user_id, views.product_id)
    assert compute_top_k_agreement(spark, views, recs, IMPLICIT_SETTINGS) > 0.95


def test_als_implicit_recommendations(spark, data_dir, sql, views, categories):
    recs = to_pandas(recommender.als_implicit_recommendations(spark, data_dir))
    banned_ids = sql(
        f"SELECT {try_cast_int('product_id')} AS id FROM banned_products"
    ).id
    distinct_views = views.drop_duplicates()
    assert_ranked_lists(recs, views.user_id, set(views.product_id) - set(banned_ids))
    assert_counts_match(recs, "viewed_products", "user_id", distinct_views.user_id)
    assert recs.merge(distinct_views).empty
    category_views = distinct_views.assign(
        category=distinct_views.product_id.map(categories)
    ).dropna()
    top_categories = category_views.groupby("user_id").category.agg(
        lambda group: group.mode()[0]
    )
    assert (
        recs.product_id.map(categories) == recs.user_id.map(top_categories)
    ).mean() > 0.25


def test_als_ranking_evaluation(spark, data_dir, views, later):
    als_metrics, baseline_metrics = (
        recommender.als_ranking_evaluation(spark, data_dir).sort("method").collect()
    )
    seen = views.groupby("user_id").product_id.agg(set)
    viewer_counts = views.drop_duplicates().product_id.value_counts()
    ranking = sorted(viewer_counts.index, key=lambda item: (-viewer_counts[item], item))
    scores = []
    for user, viewed in later.groupby("user_id").product_id.agg(set).items():
        if user in seen and (
            relevant_items := viewed.intersection(ranking) - seen[user]
        ):
            hits = len(
                relevant_items.intersection(
                    [p for p in ranking if p not in seen[user]][:5]
                )
            )
            scores.append((hits > 0, hits / 5, hits / len(relevant_items)))
    assert tuple(baseline_metrics) == pytest.approx(
        ("popular", len(scores), *np.mean(scores, axis=0))
    )
    assert als_metrics.users == baseline_metrics.users
    assert als_metrics.hit_rate > baseline_metrics.hit_rate


def test_stream_answer_requests(spark, data_dir, sql, views):
    responses = to_pandas(recommender.stream_answer_requests(spark, data_dir))
    requests = sql(
        f"WITH {REQUESTS_CTE} SELECT msg_partition, msg_offset, {try_cast_int('user_id')} AS id"
        " FROM requests WHERE request_type = 'recommendation_request' AND user_id IS NOT NULL"
    ).set_index(["msg_partition", "msg_offset"])
    expected_counts = 1 + 4 * requests.id.isin(views.user_id)
    assert (
        responses.groupby(requests.index.names).size().to_dict()
        == expected_counts.to_dict()
    )
    assert (
        responses.known == (responses["rank"] > 0)
    ).all() and responses.rating.median() > 0.7


def test_als_list_variety(spark, data_dir, views):
    explicit, implicit = (
        recommender.als_list_variety(spark, data_dir).sort("feedback").collect()
    )
    assert explicit.users == implicit.users == views.user_id.nunique()
    assert implicit.distinct_lists > explicit.distinct_lists


def test_als_similar_products(spark, data_dir, views, categories):
    recs = to_pandas(recommender.als_similar_products(spark, data_dir))
    products = views.product_id.drop_duplicates()
    assert_ranked_lists(
        recs, products, products, ("product_id", "similar_id", "similarity")
    )
    assert_counts_match(
        recs, "viewers", "product_id", views.drop_duplicates().product_id
    )
    assert (recs.product_id != recs.similar_id).all() and (recs.similarity <= 1).all()
    random_match_rate = (
        products.map(categories).value_counts(normalize=True) ** 2
    ).sum()
    same_category = recs.product_id.map(categories) == recs.similar_id.map(categories)
    assert same_category.mean() >= 2 * random_match_rate


def test_als_fold_in_new_users(spark, data_dir, views, later):
    recs = to_pandas(recommender.als_fold_in_new_users(spark, data_dir))
    new_user_views = later[
        ~later.user_id.isin(views.user_id) & later.product_id.isin(views.product_id)
    ]
    assert_ranked_lists(recs, new_user_views.user_id, views.product_id)
    assert_counts_match(recs, "known_views", "user_id", new_user_views.user_id)


def test_train_and_publish_recommendations(spark, data_dir, sql, later):
    recs = to_pandas(recommender.train_and_publish_recommendations(spark, data_dir))
    allowed_products = sql(
        f"WITH {LATEST_ALLOWED_CTE} SELECT {try_cast_int('product_id')} AS id FROM latest_allowed"
    )
    assert_ranked_lists(recs, later.user_id, later.product_id)
    assert (recs.published == recs.product_id.isin(allowed_products.id)).all()
    assert (
        recs.loc[~recs.published, ["name", "amount", "currency"]].isna().all(axis=None)
    )


def test_stream_recommendations(spark, data_dir, later):
    recs = to_pandas(recommender.stream_recommendations(spark, data_dir))
    assert_ranked_lists(recs, later.user_id, later.product_id)
    assert_counts_match(recs, "view_count", "user_id", later.user_id)
    assert recs.rating.median() > 0.7


def test_stream_moderate_archive_recommend(spark, data_dir, sql, later):
    sinks = to_pandas(moderation.stream_moderate_archive_recommend(spark, data_dir))
    routed = sql(STREAM_MODERATION).fillna({"product_id": "no id"})
    routed["sink"] = routed.route.replace(
        {"allowed": "archive", "malformed": "quarantine"}
    )
    recs = sinks[sinks.sink == "recommendations"]
    stored = (
        sinks.drop(recs.index)
        .fillna({"subject": "no id"})
        .set_index(["sink", "subject"])
    )
    assert (
        stored.row_count.to_dict()
        == routed.value_counts(["sink", "product_id"]).to_dict()
    )
    assert set(recs.subject) == set(later.user_id.astype(str))
    assert (recs.row_count == 5).all() and recs.best_product_id.isin(
        later.product_id
    ).all()


def test_approx_price_quantiles(spark, data_dir, sql):
    offers = sql(f"WITH {FEED_CTE} SELECT category, currency, amount FROM feed").dropna(
        subset="amount"
    )
    groups = offers.fillna("none").groupby(["category", "currency"]).amount
    estimates = catalog.approx_price_quantiles(spark, data_dir).fillna("none").collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        amounts = np.sort(groups.get_group((row.category, row.currency)))
        assert (row.offers, row.min_amount, row.max_amount) == (
            len(amounts),
            *amounts[[0, -1]],
        )
        for quantile, estimate in {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}.items():
            ranks = 1 + np.flatnonzero(amounts == estimate)
            assert np.abs(ranks - quantile * row.offers).min() <= 0.01 * row.offers + 1


def test_approx_frequent_searches(spark, data_dir, sql):
    searches = sql(f"""SELECT array_to_string({words("query_text")}, ' ') AS phrase
        FROM request_log WHERE request_type = 'search' AND phrase <> ''""")
    counts = searches.phrase.value_counts()
    total = len(searches)
    estimates = to_pandas(activity.approx_frequent_searches(spark, data_dir)).set_index(
        "phrase"
    )
    assert (estimates.total_searches == total).all()
    assert set(counts.index[counts >= 0.005 * total]) <= set(estimates.index)
    assert (counts[estimates.index] >= 0.004 * total).all()
    assert ((estimates.searches - counts[estimates.index]).abs() <= 0.001 * total).all()


def test_approx_distinct_viewers(spark, data_dir, sql):
    exact = sql(f"""WITH {EFFECTIVE_CATALOG_CTE}, seen AS (
        SELECT category, {utc_day("event_time")} AS day, user_id
        FROM request_log LEFT JOIN in_force USING (product_id)
        WHERE request_type = 'view' AND user_id IS NOT NULL AND event_time IS NOT NULL)
    SELECT category, day AS view_date, count(*) AS views, count(DISTINCT user_id) AS viewers,
        (SELECT count(DISTINCT user_id) FROM seen AS recent
        WHERE recent.category IS NOT DISTINCT FROM seen.category
            AND seen.day - recent.day BETWEEN 0 AND 6) AS viewers_7d
    FROM seen GROUP BY category, day""")
    estimates = to_pandas(activity.approx_distinct_viewers(spark, data_dir))
    joined = exact.merge(
        estimates, on=["category", "view_date", "views"], suffixes=("", "_estimate")
    )
    assert len(joined) == len(exact) == len(estimates)
    for column in ("viewers", "viewers_7d"):
        allowed_error = (0.05 * joined[column]).clip(lower=2)
        assert (
            (joined[column] - joined[f"{column}_estimate"]).abs() <= allowed_error
        ).all()
