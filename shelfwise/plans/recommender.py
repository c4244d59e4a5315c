"""Queries that train models on product views and generate recommendations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.ids import parse_numeric_id
from shelfwise.jobs import recommender
from shelfwise.operators import als, recommendations
from shelfwise.operators.activity import interactions
from shelfwise.operators.co_views import find_co_viewed_products
from shelfwise.operators.factors import (
    EXPLICIT_SETTINGS,
    IMPLICIT_SETTINGS,
    PAIR_KEYS,
    explode_factors,
    count_views_per_pair,
)
from shelfwise.operators.fold_in import fold_in_new_users
from shelfwise.operators.messages import decode_requests_of_type
from shelfwise.operators.ranking_quality import (
    compare_with_popularity,
    compute_list_diversity,
)
from shelfwise.operators.responses import explode_recommendations
from shelfwise.plans.common import new_stream_run, scratch_store, scratch_topic
from shelfwise.schemas import RECOMMENDATION_REQUEST, VIEW
from shelfwise.sources import topics
from shelfwise.sources.scratch import materialize
from shelfwise.sources.tables import ShopTables
from shelfwise.streaming.answers import RESPONSE_SCHEMA, start_recommendation_serving
from shelfwise.streaming.recommendations import RECOMMENDATIONS, start_recommendations


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an ALS model on all logged views, store it, and return its latent factors."""
    views = _read_logged_views(ShopTables(spark, data_dir))
    return explode_factors(recommender.train(scratch_store(spark), views), views)


def als_predict_later_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on logged views and score pairs viewed later, dropping unknown users and products."""
    tables = ShopTables(spark, data_dir)
    later_counts = count_views_per_pair(_read_later_views(tables)).withColumnRenamed(
        "views", "later_views"
    )
    return als.fit(_read_logged_views(tables)).predict(later_counts)


def als_grid_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation error for the eight grid search candidates on one split of the log."""
    return als.tune(
        interactions(ShopTables(spark, data_dir).read("request_log"))
    ).table(spark)


def als_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and store the best candidate, and return a one-row summary of the stored model."""
    views = _read_logged_views(ShopTables(spark, data_dir))
    store = scratch_store(spark)
    recommender.train_best_model(store, views)
    model = recommender.load_model(store)
    best_candidate = store.read(recommender.CANDIDATES_TABLE).filter(
        "is_best and views > 0"
    )
    return best_candidate.select(
        "model_rank",
        "iterations",
        "regularization",
        F.col("rmse").alias("validation_rmse"),
        model.error(count_views_per_pair(views))
        .select("rmse")
        .scalar()
        .alias("training_rmse"),
        model.users.select(F.count("*")).scalar().alias("users"),
        model.products.select(F.count("*")).scalar().alias("products"),
        "views",
    )


def als_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five products by predicted rating, flagging those already viewed."""
    views = _read_logged_views(ShopTables(spark, data_dir))
    pair_counts = count_views_per_pair(views)
    user_totals = pair_counts.groupBy("user_id").agg(F.sum("views").alias("user_views"))
    top_products = recommendations.recommend_top_products(als.fit(views))
    return (
        top_products.join(user_totals, "user_id")
        .join(pair_counts, list(PAIR_KEYS), "left")
        .select(
            *top_products.columns,
            F.col("views").isNotNull().alias("seen"),
            "user_views",
        )
    )


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's implicit ALS top five by probing a few product clusters."""
    views = _read_logged_views(ShopTables(spark, data_dir))
    return recommendations.recommend_top_products_approx(
        als.fit(views, IMPLICIT_SETTINGS)
    )


def als_implicit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five allowed, unseen products per user from implicit feedback."""
    tables = ShopTables(spark, data_dir)
    views = _read_logged_views(tables)
    model = als.fit(views, IMPLICIT_SETTINGS)
    top_products = recommendations.recommend_unseen_products(
        model, views, tables.read("banned_products")
    )
    product_counts = views.groupBy("user_id").agg(
        F.count_distinct("product_id").alias("viewed_products")
    )
    return top_products.join(product_counts, "user_id")


def als_ranking_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's ranking quality with a popularity baseline on later views."""
    tables = ShopTables(spark, data_dir)
    views = _read_logged_views(tables)
    return compare_with_popularity(
        als.fit(views, IMPLICIT_SETTINGS), views, _read_later_views(tables)
    )


def als_list_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommendation diversity across users for the explicit and implicit models."""
    views = _read_logged_views(ShopTables(spark, data_dir))
    explicit, implicit = (
        compute_list_diversity(
            recommendations.recommend_top_products(als.fit(views, settings))
        ).select(F.lit(feedback).alias("feedback"), "*")
        for feedback, settings in {
            "explicit": EXPLICIT_SETTINGS,
            "implicit": IMPLICIT_SETTINGS,
        }.items()
    )
    return explicit.unionByName(implicit)


def als_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five nearest neighbours in the implicit model's factor space."""
    views = _read_logged_views(ShopTables(spark, data_dir))
    neighbours = recommendations.find_similar_products(
        als.fit(views, IMPLICIT_SETTINGS)
    )
    return neighbours.join(recommendations.count_product_viewers(views), "product_id")


def als_fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in new users without retraining the model, and recommend five products to each."""
    tables = ShopTables(spark, data_dir)
    model = als.fit(_read_logged_views(tables), IMPLICIT_SETTINGS)
    new_users = materialize(fold_in_new_users(model, _read_later_views(tables)))
    top_products = recommendations.recommend_top_products(
        replace(model, users=new_users.drop("known_views"))
    )
    return top_products.join(
        new_users.select(F.col("id").alias("user_id"), "known_views"), "user_id"
    )


def cold_start_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five most popular allowed products to requesting users with no logged views."""
    tables = ShopTables(spark, data_dir)
    return recommendations.recommend_cold_start(
        decode_requests_of_type(
            tables.read("request_messages"), RECOMMENDATION_REQUEST, ["user_id"]
        ),
        interactions(tables.read("request_log")),
        tables.read("banned_products"),
    )


def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-viewed products, ranked by shared viewer count."""
    return find_co_viewed_products(
        interactions(ShopTables(spark, data_dir).read("request_log"))
    )


def train_and_publish_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on the request topic, publish recommendations with prices, and return all entries."""
    tables = ShopTables(spark, data_dir)
    entries = recommender.train_and_publish(
        tables.topic("request_messages"),
        tables.topic("product_messages"),
        tables.read("banned_products"),
        scratch_topic(spark, topics.RECOMMENDATIONS),
    )
    return entries.select(
        "user_id", "rank", "product_id", "rating", "published", "name", "price.*"
    )


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a table of each user's top five products from the stream of views."""
    request_topic = ShopTables(spark, data_dir).topic("request_messages")
    store = scratch_store(spark)
    start_recommendations(
        request_topic, store, new_stream_run(spark)
    ).awaitTermination()
    return store.read(RECOMMENDATIONS)


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on logged views, serve the request stream, and return the published recommendations."""
    tables = ShopTables(spark, data_dir)
    store = scratch_store(spark)
    recommender.train(store, interactions(tables.read("request_log")))
    response_topic = scratch_topic(spark, topics.RECOMMENDATIONS)
    start_recommendation_serving(
        tables.topic("request_messages"),
        response_topic,
        recommender.load_model(store),
        tables.read("catalog_products"),
        tables.read("banned_products"),
        new_stream_run(spark),
    ).awaitTermination()
    parsed_payload = F.from_json(F.col("payload").cast("string"), RESPONSE_SCHEMA)
    responses_df = response_topic.read().select(F.inline(F.array(parsed_payload)))
    product_id = parse_numeric_id("product_id").alias("product_id")
    return explode_recommendations(responses_df).select(
        "request.*", "rank", "user_id", "known", product_id, "rating", "name", "price.*"
    )


def _read_logged_views(tables: ShopTables) -> DataFrame:
    return materialize(interactions(tables.read("request_log")))


def _read_later_views(tables: ShopTables) -> DataFrame:
    """Read views from the request topic, which are more recent than those in the request log."""
    return interactions(
        decode_requests_of_type(tables.read("request_messages"), VIEW, PAIR_KEYS)
    )
