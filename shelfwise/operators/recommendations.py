"""Generate per-user and similar-product recommendations.

``views`` are rows of ``activity.interactions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ids import parse_numeric_id
from shelfwise.functions.vectors import unit_vector
from shelfwise.operators.factors import PAIR_KEYS, FactorModel
from shelfwise.operators.retrieval import ProductCells, search_top_products
from shelfwise.sources.scratch import materialize

LIST_LENGTH = 5

_LIST_COLUMNS = ("user_id", "rank", "product_id", "rating")


def recommend_top_products(model: FactorModel, count: int = LIST_LENGTH) -> DataFrame:
    """Return each user's top products ranked by predicted ``rating``, including viewed ones."""
    return search_top_products(model.users, model.products, count).toDF(*_LIST_COLUMNS)


def recommend_top_products_approx(
    model: FactorModel, count: int = LIST_LENGTH, extra_probes: int = 4
) -> DataFrame:
    """Approximate ``recommend_top_products`` by probing only a few product cells per user.

    Predicted ratings are exact, but higher-rated products in unprobed cells are missed.
    """
    recs = ProductCells(model.products).best(
        model.users, count, further_cells=extra_probes
    )
    return recs.toDF(*_LIST_COLUMNS)


def recommend_unseen_products(
    model: FactorModel,
    views: DataFrame,
    denylist: DataFrame | None = None,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Like ``recommend_top_products``, but exclude denylisted and already viewed products."""
    products = model.products
    if denylist is not None:
        products = products.join(
            _banned_numeric_ids(denylist).toDF("id"), "id", "left_anti"
        )
    seen = views.select(*PAIR_KEYS).distinct().toDF("id", "product_id")
    return search_top_products(model.users, products, count, seen).toDF(*_LIST_COLUMNS)


def find_similar_products(model: FactorModel, count: int = LIST_LENGTH) -> DataFrame:
    """Return each product's nearest neighbors by factor cosine similarity, excluding itself."""
    normalized = materialize(
        model.products.withColumn("features", unit_vector("features"))
    )
    self_pairs = normalized.select("id", F.col("id").alias("product_id"))
    return search_top_products(normalized, normalized, count, self_pairs).select(
        F.col("id").alias("product_id"),
        "rank",
        F.col("product_id").alias("similar_id"),
        F.least("score", F.lit(1.0)).alias("similarity"),
    )


def count_product_viewers(views: DataFrame) -> DataFrame:
    """Count distinct ``viewers`` per product."""
    return views.groupBy("product_id").agg(F.count_distinct("user_id").alias("viewers"))


def recommend_cold_start(
    requests: DataFrame, views: DataFrame, denylist: DataFrame, count: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the allowed products with the most viewers to requesting users with no views."""
    top_products = (
        count_product_viewers(views)
        .join(_banned_numeric_ids(denylist), "product_id", "left_anti")
        .orderBy(F.desc("viewers"), "product_id")
        .limit(count)
    )
    entry = F.struct(-F.col("viewers"), "product_id", "viewers")
    popular_list = top_products.select(F.sort_array(F.collect_list(entry))).scalar()

    known_users = views.select(F.col("user_id").alias("user_no")).distinct()
    requesters = requests.select(
        "user_id", parse_numeric_id("user_id").alias("user_no")
    ).distinct()
    cold_start_users = requesters.dropna(subset="user_id").join(
        known_users, "user_no", "left_anti"
    )
    recs = cold_start_users.withColumn("list", popular_list).select(
        "user_id", F.posexplode("list").alias("position", "entry")
    )
    rank = (F.col("position") + 1).alias("rank")
    return recs.select("user_id", rank, "entry.product_id", "entry.viewers")


def _banned_numeric_ids(denylist: DataFrame) -> DataFrame:
    return denylist.select(parse_numeric_id("product_id").alias("product_id"))
