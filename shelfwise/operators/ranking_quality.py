"""Evaluate recommendations on held-out views against a popularity baseline, and measure diversity.

``views`` are rows of ``activity.interactions``; ``seen`` are their distinct user-product pairs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.factors import PAIR_KEYS, FactorModel
from shelfwise.operators.ordered import Ordering, with_preceding_sum
from shelfwise.operators.ranking import top_per_key
from shelfwise.operators.recommendations import LIST_LENGTH, recommend_unseen_products
from shelfwise.operators.skew import skewed_join
from shelfwise.sources.scratch import materialize

_RANKS_PER_BUCKET = 4096


def compare_with_popularity(
    model: FactorModel,
    views: DataFrame,
    holdout_views: DataFrame,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Return one row of ranking metrics each for the model (``als``) and baseline (``popular``).

    A user's ground truth is the products known to the model that they viewed in ``holdout_views``
    but not in the earlier ``views``. See ``compute_ranking_metrics`` for the metrics.
    """
    seen = materialize(views.select(*PAIR_KEYS).distinct())
    ground_truth = materialize(
        holdout_views.select(*PAIR_KEYS)
        .distinct()
        .join(model.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
        .join(
            model.products.select(F.col("id").alias("product_id")),
            "product_id",
            "left_semi",
        )
        .join(seen, list(PAIR_KEYS), "left_anti")
    )
    eval_users = materialize(ground_truth.select("user_id").distinct())
    eval_seen = seen.join(eval_users, "user_id", "left_semi")
    eval_model = replace(
        model, users=model.users.join(eval_users.toDF("id"), "id", "left_semi")
    )

    def evaluate(method: str, recs: DataFrame) -> DataFrame:
        return compute_ranking_metrics(recs, ground_truth, count).select(
            F.lit(method).alias("method"), "*"
        )

    als_recs = recommend_unseen_products(eval_model, eval_seen, count=count)
    viewer_counts = seen.groupBy("product_id").agg(F.count("user_id").alias("viewers"))
    popular_recs = recommend_popular_unseen(eval_seen, viewer_counts, count)
    return evaluate("als", als_recs).unionByName(evaluate("popular", popular_recs))


def compute_ranking_metrics(
    recs: DataFrame, ground_truth: DataFrame, count: int = LIST_LENGTH
) -> DataFrame:
    """Compute mean hit rate, precision and recall of ``recs`` over users in ``ground_truth``."""
    recommended = recs.select(*PAIR_KEYS, F.lit(True).alias("listed"))
    per_user = (
        ground_truth.join(recommended, list(PAIR_KEYS), "left")
        .groupBy("user_id")
        .agg(F.count("listed").alias("hits"), F.count("*").alias("targets"))
    )
    hits = F.col("hits")
    return per_user.agg(
        F.count("*").alias("users"),
        F.avg((hits > 0).cast("int")).alias("hit_rate"),
        F.avg(hits / count).alias(f"precision_at_{count}"),
        F.avg(hits / F.col("targets")).alias(f"recall_at_{count}"),
    )


def compute_list_diversity(recs: DataFrame) -> DataFrame:
    """Summarize how much recommendation lists differ across users, ignoring entry order.

    Returns one row with the number of ``users`` and ``distinct_lists``, the share of users who
    received the most common list, and the number of distinct ``listed_products``.
    """
    per_user = recs.groupBy("user_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("ids")
    )
    entries = per_user.groupBy("ids").count().select("count", F.posexplode("ids"))
    users_per_list = F.when(F.col("pos") == 0, F.col("count"))
    return entries.agg(
        F.zeroifnull(F.sum(users_per_list)).alias("users"),
        F.count(users_per_list).alias("distinct_lists"),
        (F.max(users_per_list) / F.sum(users_per_list)).alias("commonest_list_share"),
        F.count_distinct("col").alias("listed_products"),
    )


def recommend_popular_unseen(
    seen: DataFrame, viewer_counts: DataFrame, count: int = LIST_LENGTH
) -> DataFrame:
    """Recommend each user's unseen products with the most ``viewers``.

    For a user who has seen n products, only the top n + ``count`` ranks need to be searched. The
    candidates are the top ``count`` ranks, extended by one for each seen product in that range.
    Ties are broken by ascending product id.
    """
    rank_limits = materialize(
        seen.groupBy("user_id").agg((F.count("*") + count).alias("horizon"))
    )
    max_rank_limit = rank_limits.select(F.max("horizon")).scalar()
    top_products = materialize(
        _rank_by_popularity(viewer_counts).filter(F.col("place") < max_rank_limit)
    )
    seen_ranks = seen.join(top_products, "product_id").join(rank_limits, "user_id")
    excluded_ranks = materialize(
        seen_ranks.filter("place < horizon").select("user_id", "place")
    )

    num_candidates = F.col("reach")
    bucket_start = F.col("start")
    buckets = (
        rank_limits.join(excluded_ranks, "user_id", "left")
        .groupBy("user_id")
        .agg((F.count("place") + count).alias("reach"))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(0), num_candidates - 1, F.lit(_RANKS_PER_BUCKET))
            ),
        )
        .repartition("user_id", "start")
    )
    ranks = F.sequence(
        bucket_start, F.least(bucket_start + _RANKS_PER_BUCKET, num_candidates) - 1
    )
    candidates = buckets.select("user_id", F.explode(ranks).alias("place"))
    unseen = candidates.join(excluded_ranks, ["user_id", "place"], "left_anti")
    ranked = top_per_key(unseen, ["user_id"], ["place"], count)
    return skewed_join(ranked, top_products, "place").select(
        "user_id", "rank", "product_id"
    )


def _rank_by_popularity(viewer_counts: DataFrame) -> DataFrame:
    """Assign each product a 0-based rank (``place``) by descending viewer count."""
    products = viewer_counts.select(
        "product_id", (-F.col("viewers")).alias("obscurity")
    )
    ordering = Ordering([], ["obscurity", "product_id"])
    return with_preceding_sum(materialize(products), ordering, F.lit(1), "place").drop(
        "obscurity"
    )
