"""User activity: product views for recommender training, search analytics and audience size.

``requests`` are typed client events, read from the stored log or decoded from the request topic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.evaluation import evaluate_once
from shelfwise.functions.ids import id_status, parse_numeric_id
from shelfwise.functions.text import phrase
from shelfwise.functions.times import MINUTE, utc_date
from shelfwise.operators.messages import decode_requests_of_type
from shelfwise.operators.ranking import top_per_key
from shelfwise.operators.skew import skewed_join
from shelfwise.operators.time_joins import join_asof_backward
from shelfwise.schemas import SEARCH, VIEW
from shelfwise.sources.scratch import materialize


def filter_by_type(requests: DataFrame, request_type: str) -> DataFrame:
    """Return the requests whose type exactly matches ``request_type``."""
    return requests.filter(F.col("request_type") == request_type)


def decode_views(messages: DataFrame) -> DataFrame:
    """Decode views from the request topic, adding ``view_time`` (event time, else message time)."""
    views = decode_requests_of_type(
        messages, VIEW, ["user_id", "product_id", "event_time"]
    )
    return views.withColumn(
        "view_time", evaluate_once(F.coalesce("event_time", "msg_time"))
    )


def parse_view_ids(requests: DataFrame) -> DataFrame:
    """Return every view with both ids parsed as integers (null if not numeric) and a rating of 1."""
    parsed_ids = F.struct(
        *(parse_numeric_id(name).alias(name) for name in ("user_id", "product_id"))
    )
    parsed_views = filter_by_type(requests, VIEW).select(
        evaluate_once(parsed_ids).alias("numbers")
    )
    return parsed_views.select("numbers.*", F.lit(1.0).alias("rating"))


def interactions(requests: DataFrame) -> DataFrame:
    """Return views with numeric ids for the factor model. Repeated views are not deduplicated."""
    return parse_view_ids(requests).dropna()


def summarize_id_quality(log: DataFrame) -> DataFrame:
    """Count logged views by day, user id status and product id status."""
    return (
        filter_by_type(log, VIEW)
        .groupBy(
            utc_date("logged_at").alias("log_date"),
            id_status("user_id").alias("user_status"),
            id_status("product_id").alias("product_status"),
        )
        .agg(F.count("*").alias("views"))
    )


def top_searches(log: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's most frequent search phrases, with distinct users and mean result count."""
    daily = (
        _get_nonempty_searches(log)
        .groupBy(utc_date(_search_time()).alias("search_date"), "phrase")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("user_id").alias("users"),
            F.avg("results_count").alias("mean_results"),
        )
    )
    return top_per_key(
        daily, ["search_date"], [F.desc("searches"), "phrase"], count
    ).select("search_date", "rank", "phrase", "searches", "users", "mean_results")


def fruitless_searches(log: DataFrame) -> DataFrame:
    """For each phrase with zero-result searches, return their count, share and latest time."""
    has_no_results = F.col("results_count") == 0
    searches = F.count("*")
    zero_searches = F.count_if(has_no_results)
    return (
        filter_by_type(log, SEARCH)
        .filter(F.col("results_count").isNotNull())
        .groupBy(phrase("query_text").alias("phrase"))
        .agg(
            searches.alias("searches"),
            zero_searches.alias("zero_searches"),
            (zero_searches / searches).alias("zero_share"),
            F.max(F.when(has_no_results, _search_time())).alias("last_zero_at"),
        )
        .filter(F.col("zero_searches") > 0)
    )


def click_through(log: DataFrame, within_seconds: int = 30 * MINUTE) -> DataFrame:
    """Compute each phrase's click-through rate, attributed view count and most viewed product.

    A view is attributed to its user's latest preceding search. Ties go to the phrase sorting first.
    """
    events = log.dropna(subset="user_id").withColumn("time", _search_time())
    search_events = filter_by_type(events, SEARCH).select(
        "user_id", "time", phrase("query_text").alias("phrase")
    )
    searches = materialize(search_events.distinct())
    views_with_search = join_asof_backward(
        filter_by_type(events, VIEW).select("user_id", "time", "product_id").dropna(),
        searches.groupBy("user_id", "time").agg(F.min("phrase").alias("phrase")),
        key="user_id",
        time="time",
        order=["time"],
        name="search",
        strictly_before=True,
    )
    window_start = F.col("time") - F.make_dt_interval(secs=F.lit(within_seconds))
    attributed_views = materialize(
        views_with_search.filter(F.col("search.time") >= window_start).select(
            "user_id", "search.*", "product_id"
        )
    )
    totals = attributed_views.groupBy("phrase").agg(
        F.count_distinct("user_id", "time").alias("followed"),
        F.count("*").alias("views"),
    )
    product_counts = attributed_views.groupBy("phrase", "product_id").count()
    top_products = top_per_key(
        product_counts, ["phrase"], [F.desc("count"), "product_id"], 1
    )
    return (
        searches.groupBy("phrase")
        .agg(F.count("*").alias("searches"))
        .join(totals, "phrase", "left")
        .fillna(0)
        .withColumn("click_rate", F.col("followed") / F.col("searches"))
        .join(
            top_products.selectExpr("phrase", "product_id as top_product_id"),
            "phrase",
            "left",
        )
    )


def frequent_searches(
    log: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find phrases with at least ``min_share`` of all searches using one frequent-items sketch.

    Counts are within ``max_error`` times the total, so phrases down to ``min_share - 2 * max_error``
    may also appear. Only sketches are shuffled, regardless of phrase cardinality.
    """
    threshold = min_share - max_error
    # The sketch's error bound is 3.5 / map size, and its load factor is 0.75.
    max_items_tracked = math.ceil(3.5 * 0.75 / max_error)
    max_results = math.ceil(1 / (threshold - max_error))
    sketch = F.call_function(
        "approx_top_k", F.col("phrase"), F.lit(max_results), F.lit(max_items_tracked)
    )
    summary = _get_nonempty_searches(log).agg(
        sketch.alias("leaders"), F.count("*").alias("total_searches")
    )
    top_phrases = summary.select(
        F.inline("leaders").alias("phrase", "searches"), "total_searches"
    )
    return top_phrases.filter(F.col("searches") >= threshold * F.col("total_searches"))


def category_audience(
    log: DataFrame, products: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct viewers per category, daily and over a trailing 7-day window.

    The log is read once: weekly estimates merge the daily HyperLogLog sketches. The standard error
    is ``1.04 / sqrt(2 ** sketch_bits)``, which is 0.8% by default.
    """
    views = filter_by_type(log, VIEW).dropna(subset=["user_id", "event_time"])
    # Hash the id so that empty strings are counted; the sketch would otherwise skip them.
    user_hash = F.xxhash64("user_id")
    daily = (
        skewed_join(
            views, products.select("product_id", "category"), "product_id", "left"
        )
        .groupBy("category", utc_date("event_time").alias("day"))
        .agg(
            F.count("*").alias("views"),
            F.hll_sketch_agg(user_hash, sketch_bits).alias("sketch"),
        )
    )
    is_same_day = F.col("age") == 0
    return (
        daily.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy("category", F.date_add("day", "age").alias("view_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("views"))).alias("views"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "viewers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("viewers_7d"),
        )
        .dropna(subset="views")
    )


def hourly_views(views: DataFrame) -> DataFrame:
    """Count the views from ``decode_views`` per hour and product."""
    return (
        views.dropna(subset="product_id")
        .groupBy(F.window("view_time", "1 hour"), "product_id")
        .agg(F.count("*").alias("views"))
        .select(F.col("window.start").alias("hour_start"), "product_id", "views")
    )


def trending(counts: DataFrame, count: int = 10) -> DataFrame:
    """Return each hour's top products, ranked by their maximum count in ``hourly_views``."""
    max_counts = counts.groupBy("hour_start", "product_id").agg(
        F.max("views").alias("views")
    )
    ranked = top_per_key(
        max_counts, ["hour_start"], [F.desc("views"), "product_id"], count
    )
    return ranked.select("hour_start", "rank", "product_id", "views")


def _get_nonempty_searches(log: DataFrame) -> DataFrame:
    searches = filter_by_type(log, SEARCH).withColumn(
        "phrase", evaluate_once(phrase("query_text"))
    )
    return searches.filter(F.col("phrase") != "")


def _search_time() -> Column:
    return F.coalesce("event_time", "logged_at")
