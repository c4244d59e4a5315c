"""Queries for recommendation requests and published responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.jobs import recommender
from shelfwise.operators import response_reports, responses
from shelfwise.operators.activity import interactions, filter_by_type
from shelfwise.operators.catalog import get_current_products
from shelfwise.operators.denylist import allowed
from shelfwise.operators.factors import PAIR_KEYS
from shelfwise.operators.messages import (
    decode_responses,
    decode_product_versions,
    decode_requests_of_type,
)
from shelfwise.plans.common import new_stream_run, scratch_store, scratch_topic
from shelfwise.schemas import MESSAGE_ID, MESSAGE_ORDER, RECOMMENDATION_REQUEST, VIEW
from shelfwise.sources.scratch import materialize
from shelfwise.sources.tables import ShopTables
from shelfwise.sources.topics import CLIENT_REQUESTS, RECOMMENDATIONS
from shelfwise.streaming.responses import OUTCOMES, start_response_matching


def recommendation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each response on the recommendations topic into ranked rows."""
    responses_df = decode_responses(
        ShopTables(spark, data_dir).read("response_messages")
    )
    return responses.explode_recommendations(responses_df).select(
        *MESSAGE_ID, "rank", "user_id", "product_id", "rating", "name", "price.*"
    )


def lookup_first_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first response on the topic for each user who requested recommendations."""
    tables = ShopTables(spark, data_dir)
    requests_df = filter_by_type(tables.read("request_log"), RECOMMENDATION_REQUEST)
    responses_df = decode_responses(tables.read("response_messages"), ["product_id"])
    return responses.join_first_response(
        requests_df.select("user_id").dropna().distinct(), responses_df
    ).select(
        "user_id",
        "response_time",
        F.size("products").alias("entries"),
        F.array_join("products.product_id", ",").alias("product_ids"),
    )


def serve_recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each recommendation request and return the listing served for it."""
    tables = ShopTables(spark, data_dir)
    request_topic = scratch_topic(spark, CLIENT_REQUESTS)
    response_topic = tables.topic("response_messages")
    listings = recommender.serve(
        spark, _requests(tables), request_topic, response_topic
    )
    return listings.select(
        *MESSAGE_ID, "rank", "user_id", "answered", "product_id", "line"
    )


def enrich_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish and return each user's latest recommendations with current names and prices."""
    tables = ShopTables(spark, data_dir)
    entries, _ = recommender.republish_enriched(
        tables.topic("response_messages"),
        tables.topic("product_messages"),
        tables.read("banned_products"),
        scratch_topic(spark, RECOMMENDATIONS),
    )
    return entries.select(
        "user_id", "rank", "source_rank", "product_id", "name", "price.*", "rating"
    )


def product_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find allowed product IDs that collide when the recommender casts them to numbers."""
    tables = ShopTables(spark, data_dir)
    current_products = get_current_products(tables.read("product_messages"), fields=[])
    return responses.find_id_collisions(
        allowed(current_products, tables.read("banned_products"))
    )


def stream_match_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the request and response streams, and report which requests were answered in time."""
    tables = ShopTables(spark, data_dir)
    store = scratch_store(spark)
    request_topic = tables.topic("request_messages")
    response_topic = tables.topic("response_messages")
    start_response_matching(
        request_topic, response_topic, store, new_stream_run(spark)
    ).awaitTermination()
    return store.snapshot().current(OUTCOMES).drop("msg_time", "version")


def response_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily latency and the number of requests that received a fresh response in time."""
    tables = ShopTables(spark, data_dir)
    sizes = responses.get_response_sizes(
        decode_responses(tables.read("response_messages"), ["rating"])
    )
    outcomes = responses.match_fresh_responses(
        materialize(_requests(tables)), materialize(sizes)
    )
    return response_reports.daily_latency(outcomes)


def published_rating_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily RMSE of published ratings for user-product pairs with observed views."""
    tables = ShopTables(spark, data_dir)
    responses_df = decode_responses(
        tables.read("response_messages"), ["product_id", "rating"]
    )
    return response_reports.daily_rating_error(
        responses_df, interactions(_read_views(tables))
    )


def published_list_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of views whose product was in the user's latest recommendations."""
    tables = ShopTables(spark, data_dir)
    responses_df = decode_responses(tables.read("response_messages"), ["product_id"])
    return response_reports.daily_hit_rate(_read_views(tables), responses_df)


def audit_published_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recommended products that were banned, unlisted, out of stock or mispriced, by day."""
    tables = ShopTables(spark, data_dir)
    return response_reports.daily_entry_faults(
        decode_responses(tables.read("response_messages"), ["product_id", "price"]),
        decode_product_versions(tables.read("product_messages"), ["price", "stock"]),
        tables.read("banned_products"),
        tables.read("denylist_edits"),
    )


def _requests(tables: ShopTables) -> DataFrame:
    requests_df = decode_requests_of_type(
        tables.read("request_messages"), RECOMMENDATION_REQUEST, ["user_id"]
    )
    return requests_df.select(*MESSAGE_ORDER, "user_id")


def _read_views(tables: ShopTables) -> DataFrame:
    return decode_requests_of_type(tables.read("request_messages"), VIEW, PAIR_KEYS)
