"""Queries on user view and search activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs.recommender import store_interactions
from shelfwise.operators import activity
from shelfwise.operators.catalog import get_latest_entries
from shelfwise.plans.common import new_stream_run, scratch_store
from shelfwise.sources.scratch import create_scratch_dir
from shelfwise.sources.tables import ShopTables
from shelfwise.streaming import activity as streams


def view_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the user, product and rating rows that the recommender trains on."""
    requests = ShopTables(spark, data_dir).topic("request_messages")
    return store_interactions(scratch_store(spark), requests)


def view_id_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views the recommender accepts and rejects, per day and rejection reason."""
    return activity.summarize_id_quality(
        ShopTables(spark, data_dir).read("request_log")
    )


def top_searches_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent search phrases per day."""
    return activity.top_searches(ShopTables(spark, data_dir).read("request_log"))


def zero_result_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search phrases that had zero results, which indicate gaps in the catalog."""
    return activity.fruitless_searches(ShopTables(spark, data_dir).read("request_log"))


def search_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click-through rate and most viewed product for each search phrase."""
    return activity.click_through(ShopTables(spark, data_dir).read("request_log"))


def approx_frequent_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phrases that account for at least 0.5% of all searches, with approximate counts."""
    return activity.frequent_searches(ShopTables(spark, data_dir).read("request_log"))


def approx_distinct_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's distinct viewers per day and over the trailing week."""
    tables = ShopTables(spark, data_dir)
    products = get_latest_entries(tables.read("catalog_products"), ["category"])
    return activity.category_audience(tables.read("request_log"), products)


def stream_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all client events into the typed request log and return it."""
    log = streams.RequestLog(spark, create_scratch_dir(spark))
    requests = ShopTables(spark, data_dir).topic("request_messages")
    log.start(requests, new_stream_run(spark)).awaitTermination()
    return log.events().drop("logged_at")


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the view stream and return the ten most viewed allowed products per hour."""
    tables = ShopTables(spark, data_dir)
    store = scratch_store(spark)
    requests = tables.topic("request_messages")
    denylist_path = tables.path("banned_products")
    streams.start_trending(
        requests, store, denylist_path, new_stream_run(spark)
    ).awaitTermination()
    return store.read(streams.TRENDING)


def stream_view_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the view stream with a 30-minute inactivity gap and return the sessions."""
    requests = ShopTables(spark, data_dir).topic("request_messages")
    store = scratch_store(spark)
    streams.start_sessions(requests, store, new_stream_run(spark)).awaitTermination()
    return store.snapshot().current(streams.SESSIONS)
