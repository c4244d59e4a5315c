"""Queries on the catalog, its feed and its archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.jobs import archive as archive_jobs
from shelfwise.jobs import catalog as catalog_jobs
from shelfwise.operators import catalog, history, pricing
from shelfwise.operators.denylist import allowed, apply_edits
from shelfwise.operators.messages import decode_products, decode_product_versions
from shelfwise.plans.common import (
    new_stream_run,
    join_elements,
    scratch_archive,
    scratch_store,
)
from shelfwise.schemas import MESSAGE_ID, MESSAGE_ORDER
from shelfwise.sources.tables import ShopTables
from shelfwise.streaming.catalog import (
    start_archive,
    start_catalog_upsert,
    read_current_catalog,
)


def product_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid product messages and list each malformed, missing or mistyped field."""
    feed = ShopTables(spark, data_dir).topic("product_messages")
    quarantine = catalog_jobs.validate_feed(scratch_store(spark), feed)
    return quarantine.select(*MESSAGE_ID, F.inline("faults"), "product_id")


def reprice_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each product's latest price factor and return every entry's old and new amount."""
    tables = ShopTables(spark, data_dir)
    repriced = catalog_jobs.reprice(
        scratch_store(spark),
        tables.read("catalog_products"),
        tables.read("product_adjustments"),
    )
    new_amount = F.col("price.amount").alias("new_amount")
    return repriced.select(
        "entry_no",
        "product_id",
        "old_amount",
        "price_factor",
        new_amount,
        "price.currency",
    )


def restock_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each product's latest reported quantity and return every entry's old and new stock."""
    tables = ShopTables(spark, data_dir)
    restocked = catalog_jobs.restock(
        scratch_store(spark),
        tables.read("catalog_products"),
        tables.read("product_adjustments"),
    )
    return restocked.select(
        "entry_no", "product_id", "old_available", "stock.*", "restocked_at"
    )


def compound_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount before and after each price change, rounding to cents at every step."""
    tables = ShopTables(spark, data_dir)
    products = catalog.get_latest_entries(tables.read("catalog_products"), ["price"])
    return pricing.compound_price_changes(products, tables.read("product_adjustments"))


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each product in the feed, with its version count."""
    messages = ShopTables(spark, data_dir).read("product_messages")
    fields = ["name", "category", "brand", "price", "stock", "store_id"]
    latest = catalog.latest_versions(
        decode_product_versions(messages, fields), versions=F.count("*")
    )
    return latest.select(
        "product_id",
        "name",
        "category",
        "brand",
        "price.*",
        "stock.*",
        "store_id",
        "msg_time",
        "versions",
    )


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streaming feed into a table of current allowed products and return it."""
    tables = ShopTables(spark, data_dir)
    store = scratch_store(spark)
    feed = tables.topic("product_messages")
    denylist_path = tables.path("banned_products")
    start_catalog_upsert(
        feed, store, denylist_path, new_stream_run(spark)
    ).awaitTermination()
    return read_current_catalog(store).select(
        "product_id", "name", "category", "price.*", "stock.*", *MESSAGE_ORDER
    )


def catalog_merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and the denylist into the catalog and return each product's merge action."""
    tables = ShopTables(spark, data_dir)
    merged = catalog_jobs.merge_feed(
        scratch_store(spark),
        tables.read("catalog_products"),
        tables.topic("product_messages"),
        tables.read("banned_products"),
    )
    tracked_columns = (f"product.{field}" for field in catalog.TRACKED_FIELDS)
    return merged.select("product_id", "action", *tracked_columns)


def stream_product_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every product message into the archive and return the flattened archive."""
    feed = ShopTables(spark, data_dir).topic("product_messages")
    archive = scratch_archive(spark)
    start_archive(feed, archive, new_stream_run(spark)).awaitTermination()
    return archive.read().select(
        "product_id",
        "name",
        "description",
        "price.*",
        "category",
        "brand",
        "stock.*",
        join_elements("tags", "tags"),
        "created_at",
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed, deduplicate it, and count each product's rows before and after."""
    archive = scratch_archive(spark)
    archive_jobs.rebuild(archive, ShopTables(spark, data_dir).topic("product_messages"))
    return archive_jobs.compact(archive)


def archive_purge_banned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed, purge products banned after all edits, and count the rows per category."""
    tables = ShopTables(spark, data_dir)
    archive = scratch_archive(spark)
    archive_jobs.rebuild(archive, tables.topic("product_messages"))
    current_denylist = apply_edits(
        tables.read("banned_products"), tables.read("denylist_edits")
    )
    return archive_jobs.purge(archive, current_denylist)


def price_stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each product's price and stock history as SCD Type 2 validity periods."""
    feed = ShopTables(spark, data_dir).topic("product_messages")
    return catalog_jobs.build_history(scratch_store(spark), feed)


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's out-of-stock periods, with the restock time and quantity."""
    messages = ShopTables(spark, data_dir).read("product_messages")
    return history.find_stockout_periods(decode_product_versions(messages, ["stock"]))


def views_at_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's prices at view time and count its views while out of stock."""
    tables = ShopTables(spark, data_dir)
    versions = decode_product_versions(
        tables.read("product_messages"), ["price", "stock"]
    )
    return history.aggregate_demand_at_price(tables.read("request_log"), versions)


def inventory_by_store_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize current allowed products, stock and stock value by store, category and currency."""
    tables = ShopTables(spark, data_dir)
    current_products = catalog.get_current_products(
        tables.read("product_messages"), ["store_id", "category", "price", "stock"]
    )
    return catalog.summarize_inventory(
        allowed(current_products, tables.read("banned_products"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of all historical prices, per category and currency."""
    messages = ShopTables(spark, data_dir).read("product_messages")
    return catalog.price_quantiles(decode_products(messages, ["category", "price"]))
