"""Batch jobs for the product catalog and feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog, history, pricing, validation
from shelfwise.operators.messages import encode, decode_product_versions
from shelfwise.schemas import PRODUCT_FIELDS
from shelfwise.sources.catalog_files import read_catalog_files
from shelfwise.sources.scratch import materialize
from shelfwise.sources.snapshots import SnapshotStore
from shelfwise.sources.topics import Topic

CATALOG_TABLE = "catalog"
HISTORY_TABLE = "history"
QUARANTINE_TABLE = "quarantine"


def import_files(store: SnapshotStore, catalog_path: str) -> DataFrame:
    """Load JSON array or JSON Lines files as the typed ``catalog`` table, and return it."""
    return store.replace(CATALOG_TABLE, read_catalog_files(store.spark, catalog_path))


def publish_feed(
    spark: SparkSession,
    catalog_path: str,
    topic: Topic,
    adjustments: DataFrame | None = None,
) -> None:
    """Publish each catalog file entry once, keyed by product id, after applying any adjustments.

    Entries are published in parallel, so ordering is not guaranteed for entries with the same id.
    """
    products_df = read_catalog_files(spark, catalog_path)
    if adjustments is not None:
        products_df = pricing.apply_latest_adjustment(products_df, adjustments)
    topic.publish(encode(products_df, PRODUCT_FIELDS, key="product_id"))


def reprice(
    store: SnapshotStore, catalog_df: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Write the repriced ``catalog`` and return it with the previous amounts and price factors."""
    repriced_df = pricing.reprice(catalog_df, adjustments)
    store.replace(CATALOG_TABLE, repriced_df.select(*catalog_df.columns))
    return repriced_df


def restock(
    store: SnapshotStore, catalog_df: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Write the restocked ``catalog`` and return it with the previous quantities and timestamps."""
    restocked_df = pricing.restock(catalog_df, adjustments)
    store.replace(CATALOG_TABLE, restocked_df.select(*catalog_df.columns))
    return restocked_df


def merge_feed(
    store: SnapshotStore, catalog_df: DataFrame, feed: Topic, denylist: DataFrame
) -> DataFrame:
    """Merge the feed and the denylist into the ``catalog`` table, and return the merge actions.

    ``catalog_df`` is an imported catalog (deduplicated to the last entry per id) or a prior merge.
    """
    if "entry_no" in catalog_df.columns:
        catalog_df = catalog.get_latest_entries(catalog_df)
    updates_df = catalog.get_current_products(feed.read())
    merged_df = materialize(catalog.merge_feed(catalog_df, updates_df, denylist))
    store.replace(CATALOG_TABLE, merged_df.dropna(subset="product").select("product.*"))
    return merged_df


def validate_feed(store: SnapshotStore, feed: Topic) -> DataFrame:
    """Write invalid messages with their payloads and errors to ``quarantine``, and return them."""
    return store.replace(
        QUARANTINE_TABLE, validation.find_invalid_messages(feed.read())
    )


def build_history(store: SnapshotStore, feed: Topic) -> DataFrame:
    """Write each product's price and stock validity intervals to ``history``, and return them."""
    versions_df = decode_product_versions(feed.read(), ["price", "stock"])
    return store.replace(HISTORY_TABLE, history.build_price_stock_periods(versions_df))
