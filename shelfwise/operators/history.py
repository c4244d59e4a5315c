"""Derive product price and stock history from the feed's snapshots.

``versions`` come from ``messages.decode_product_versions``. Late arrivals sort by message time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.activity import filter_by_type
from shelfwise.operators.ordered import (
    HOT_KEY_ROW_THRESHOLD,
    Ordering,
    find_runs,
    find_runs_where,
)
from shelfwise.operators.time_joins import join_asof_backward
from shelfwise.schemas import MESSAGE_ORDER, VIEW
from shelfwise.sources.scratch import materialize

_PRICE_STOCK_COLUMNS = ("amount", "currency", "available", "reserved")


def build_price_stock_periods(
    versions: DataFrame, hot_key_rows: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Build SCD Type 2 history, starting a new period when a product's price or stock changes."""
    offers = materialize(
        versions.select("product_id", *MESSAGE_ORDER, "price.*", "stock.*")
    )
    ordering = Ordering(["product_id"], MESSAGE_ORDER, hot_key_rows)
    return find_runs(offers, ordering, F.struct(*_PRICE_STOCK_COLUMNS)).select(
        "product_id",
        F.col("run_no").alias("period_no"),
        F.col("first.msg_time").alias("valid_from"),
        F.col("following.msg_time").alias("valid_to"),
        *(f"first.{column}" for column in _PRICE_STOCK_COLUMNS),
        F.col("length").alias("messages"),
    )


def find_stockout_periods(
    versions: DataFrame, hot_key_rows: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Return each product's out-of-stock periods, with the time and stock level at restock."""
    stock_levels = materialize(
        versions.select("product_id", *MESSAGE_ORDER, "stock.available").dropna()
    )
    ordering = Ordering(["product_id"], MESSAGE_ORDER, hot_key_rows)
    return find_runs_where(stock_levels, ordering, F.col("available") <= 0).select(
        "product_id",
        F.col("spell_no").alias("period_no"),
        F.col("first.msg_time").alias("out_from"),
        F.col("following.msg_time").alias("back_at"),
        F.col("following.available").alias("back_available"),
        F.col("length").alias("messages"),
    )


def aggregate_demand_at_price(
    requests: DataFrame, versions: DataFrame, hot_key_rows: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Aggregate views per product, using the price and stock as of each view's event time."""
    views = filter_by_type(requests, VIEW).select("product_id", "event_time").dropna()
    offers = materialize(
        versions.select("product_id", *MESSAGE_ORDER, "price.amount", "stock.available")
    )
    with_offer = join_asof_backward(
        views,
        offers,
        key="product_id",
        time="event_time",
        order=MESSAGE_ORDER,
        name="offer",
        hot_key_rows=hot_key_rows,
    )
    return with_offer.groupBy("product_id").agg(
        F.count("*").alias("views"),
        F.count("offer").alias("matched_views"),
        F.count_if(F.col("offer.available") <= 0).alias("sold_out_views"),
        F.min("offer.amount").alias("min_amount"),
        F.max("offer.amount").alias("max_amount"),
        F.avg("offer.amount").alias("mean_amount"),
    )
