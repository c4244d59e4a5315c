"""Build and report on the current catalog state from the catalog file and the product feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.money import round_to_cents
from shelfwise.operators.denylist import with_ban_flag
from shelfwise.operators.messages import decode_product_versions
from shelfwise.operators.ranking import last_per_key
from shelfwise.schemas import MESSAGE_ORDER, PRODUCT_FIELDS

# A merge counts as an update only if one of these values changes.
TRACKED_FIELDS = (
    "name",
    "category",
    "price.amount",
    "price.currency",
    "stock.available",
    "stock.reserved",
)


def get_latest_entries(
    catalog: DataFrame, fields: Sequence[str] = PRODUCT_FIELDS
) -> DataFrame:
    """Deduplicate a catalog file by product id, keeping the given fields of the last entry."""
    entries = catalog.select(*dict.fromkeys(["product_id", "entry_no", *fields]))
    valid_entries = entries.filter(F.col("product_id").isNotNull())
    return last_per_key(valid_entries, ["product_id"], ["entry_no"]).drop("entry_no")


def latest_versions(versions: DataFrame, /, **totals: Column) -> DataFrame:
    """Return each product's latest version by message order. Older versions never fill nulls."""
    return last_per_key(versions, ["product_id"], MESSAGE_ORDER, **totals)


def get_current_products(
    messages: DataFrame, fields: Sequence[str] = PRODUCT_FIELDS
) -> DataFrame:
    """Decode the feed and return the given fields of each product's latest message."""
    return latest_versions(decode_product_versions(messages, fields))


def merge_feed(stored: DataFrame, updates: DataFrame, denylist: DataFrame) -> DataFrame:
    """Upsert the feed into the catalog, returning each id's ``action`` and merged ``product``.

    Both inputs must have one row per id. A feed version replaces the entire stored row, and
    ``product`` is null for a banned id.
    """
    product_struct = F.struct(*PRODUCT_FIELDS)
    joined = stored.select("product_id", product_struct.alias("stored")).join(
        updates.select("product_id", product_struct.alias("fed")), "product_id", "full"
    )
    flagged = with_ban_flag(joined, denylist)
    is_banned = F.col("banned")
    was_stored = F.col("stored").isNotNull()
    action = (
        F.when(is_banned & was_stored, "deleted")
        .when(is_banned, "blocked")
        .when(~was_stored, "inserted")
        .when(F.col("fed").isNull(), "kept")
        .when(
            _tracked_fields_struct("stored").eqNullSafe(_tracked_fields_struct("fed")),
            "refreshed",
        )
        .otherwise("updated")
    )
    product = F.when(~is_banned, F.coalesce("fed", "stored"))
    return flagged.select(
        "product_id", action.alias("action"), product.alias("product")
    )


def summarize_inventory(products: DataFrame) -> DataFrame:
    """Aggregate product counts, stock and exact stock value by store, category and currency."""
    available = F.col("stock.available")
    amount = F.when(available != 0, F.col("price.amount"))
    # Use integer cents because Spark reduces the scale when multiplying high-precision decimals.
    cents = F.replace(
        round_to_cents(amount).cast("string"), F.lit("."), F.lit("")
    ).cast("decimal(38,0)")
    overflow_error = F.when(
        amount.isNotNull(), F.raise_error("an amount has more than 36 digits")
    )
    total_cents = F.zeroifnull(F.sum(F.coalesce(cents, overflow_error) * available))
    return products.groupBy(
        "store_id", "category", F.col("price.currency").alias("currency")
    ).agg(
        F.count("*").alias("products"),
        F.count_if(available <= 0).alias("sold_out"),
        F.zeroifnull(F.sum(available)).alias("available"),
        F.zeroifnull(F.sum("stock.reserved")).alias("reserved"),
        F.concat(total_cents.cast("string"), F.lit("E-2"))
        .cast("decimal(38,2)")
        .alias("stock_value"),
    )


def price_quantiles(offers: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate price quantiles per category and currency using mergeable sketches.

    Each quantile is an observed amount with a relative rank error of at most ``1 / accuracy``.
    """
    priced = offers.select("category", "price.*").filter(F.col("amount").isNotNull())
    quantiles = F.percentile_approx("amount", [0.1, 0.5, 0.9], accuracy)
    return priced.groupBy("category", "currency").agg(
        F.count("*").alias("offers"),
        F.min("amount").alias("min_amount"),
        quantiles[0].alias("p10"),
        quantiles[1].alias("p50"),
        quantiles[2].alias("p90"),
        F.max("amount").alias("max_amount"),
    )


def _tracked_fields_struct(struct_name: str) -> Column:
    return F.struct(*(f"{struct_name}.{field}" for field in TRACKED_FIELDS))
