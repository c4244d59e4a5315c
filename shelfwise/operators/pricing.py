"""Apply ordered price and stock adjustments to catalog entries."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.evaluation import let
from shelfwise.functions.money import apply_price_factor, round_to_cents
from shelfwise.operators.ordered import Ordering, with_preceding_sum
from shelfwise.operators.ranking import last_per_key
from shelfwise.operators.skew import skewed_join
from shelfwise.sources.scratch import materialize

ADJUSTMENT_ORDER = ("adjusted_at", "adjustment_id")

_CENTS_DIGITS = 18
_STEPS_PER_CHUNK = 128


def with_latest_adjustment(
    catalog: DataFrame, adjustments: DataFrame, required_col: str | None = None
) -> DataFrame:
    """Add each product's latest adjustment, skipping those with a null ``required_col`` if given."""
    valid = adjustments.dropna(
        subset=["product_id", required_col] if required_col else ["product_id"]
    )
    latest = last_per_key(valid, ["product_id"], ADJUSTMENT_ORDER)
    return skewed_join(catalog, latest, "product_id", "left")


def reprice(catalog: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Apply each product's latest price factor, adding ``old_amount`` and ``price_factor``."""
    return (
        with_latest_adjustment(catalog, adjustments, "price_factor")
        .withColumns({"old_amount": F.col("price.amount"), "price": _adjusted_price()})
        .select(*catalog.columns, "old_amount", "price_factor")
    )


def restock(catalog: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Apply each product's latest stock quantity, adding ``old_available`` and ``restocked_at``."""
    return (
        with_latest_adjustment(catalog, adjustments, "new_available")
        .withColumns(
            {"old_available": F.col("stock.available"), "stock": _adjusted_stock()}
        )
        .select(
            *catalog.columns,
            "old_available",
            F.col("adjusted_at").alias("restocked_at"),
        )
    )


def apply_latest_adjustment(catalog: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Apply the price and stock changes from each product's single latest adjustment."""
    return (
        with_latest_adjustment(catalog, adjustments)
        .withColumns({"price": _adjusted_price(), "stock": _adjusted_stock()})
        .select(*catalog.columns)
    )


def compound_price_changes(
    products: DataFrame, adjustments: DataFrame, steps_per_pass: int = 1_000_000
) -> DataFrame:
    """Return one row per price change, applying each to the rounded result of the previous one.

    Rounding makes the running amount strictly sequential. A sequential scan computes just the
    opening amount of each chunk of changes, and the chunks are then expanded in parallel. Each pass
    processes at most ``steps_per_pass`` factors per product.
    """
    changes = adjustments.dropna(subset=["product_id", "price_factor"]).select(
        "product_id", *ADJUSTMENT_ORDER, "price_factor"
    )
    step_index = F.col("earlier")
    step = F.struct((step_index + 1).alias("round_no"), "adjustment_id", "price_factor")
    chunks = materialize(
        with_preceding_sum(
            changes, Ordering(["product_id"], ADJUSTMENT_ORDER), F.lit(1), "earlier"
        )
        .groupBy(
            "product_id",
            F.floor(step_index / steps_per_pass).alias("pass_no"),
            F.floor(step_index % steps_per_pass / _STEPS_PER_CHUNK).alias("chunk"),
        )
        .agg(F.sort_array(F.collect_list(step)).alias("steps"))
    )
    last_pass = chunks.agg(F.max("pass_no")).first()[0] or 0

    amount = round_to_cents(F.col("price.amount"), _CENTS_DIGITS)
    opening_amounts = products.select("product_id", amount.alias("opening"))
    passes = []
    for pass_no in range(last_pass + 1):
        pass_amounts = _carry(
            chunks.filter(F.col("pass_no") == pass_no), opening_amounts
        )
        passes.append(
            pass_amounts if pass_no == last_pass else materialize(pass_amounts)
        )
        opening_amounts = passes[-1].select(
            "product_id", F.element_at("amounts", -1).alias("opening")
        )
    chunk_opening_amounts = reduce(DataFrame.unionByName, passes).select(
        "product_id", "pass_no", F.posexplode("amounts").alias("chunk", "opening")
    )

    def build_change_records(amounts: Column) -> Column:
        return F.transform(
            "steps",
            lambda step, i: F.struct(
                step["adjustment_id"].alias("adjustment_id"),
                F.col("product_id"),
                step["round_no"].alias("round_no"),
                amounts[i].alias("amount_before"),
                amounts[i + 1].alias("amount_after"),
            ),
        )

    amounts = _scan_array(F.col("steps.price_factor"), F.col("opening"), _scale_amount)
    joined = chunks.join(chunk_opening_amounts, ["product_id", "pass_no", "chunk"])
    return joined.select(F.inline(let(amounts, build_change_records)))


def _adjusted_price() -> Column:
    price = F.col("price")
    return price.withField(
        "amount", apply_price_factor(price["amount"], F.col("price_factor"))
    )


def _adjusted_stock() -> Column:
    quantity = F.col("new_available")
    restocked = F.struct(
        quantity.alias("available"), F.col("stock.reserved").alias("reserved")
    )
    return F.when(quantity.isNotNull(), restocked).otherwise(F.col("stock"))


def _carry(chunks: DataFrame, opening_amounts: DataFrame) -> DataFrame:
    """Compute each product's running ``amounts`` before each chunk and after the last one."""
    indexed_chunk = F.struct("chunk", F.col("steps.price_factor").alias("factors"))
    sorted_chunks = F.sort_array(F.collect_list(indexed_chunk))
    factors = chunks.groupBy("product_id", "pass_no").agg(
        sorted_chunks["factors"].alias("factors")
    )
    amounts = _scan_array(
        F.col("factors"),
        F.col("opening"),
        lambda acc, chunk: F.aggregate(chunk, acc, _scale_amount),
    )
    joined = factors.join(opening_amounts, "product_id")
    return joined.select("product_id", "pass_no", amounts.alias("amounts"))


def _scan_array(
    items: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return a prefix scan: ``initial`` followed by the accumulated value after each item."""
    return F.aggregate(
        items,
        F.array(initial),
        lambda acc, item: F.concat(acc, F.array(merge(F.element_at(acc, -1), item))),
    )


def _scale_amount(amount: Column, factor: Column) -> Column:
    """Return ``amount * factor`` rounded to cents (half away from zero), or null on overflow."""
    return round_to_cents(amount * factor, _CENTS_DIGITS)
