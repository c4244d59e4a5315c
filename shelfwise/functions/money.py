"""Amounts are stored as doubles but computed as decimals, so half cents round predictably."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_cents(amount: Column, precision: int = 38) -> Column:
    """Cast to a decimal rounded to cents, with ties away from zero. Return null on overflow."""
    return amount.try_cast(f"decimal({precision},2)")


def apply_price_factor(amount: Column, factor: Column) -> Column:
    """Multiply by a ``decimal(9,4)`` factor, exact to the cent. A null factor is a no-op."""
    # 28 is the highest precision Spark can multiply by a 9-digit decimal without losing scale.
    # Larger amounts fall back to double arithmetic, as they have already lost cent precision.
    rounded_amount = F.round(round_to_cents(amount, 28) * factor, 2).cast("double")
    return F.coalesce(rounded_amount, amount * factor, amount)


def format_listing(name: Column, price: Column) -> Column:
    """Format a product for display as ``name - 12.50 RUB``. Return null if any field is null."""
    amount = price["amount"]
    overflow_fallback = F.when(amount.isNotNull(), F.format_string("%.2f", amount))
    formatted_amount = F.coalesce(
        round_to_cents(amount).cast("string"), overflow_fallback
    )
    return F.concat(name, F.lit(" - "), formatted_amount, F.lit(" "), price["currency"])
