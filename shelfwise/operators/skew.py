"""Join DataFrames on a skewed key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def skewed_join(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` table that has few rows per key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions.
    Splitting requires both sides to come directly from a shuffle, but a table just aggregated by
    ``join_key`` would reuse its existing partitioning. The rebalance hint forces that shuffle.
    """
    return df.join(lookup.hint("rebalance"), join_key, how)
