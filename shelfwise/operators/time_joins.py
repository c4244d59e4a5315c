"""As-of joins that match each row to the nearest row in time from another table.

A range join would be quadratic on hot keys. Instead, both sides are unioned into one sequence per
key, split into slices, and matched with a window function, so the cost is that of a sort regardless
of key skew. Null keys never match.

Both inputs are read more than once, so materialize any that are expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordered import (
    HOT_KEY_ROW_THRESHOLD,
    Ordering,
    with_preceding_max,
    with_preceding_min,
)


def join_asof_backward(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    time: str,
    order: Sequence[str],
    name: str,
    *,
    strictly_before: bool = False,
    hot_key_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Add the latest ``lookup_df`` row at or before each row's ``time`` as the struct ``name``.

    ``order`` lists the sort columns of ``lookup_df``, starting with its timestamp. A null timestamp
    there is treated as earlier than any other.
    """
    combined = _union_sides(rows, lookup_df, key, time, order)
    # On equal timestamps, the side flagged false sorts first and counts as earlier.
    tiebreaker = F.col("_other" if strictly_before else "_row").isNotNull()
    ordering = Ordering([key], ["_time", "_goes_last"], hot_key_rows)
    with_sort_keys = combined.withColumn("_goes_last", tiebreaker)
    matched = with_preceding_max(with_sort_keys, ordering, F.col("_other"), name)
    return matched.filter(F.col("_row").isNotNull()).select(key, "_row.*", name)


def join_asof_forward(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    time: str,
    order: Sequence[str],
    name: str,
    *,
    within_seconds: int,
    hot_key_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Add the first ``lookup_df`` row in ``[time, time + within_seconds)`` as the struct ``name``.

    ``order`` lists the sort columns of ``lookup_df``, starting with its timestamp.
    """
    with_sort_keys = _union_sides(rows, lookup_df, key, time, order).withColumns(
        {"_age": -F.unix_micros("_time"), "_goes_last": F.col("_row").isNotNull()}
    )
    ordering = Ordering([key], ["_age", "_goes_last"], hot_key_rows)
    matched = with_preceding_min(with_sort_keys, ordering, F.col("_other"), name)
    window_end = F.col("_time") + F.make_dt_interval(secs=F.lit(within_seconds))
    match_in_window = F.when(F.col(name)[order[0]] < window_end, F.col(name))
    return matched.filter(F.col("_row").isNotNull()).select(
        key, "_row.*", match_in_window.alias(name)
    )


def _union_sides(
    rows: DataFrame, lookup_df: DataFrame, key: str, time: str, order: Sequence[str]
) -> DataFrame:
    """Union both sides into rows of ``key``, ``_time`` and either ``_row`` or ``_other``."""
    left_struct = F.struct(*(column for column in rows.columns if column != key))
    right_struct = F.struct(
        *order, *(column for column in lookup_df.columns if column not in (key, *order))
    )
    left = rows.select(key, F.col(time).alias("_time"), left_struct.alias("_row"))
    right = lookup_df.filter(F.col(key).isNotNull()).select(
        key, F.col(order[0]).alias("_time"), right_struct.alias("_other")
    )
    return left.unionByName(right, allowMissingColumns=True)
