"""Select the first, last or top-N rows per key, with map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return each key's last row by ``order``, plus any extra aggregates over the key's rows."""
    return _pick(F.max_by, rows, keys, order, extra_aggs)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's first row by ``order``."""
    return _pick(F.min_by, rows, keys, order, {})


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return each key's first ``count`` rows by ``order``, with a 1-based ``rank``.

    Spark applies the limit on both sides of the shuffle (``WindowGroupLimit``), so a hot key sends
    only ``count`` rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= count)


def _pick(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )
    return aggregated.select(*keys, "_row.*", *extra_aggs)
