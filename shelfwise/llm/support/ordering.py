"""Global row numbers and running totals without shuffling a table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.support.staging import stored

# `monotonically_increasing_id` stores the row number in its low bits and the partition id above.
_ROW_BITS = 33


@dataclass(frozen=True)
class OrderedRows:
    """``rows`` holds each input ``row`` as a struct, its ``position`` and the ``weight_before``."""

    rows: DataFrame
    count: int
    total_weight: int


def in_order(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column | None = None
) -> OrderedRows:
    """Number rows from 0 by ``order_by``, with an exclusive prefix sum of the integer ``weight``.

    Range partitions are sorted independently, and only their totals are collected to the driver.
    Ties are ordered arbitrarily and may span partitions, so a frequent value does not cause skew.
    """
    sort_keys = [F.col(key) if isinstance(key, str) else key for key in order_by]
    key_names = [f"key_{i}" for i in range(len(sort_keys))]
    keyed = df.select(
        F.struct("*").alias("row"),
        *(key.alias(name) for key, name in zip(sort_keys, key_names)),
        (F.lit(1) if weight is None else weight).cast("long").alias("weight"),
        F.monotonically_increasing_id().alias("tag"),
    )
    ordered = (
        stored(keyed)
        .repartitionByRange(*key_names, "tag")
        .sortWithinPartitions(*key_names, "tag")
    )
    indexed = stored(
        ordered.select("row", "weight", F.monotonically_increasing_id().alias("place"))
    )
    indexed = indexed.withColumn("range", F.shiftright("place", _ROW_BITS).cast("int"))

    partition_stats = (
        indexed.groupBy("range").agg(F.count("*"), F.sum("weight")).collect()
    )
    totals = {
        partition_id: (count, total or 0)
        for partition_id, count, total in partition_stats
    }
    dense_totals = [totals.get(i, (0, 0)) for i in range(max(totals, default=0) + 1)]
    row_offsets, weight_offsets = (
        list(accumulate(values, initial=0)) for values in zip(*dense_totals)
    )

    position = _lookup_by_range(row_offsets) + F.col("place").bitwiseAND(
        (1 << _ROW_BITS) - 1
    )
    weight_before = position
    if weight is not None:
        window = Window.partitionBy("range").orderBy("place")
        weight_before = (
            _lookup_by_range(weight_offsets)
            + F.sum("weight").over(window)
            - F.col("weight")
        )
    result = indexed.select(
        "row", position.alias("position"), weight_before.alias("weight_before")
    )
    return OrderedRows(result, row_offsets[-1], weight_offsets[-1])


def _lookup_by_range(values: list[int]) -> Column:
    return F.from_json(F.lit(str(values)), "array<long>")[F.col("range")]
