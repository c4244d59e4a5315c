"""Shard rows by Hilbert curve clustering on several metadata columns, using only Spark SQL.

Sorting by one column enables data skipping for that column only. A contiguous range of the curve is
compact in every dimension, so each file's min/max statistics stay tight for all clustering columns.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.support.hilbert import hilbert_index
from shelfwise.llm.support.ordering import in_order
from shelfwise.llm.support.staging import releasing_shuffles, stored


def assign_shards(
    rows: DataFrame,
    cluster_cols: Sequence[str],
    shards: int,
    ties: Sequence[str] = (),
    size: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and a zero-based ``slot`` within the shard.

    Shard row counts differ by at most one. If ``size`` names a column of positive integers, each
    shard is instead within one row's size of an even split; null or non-positive sizes count as 1.
    Rows in the same grid cell are ordered by ``ties`` and may span shards, so a frequent value
    cannot cause skew. Nulls sort first, and duplicate rows get adjacent slots. Existing columns
    with any of the three output names are overwritten.

    ``rows`` is scanned once per clustering column plus once more, so pass a materialized table
    rather than an expensive plan.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    coords = [
        _cell(rows, name, bits).alias(f"cell_{axis}")
        for axis, name in enumerate(cluster_cols)
    ]
    bucketed = rows.select(F.struct("*").alias("source"), *coords)
    index = hilbert_index([F.col(name) for name in bucketed.columns[1:]], bits)

    def get_weight(row: Column) -> Column:
        return F.greatest(row[size].cast("long"), F.lit(1))

    ordered = in_order(
        bucketed.select("source", index.alias("index")),
        ["index", *(F.col("source")[name] for name in ties)],
        get_weight(F.col("source")) if size else None,
    )
    doubled_midpoint = 2 * F.col("weight_before") + (
        get_weight(F.col("row.source")) if size else 1
    )
    shard = _share(doubled_midpoint, 2 * ordered.total_weight, shards)
    assigned = ordered.rows.select("row", "position", shard.alias("shard"))
    shard_offsets = assigned.groupBy("shard").agg(F.min("position").alias("start"))
    result = (
        F.col("row.source")
        .withField("curve_index", F.col("row.index"))
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position") - F.col("start"))
    )
    broadcast_offsets = F.broadcast(stored(shard_offsets))
    return (
        assigned.join(broadcast_offsets, "shard")
        .select(result.alias("row"))
        .select("row.*")
    )


def write_shards(
    assigned: DataFrame, path: str, rows_per_file: int = 100_000, passes: int = 1
) -> None:
    """Write a new Parquet dataset partitioned by shard, with a contiguous slot range per file.

    Each of the ``passes`` rescans ``assigned`` and sorts only a subset of the shards, which reduces
    peak disk usage proportionally. Shards become visible as each pass completes.
    """
    if passes < 1:
        raise ValueError("there must be at least one pass")
    for pass_index in range(passes):
        batch = assigned.filter(F.col("shard") % passes == pass_index)
        sorted_batch = batch.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        )
        writer = sorted_batch.write.partitionBy("shard").option(
            "maxRecordsPerFile", rows_per_file
        )
        with releasing_shuffles(assigned.sparkSession):
            writer.parquet(path, mode="append" if pass_index else "error")


def _cell(rows: DataFrame, name: str, bits: int) -> Column:
    """Map the values of column ``name`` to exact quantile buckets numbered below ``2 ** bits``.

    Works for any sortable type and preserves value order, which file pruning relies on.
    """
    value, num_buckets = rows[name], 1 << bits
    value_counts = in_order(
        rows.groupBy(value.alias("value")).count(), ["value"], F.col("count")
    )
    doubled_midpoint = 2 * F.col("weight_before") + F.col("row.count")
    by_bucket = value_counts.rows.filter(F.col("row.value").isNotNull()).groupBy(
        _share(doubled_midpoint, 2 * value_counts.total_weight, num_buckets)
    )
    bucket_mins = dict(by_bucket.agg(F.min("row.value")).collect())
    if not bucket_mins:
        return F.lit(0)
    bucket_ids = sorted(bucket_mins)
    bounds = [
        bucket_mins[bucket_ids[bisect_left(bucket_ids, i)]]
        for i in range(bucket_ids[-1] + 1)
    ]
    bounds_col = F.lit(bounds).cast(
        f"array<{rows.schema[name].dataType.simpleString()}>"
    )
    return F.aggregate(
        F.lit([1 << level for level in reversed(range(bits))]),
        F.lit(0),
        lambda acc, step: F.when(
            value >= F.get(bounds_col, acc + step), acc + step
        ).otherwise(acc),
    )


def _share(amount: Column, total: int, num_buckets: int) -> Column:
    """Return the bucket of ``amount`` when ``total`` is split into ``num_buckets`` equal ranges."""
    scaled = amount.cast("decimal(19,0)") * num_buckets
    return F.call_function("div", scaled, F.lit(max(total, 1))).cast("int")
