"""The product archive, which stores nine fields of every accepted product version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.denylist import with_ban_flag
from shelfwise.operators.messages import decode_products
from shelfwise.schemas import ARCHIVE_FIELDS, MESSAGE_ID


def to_archive_rows(messages: DataFrame) -> DataFrame:
    """Decode each message into one archive row. A malformed message produces a row of nulls."""
    return decode_products(messages, ARCHIVE_FIELDS).select(*ARCHIVE_FIELDS)


def without_copies(archive: DataFrame) -> DataFrame:
    """Deduplicate the archive and drop rows with a null product id.

    A null price or stock is compared and stored as a struct whose fields are all null.
    """
    normalized_structs = {name: F.struct(f"{name}.*") for name in ("price", "stock")}
    return (
        archive.dropna(subset="product_id").withColumns(normalized_structs).distinct()
    )


def compaction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count each product's rows before and after a compaction."""
    combined = _union_before_after(
        before.select("product_id"), after.select("product_id")
    )
    return combined.dropna().groupBy("product_id").agg(*_row_counts())


def purge_report(before: DataFrame, after: DataFrame, denylist: DataFrame) -> DataFrame:
    """Count each category's rows before and after a purge, and its distinct purged products."""
    purged_id = F.when(F.col("banned"), F.col("product_id")).alias("purged")
    flagged = with_ban_flag(before, denylist).select("category", purged_id)
    return (
        _union_before_after(flagged, after.select("category"))
        .groupBy("category")
        .agg(*_row_counts(), F.count_distinct("purged").alias("purged_products"))
    )


def restore_report(
    before: DataFrame, after: DataFrame, withheld: DataFrame, restored: DataFrame
) -> DataFrame:
    """Report per-product row counts before and after a restore, and withheld message outcomes."""
    restored_times = restored.select(*MESSAGE_ID, F.col("msg_time").alias("restored"))
    outcomes = withheld.join(restored_times, list(MESSAGE_ID), "left").select(
        "product_id", "restored", F.isnull("restored").alias("left_out")
    )
    return (
        _union_before_after(before.select("product_id"), after.select("product_id"))
        .unionByName(outcomes, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            *_row_counts(),
            F.count_if("left_out").alias("still_withheld"),
            F.min("restored").alias("first_restored"),
            F.max("restored").alias("last_restored"),
        )
    )


def _union_before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True)), allowMissingColumns=True
    )


def _row_counts() -> list[Column]:
    is_after = F.col("is_after")
    return [
        F.count_if(~is_after).alias("rows_before"),
        F.count_if(is_after).alias("rows_after"),
    ]
