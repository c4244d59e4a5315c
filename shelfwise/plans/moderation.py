"""Queries for denylist management and product feed moderation."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.jobs.archive import restore
from shelfwise.jobs.denylist import StoredDenylist
from shelfwise.operators import denylist
from shelfwise.operators.activity import filter_by_type
from shelfwise.operators.archive import to_archive_rows, restore_report
from shelfwise.operators.messages import decode_products, decode_product_versions
from shelfwise.plans.common import (
    new_stream_run,
    join_elements,
    scratch_archive,
    scratch_store,
    scratch_topic,
    format_specifications,
)
from shelfwise.schemas import MESSAGE_ID, MODERATION_FIELDS, VIEW
from shelfwise.sources.scratch import create_scratch_dir
from shelfwise.sources.tables import ShopTables
from shelfwise.sources.topics import FILTERED_PRODUCTS, Topic
from shelfwise.streaming.application import ShopApplication
from shelfwise.streaming.moderation import (
    ALLOWED,
    MALFORMED,
    ModerationLog,
    start_moderation,
)
from shelfwise.streaming.recommendations import RECOMMENDATIONS


def moderation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten moderation fields for each well-formed product message."""
    messages = ShopTables(spark, data_dir).read("product_messages")
    records = decode_products(messages, MODERATION_FIELDS).filter("well_formed")
    return records.select(
        *MESSAGE_ID,
        "product_id",
        "name",
        "description",
        "price.*",
        "category",
        "brand",
        "stock.*",
        "sku",
        join_elements("tags", "tags"),
        format_specifications(),
    )


def allowed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog entries whose id is not banned."""
    tables = ShopTables(spark, data_dir)
    entries = denylist.allowed(
        tables.read("catalog_products"), tables.read("banned_products")
    )
    return entries.select(
        "entry_no", "product_id", "name", "category", "store_id", "price.*"
    )


def rejected_product_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feed messages per banned product: count, time range and latest details."""
    tables = ShopTables(spark, data_dir)
    versions = decode_product_versions(
        tables.read("product_messages"), ["name", "store_id"]
    )
    return denylist.rejection_summary(versions, tables.read("banned_products"))


def denylist_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs in each denylist file, or a single status row if it has none."""
    files = denylist.parse_files(ShopTables(spark, data_dir).read("denylist_files"))
    return files.select(
        "file_id", F.explode_outer("banned_ids").alias("product_id"), "status"
    )


def denylist_file_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each edit to the JSON file active at edit time, skipping invalid files, and reload."""
    tables = ShopTables(spark, data_dir)
    edited = denylist.edit_files(
        tables.read("denylist_files"), tables.read("denylist_edits")
    )
    saved = (
        scratch_store(spark)
        .replace("files", edited)
        .withColumnRenamed("status", "before")
    )
    ids = F.explode_outer("banned_ids").alias("product_id")
    status = F.col("before").alias("status")
    return denylist.parse_files(saved).select("file_id", ids, status, "edits")


def denylist_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all edits, export the stored denylist, and return active bans with start times."""
    tables = ShopTables(spark, data_dir)
    stored_denylist = _copy_denylist(tables)
    stored_denylist.apply(tables.read("denylist_edits"))
    stored_denylist.export(f"{create_scratch_dir(spark)}/export")
    return stored_denylist.list()


def ban_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all ban requests in one batch and report which IDs were newly added."""
    tables = ShopTables(spark, data_dir)
    ban_requests = tables.read("denylist_edits").filter(
        F.col("command") == denylist.BAN
    )
    return _copy_denylist(tables).ban(ban_requests)


def unban_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all unban requests in one batch and report which IDs were not found."""
    tables = ShopTables(spark, data_dir)
    unban_requests = tables.read("denylist_edits").filter(
        F.col("command") == denylist.UNBAN
    )
    return _copy_denylist(tables).unban(unban_requests)


def denylist_edit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each edit and the resulting denylist size."""
    tables = ShopTables(spark, data_dir)
    return denylist.edit_outcomes(
        tables.read("banned_products"), tables.read("denylist_edits")
    )


def banned_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and distinct viewers per product and ban period."""
    tables = ShopTables(spark, data_dir)
    periods = denylist.ban_periods(
        tables.read("banned_products"), tables.read("denylist_edits")
    )
    return denylist.views_during_bans(
        periods, filter_by_type(tables.read("request_log"), VIEW)
    )


def stream_moderation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming moderation and union the allowed, rejected and quarantined messages."""
    filtered_topic, log = _run_moderation(ShopTables(spark, data_dir))
    forwarded = decode_products(filtered_topic.read(), ["name", "created_at"])
    routed = (
        forwarded.withColumn("route", F.lit(ALLOWED))
        .unionByName(log.rejected(), allowMissingColumns=True)
        .unionByName(
            log.quarantine.read().withColumn("route", F.lit(MALFORMED)),
            allowMissingColumns=True,
        )
    )
    key = F.col("msg_key").cast("string")
    return routed.select(*MESSAGE_ID, "route", key, "product_id", "name", "created_at")


def stream_moderation_live_denylist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message by the denylist as of its timestamp, and report the edit that applied."""
    tables = ShopTables(spark, data_dir)
    _, log = _run_moderation(tables, tables.path("denylist_edits"))
    return log.audit.read().select(*MESSAGE_ID, "product_id", "route", "edit_id")


def archive_restore_unbanned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive allowed messages, backfill unbanned products, and report row counts per product."""
    tables = ShopTables(spark, data_dir)
    archive = scratch_archive(spark)
    filtered_topic, log = _run_moderation(tables, tables.path("denylist_edits"))
    archive.append(to_archive_rows(filtered_topic.read()), "moderation", 0)
    before_restore = archive.read()
    banned = denylist.apply_edits(
        tables.read("banned_products"), tables.read("denylist_edits")
    )
    restore(archive, tables.topic("product_messages"), log.rejected(), banned)
    return restore_report(
        before_restore, archive.read(), log.rejected(), archive.restored.read()
    )


def stream_moderate_archive_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application end to end and count each sink's rows per product or user."""
    tables = ShopTables(spark, data_dir)
    application = ShopApplication(
        spark,
        create_scratch_dir(spark),
        tables.path("banned_products"),
        products=tables.topic("product_messages"),
        filtered=scratch_topic(spark, FILTERED_PRODUCTS),
        requests=tables.topic("request_messages"),
    )
    application.run(new_stream_run(spark))

    def tag_sink_rows(
        sink_name: str, df: DataFrame, key: Column, *extra_cols: Column
    ) -> DataFrame:
        key = key.cast("string").alias("subject")
        return df.select(F.lit(sink_name).alias("sink"), key, *extra_cols)

    top_product = F.when(F.col("rank") == 1, F.struct("product_id", "rating")).alias(
        "best"
    )
    recommendations = application.recommendations.read(RECOMMENDATIONS)
    sink_dfs = [
        tag_sink_rows("archive", application.archive.read(), F.col("product_id")),
        tag_sink_rows(
            "rejected", application.moderation.rejected(), F.col("product_id")
        ),
        tag_sink_rows(
            "quarantine", application.moderation.quarantine.read(), F.lit(None)
        ),
        tag_sink_rows(
            "recommendations", recommendations, F.col("user_id"), top_product
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sink_dfs)
        .groupBy("sink", "subject")
        .agg(
            F.count("*").alias("row_count"),
            F.max("best.product_id").alias("best_product_id"),
            F.max("best.rating").alias("best_rating"),
        )
    )


def _copy_denylist(tables: ShopTables) -> StoredDenylist:
    """Copy the denylist to scratch storage so that edits never modify the raw tables."""
    stored_denylist = StoredDenylist(tables.spark, create_scratch_dir(tables.spark))
    stored_denylist.reset(tables.read("banned_products"))
    return stored_denylist


def _run_moderation(
    tables: ShopTables, edits_path: str | None = None
) -> tuple[Topic, ModerationLog]:
    spark = tables.spark
    filtered_topic = scratch_topic(spark, FILTERED_PRODUCTS)
    log = ModerationLog(spark, create_scratch_dir(spark))
    feed = tables.topic("product_messages")
    denylist_path = tables.path("banned_products")
    run = new_stream_run(spark)
    start_moderation(
        feed, filtered_topic, log, denylist_path, run, edits_path
    ).awaitTermination()
    return filtered_topic, log
