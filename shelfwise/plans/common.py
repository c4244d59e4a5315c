"""Temporary sinks and column formatting helpers shared by several queries."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import format_map_entries, sorted_map_entries
from shelfwise.jobs.archive import Archive
from shelfwise.sources.scratch import create_scratch_dir
from shelfwise.sources.snapshots import SnapshotStore
from shelfwise.sources.topics import ParquetTopic, Topic
from shelfwise.streaming.batches import StreamRun


def scratch_store(spark: SparkSession) -> SnapshotStore:
    return SnapshotStore(spark, create_scratch_dir(spark))


def scratch_archive(spark: SparkSession) -> Archive:
    return Archive(spark, create_scratch_dir(spark))


def scratch_topic(spark: SparkSession, name: str) -> Topic:
    return ParquetTopic(spark, f"{create_scratch_dir(spark)}/{name}")


def new_stream_run(spark: SparkSession) -> StreamRun:
    """Create a stream config with a fresh checkpoint that reads a whole topic and then stops."""
    return StreamRun(create_scratch_dir(spark))


def join_elements(column: str, alias: str) -> Column:
    """Join the non-null elements of an array column with ``|``."""
    return F.array_join(column, "|").alias(alias)


def format_specifications() -> Column:
    """Format a product's specifications as sorted ``key=value`` pairs joined by ``|``."""
    return format_map_entries(sorted_map_entries("specifications"), "|").alias(
        "specifications"
    )
