"""Queries for monitoring broker and topic health."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import format_map_entries, sorted_map_entries
from shelfwise.jobs import monitoring
from shelfwise.operators import brokers, payload_profile, series
from shelfwise.plans.common import new_stream_run, scratch_store
from shelfwise.sources.tables import ShopTables
from shelfwise.streaming.metrics import RATES, start_counter_rates


def broker_metric_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return raw broker readings as named, labelled gauge samples."""
    readings = ShopTables(spark, data_dir).read("broker_readings")
    samples = monitoring.export_metrics(scratch_store(spark), readings)
    label_text = format_map_entries(sorted_map_entries("labels"), ",").alias(
        "label_text"
    )
    return samples.select("metric", "metric_type", label_text, "ts", "sample_value")


def broker_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the data points for the message rate, byte rate and controller panels."""
    return monitoring.refresh_dashboard(
        scratch_store(spark), _read_samples(spark, data_dir)
    )


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter series' rate over a trailing one-minute window, every 15 seconds."""
    counters = _read_samples(spark, data_dir).filter(series.is_counter())
    return _with_label_text(series.rates(series.clean_samples(counters)))


def message_rate_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming messages per second by topic, summed across brokers."""
    return brokers.message_rates(_read_samples(spark, data_dir))


def byte_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound and outbound bytes per second, summed across brokers."""
    return brokers.byte_rates(_read_samples(spark, data_dir))


def latest_controller_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each broker's active-controller gauge every 15 seconds, for up to 5 minutes."""
    return _with_label_text(
        brokers.controller_gauges(_read_samples(spark, data_dir))
    ).drop("metric")


def controller_fault_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a cluster had zero or multiple active controllers."""
    return brokers.controller_faults(_read_samples(spark, data_dir))


def broker_downtime_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker's periods of failed scrapes, which explain gaps in the dashboard."""
    return brokers.downtime(_read_samples(spark, data_dir))


def stream_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the samples and return each broker's counter rates at one-minute intervals."""
    samples = ShopTables(spark, data_dir).stream("metric_samples")
    store = scratch_store(spark)
    start_counter_rates(samples, store, new_stream_run(spark)).awaitTermination()
    return store.read(RATES)


def metric_series_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped samples, scrape gaps and counter resets for each series."""
    return _with_label_text(
        series.compute_series_health(_read_samples(spark, data_dir))
    )


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return five-minute rollups of all series, preserving counter increases."""
    return _with_label_text(
        monitoring.roll_up(scratch_store(spark), _read_samples(spark, data_dir))
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly message, byte and late-arrival counts per partition of the three topics."""
    return brokers.partition_throughput(_read_all_messages(spark, data_dir))


def topic_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's observed JSON paths and types, with frequency and first-seen time."""
    return payload_profile.profile_payloads(_read_all_messages(spark, data_dir))


def _read_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ShopTables(spark, data_dir)
    topic_dfs = (
        tables.read(name).withColumn("source", F.lit(name))
        for name in ("product_messages", "request_messages", "response_messages")
    )
    return reduce(DataFrame.unionByName, topic_dfs)


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).read("metric_samples")


def _with_label_text(rows: DataFrame) -> DataFrame:
    columns = (
        series.label_text() if name == "label_set" else name for name in rows.columns
    )
    return rows.select(*columns)
