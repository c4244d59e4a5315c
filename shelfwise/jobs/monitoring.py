"""Idempotent jobs that store broker metrics. Reruns overwrite rows instead of duplicating them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.times import DAY, period_index
from shelfwise.operators import brokers, metric_export, series
from shelfwise.sources.scratch import materialize
from shelfwise.sources.snapshots import SnapshotStore

SAMPLES_TABLE = "samples"
PANELS_TABLE = "panels"
ROLLUP_TABLE = "rollup"


def export_metrics(
    store: SnapshotStore,
    readings: DataFrame,
    rules: Sequence[metric_export.ExportRule] = metric_export.DEFAULT_RULES,
    constant_labels: Mapping[str, str] = metric_export.DEFAULT_LABELS,
) -> DataFrame:
    """Convert raw readings to named, labelled ``samples``, then store and return them."""
    return store.replace(
        SAMPLES_TABLE, metric_export.export_samples(readings, rules, constant_labels)
    )


def refresh_dashboard(
    store: SnapshotStore,
    samples: DataFrame,
    dashboard: brokers.Dashboard = brokers.DEFAULT_DASHBOARD,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Upsert the data points in ``[start, end)`` into ``panels``, and return the full table."""
    in_range = F.lit(True)
    if start is not None:
        lookback = timedelta(
            seconds=max(dashboard.range_seconds, dashboard.lookback_seconds)
        )
        samples = samples.filter(F.col("ts") > start - lookback)
        in_range &= F.col("eval_ts") >= start
    if end is not None:
        samples = samples.filter(F.col("ts") < end)
        in_range &= F.col("eval_ts") < end
    points = brokers.panels(samples, dashboard).filter(in_range)
    with store.change() as txn:
        txn.upsert(
            PANELS_TABLE,
            points,
            period_index("eval_ts", DAY),
            ["panel", "legend", "eval_ts"],
        )
        return txn.read(PANELS_TABLE)


def roll_up(store: SnapshotStore, samples: DataFrame) -> DataFrame:
    """Upsert five-minute aggregates of the samples into ``rollup``, and return the full table.

    ``samples`` may be limited to recent data, but must be complete for every bucket it covers.
    """
    valid_samples = series.clean_samples(samples)
    merge_keys = [*series.SERIES_KEYS, "bucket_start"]
    with store.change() as txn:
        if ROLLUP_TABLE in txn:
            buckets = series.rollup_incremental(
                materialize(valid_samples), txn.read(ROLLUP_TABLE)
            )
        else:
            buckets = series.rollup(valid_samples)
        txn.upsert(ROLLUP_TABLE, buckets, period_index("bucket_start", DAY), merge_keys)
        return txn.read(ROLLUP_TABLE)
