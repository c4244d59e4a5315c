"""Incrementally compute per-minute counter rates from a stream of metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.times import HOUR, MINUTE, period_index
from shelfwise.operators import series
from shelfwise.sources.snapshots import Transaction, SnapshotStore
from shelfwise.streaming.batches import StreamRun, update_store

RATES = "rates"

_SAMPLES = "samples"


def start_counter_rates(
    samples: DataFrame,
    store: SnapshotStore,
    config: StreamRun,
    period_seconds: int = HOUR,
) -> StreamingQuery:
    """Maintain the ``rates`` of each counter per broker instance and minute.

    Samples are partitioned by their evaluation minute, so a late sample only requires recomputing
    the rates in that partition.
    """
    sample_period = period_index(
        series.next_evaluation_time("ts", MINUTE), period_seconds
    )

    def update_rates(txn: Transaction, batch_df: DataFrame) -> None:
        new_samples = series.clean_samples(batch_df)
        affected_samples = txn.merge(
            _SAMPLES, new_samples, sample_period, series.greatest_per_instant
        )
        series_rates = series.rates(
            affected_samples, step_seconds=MINUTE, range_seconds=MINUTE
        )
        rates = series.sum_rates(series_rates, "metric", series.label("instance"))
        txn.replace_periods(RATES, rates, period_index("eval_ts", period_seconds))

    counters = samples.filter(series.is_counter())
    return update_store(
        counters, config, store, update_rates, period_seconds=period_seconds
    )
