"""Message broker monitoring: dashboard panels, controller faults, downtime and throughput."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    period_start,
)
from shelfwise.operators import series
from shelfwise.operators.ordered import Ordering, find_runs_where, with_preceding_max
from shelfwise.sources.scratch import materialize


@dataclass(frozen=True)
class Dashboard:
    """Metric names and evaluation settings for the broker dashboard."""

    messages_in: str = "kafka_server_brokertopicmetrics_messagesin_total"
    bytes_in: str = "kafka_server_brokertopicmetrics_bytesin_total"
    bytes_out: str = "kafka_server_brokertopicmetrics_bytesout_total"
    controllers: str = "kafka_controller_kafkacontroller_activecontrollercount"
    step_seconds: int = series.STEP_SECONDS
    range_seconds: int = series.RATE_RANGE_SECONDS
    lookback_seconds: int = series.LOOKBACK_SECONDS


DEFAULT_DASHBOARD = Dashboard()


def message_rates(
    samples: DataFrame, dashboard: Dashboard = DEFAULT_DASHBOARD
) -> DataFrame:
    """Compute incoming messages per second for each topic, summed over brokers."""
    rates = _compute_rates(samples, dashboard, dashboard.messages_in)
    return series.sum_rates(rates, series.label("topic"))


def byte_rates(
    samples: DataFrame, dashboard: Dashboard = DEFAULT_DASHBOARD
) -> DataFrame:
    """Compute inbound and outbound bytes per second as separate columns, summed over brokers."""

    def sum_rate(metric: str) -> Column:
        return F.sum(F.when(F.col("metric") == metric, F.col("rate")))

    rates = _compute_rates(samples, dashboard, dashboard.bytes_in, dashboard.bytes_out)
    return rates.groupBy("eval_ts").agg(
        sum_rate(dashboard.bytes_in).alias("bytes_in"),
        sum_rate(dashboard.bytes_out).alias("bytes_out"),
    )


def controller_gauges(
    samples: DataFrame, dashboard: Dashboard = DEFAULT_DASHBOARD
) -> DataFrame:
    """Return each broker's active-controller gauge at every step, until its samples go stale."""
    valid_samples = series.clean_samples(
        samples.filter(F.col("metric") == dashboard.controllers)
    )
    return series.get_latest_values(
        valid_samples, dashboard.step_seconds, dashboard.lookback_seconds
    )


def panels(samples: DataFrame, dashboard: Dashboard = DEFAULT_DASHBOARD) -> DataFrame:
    """Compute the data points of all panels. The three rate panels share one pass over the data."""
    metric = F.col("metric")
    is_messages_in = metric == dashboard.messages_in
    panel = (
        F.when(is_messages_in, "messagesin")
        .when(metric == dashboard.bytes_in, "bytesin")
        .otherwise("bytesout")
    )
    legend = F.when(is_messages_in, series.label("topic")).otherwise("")
    rate_points = (
        _compute_rates(
            samples,
            dashboard,
            dashboard.messages_in,
            dashboard.bytes_in,
            dashboard.bytes_out,
        )
        .groupBy(panel.alias("panel"), legend.alias("legend"), "eval_ts")
        .agg(F.sum("rate").alias("panel_value"))
    )
    controller_points = controller_gauges(samples, dashboard).select(
        F.lit("controllers").alias("panel"),
        series.label_text().alias("legend"),
        "eval_ts",
        F.col("gauge").alias("panel_value"),
    )
    return rate_points.unionByName(controller_points)


def controller_faults(
    samples: DataFrame, dashboard: Dashboard = DEFAULT_DASHBOARD
) -> DataFrame:
    """Find contiguous periods in which a cluster's active controller count was not one."""
    faults = (
        controller_gauges(samples, dashboard)
        .groupBy(series.label("cluster"), "eval_ts")
        .agg(F.sum("gauge").alias("controllers"))
        .filter(F.col("controllers") != 1)
    )
    # Each cluster now has at most one row per step. Consecutive steps merge into one session.
    fault_window = F.session_window(
        "eval_ts", f"{dashboard.step_seconds} seconds 1 millisecond"
    )
    return (
        faults.groupBy("cluster", "controllers", fault_window)
        .agg(
            F.min("eval_ts").alias("first_ts"),
            F.max("eval_ts").alias("last_ts"),
            F.count("*").alias("evaluations"),
        )
        .select("cluster", "first_ts", "last_ts", "controllers", "evaluations")
    )


def downtime(samples: DataFrame, metric: str = "up") -> DataFrame:
    """Find the periods in which a broker's scrapes failed, which ``metric`` records as 0."""
    scrapes = materialize(
        series.clean_samples(samples.filter(F.col("metric") == metric))
    )
    return find_runs_where(
        scrapes, Ordering(series.SERIES_KEYS, ["ts"]), F.col("value") == 0
    ).select(
        series.label_text(),
        F.col("spell_no").alias("period_no"),
        F.col("first.ts").alias("down_from"),
        F.col("following.ts").alias("back_at"),
        F.col("length").alias("failed_scrapes"),
    )


def partition_throughput(
    messages: DataFrame, late_seconds: int = MINUTE, offsets_per_slice: int = 5_000
) -> DataFrame:
    """Compute hourly volume and late message counts per ``source`` and partition.

    A message is late if it is more than ``late_seconds`` older than one at a lower offset.
    """
    message_sizes = messages.select(
        "source",
        "msg_partition",
        "msg_offset",
        "msg_time",
        F.zeroifnull(F.octet_length("payload")).cast("long").alias("bytes"),
    )
    partition_keys = ["source", "msg_partition"]
    offset_slice = floor_div(F.col("msg_offset"), offsets_per_slice)
    arrival_order = Ordering(partition_keys, ["msg_offset"], slice_no=offset_slice)
    msg_time_micros = F.unix_micros("msg_time")
    is_late = (
        F.col("newest_before") - msg_time_micros > late_seconds * MICROS_PER_SECOND
    )
    return (
        with_preceding_max(
            message_sizes, arrival_order, msg_time_micros, "newest_before"
        )
        .groupBy(*partition_keys, period_start("msg_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.sum("bytes").alias("payload_bytes"),
            F.max("bytes").alias("largest_bytes"),
            F.count_if(is_late).alias("late_messages"),
        )
    )


def _compute_rates(
    samples: DataFrame, dashboard: Dashboard, *metrics: str
) -> DataFrame:
    valid_samples = series.clean_samples(samples.filter(F.col("metric").isin(*metrics)))
    return series.rates(valid_samples, dashboard.step_seconds, dashboard.range_seconds)
