from __future__ import annotations

import math
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from shelfwise.jobs import monitoring
from shelfwise.operators import brokers, series
from shelfwise.operators.brokers import Dashboard
from shelfwise.operators.metric_export import ExportRule, export_samples
from tests.builders import at, messages, raw
from tests.comparison import assert_same_rows, to_tuples

LABELS = [("topic", "t"), ("instance", "i"), ("unset", None)]


def samples(spark, metric: str, points, labels=None):
    return raw(
        spark, "metric_samples", [(metric, labels, at(s), float(v)) for s, v in points]
    )


def compute_counter_increase(points: list[tuple]) -> float:
    return sum(
        curr if curr < prev else curr - prev
        for (_, prev), (_, curr) in pairwise(points)
    )


def compute_expected_rate(points: list[tuple], end: int, window_seconds: int) -> float:
    (first_ts, first_value), (last_ts, _) = points[0], points[-1]
    span = last_ts - first_ts
    increase = compute_counter_increase(points)
    avg_interval = span / (len(points) - 1)
    boundary_gaps = first_ts - (end - window_seconds), end - last_ts
    start_gap, end_gap = (
        avg_interval / 2 if gap >= 1.1 * avg_interval else gap for gap in boundary_gaps
    )
    if increase > 0:
        start_gap = min(start_gap, span * first_value / increase)
    return increase * (span + start_gap + end_gap) / span / window_seconds


@pytest.fixture(scope="module")
def counter(spark):
    """Generate three hours of counter data with jitter, outages and resets.

    Return the clean samples and a raw DataFrame that also contains duplicates and invalid values.
    """
    rng = random.Random(7)
    second = 0
    value = 100.0
    valid_samples = []
    rows = []
    while second < 3 * 3600:
        second += rng.choices([15, 14.25, 30, 400], [40, 4, 3, 1])[0]
        value = rng.choices([value + rng.randrange(50), value, 3.0], [20, 6, 1])[0]
        valid_samples.append((second, value))
        for reading in (
            value,
            *rng.sample([value, value - 1, None, math.nan, math.inf], 2),
        ):
            rows.append(("bytes_total", rng.sample(LABELS, 3), at(second), reading))
    rows.append(("bytes_total", LABELS[:2], at(1), None))
    rng.shuffle(rows)
    return valid_samples, raw(spark, "metric_samples", rows)


def get_samples_in_window(
    points: list[tuple], end: int, window_seconds: int
) -> list[tuple]:
    return [sample for sample in points if end - window_seconds < sample[0] <= end]


@pytest.mark.parametrize(("step", "reach"), [(15, 60), (60, 60), (45, 100), (120, 60)])
def test_rates(counter, step, reach):
    valid_samples, raw_df = counter
    expected = [
        (
            "instance=i,topic=t",
            at(end),
            compute_expected_rate(window_samples, end, reach),
        )
        for end in range(0, 4 * 3600, step)
        if len(window_samples := get_samples_in_window(valid_samples, end, reach)) >= 2
    ]
    rates = series.rates(series.clean_samples(raw_df), step, reach)
    assert_same_rows(rates.select(series.label_text(), "eval_ts", "rate"), expected)


def test_partition_count_scales_with_sample_count_regardless_of_compression(
    spark, monkeypatch
):
    monkeypatch.setattr(series, "_SAMPLES_PER_TASK", 100, raising=False)
    clean_df = series.clean_samples(
        samples(spark, "a_total", [(15 * n, n) for n in range(4000)])
    )
    for result in (
        clean_df,
        series.rates(clean_df),
        series.get_latest_values(clean_df),
    ):
        partition_sizes = to_tuples(result.groupBy(F.spark_partition_id()).count())
        assert max(count for _, count in partition_sizes) < 400


def test_latest_values(counter):
    valid_samples, raw_df = counter
    expected = [
        (at(end), window_samples[-1][1], at(window_samples[-1][0]))
        for end in range(0, 4 * 3600, 15)
        if (window_samples := get_samples_in_window(valid_samples, end, 300))
    ]
    latest = series.get_latest_values(series.clean_samples(raw_df))
    assert_same_rows(latest.drop(*series.SERIES_KEYS), expected)


def test_series_health(counter):
    valid_samples, raw_df = counter
    intervals = [
        curr_ts - prev_ts for (prev_ts, _), (curr_ts, _) in pairwise(valid_samples)
    ]
    gaps = sum(interval > 22.5 for interval in intervals)
    resets = sum(curr < prev for (_, prev), (_, curr) in pairwise(valid_samples))
    time_range = at(valid_samples[0][0]), at(valid_samples[-1][0])
    expected = (
        raw_df.count(),
        len(valid_samples),
        *time_range,
        gaps,
        max(intervals),
        resets,
    )
    assert to_tuples(
        series.compute_series_health(raw_df).drop(*series.SERIES_KEYS)
    ) == [expected]


def test_health_includes_series_without_valid_samples(spark):
    health = series.compute_series_health(samples(spark, "up", [(0, math.nan)]))
    assert to_tuples(health.drop(*series.SERIES_KEYS)) == [
        (1, 0, None, None, 0, None, None)
    ]


def test_distinct_label_sets_with_same_text_remain_separate_series(spark):
    label_sets = [
        {"a": "1,b=2"},
        {"a": "1", "b": "2"},
        {"a=1,b": "2"},
        None,
        {},
        {"a": None},
    ]
    raw_df = raw(
        spark, "metric_samples", [("up", labels, at(0), 1.0) for labels in label_sets]
    )
    actual = series.clean_samples(raw_df).select(series.label_text(), series.label("a"))
    assert_same_rows(
        actual, [("a=1,b=2", "1,b=2"), ("a=1,b=2", "1"), ("a=1,b=2", ""), ("", "")]
    )


def test_rollup_preserves_total_increase_and_is_idempotent(counter, store):
    valid_samples, raw_df = counter
    monitoring.roll_up(store, raw_df)
    totals = monitoring.roll_up(store, raw_df).agg(F.sum("samples"), F.sum("increase"))
    assert to_tuples(totals) == [
        (len(valid_samples), compute_counter_increase(valid_samples))
    ]


def test_incremental_rollup_matches_full_rollup(counter, store):
    _, raw_df = counter
    monitoring.roll_up(store, raw_df.filter(F.col("ts") < at(4500)))
    incremental_df = monitoring.roll_up(store, raw_df.filter(F.col("ts") >= at(3600)))
    assert_same_rows(incremental_df, series.rollup(series.clean_samples(raw_df)))


def test_dashboard_refresh_overwrites_only_points_in_range(spark, store):
    dashboard = Dashboard(controllers="leaders", lookback_seconds=60)
    monitoring.refresh_dashboard(store, samples(spark, "leaders", [(0, 1)]), dashboard)
    corrected = samples(spark, "leaders", [(0, 2)])
    points = monitoring.refresh_dashboard(
        store, corrected, dashboard, start=at(15), end=at(45)
    )
    expected = [(at(0), 1.0), (at(15), 2.0), (at(30), 2.0), (at(45), 1.0)]
    assert_same_rows(points.select("eval_ts", "panel_value"), expected)


def test_controller_fault_ends_when_count_changes_or_is_unknown(spark):
    node1_df = samples(
        spark, "leaders", [(0, 1), (45, 0), (300, 0)], {"cluster": "c", "node": "1"}
    )
    node2_df = samples(
        spark, "leaders", [(0, 0), (15, 1), (45, 0)], {"cluster": "c", "node": "2"}
    )
    dashboard = Dashboard(controllers="leaders", lookback_seconds=60)
    assert_same_rows(
        brokers.controller_faults(node1_df.union(node2_df), dashboard),
        [
            ("c", at(15), at(30), 2.0, 2),
            ("c", at(45), at(90), 0.0, 4),
            ("c", at(300), at(345), 0.0, 4),
        ],
    )


def test_lateness_is_measured_against_all_lower_offsets(spark):
    records = [
        (3700, "abc"),
        (3640, None),
        (3639, "я"),
        (10, ""),
        (3701, "a"),
        (3600, "a"),
    ]
    messages_df = messages(spark, records).withColumn("source", F.lit("feed"))
    assert_same_rows(
        brokers.partition_throughput(messages_df, offsets_per_slice=2),
        [("feed", 0, at(0), 1, 0, 0, 1), ("feed", 0, at(3600), 5, 7, 3, 2)],
    )


def test_export_names_metrics_using_first_fully_matching_rule(spark):
    expected_names = {
        "kafka.server<type=Shelf, name=Open>Count><>Value": "kafka_server_shelf_open>count",
        "kafka-network<type=A, name=B, name=C><>Value": "kafka_network_a, name=b_c",
        "kafka.server<type=A, name=B><>Value2": None,
        "Kafka.server<type=A, name=B><>Value": None,
    }
    readings = raw(
        spark,
        "broker_readings",
        [(name, None, at(0), math.nan) for name in expected_names],
    )
    metrics = filter(None, expected_names.values())
    expected = [
        (metric, "GAUGE", [("kafka_id", "1")], at(0), math.nan) for metric in metrics
    ]
    assert_same_rows(export_samples(readings), expected)


def test_export_accepts_custom_rules_and_constant_labels(spark):
    labels = {"Rack": "B", "RACK": "a", "rack": None, "Site": "zz", "unset": None}
    readings = raw(spark, "broker_readings", [("Queue.Depth", labels, at(0), 3.0)])
    rules = [
        ExportRule(r"Queue\.(\w+)", "queue_$1_total", "COUNTER"),
        ExportRule(".*", "other"),
    ]
    assert to_tuples(export_samples(readings, rules, {"site": "north"})) == [
        ("queue_depth_total", "COUNTER", [("rack", "a"), ("site", "north")], at(0), 3.0)
    ]


def test_rates_are_computed_per_series_then_summed(spark):
    dashboard = Dashboard("messages", "in", "out", step_seconds=60)
    series_rates = [
        ("messages", "t", "a", 1),
        ("messages", "t", "b", 2),
        ("messages", "u", "a", 4),
    ]
    series_rates += [("in", "t", "a", 10), ("in", "u", "a", 20), ("out", "t", "a", 50)]
    rows = [
        (
            metric,
            [("topic", topic), ("instance", broker)],
            at(second),
            9000.0 + rate * second,
        )
        for metric, topic, broker, rate in series_rates
        for second in (15, 30, 45, 60)
    ]
    raw_df = raw(spark, "metric_samples", rows)
    topic_rates = brokers.message_rates(raw_df, dashboard).select(
        "topic", "eval_ts", "rate"
    )
    assert_same_rows(topic_rates, [("t", at(60), 3.0), ("u", at(60), 4.0)])
    assert_same_rows(brokers.byte_rates(raw_df, dashboard), [(at(60), 30.0, 50.0)])
    expected_points = [("messagesin", "t", 3.0), ("messagesin", "u", 4.0)]
    expected_points += [("bytesin", "", 30.0), ("bytesout", "", 50.0)]
    assert_same_rows(brokers.panels(raw_df, dashboard).drop("eval_ts"), expected_points)


def test_downtime_spans_failed_scrape_to_next_successful_scrape(spark):
    scrapes = samples(
        spark, "up", zip(range(0, 75, 15), [1, 0, 0, 1, 0]), [("instance", "i")]
    )
    expected = [
        ("instance=i", 1, at(15), at(45), 2),
        ("instance=i", 2, at(60), None, 1),
    ]
    assert_same_rows(brokers.downtime(scrapes), expected)
