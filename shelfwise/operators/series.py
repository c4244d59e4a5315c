"""Compute rates, latest values, health metrics and rollups for labelled time series.

A series is keyed by ``metric`` and ``label_set``: the labels that have a value, sorted by name.
Every window over raw samples is partitioned by series and time, never by series alone.

Labels compress very well in files and shuffles but are large in memory. Spark sizes its tasks by
compressed bytes, so samples are repartitioned based on row count instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import format_map_entries, sorted_map_entries
from shelfwise.functions.times import MICROS_PER_SECOND, MINUTE, floor_div, period_start
from shelfwise.sources.scratch import materialize

# The scrape interval, the rate window, and the time until a gauge's last sample becomes stale.
STEP_SECONDS = 15
RATE_RANGE_SECONDS = MINUTE
LOOKBACK_SECONDS = 5 * MINUTE

SERIES_KEYS = ("metric", "label_set")

BUCKET_SECONDS = 5 * MINUTE

# Ratio of slice length to slice overlap. One in this many samples is replicated.
_OVERLAPS_PER_SLICE = 8
_SAMPLES_PER_TASK = 150_000


def is_counter() -> Column:
    return F.col("metric").endswith("_total")


def label(name: str) -> Column:
    """Return the value of a series label, or an empty string if it is missing."""
    return F.coalesce(F.map_from_entries("label_set")[name], F.lit("")).alias(name)


def label_text() -> Column:
    """Format a series' labels as comma-separated ``name=value`` pairs."""
    return format_map_entries("label_set", ",").alias("label_text")


def clean_samples(samples: DataFrame) -> DataFrame:
    """Drop null and non-finite values and deduplicate by series and ``ts``, keeping the maximum."""
    finite_samples = _partition_by_series(samples).dropna(subset="value")
    return greatest_per_instant(
        finite_samples.repartition(
            _estimate_num_partitions(samples), *SERIES_KEYS, "ts"
        )
    )


def greatest_per_instant(usable: DataFrame) -> DataFrame:
    """Deduplicate unioned ``clean_samples`` results, keeping the maximum per series and ``ts``."""
    return usable.groupBy(*SERIES_KEYS, "ts").agg(F.max("value").alias("value"))


def next_evaluation_time(time: str, step_seconds: int) -> Column:
    """Return the first multiple of ``step_seconds`` at or after ``time``."""
    return F.timestamp_seconds(
        _next_step_index(F.unix_micros(time), step_seconds) * step_seconds
    )


def rates(
    usable: DataFrame,
    step_seconds: int = STEP_SECONDS,
    range_seconds: int = RATE_RANGE_SECONDS,
) -> DataFrame:
    """Compute each counter's per-second ``rate`` over ``(eval_ts - range, eval_ts]`` at every step.

    A rate requires at least two samples. It is corrected for counter resets and extrapolated
    towards the range boundaries.
    """
    usable = materialize(usable)
    range_micros = range_seconds * MICROS_PER_SECOND
    ts_micros = F.col("at")
    slice_no = F.col("slice_no")
    first_point = _next_step_index(ts_micros, step_seconds)
    last_point = _next_step_index(ts_micros + range_micros, step_seconds) - 1

    # Replicate each sample to every slice of evaluation points that needs it: usually one, rarely
    # two. It is exploded into individual points only after the shuffle.
    points_per_slice = max(
        1, _OVERLAPS_PER_SLICE * ((range_seconds - 1) // step_seconds)
    )
    slices = F.sequence(
        floor_div(first_point, points_per_slice),
        floor_div(last_point, points_per_slice),
    )
    sliced = (
        usable.select(*SERIES_KEYS, F.unix_micros("ts").alias("at"), "value")
        .filter(first_point <= last_point)
        .withColumn("slice_no", F.explode(slices))
        .repartition(_estimate_num_partitions(usable), *SERIES_KEYS, "slice_no")
    )
    slice_window = Window.partitionBy(*SERIES_KEYS, "slice_no").orderBy("at")
    with_deltas = sliced.withColumns(
        {
            "previous_at": F.lag("at").over(slice_window),
            "rise": _counter_increase(
                F.lag("value").over(slice_window), F.col("value")
            ),
        }
    )
    points = F.sequence(
        F.greatest(first_point, slice_no * points_per_slice),
        F.least(last_point, (slice_no + 1) * points_per_slice - 1),
    )
    range_end = F.col("point") * (step_seconds * MICROS_PER_SECOND)
    previous_in_range = F.coalesce(
        F.col("previous_at") > range_end - range_micros, F.lit(False)
    )
    range_stats = (
        with_deltas.withColumn("point", F.explode(points))
        .groupBy(*SERIES_KEYS, "slice_no", "point")
        .agg(
            (F.count("*") - 1).alias("intervals"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.max(F.when(~previous_in_range, F.col("value"))).alias("first_value"),
            F.sum(F.when(previous_in_range, F.col("rise"))).alias("increase"),
        )
    )
    return range_stats.filter(F.col("intervals") > 0).select(
        *SERIES_KEYS,
        F.timestamp_micros(range_end).alias("eval_ts"),
        (
            _extrapolated_increase(range_end - range_micros, range_end) / range_seconds
        ).alias("rate"),
    )


def sum_rates(series_rates: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum ``rates`` by group and evaluation time, and count the contributing ``series``."""
    return series_rates.groupBy(*group_cols, "eval_ts").agg(
        F.sum("rate").alias("rate"), F.count("*").alias("series")
    )


def get_latest_values(
    usable: DataFrame,
    step_seconds: int = STEP_SECONDS,
    lookback_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """Return each series' latest sample in ``(eval_ts - lookback, eval_ts]`` at every step."""
    usable = materialize(usable)
    ts_micros = F.unix_micros("ts")
    num_partitions = _estimate_num_partitions(usable)
    bucketed = usable.withColumn("bucket", period_start("ts", 2 * lookback_seconds))
    # A sample is valid until the next one. ``lead`` is null for the last sample in a bucket, so it
    # stays valid for the full lookback, and the final aggregation resolves the overlap.
    bucket_window = Window.partitionBy(*SERIES_KEYS, "bucket").orderBy("ts")
    expiry = F.least(
        F.lead(ts_micros).over(bucket_window),
        ts_micros + lookback_seconds * MICROS_PER_SECOND,
    )
    first_point = F.col("first_point")
    last_point = F.col("last_point")
    validity_ranges = bucketed.repartition(
        num_partitions, *SERIES_KEYS, "bucket"
    ).withColumns(
        {
            "first_point": _next_step_index(ts_micros, step_seconds),
            "last_point": _next_step_index(expiry, step_seconds) - 1,
        }
    )
    return (
        validity_ranges.filter(first_point <= last_point)
        .withColumn("point", F.explode(F.sequence(first_point, last_point)))
        .withColumn("eval_ts", F.timestamp_seconds(F.col("point") * step_seconds))
        .repartition(num_partitions, *SERIES_KEYS, "eval_ts")
        .groupBy(*SERIES_KEYS, "eval_ts")
        .agg(F.max_by("value", "ts").alias("gauge"), F.max("ts").alias("sample_ts"))
    )


def compute_series_health(
    samples: DataFrame, scrape_seconds: int = STEP_SECONDS
) -> DataFrame:
    """Count raw rows, valid samples, gaps over 1.5 scrape intervals and counter resets per series."""
    deduplicated = (
        _partition_by_series(samples)
        .groupBy(
            *SERIES_KEYS, F.when(F.col("value").isNotNull(), F.col("ts")).alias("ts")
        )
        .agg(F.max("value").alias("value"), F.count("*").alias("raw_rows"))
    )
    gap_threshold = 1.5 * scrape_seconds
    gap = _seconds_between("previous_ts", "ts")
    boundary_gap = _seconds_between("previous_ts", "first_ts")
    buckets = _summarize_buckets(
        deduplicated,
        BUCKET_SECONDS,
        raw_rows=F.sum("raw_rows"),
        gaps=F.count_if(gap > gap_threshold),
        longest_gap=F.max(gap),
        resets=F.count_if(F.col("value") < F.col("previous_value")),
    )
    resets = F.sum("resets") + F.count_if(
        F.col("first_value") < F.col("previous_value")
    )
    return buckets.groupBy(*SERIES_KEYS).agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("samples").alias("samples"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        (F.sum("gaps") + F.count_if(boundary_gap > gap_threshold)).alias("gaps"),
        F.max(F.greatest("longest_gap", boundary_gap)).alias("longest_gap_seconds"),
        F.when(is_counter(), resets).alias("resets"),
    )


def rollup(usable: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Downsample to one row per series and time bucket.

    A counter's ``increase`` is additive across buckets and gaps.
    """
    buckets = _summarize_buckets(
        usable,
        bucket_seconds,
        min_value=F.min("value"),
        max_value=F.max("value"),
        mean_value=F.avg("value"),
        inner_rise=F.sum(_counter_increase(F.col("previous_value"), F.col("value"))),
    )
    boundary_increase = _counter_increase(F.col("previous_value"), F.col("first_value"))
    increase = F.zeroifnull("inner_rise") + F.zeroifnull(boundary_increase)
    return buckets.select(
        *SERIES_KEYS,
        "bucket_start",
        "samples",
        "min_value",
        "max_value",
        "mean_value",
        "end_value",
        F.when(is_counter(), increase).alias("increase"),
    )


def rollup_incremental(
    usable: DataFrame, stored_buckets: DataFrame, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Compute the ``rollup`` of new samples, using ``stored_buckets`` in place of earlier samples."""
    first_bucket = F.min(period_start("ts", bucket_seconds))
    series_starts = usable.groupBy(*SERIES_KEYS).agg(first_bucket.alias("start"))
    prior_buckets = stored_buckets.join(series_starts, list(SERIES_KEYS)).filter(
        "bucket_start < start"
    )
    # Seed each series with its last stored value so that the increase since then is included.
    last_known = materialize(
        prior_buckets.groupBy(*SERIES_KEYS).agg(
            F.max("bucket_start").alias("bucket_start"),
            F.max_by("end_value", "bucket_start").alias("value"),
        )
    )
    seeded_samples = usable.unionByName(
        last_known.withColumnRenamed("bucket_start", "ts")
    )
    buckets = rollup(seeded_samples, bucket_seconds)
    return buckets.join(last_known, [*SERIES_KEYS, "bucket_start"], "left_anti")


def _estimate_num_partitions(samples: DataFrame) -> int:
    parallelism = samples.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(samples.count() / _SAMPLES_PER_TASK))


def _partition_by_series(samples: DataFrame) -> DataFrame:
    value = F.col("sample_value")
    return samples.select(
        "metric",
        F.coalesce(sorted_map_entries("labels"), F.array()).alias("label_set"),
        "ts",
        # Spark treats NaN as greater than infinity, so this also nulls out NaN.
        F.when(F.abs(value) < float("inf"), value).alias("value"),
    )


def _summarize_buckets(
    usable: DataFrame, bucket_seconds: int, **aggregations: Column
) -> DataFrame:
    """Aggregate samples by series and time bucket.

    In ``aggregations``, ``previous_ts`` and ``previous_value`` refer to the preceding sample in the
    same bucket. In the result, they refer to the last sample before the bucket.
    """
    bucket_window = Window.partitionBy(*SERIES_KEYS, "bucket_start").orderBy("ts")
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("bucket_start")
    return (
        usable.withColumn("bucket_start", period_start("ts", bucket_seconds))
        .withColumn("previous_ts", F.lag("ts").over(bucket_window))
        .withColumn("previous_value", F.lag("value").over(bucket_window))
        .groupBy(*SERIES_KEYS, "bucket_start")
        .agg(
            F.count("value").alias("samples"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min_by("value", "ts").alias("first_value"),
            F.max_by("value", "ts").alias("end_value"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .withColumn("previous_ts", F.lag("last_ts").over(series_window))
        .withColumn("previous_value", F.lag("end_value").over(series_window))
    )


def _extrapolated_increase(range_start: Column, range_end: Column) -> Column:
    """Extrapolate the sampled increase over the part of the range the series appears to cover."""
    increase = F.col("increase")
    intervals = F.col("intervals")
    span = F.col("last_at") - F.col("first_at")

    def limit_extrapolation(gap: Column) -> Column:
        # A boundary gap of at least 1.1 mean intervals means that the series starts or ends inside
        # the range. Comparing integer microseconds keeps the threshold exact.
        return F.when(
            gap * intervals * 10 >= span * 11, span / intervals / 2
        ).otherwise(gap)

    duration_to_zero = F.when(increase > 0, span * F.col("first_value") / increase)
    duration_to_start = F.least(
        limit_extrapolation(F.col("first_at") - range_start), duration_to_zero
    )
    duration_to_end = limit_extrapolation(range_end - F.col("last_at"))
    return increase * (span + duration_to_start + duration_to_end) / span


def _counter_increase(previous: Column, value: Column) -> Column:
    """Return the increase between two counter values, treating a decrease as a reset to zero."""
    return F.when(value < previous, value).otherwise(value - previous)


def _next_step_index(micros: Column, step_seconds: int) -> Column:
    return floor_div(micros - 1, step_seconds * MICROS_PER_SECOND) + 1


def _seconds_between(start_col: str, end_col: str) -> Column:
    return (F.unix_micros(end_col) - F.unix_micros(start_col)) / MICROS_PER_SECOND
