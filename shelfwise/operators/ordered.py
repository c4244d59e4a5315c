"""Order-dependent window operations that stay parallel under key skew.

A window partitioned by key alone sorts a hot key in a single task. This module range-partitions
hot keys into consecutive slices of equal size. Windows run within each slice, and only one summary
row per slice goes through a window over the whole key, to propagate state between slices. All
other keys need only a single regular window.

Hot key detection adds an extra scan, so materialize the input if it is expensive to compute.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwise.functions.times import floor_div
from shelfwise.sources.scratch import materialize

HOT_KEY_ROW_THRESHOLD = 5_000

_SLICE_COLUMN = "_slice"
_SLICES_PER_CORE = 4
_MOST_ROWS_PER_TASK = 5_000_000
_MOST_NAMED_KEYS = 1_000


@dataclass(frozen=True)
class Ordering:
    """Specifies partitioning by non-null ``keys`` and ascending sorting by ``order``.

    A key is hot if it has more than ``hot_key_rows`` rows. If evenly sized slices can be derived
    from the data, e.g. from unique offsets, pass them as ``slice_no``, which must be non-decreasing
    in the sort order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot_key_rows: int = HOT_KEY_ROW_THRESHOLD
    slice_no: Column | None = None

    @property
    def slice_keys(self) -> list[str]:
        return [*self.keys, _SLICE_COLUMN]

    def within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    def across_slices(self, backwards: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            F.desc(_SLICE_COLUMN) if backwards else _SLICE_COLUMN
        )


def with_preceding_sum(
    rows: DataFrame, ordering: Ordering, value: Column, name: str
) -> DataFrame:
    """Add the sum of ``value`` over the key's preceding rows, or 0 for the first row."""
    return _with_preceding_aggregate(
        rows,
        ordering,
        value,
        name,
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def with_preceding_max(
    rows: DataFrame, ordering: Ordering, value: Column, name: str
) -> DataFrame:
    """Add the maximum non-null ``value`` over the key's preceding rows, or null if there is none.

    If ``value`` is a struct that starts with the order columns, this is its previous non-null value.
    """
    return _with_preceding_aggregate(rows, ordering, value, name, F.max, F.greatest)


def with_preceding_min(
    rows: DataFrame, ordering: Ordering, value: Column, name: str
) -> DataFrame:
    """Add the minimum non-null ``value`` over the key's preceding rows, or null if there is none."""
    return _with_preceding_aggregate(rows, ordering, value, name, F.min, F.least)


def find_runs(rows: DataFrame, ordering: Ordering, state: Column) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal ``state``.

    Output columns are the keys, ``run_no`` (1-based), ``length``, ``first`` (the run's first row)
    and ``following`` (the first row of the next run, or null).
    """
    slice_window = ordering.within_slice()
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row = F.struct(*(name for name in rows.columns if name not in ordering.keys))
    position = F.row_number().over(slice_window)

    # Find run starts within each slice. The first may continue a run from the previous slice.
    run_starts = (
        with_slices(rows, ordering)
        .withColumns(
            {
                "_state": state,
                "_opener": F.struct(
                    position.cast("long").alias("position"), row.alias("row")
                ),
                "_slice_rows": F.count("*").over(full_slice_window),
                "_opens": (position == 1)
                | ~state.eqNullSafe(F.lag(state).over(slice_window)),
            }
        )
        .filter("_opens")
        .withColumns(
            {"_opener_no": position, "_next": F.lead("_opener").over(slice_window)}
        )
    )
    joined = run_starts.join(
        _run_boundaries(run_starts, ordering), ordering.slice_keys, "left"
    ).fillna({"_continues": False, "_rows_before": 0, "_run_offset": 0})

    next_run_start = F.coalesce(_to_global_position(F.col("_next")), "_later_opener")
    end = F.coalesce(
        next_run_start["position"], F.coalesce("_key_rows", "_slice_rows") + 1
    )
    return joined.filter((F.col("_opener_no") > 1) | ~F.col("_continues")).select(
        *ordering.keys,
        (F.col("_run_offset") + F.col("_opener_no")).alias("run_no"),
        (end - _to_global_position(F.col("_opener"))["position"]).alias("length"),
        F.col("_opener.row").alias("first"),
        next_run_start["row"].alias("following"),
    )


def find_runs_where(
    rows: DataFrame, ordering: Ordering, condition: Column
) -> DataFrame:
    """Return the runs where ``condition`` is true, numbered from 1 as ``spell_no``.

    ``condition`` must never be null. See ``find_runs`` for the other columns.
    """
    all_runs = find_runs(
        rows.withColumn("_holds", condition), ordering, F.col("_holds")
    )
    # True and false runs alternate, so every second run matches, whichever comes first.
    spell_no = floor_div(F.col("run_no") + 1, 2)
    return (
        all_runs.filter("first._holds").withColumn("spell_no", spell_no).drop("run_no")
    )


def with_slices(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Add ``_slice``, a non-decreasing slice number for hot keys and null for all other keys."""
    if ordering.slice_no is not None:
        return rows.withColumn(_SLICE_COLUMN, ordering.slice_no)
    is_hot, hot_row_count = _find_hot_keys(rows, ordering)
    unsliced = rows.withColumn(_SLICE_COLUMN, F.lit(None).cast("int"))
    if not hot_row_count:
        return unsliced

    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_slices = max(
        _SLICES_PER_CORE * num_cores, math.ceil(hot_row_count / _MOST_ROWS_PER_TASK)
    )
    # The row id is a tiebreaker that lets identical rows span slices. Materialize both the ids
    # and the sampled ranges so that a retried task assigns every row to the same slice.
    numbered = materialize(
        rows.filter(is_hot).withColumn(_SLICE_COLUMN, F.monotonically_increasing_id())
    )
    partitioned = numbered.repartitionByRange(
        num_slices, *ordering.keys, *ordering.order, _SLICE_COLUMN
    )
    sliced = materialize(partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()))
    return unsliced.filter(~is_hot).unionByName(sliced)


def _find_hot_keys(rows: DataFrame, ordering: Ordering) -> tuple[Column, int]:
    """Return a predicate matching the hottest keys, and the number of rows it matches."""
    key_hash = F.xxhash64(F.lit(0), *ordering.keys)
    key_counts = rows.groupBy(key_hash.alias("key")).agg(F.count("*").alias("size"))
    hot_keys = key_counts.filter(F.col("size") > ordering.hot_key_rows)
    top_keys = hot_keys.orderBy(F.desc("size")).take(_MOST_NAMED_KEYS)
    if len(top_keys) == _MOST_NAMED_KEYS and top_keys[-1].size > _MOST_ROWS_PER_TASK:
        return F.lit(True), rows.count()
    return key_hash.isin([row.key for row in top_keys]), sum(
        row.size for row in top_keys
    )


def _run_boundaries(run_starts: DataFrame, ordering: Ordering) -> DataFrame:
    """Compute the per-slice offsets and boundary state needed to merge runs across slices."""
    key_window = ordering.across_slices()
    full_key_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summaries = _aggregate_slices(
        run_starts,
        ordering,
        F.min_by(F.struct("_state", "_opener", "_next"), "_opener_no").alias("_head"),
        F.max_by("_state", "_opener_no").alias("_last_state"),
        F.count("*").alias("_openers"),
        F.max("_slice_rows").alias("_rows"),
    )
    same_state = F.col("_head._state").eqNullSafe(F.lag("_last_state").over(key_window))
    boundaries = summaries.withColumns(
        {
            "_continues": (F.row_number().over(key_window) > 1) & same_state,
            "_rows_before": F.zeroifnull(
                F.sum("_rows").over(_preceding_frame(key_window))
            ),
            "_key_rows": F.sum("_rows").over(full_key_window),
        }
    )
    continued = F.col("_continues").cast("long")
    runs_before = F.zeroifnull(
        F.sum(F.col("_openers") - continued).over(_preceding_frame(key_window))
    )
    head = F.col("_head")
    first_new_run = F.when(F.col("_continues"), head["_next"]).otherwise(
        head["_opener"]
    )
    following_window = _preceding_frame(ordering.across_slices(backwards=True))
    return boundaries.select(
        *ordering.slice_keys,
        "_continues",
        "_rows_before",
        "_key_rows",
        (runs_before - continued).alias("_run_offset"),
        F.last(_to_global_position(first_new_run), True)
        .over(following_window)
        .alias("_later_opener"),
    )


def _to_global_position(run_start: Column) -> Column:
    """Convert a run start's position from slice-relative to key-relative."""
    return run_start.withField(
        "position", run_start["position"] + F.col("_rows_before")
    )


def _with_preceding_aggregate(
    rows: DataFrame,
    ordering: Ordering,
    value: Column,
    name: str,
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    sliced = with_slices(rows, ordering)
    slice_totals = _aggregate_slices(sliced, ordering, aggregate(value).alias("_total"))
    prefix_agg = aggregate(F.col("_total")).over(
        _preceding_frame(ordering.across_slices())
    )
    slice_prefixes = slice_totals.select(
        *ordering.slice_keys, prefix_agg.alias("_carry")
    )
    local_agg = aggregate(value).over(_preceding_frame(ordering.within_slice()))
    return (
        sliced.withColumn(name, local_agg)
        .join(slice_prefixes, ordering.slice_keys, "left")
        .select(*rows.columns, merge(F.col("_carry"), F.col(name)).alias(name))
    )


def _aggregate_slices(
    sliced: DataFrame, ordering: Ordering, *agg_exprs: Column
) -> DataFrame:
    return (
        sliced.filter(F.col(_SLICE_COLUMN).isNotNull())
        .groupBy(*ordering.slice_keys)
        .agg(*agg_exprs)
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
