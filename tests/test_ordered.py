"""Sliced windows and as-of joins match naive reference results, with or without hot keys."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import ordered
from shelfwise.operators.ordered import (
    Ordering,
    find_runs,
    find_runs_where,
    with_preceding_sum,
    with_slices,
)
from shelfwise.operators.ranking import first_per_key, last_per_key, top_per_key
from shelfwise.operators.time_joins import join_asof_backward, join_asof_forward
from tests.builders import at, table
from tests.comparison import assert_same_rows, get_physical_plan, to_tuples

SCHEMA = "key string, step int, state int"

parametrize_hot_key_threshold = pytest.mark.parametrize(
    "hot_key_rows", [12, 10_000], ids=["sliced", "whole"]
)


def steps() -> list[tuple]:
    """Generate shuffled rows in long and short runs, with a volatile and a constant hot key."""
    rng = random.Random(5)
    rows = [("steady", step, 1) for step in range(60)]
    for key, length in {"hot": 240, "warm": 40, "cold": 6, "single": 1}.items():
        state = None
        for step in range(length):
            if rng.random() < (0.6 if step % 80 < 30 else 0.03):
                state = rng.choice([None, 0, 1, 2])
            rows.append((key, step, state))
    rng.shuffle(rows)
    return rows


def compute_expected_runs(rows: list[tuple], state_fn) -> dict[str, list[list[tuple]]]:
    sorted_rows = sorted(rows, key=lambda row: row[:2])
    return {
        key: [list(run) for _, run in groupby(key_rows, state_fn)]
        for key, key_rows in groupby(sorted_rows, lambda row: row[0])
    }


@parametrize_hot_key_threshold
def test_preceding_sum_matches_reference(spark, hot_key_rows):
    rows = steps()
    ordering = Ordering(["key"], ["step"], hot_key_rows)
    result_df = with_preceding_sum(
        table(spark, SCHEMA, rows), ordering, F.col("state"), "before"
    )
    expected = [
        (
            *row,
            sum(
                state or 0
                for key, step, state in rows
                if key == row[0] and step < row[1]
            ),
        )
        for row in rows
    ]
    assert_same_rows(result_df, expected)


def test_preceding_sum_without_partition_keys(spark):
    result_df = with_preceding_sum(
        spark.range(100), Ordering([], ["id"], 7), F.lit(2), "before"
    )
    assert_same_rows(result_df, [(i, 2 * i) for i in range(100)])


@parametrize_hot_key_threshold
def test_find_runs_matches_reference(spark, hot_key_rows):
    rows = steps()
    ordering = Ordering(["key"], ["step"], hot_key_rows)
    runs_df = find_runs(table(spark, SCHEMA, rows), ordering, F.col("state"))
    expected = [
        (
            key,
            run_no,
            len(run),
            run[0][1],
            runs[run_no][0][1] if run_no < len(runs) else None,
        )
        for key, runs in compute_expected_runs(rows, lambda row: row[2]).items()
        for run_no, run in enumerate(runs, start=1)
    ]
    assert_same_rows(
        runs_df.select("key", "run_no", "length", "first.step", "following.step"),
        expected,
    )


@parametrize_hot_key_threshold
def test_find_runs_where_matches_reference(spark, hot_key_rows):
    rows = steps()
    ordering = Ordering(["key"], ["step"], hot_key_rows)
    runs_df = find_runs_where(
        table(spark, SCHEMA, rows), ordering, F.col("state").eqNullSafe(1)
    )
    expected = [
        (key, run_no, len(run))
        for key, runs in compute_expected_runs(rows, lambda row: row[2] == 1).items()
        for run_no, run in enumerate((run for run in runs if run[0][2] == 1), start=1)
    ]
    assert_same_rows(runs_df.select("key", "spell_no", "length"), expected)


def test_hot_key_with_identical_rows_is_sliced_evenly(spark):
    rows = [("flood", 0, 0)] * 1000 + [(f"key {i}", 0, 0) for i in range(2000)]
    sliced_df = with_slices(
        table(spark, SCHEMA, rows), Ordering(["key"], ["step"], 100)
    )
    slice_sizes = Counter(row[-1] for row in to_tuples(sliced_df))
    assert slice_sizes.pop(None) == 2000
    assert sum(slice_sizes.values()) == 1000
    assert max(slice_sizes.values()) <= 200


def test_all_keys_are_sliced_when_hot_key_count_exceeds_limit(spark, monkeypatch):
    monkeypatch.setattr(ordered, "_MOST_NAMED_KEYS", 2)
    monkeypatch.setattr(ordered, "_MOST_ROWS_PER_TASK", 20)
    rows = steps()
    ordering = Ordering(["key"], ["step"], 12)
    assert (
        with_slices(table(spark, SCHEMA, rows), ordering)
        .filter("_slice is null")
        .isEmpty()
    )
    result_df = with_preceding_sum(
        table(spark, SCHEMA, rows), ordering, F.lit(1), "before"
    )
    assert_same_rows(result_df, [(*row, row[1]) for row in rows])


@pytest.fixture(scope="module")
def timelines(spark):
    """Return both join sides as tuples and DataFrames, with tied timestamps and some null keys."""
    rng = random.Random(9)

    def generate_rows(count: int) -> list[tuple]:
        keys = rng.choices(["hot", "a", "b", None], [12, 2, 1, 3], k=count)
        return [(key, at(rng.randrange(200)), i) for i, key in enumerate(keys)]

    left_rows = [*generate_rows(300), ("lonely", at(5), -1)]
    right_rows = generate_rows(90)
    return (
        left_rows,
        right_rows,
        table(spark, "key string, time timestamp, event int", left_rows),
        table(spark, "key string, sent timestamp, number int", right_rows),
    )


@parametrize_hot_key_threshold
@pytest.mark.parametrize("strictly", [False, True])
def test_join_asof_backward_matches_reference(timelines, hot_key_rows, strictly):
    left_rows, right_rows, *dfs = timelines
    options = {"strictly_before": strictly, "hot_key_rows": hot_key_rows}
    joined_df = join_asof_backward(
        *dfs, "key", "time", ["sent", "number"], "partner", **options
    )

    def find_latest_match(key, time):
        key_rows = [row[1:] for row in right_rows if key is not None and row[0] == key]
        candidates = [
            row for row in key_rows if (row[0] < time if strictly else row[0] <= time)
        ]
        return max(candidates)[1] if candidates else None

    expected = [(event, find_latest_match(key, time)) for key, time, event in left_rows]
    assert_same_rows(joined_df.select("event", "partner.number"), expected)


@parametrize_hot_key_threshold
def test_join_asof_forward_matches_reference(timelines, hot_key_rows):
    left_rows, right_rows, *dfs = timelines
    options = {"within_seconds": 4, "hot_key_rows": hot_key_rows}
    joined_df = join_asof_forward(
        *dfs, "key", "time", ["sent", "number"], "partner", **options
    )

    def find_next_match(key, time):
        key_rows = [row[1:] for row in right_rows if key is not None and row[0] == key]
        candidates = [
            row for row in key_rows if 0 <= (row[0] - time).total_seconds() < 4
        ]
        return min(candidates)[1] if candidates else None

    expected = [(event, find_next_match(key, time)) for key, time, event in left_rows]
    assert_same_rows(joined_df.select("event", "partner.number"), expected)


def test_first_and_last_per_key_return_entire_rows(spark):
    df = table(spark, SCHEMA, [("a", 2, None), ("a", 1, 7), ("b", 1, 3)])
    last_df = last_per_key(df, ["key"], ["step"], rows_seen=F.count("*"))
    assert_same_rows(last_df, [("a", 2, None, 2), ("b", 1, 3, 1)])
    assert_same_rows(first_per_key(df, ["key"], ["step"]), [("a", 1, 7), ("b", 1, 3)])


def test_top_per_key_applies_limit_before_shuffle(spark):
    top_df = top_per_key(
        spark.range(100).withColumn("key", F.col("id") % 2), ["key"], ["id"], 2
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert_same_rows(top_df, [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])
