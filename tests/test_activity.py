from __future__ import annotations

import random
from collections import Counter
from datetime import date

from shelfwise.jobs.recommender import store_interactions
from shelfwise.operators import activity, sessions
from tests.builders import at, raw, table, view
from tests.comparison import assert_same_rows, to_tuples

SECONDS_PER_DAY = 86_400


def searches(spark, rows):
    """Build a search log from (query, user, result count, event time), ingested as day 2 starts."""
    log_rows = [
        (at(SECONDS_PER_DAY), "search", query, user, None, time, count)
        for query, user, count, time in rows
    ]
    return raw(spark, "request_log", log_rows)


def test_interactions_keep_duplicates_and_count_views_with_invalid_ids(
    store, new_topic
):
    events = [
        view(" 12 ", "007"),
        view(12, 7),
        view("u1", 7),
        view(1, None),
        {"type": "View"},
        "{",
    ]
    interactions_df = store_interactions(store, new_topic(*enumerate(events)))
    assert to_tuples(interactions_df) == [(12, 7, 1.0)] * 2
    assert store.snapshot().properties["dropped_views"] == 2


def test_top_searches_ignore_case_and_punctuation_but_not_word_order(spark):
    rows = [
        ("Red  mug!", "a", 4, at(0)),
        ("red mug", "a", None, at(1)),
        ("mug red", None, None, at(2)),
        ("zebra", "b", 1, at(3)),
        ("?!", "b", 0, at(4)),
        ("red mug", "b", 0, None),
    ]
    assert_same_rows(
        activity.top_searches(searches(spark, rows), count=2),
        [
            (date(2025, 3, 3), 1, "red mug", 2, 1, 4.0),
            (date(2025, 3, 3), 2, "mug red", 1, 0, None),
            (date(2025, 3, 4), 1, "red mug", 1, 1, 0.0),
        ],
    )


def test_zero_result_searches_are_aggregated_by_phrase(spark):
    rows = [("Mug", 0), ("mug", 3), ("mug", None), ("lamp", 2), (None, 0)]
    log_df = searches(
        spark, [(query, None, count, at(n)) for n, (query, count) in enumerate(rows)]
    )
    expected = [("mug", 2, 1, 0.5, at(0)), ("", 1, 1, 1.0, at(4))]
    assert_same_rows(activity.fruitless_searches(log_df), expected)


def test_frequent_searches_finds_heavy_hitters_when_phrases_exceed_sketch_capacity(
    spark,
):
    counts = Counter({"hot": 30_000, "just frequent": 500, "not quite": 399})
    counts.update(f"rare {number}" for number in range(100_000 - counts.total()))
    queries = list(counts.elements())
    random.Random(6).shuffle(queries)
    log_df = searches(
        spark, [(query, None, None, None) for query in [*queries, "?", None]]
    )
    actual = to_tuples(activity.frequent_searches(log_df))
    assert {phrase for phrase, *_ in actual} == {"hot", "just frequent"}
    for phrase, estimate, total in actual:
        assert total == 100_000
        assert abs(estimate - counts[phrase]) <= 50


def test_weekly_audience_counts_distinct_viewers(spark):
    views = [(0, "a"), (0, "a"), (0, ""), (6, "a"), (6, "b"), (7, "c"), (7, None)]
    log_rows = [
        (at(0), "view", None, user, "1", at(day * SECONDS_PER_DAY), None)
        for day, user in views
    ]
    log_rows.append((at(0), "view", None, "a", "unlisted", at(0), None))
    products_df = table(spark, "product_id string, category string", [("1", "toys")])
    assert_same_rows(
        activity.category_audience(raw(spark, "request_log", log_rows), products_df),
        [
            ("toys", date(2025, 3, 3), 3, 2, 2),
            ("toys", date(2025, 3, 9), 2, 2, 3),
            ("toys", date(2025, 3, 10), 1, 1, 3),
            (None, date(2025, 3, 3), 1, 1, 1),
        ],
    )


def test_sessionization_matches_reference_implementation(spark):
    rng = random.Random(8)
    views = [
        (rng.choice([*"aab", None]), rng.choice([*"123", None]), at(second))
        for second in rng.choices(range(0, 2 * SECONDS_PER_DAY, 600), k=300)
    ]
    views += [("edge", "1", at(second)) for second in (1, 1801, 3601.000001)]

    expected = []
    for user in ("a", "b", "edge"):
        visits = []
        for _, product_id, time in sorted(
            (v for v in views if v[0] == user), key=lambda v: v[2]
        ):
            if not visits or (time - visits[-1][-1][1]).total_seconds() > 1800:
                visits.append([])
            visits[-1].append((product_id, time))
        expected += [
            (
                user,
                visit[0][1],
                visit[-1][1],
                len(visit),
                len(dict(visit).keys() - {None}),
            )
            for visit in visits
        ]

    views_df = table(
        spark, "user_id string, product_id string, view_time timestamp", views
    )
    merged_df = sessions.merge_visits(sessions.build_unmerged_visits(views_df))
    assert_same_rows(sessions.summarize_sessions(merged_df), expected)
