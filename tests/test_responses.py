from __future__ import annotations

import json
import math
from datetime import date
from types import SimpleNamespace

from shelfwise.jobs import recommender
from shelfwise.operators import response_reports, responses
from shelfwise.operators.messages import (
    decode_requests,
    decode_responses,
    decode_product_versions,
)
from tests.builders import (
    at,
    ids,
    messages,
    product,
    raw,
    response,
    table,
    make_views_df,
)
from tests.comparison import assert_same_rows, to_tuples, values

TODAY = date(2025, 3, 3)


def requests(spark, *timed_requests):
    rows = [(user, at(second)) for second, user in timed_requests]
    return table(spark, "user_id string, msg_time timestamp", rows)


def sent(spark, *timed_responses):
    return decode_responses(messages(spark, timed_responses))


def published(topic) -> dict[bytes, dict]:
    return {key: json.loads(payload) for key, payload, *_ in to_tuples(topic.read())}


def test_serve_returns_earliest_response_before_deadline(spark, new_topic):
    response_topic = new_topic(
        (0, "unreadable {"),
        (90, response("old", "2")),
        (1, response("old", "1", "1")),
        (110, response("slow", "3")),
        (100, {"user_id": "empty"}),
        (101, response("empty", "4")),
        (100, response(None, "5")),
    )
    users = ["old", "slow", "empty", None]
    requests_df = requests(spark, *((100, user) for user in users), (100.001, "slow"))
    request_topic = new_topic()
    assert_same_rows(
        recommender.serve(spark, requests_df, request_topic, response_topic).drop(
            "msg_time"
        ),
        [
            ("old", True, 1, "1", "Item 1 - 10.00 RUB"),
            ("old", True, 2, "1", "Item 1 - 10.00 RUB"),
            ("slow", False, 0, None, None),
            ("slow", True, 1, "3", "Item 3 - 10.00 RUB"),
            ("empty", True, 0, None, None),
            (None, False, 0, None, None),
        ],
    )
    events_df = decode_requests(request_topic.read()).filter(
        "request_type = 'recommendation_request'"
    )
    assert_same_rows(events_df.select("user_id", "event_time"), requests_df)


def test_latency_uses_only_fresh_responses_and_discrete_percentiles(spark):
    delays = {"a": 0, "b": 0.25, "c": 1, "d": 9.999, "late": 10, "early": -0.001}
    sizes_df = responses.get_response_sizes(
        sent(spark, *((50 + s, response(u)) for u, s in delays.items()))
    )
    requests_df = requests(
        spark, *((50, user) for user in [*delays, None]), (86_400, "a")
    )
    assert_same_rows(
        response_reports.daily_latency(
            responses.match_fresh_responses(requests_df, sizes_df)
        ),
        [
            (TODAY, 7, 4, 2812.25, 250.0, 9999.0),
            (date(2025, 3, 4), 1, 0, None, None, None),
        ],
    )


def test_responses_within_lookback_window_count_as_fresh(spark):
    sizes_df = responses.get_response_sizes(
        sent(spark, *((s, response("a")) for s in (19, 20, 51)))
    )
    outcomes_df = responses.match_fresh_responses(
        requests(spark, (50, "a")), sizes_df, lookback_seconds=30
    )
    assert to_tuples(outcomes_df) == [("a", at(50), "answered", at(20), 0)]


def test_republish_enriches_responses_with_current_offers(spark, new_topic):
    response_topic = new_topic(
        (2, response("a", "unknown", "0009", "3", "7", "9")),
        (1, response("a", "7")),
        (1, response("b", "3")),
    )
    product_topic = new_topic(
        *enumerate(map(product, ["7", "007", "9", "3"], [1.0, 2.0, 3.0, 4.0]))
    )
    output_topic = new_topic()
    entries_df, collisions_df = recommender.republish_enriched(
        response_topic, product_topic, ids(spark, "3"), output_topic
    )
    assert_same_rows(
        entries_df.select(
            "user_id", "rank", "source_rank", "product_id", "price.amount"
        ),
        [("a", 1, 2, "9", 3.0), ("a", 2, 4, "007", 2.0), ("a", 3, 5, "9", 3.0)],
    )
    assert values(collisions_df, "product_id") == ["007", "7"]
    republished = published(output_topic)
    assert [entry["product_id"] for entry in republished[b"a"]["products"]] == [
        "9",
        "007",
        "9",
    ]
    assert republished[b"b"] == {"user_id": "b", "products": []}


def test_published_lists_use_string_ids_and_omit_unknown_or_banned_products(
    spark, new_topic
):
    ranked_rows = [(5, 3, 1, 0.7), (5, 1, 4, 0.9), (5, 2, 2, 0.8), (6, 1, 3, 0.9)]
    recs_df = table(
        spark, "user_id int, rank int, product_id int, rating double", ranked_rows
    )
    product_topic = new_topic(*enumerate(map(product, "124")))
    output_topic = new_topic()
    offers_df = recommender.get_current_offers(product_topic)
    entries_df = recommender.publish_lists(
        recs_df, offers_df, ids(spark, "2"), output_topic
    )
    assert values(entries_df, "published", by="product_id") == [
        True,
        False,
        False,
        True,
    ]
    price = {"amount": 10.0, "currency": "RUB"}
    assert published(output_topic) == {
        b"5": {
            "user_id": "5",
            "products": [
                {"product_id": "4", "name": "Item 4", "price": price, "rating": 0.9},
                {"product_id": "1", "name": "Item 1", "price": price, "rating": 0.7},
            ],
        },
        b"6": {"user_id": "6", "products": []},
    }


def test_duplicate_views_do_not_inflate_rating_error(spark):
    entries = [
        {"product_id": 1, "rating": 0.0},
        {"product_id": 1},
        {"product_id": "x", "rating": 0},
    ]
    responses_df = sent(
        spark, (0, response("05", "1", "2")), (0, {"user_id": 5, "products": entries})
    )
    errors_df = response_reports.daily_rating_error(
        responses_df, make_views_df(spark, [(5, 1)] * 3)
    )
    assert_same_rows(errors_df, [(TODAY, 3, 2, math.sqrt((0.25 + 1) / 2))])


def test_hit_rate_uses_latest_response_strictly_before_view(spark):
    responses_df = sent(spark, (10, response("a", "2", "1", "1")), (20, response("a")))
    view_rows = [("a", "1", at(second)) for second in (10, 11, 20, 21)]
    views_df = table(
        spark, "user_id string, product_id string, msg_time timestamp", view_rows
    )
    assert_same_rows(
        response_reports.daily_hit_rate(views_df, responses_df),
        [(TODAY, 4, 3, 2, 2 / 3, 2.0)],
    )


def test_entries_are_audited_as_of_response_time(spark):
    responses_df = sent(
        spark, *((second, response("a", "1")) for second in (5, 15, 25))
    )
    feed_df = messages(
        spark, [(10, product("1")), (20, product("1", 12.0, available=0))]
    )
    edits_df = raw(spark, "denylist_edits", [(1, at(15), "unban", "1")])
    versions_df = decode_product_versions(feed_df, ["price", "stock"])
    faults_df = response_reports.daily_entry_faults(
        responses_df, versions_df, ids(spark, "1"), edits_df
    )
    assert to_tuples(faults_df) == [(TODAY, 3, 1, 1, 1, 1)]


def test_currency_mismatch_counts_as_stale_price(spark):
    feed_df = messages(
        spark, [(0, product("1", price={"amount": 10.0, "currency": "USD"}))]
    )
    responses_df = sent(spark, (5, response("a", "1")))
    versions_df = decode_product_versions(feed_df)
    edits_df = raw(spark, "denylist_edits", [])
    faults_df = response_reports.daily_entry_faults(
        responses_df, versions_df, ids(spark), edits_df
    )
    assert faults_df.first().stale_price == 1


def test_live_request_receives_response_sent_within_deadline(
    spark, new_topic, monkeypatch
):
    request_topic = new_topic()
    response_topic = new_topic()

    def fake_sleep(seconds: float) -> None:
        assert seconds == responses.DEADLINE_SECONDS
        request_second = (
            values(decode_requests(request_topic.read()), "event_time")[0] - at(0)
        ).total_seconds()
        response_topic.forward(
            messages(spark, [(request_second + 5, response("u", "1"))]), "late"
        )

    monkeypatch.setattr(
        recommender, "time", SimpleNamespace(monotonic=float, sleep=fake_sleep)
    )
    assert values(
        recommender.serve(spark, "u", request_topic, response_topic), "line"
    ) == ["Item 1 - 10.00 RUB"]
