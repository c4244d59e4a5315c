from __future__ import annotations

import json
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException

from shelfwise import schemas
from shelfwise.jobs import archive as archive_jobs
from shelfwise.jobs import catalog as jobs
from shelfwise.operators import catalog, history, pricing
from shelfwise.operators.messages import decode_products, decode_product_versions
from shelfwise.sources.snapshots import ConcurrentWriteError
from tests.builders import at, ids, messages, product, raw, table
from tests.comparison import assert_same_rows, to_tuples, values


def entries(spark, *products):
    return raw(
        spark,
        "catalog_products",
        ({"entry_no": n, **p} for n, p in enumerate(products)),
    )


def make_adjustments_df(spark, *changes):
    """Build adjustments with sequential ids from (second, product_id, factor, quantity) tuples."""
    rows = (
        (adjustment_id, at(second), product_id, factor and Decimal(factor), quantity)
        for adjustment_id, (second, product_id, factor, quantity) in enumerate(changes)
    )
    return raw(spark, "product_adjustments", rows)


@pytest.fixture
def stored(spark):
    return entries(
        spark,
        product("1", 2.5, tags=["kept"]),
        product("1", None),
        product("2", price=None, stock=None),
        product(None, 7.0),
    )


@pytest.fixture
def ordered_changes(spark):
    return make_adjustments_df(
        spark,
        (9, "1", None, 0),
        (5, "1", "3", 40),
        (5, "1", "1.07", None),
        (1, "2", "2", -3),
        (1, None, "2", 99),
        (1, "01", "2", 99),
    )


def test_reprice_applies_latest_non_null_factor_and_preserves_other_columns(
    store, stored, ordered_changes
):
    jobs.reprice(store, stored, ordered_changes)
    repriced_df = store.read(jobs.CATALOG_TABLE)
    assert repriced_df.schema == stored.schema
    assert values(repriced_df, "price.amount", by="entry_no") == [2.68, None, None, 7.0]
    assert_same_rows(repriced_df.drop("price"), stored.drop("price"))


def test_restock_is_idempotent(store, stored, ordered_changes):
    jobs.restock(store, stored, ordered_changes)
    restocked_df = store.read(jobs.CATALOG_TABLE)
    expected = [(0, 0, 1), (1, 0, 1), (2, -3, None), (3, 5, 1)]
    assert_same_rows(restocked_df.select("entry_no", "stock.*"), expected)
    jobs.restock(store, restocked_df, ordered_changes)
    assert_same_rows(store.read(jobs.CATALOG_TABLE), restocked_df)


def test_publish_feed_applies_only_latest_adjustment(
    spark, tmp_path, new_topic, ordered_changes
):
    (tmp_path / "catalog.json").write_text(
        json.dumps([product("1"), product("2"), product(None)])
    )
    feed = new_topic()
    jobs.publish_feed(spark, str(tmp_path / "catalog.json"), feed, ordered_changes)
    published_df = decode_products(feed.read()).select(
        "msg_key", "price.amount", "stock.available"
    )
    assert_same_rows(published_df, [(b"1", 10.0, 0), (b"2", 20.0, -3), (None, 10.0, 5)])


@pytest.mark.parametrize("steps_per_pass", [40, 1_000_000])
def test_compounded_prices_match_decimal_reference(spark, steps_per_pass):
    rng = random.Random(3)
    amounts = {"hot": 19.995, "negative": -0.05, "unpriced": None, "growing": 1e9}
    hot_key_factors = [f"{rng.uniform(0.9, 1.1):.4f}" for _ in range(99)]
    changes = [
        *((rng.randrange(30), "hot", factor) for factor in hot_key_factors),
        *((second, "negative", "1.1") for second in range(3)),
        *(
            (second, "growing", factor)
            for second, factor in enumerate(["9999", "9999", "0.0001"])
        ),
        (0, "unpriced", "2"),
        (0, "unknown", "2"),
        (0, "hot", None),
    ]

    def round_to_cents(amount: Decimal) -> Decimal | None:
        return (
            amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(amount) < 10**16
            else None
        )

    expected = []
    for product_id, amount in amounts.items():
        old_price = None if amount is None else round_to_cents(Decimal(str(amount)))
        product_changes = [
            (s, n, f)
            for n, (s, key, f) in enumerate(changes)
            if key == product_id and f
        ]
        for step, (_, adjustment_id, factor) in enumerate(
            sorted(product_changes), start=1
        ):
            new_price = (
                None
                if old_price is None
                else round_to_cents(old_price * Decimal(factor))
            )
            expected.append((adjustment_id, product_id, step, old_price, new_price))
            old_price = new_price

    products_df = entries(spark, *(product(*item) for item in amounts.items()))
    adjustments_df = make_adjustments_df(
        spark, *((*change, None) for change in changes)
    )
    assert_same_rows(
        pricing.compound_price_changes(products_df, adjustments_df, steps_per_pass),
        expected,
    )


def test_late_arriving_message_does_not_overwrite_newer_version(spark):
    feed = [
        (5, product("1", 1.0)),
        (5, product("1", None)),
        (1, product("1", 3.0)),
        (9, None),
    ]
    current_df = catalog.get_current_products(messages(spark, feed), ["price"])
    assert to_tuples(current_df.select("product_id", "price.amount", "msg_offset")) == [
        ("1", None, 1)
    ]


def test_merge_feed_reports_actions_and_is_idempotent(spark, store, new_topic):
    target_df = entries(spark, *map(product, ["kept", "same", "dearer", "gone", None]))
    feed = new_topic(
        (0, product("same", sku="not tracked")),
        (0, product("dearer", 11.0)),
        (0, product("new")),
        (0, product("barred")),
    )
    denylist_df = ids(spark, "gone", "barred", "barred", None)
    assert dict(
        to_tuples(jobs.merge_feed(store, target_df, feed, denylist_df).drop("product"))
    ) == {
        "kept": "kept",
        "same": "refreshed",
        "dearer": "updated",
        "new": "inserted",
        "gone": "deleted",
        "barred": "blocked",
    }
    merged_df = store.read(jobs.CATALOG_TABLE)
    assert merged_df.schema == schemas.PRODUCT
    assert values(merged_df, "sku", by="product_id") == [
        None,
        None,
        None,
        "not tracked",
    ]
    jobs.merge_feed(store, merged_df, feed, denylist_df)
    assert_same_rows(store.read(jobs.CATALOG_TABLE), merged_df)


def test_stock_value_is_exact_and_skips_nulls(spark):
    rows = [product("1", 0.105, 3), product("2", 1.0, -1), product("3", None, 7), {}]
    assert_same_rows(
        catalog.summarize_inventory(table(spark, schemas.PRODUCT, rows)),
        [
            (None, None, "RUB", 3, 1, 9, 3, Decimal("-0.67")),
            (None, None, None, 1, 0, 0, 0, 0),
        ],
    )


@pytest.fixture
def versions(spark):
    updates = [
        (0, 1.0, 5),
        (10, 1.0, 5),
        (30, 2.0, 0),
        (30, 2.0, None),
        (40, 1.0, 5),
        (20, 2.0, 0),
    ]
    feed = [
        (second, product("1", amount, available))
        for second, amount, available in updates
    ]
    return decode_product_versions(messages(spark, feed), ["price", "stock"])


def test_history_is_contiguous_and_recurring_values_start_new_periods(versions):
    periods_df = history.build_price_stock_periods(versions, hot_key_rows=2)
    assert_same_rows(
        periods_df.select(
            "period_no", "valid_from", "valid_to", "amount", "available", "messages"
        ),
        [
            (1, at(0), at(20), 1.0, 5, 2),
            (2, at(20), at(30), 2.0, 0, 2),
            (3, at(30), at(40), 2.0, None, 1),
            (4, at(40), None, 1.0, 5, 1),
        ],
    )


def test_null_stock_neither_starts_nor_ends_stockout(versions):
    assert to_tuples(history.find_stockout_periods(versions)) == [
        ("1", 1, at(20), at(40), 5, 2)
    ]


def test_views_join_price_and_stock_as_of_event_time(spark, versions):
    times = [at(-1), at(0), at(20), at(20), at(30), None]
    log_rows = [
        {"request_type": "view", "product_id": "1", "event_time": time}
        for time in times
    ]
    demand_df = history.aggregate_demand_at_price(
        raw(spark, "request_log", log_rows), versions
    )
    assert to_tuples(demand_df) == [("1", 5, 4, 2, 1.0, 2.0, 1.75)]


def test_compaction_removes_exact_duplicates(archive, new_topic):
    variants = [
        {"tags": ["a", "b"]},
        {"tags": ["a", "b"], "sku": "not archived"},
        {"tags": ["b", "a"]},
        {"tags": []},
        {"price": None},
        {"price": {}},
    ]
    feed = new_topic((0, "{"), *((0, product("1", **variant)) for variant in variants))
    schema = archive_jobs.rebuild(archive, feed).schema
    assert to_tuples(archive_jobs.compact(archive)) == [("1", 6, 4)]
    assert to_tuples(archive_jobs.compact(archive)) == [("1", 4, 4)]
    assert archive.read().schema == schema


def test_purge_deletes_all_versions_of_banned_products_and_is_idempotent(
    spark, archive, new_topic
):
    products = [
        product(key, category="toys") for key in ("bad", "bad", "good", "good", None)
    ]
    archive_jobs.rebuild(archive, new_topic(*enumerate([*products, "{"])))
    denylist_df = ids(spark, "bad", None)
    assert_same_rows(
        archive_jobs.purge(archive, denylist_df), [("toys", 5, 3, 1), (None, 1, 1, 0)]
    )
    assert_same_rows(
        archive_jobs.purge(archive, denylist_df), [("toys", 3, 3, 0), (None, 1, 1, 0)]
    )


def test_rewrite_fails_on_concurrent_append_without_data_loss(archive, new_topic):
    initial_df = archive_jobs.rebuild(archive, new_topic((0, product("1"))))

    def append_during_rewrite(df):
        archive.append(initial_df, "stream", 0)
        return df

    with pytest.raises(ConcurrentWriteError):
        archive.rewrite(append_during_rewrite)
    assert values(archive.read(), "product_id") == ["1", "1"]


def test_interrupted_restore_resumes_without_duplicates(
    spark, archive, new_topic, monkeypatch
):
    feed = new_topic(*enumerate(map(product, "1123")))
    withheld_df = decode_product_versions(feed.read(), [])
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(archive_jobs.Archive, "append")
        archive_jobs.restore(archive, feed, withheld_df, ids(spark, "2", "3"))
    for banned_ids, expected_ids in [("23", "11"), ("3", "112"), ("3", "112")]:
        archive_jobs.restore(archive, feed, withheld_df, ids(spark, *banned_ids))
        assert values(archive.read(), "product_id") == list(expected_ids)


def test_large_stock_values_are_exact_or_raise_on_overflow(spark):
    def get_stock_value(*products):
        return values(
            catalog.summarize_inventory(entries(spark, *products)), "stock_value"
        )

    low_value_products = (
        product("2", -0.035, 3),
        product("3", None),
        product("4", 1e300, 0),
    )
    assert get_stock_value(product("1", 1e25, 1), *low_value_products) == [
        Decimal("9999999999999999999999999.88")
    ]
    for amount in (1e35, 1e300):
        with pytest.raises(PySparkException):
            get_stock_value(product("1", amount, 100))
