"""Streaming results match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.jobs import archive as archive_jobs
from shelfwise.jobs import search as search_jobs
from shelfwise.jobs.denylist import StoredDenylist
from shelfwise.operators.archive import to_archive_rows
from shelfwise.operators.factors import FACTOR_SCHEMA, AlsSettings, FactorModel
from shelfwise.operators.messages import decode_responses
from shelfwise.plans import (
    activity_sql,
    catalog_sql,
    monitoring_sql,
    responses_sql,
    search_sql,
)
from shelfwise.plans.moderation_sql import STREAM_MODERATION_LIVE_DENYLIST
from shelfwise.sources.parquet import ParquetAppendLog
from shelfwise.sources.snapshots import MergeOnReadTable
from shelfwise.sources.tables import ShopTables
from shelfwise.sources.topics import open_topic
from shelfwise.streaming import activity, catalog, metrics, responses, upkeep
from shelfwise.streaming.answers import start_recommendation_serving
from shelfwise.streaming.application import ShopApplication
from shelfwise.streaming.batches import StreamRun, update_store
from shelfwise.streaming.moderation import ModerationLog, start_moderation
from shelfwise.streaming.recommendations import RECOMMENDATIONS, start_recommendations
from tests.builders import (
    make_recommendation_request,
    at,
    ids,
    messages,
    product,
    raw,
    response,
    table,
    view,
)
from tests.comparison import assert_matches_sql, assert_same_rows, to_tuples, values

NUM_PARTS = 3
SECONDS_PER_DAY = 86_400
SMALL_GRID = (AlsSettings(2, 2, 0.1),)


def remove_last_commit(run: StreamRun) -> None:
    """Simulate a crash before the last checkpoint commit so that its batch is replayed."""
    commit = max(
        Path(run.checkpoint, "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink()


def read_appended_rows(before_df, after_df):
    """Read the files added to a table, asserting that no existing file was removed."""
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())
    return after_df.sparkSession.read.parquet(
        *set(after_df.inputFiles()) - set(before_df.inputFiles())
    )


class IncrementalTableLoader:
    """Loads a copy of the raw tables in increments, split by hash rather than event time."""

    def __init__(self, source: ShopTables, folder: Path, run: StreamRun):
        self.source = source
        self.arrived = ShopTables(source.spark, str(folder))
        self.denylist = source.path("banned_products")
        self._run = run

    def drive(self, start_query, *table_names: str) -> None:
        """Load each part and restart the stream, forcing a batch replay before the last part."""
        for part in range(NUM_PARTS):
            for name in table_names:
                df = self.source.read(name)
                part_df = df.filter(
                    F.pmod(F.hash(F.monotonically_increasing_id()), NUM_PARTS) == part
                )
                append_log = ParquetAppendLog(
                    self.source.spark, self.arrived.path(name), df.schema
                )
                append_log.append(part_df, f"part-{part}")
            if part == NUM_PARTS - 1:
                remove_last_commit(self._run)
            start_query().awaitTermination()

    def check(self, result_df, sql: str) -> None:
        assert_matches_sql(result_df, sql, self.source.folder)


@pytest.fixture
def trickle(spark, data_root, tmp_path, run) -> IncrementalTableLoader:
    return IncrementalTableLoader(
        ShopTables(spark, str(data_root / "sf0.001")), tmp_path / "arrived", run
    )


@pytest.fixture
def feed(trickle):
    return trickle.arrived.topic("product_messages")


@pytest.fixture
def requests(trickle):
    return trickle.arrived.topic("request_messages")


@pytest.fixture
def log(spark, tmp_path) -> ModerationLog:
    return ModerationLog(spark, str(tmp_path / "moderation"))


def test_partially_failed_batch_is_applied_exactly_once_after_restart(
    store, run, new_topic
):
    topic = new_topic((0, "text"))
    failures = [RuntimeError("made-up failure")]

    def append_and_fail_once(txn, batch_df):
        txn.append(MergeOnReadTable("copies"), batch_df)
        if failures:
            raise failures.pop()

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        update_store(
            topic.stream(), run, store, append_and_fail_once
        ).awaitTermination()
    assert not store.exists()
    update_store(topic.stream(), run, store, append_and_fail_once).awaitTermination()
    assert store.read("copies").count() == 1


def test_store_rejects_different_checkpoint_or_settings(spark, store, run, new_topic):
    topic = new_topic((0, "first"))

    def run_stream(config: StreamRun, period_seconds: int) -> None:
        def append_batch(txn, batch_df):
            txn.append(MergeOnReadTable("copies"), batch_df)

        query = update_store(
            topic.stream(), config, store, append_batch, period_seconds=period_seconds
        )
        query.awaitTermination()

    run_stream(run, 60)
    topic.forward(messages(spark, [(1, "second")], first_offset=1), "later")
    for mismatched_args in [(run, 3600), (run.below("new"), 60)]:
        with pytest.raises(StreamingQueryException, match="is fed by the stream"):
            run_stream(*mismatched_args)
    run_stream(run, 60)
    assert values(store.read("copies"), "payload") == [b"first", b"second"]


def test_archive(trickle, feed, archive, run):
    trickle.drive(lambda: catalog.start_archive(feed, archive, run), "product_messages")
    assert_same_rows(
        archive.read(), to_archive_rows(trickle.source.read("product_messages"))
    )


def test_plain_parquet_readers_see_each_archived_message_once(
    spark, archive, run, tmp_path
):
    topic = open_topic(spark, str(tmp_path / "feed"), {"maxFilesPerTrigger": "1"})
    for offset in range(9):
        topic.forward(messages(spark, [(0, product(str(offset)))], offset), str(offset))
    catalog.start_archive(topic, archive, run).awaitTermination()
    files = set(archive.read().inputFiles())
    remove_last_commit(run)
    catalog.start_archive(topic, archive, run).awaitTermination()
    assert len(files) == 9 and set(archive.read().inputFiles()) == files
    assert values(spark.read.parquet(archive.folder()), "product_id") == list(
        "012345678"
    )
    assert pq.read_table(archive.folder().removeprefix("file:")).num_rows == 9

    archive_jobs.compact(archive)
    remove_last_commit(run)
    catalog.start_archive(topic, archive, run).awaitTermination()
    with pytest.raises(StreamingQueryException, match="is fed by the stream"):
        catalog.start_archive(topic, archive, run.below("new")).awaitTermination()
    assert archive.read().count() == 9


def test_catalog_upsert(trickle, feed, store, run):
    trickle.drive(
        lambda: catalog.start_catalog_upsert(feed, store, trickle.denylist, run),
        "product_messages",
    )
    products_df = catalog.read_current_catalog(store)
    assert products_df.columns == [*schemas.PRODUCT_FIELDS, *schemas.MESSAGE_ORDER]
    columns = (
        "product_id",
        "name",
        "category",
        "price.*",
        "stock.*",
        *schemas.MESSAGE_ORDER,
    )
    trickle.check(products_df.select(*columns), catalog_sql.STREAM_CATALOG_UPSERT)


def test_search_index(trickle, feed, store, run):
    trickle.drive(
        lambda: catalog.start_search_index(feed, store, trickle.denylist, run),
        "product_messages",
    )
    index = search_jobs.load_index(store)
    trickle.check(
        index.dictionary().drop("mean_length", "idf"), search_sql.STREAM_SEARCH_INDEX
    )
    postings_df = index.postings.join(
        index.terms.drop("occurrences"), ["field", "term"]
    )
    trickle.check(postings_df, search_sql.SEARCH_INDEX_BUILD)
    upkeep.compact(store)
    assert_same_rows(search_jobs.load_index(store).postings, index.postings)


def test_request_log(spark, trickle, requests, run, tmp_path):
    request_log = activity.RequestLog(spark, str(tmp_path / "log"))
    trickle.drive(lambda: request_log.start(requests, run), "request_messages")
    trickle.check(
        request_log.events().drop("logged_at"), activity_sql.STREAM_REQUEST_LOG
    )
    assert (
        request_log.events().count() + request_log.quarantine().count()
        == requests.read().count()
    )


def test_trending_products(trickle, requests, store, run):
    trickle.drive(
        lambda: activity.start_trending(requests, store, trickle.denylist, run),
        "request_messages",
    )
    trickle.check(store.read(activity.TRENDING), activity_sql.STREAM_TRENDING_PRODUCTS)


def test_trending_is_stateless_and_counts_arbitrarily_late_views(
    spark, store, run, new_topic
):
    topic = new_topic((0, view("u", "1")), (99 * SECONDS_PER_DAY, view("u", "2")))
    missing_denylist_path = f"{run.checkpoint}/none"
    activity.start_trending(topic, store, missing_denylist_path, run).awaitTermination()
    topic.forward(messages(spark, [(1, view("u", "1"))], first_offset=2), "late")
    query = activity.start_trending(topic, store, missing_denylist_path, run)
    query.awaitTermination()
    assert values(store.read(activity.TRENDING), "views", by="hour_start") == [2, 1]
    assert not query.lastProgress.stateOperators


def test_sessions(trickle, requests, store, run):
    trickle.drive(
        lambda: activity.start_sessions(requests, store, run), "request_messages"
    )
    trickle.check(
        store.snapshot().current(activity.SESSIONS), activity_sql.STREAM_VIEW_SESSIONS
    )
    upkeep.compact(store)
    trickle.check(store.read(activity.SESSIONS.name), activity_sql.STREAM_VIEW_SESSIONS)


def test_late_view_merges_two_sessions_across_midnight(spark, store, run, new_topic):
    topic = new_topic(
        (SECONDS_PER_DAY - 1800, view("u", "1")),
        (SECONDS_PER_DAY + 1800, view("u", "1")),
    )
    activity.start_sessions(topic, store, run).awaitTermination()
    assert store.snapshot().current(activity.SESSIONS).count() == 2
    late_view = view("u", "2", timestamp=at(SECONDS_PER_DAY).isoformat())
    topic.forward(
        messages(spark, [(9 * SECONDS_PER_DAY, late_view)], first_offset=2), "late"
    )
    activity.start_sessions(topic, store, run).awaitTermination()
    merged_df = store.snapshot().current(activity.SESSIONS)
    assert to_tuples(merged_df) == [
        ("u", at(SECONDS_PER_DAY - 1800), at(SECONDS_PER_DAY + 1800), 3, 2)
    ]


def test_late_view_updates_only_affected_session(spark, store, run, new_topic):
    topic = new_topic(
        (0, view("u", "1")),
        (0, view("other", "1")),
        (5 * SECONDS_PER_DAY, view("u", "1")),
    )
    activity.start_sessions(topic, store, run).awaitTermination()
    before_df = store.read(activity.SESSIONS.name)
    topic.forward(messages(spark, [(1, view("u", "1"))], first_offset=3), "late")
    activity.start_sessions(topic, store, run).awaitTermination()
    appended_df = read_appended_rows(before_df, store.read(activity.SESSIONS.name))
    assert_same_rows(
        appended_df, [("u", at(0), at(0), -1, -1), ("u", at(0), at(1), 2, 1)]
    )


def test_counter_rates(trickle, store, run):
    def start_query():
        samples_df = trickle.arrived.stream("metric_samples")
        return metrics.start_counter_rates(samples_df, store, run, period_seconds=120)

    trickle.drive(start_query, "metric_samples")
    trickle.check(store.read(metrics.RATES), monitoring_sql.STREAM_COUNTER_RATES)


def test_response_matching(trickle, requests, store, run):
    response_topic = trickle.arrived.topic("response_messages")
    trickle.drive(
        lambda: responses.start_response_matching(requests, response_topic, store, run),
        "request_messages",
        "response_messages",
    )
    outcomes_df = (
        store.snapshot().current(responses.OUTCOMES).drop("msg_time", "version")
    )
    trickle.check(outcomes_df, responses_sql.STREAM_MATCH_RESPONSES)


def test_late_response_matches_request_from_before_midnight(
    spark, store, run, new_topic
):
    request_topic = new_topic((SECONDS_PER_DAY - 1, make_recommendation_request("u")))
    response_topic = new_topic()
    responses.start_response_matching(
        request_topic, response_topic, store, run
    ).awaitTermination()
    assert values(store.snapshot().current(responses.OUTCOMES), "status") == ["timeout"]
    response_topic.forward(
        messages(spark, [(SECONDS_PER_DAY + 8, response("u", "1"))]), "late"
    )
    responses.start_response_matching(
        request_topic, response_topic, store, run
    ).awaitTermination()
    assert values(store.snapshot().current(responses.OUTCOMES), "response_time") == [
        at(SECONDS_PER_DAY + 8)
    ]


def test_late_response_updates_only_requests_from_same_user(
    spark, store, run, new_topic
):
    request_topic = new_topic(
        (0, make_recommendation_request("u")), (0, make_recommendation_request("other"))
    )
    response_topic = new_topic()
    responses.start_response_matching(
        request_topic, response_topic, store, run
    ).awaitTermination()
    before_df = store.read(responses.OUTCOMES.name)
    response_topic.forward(messages(spark, [(3, response("u", "1"))]), "late")
    responses.start_response_matching(
        request_topic, response_topic, store, run
    ).awaitTermination()
    appended_df = read_appended_rows(before_df, store.read(responses.OUTCOMES.name))
    assert to_tuples(appended_df.select("user_id", "status")) == [("u", "answered")]


def test_moderation_reads_each_batch_once(log, run, new_topic, tmp_path):
    product_topic = new_topic((0, product("1")), (0, "{"))
    query = start_moderation(
        product_topic, new_topic(), log, str(tmp_path / "none"), run
    )
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 2


def test_moderation_routes_each_message_unchanged_to_one_sink(
    trickle, feed, log, run, new_topic
):
    filtered_topic = new_topic()
    edits_path = trickle.source.path("denylist_edits")
    trickle.drive(
        lambda: start_moderation(
            feed, filtered_topic, log, trickle.denylist, run, edits_path
        ),
        "product_messages",
    )
    decisions_df = log.audit.read().select(
        *schemas.MESSAGE_ID, "product_id", "route", "edit_id"
    )
    trickle.check(decisions_df, STREAM_MODERATION_LIVE_DENYLIST)
    for route, sink in {"allowed": filtered_topic, "malformed": log.quarantine}.items():
        routed_df = decisions_df.filter(F.col("route") == route)
        expected_df = (
            feed.read()
            .join(routed_df, list(schemas.MESSAGE_ID), "left_semi")
            .drop("topic")
        )
        assert_same_rows(sink.read().select(*expected_df.columns), expected_df)


def test_denylist_changes_apply_to_running_query_but_not_replayed_batch(
    spark, log, run, new_topic, tmp_path
):
    product_topic = new_topic((0, product("1")))
    filtered_topic = new_topic()
    path = str(tmp_path / "denylist")
    query = start_moderation(
        product_topic, filtered_topic, log, path, StreamRun(run.checkpoint, "1 second")
    )
    try:
        query.processAllAvailable()
        StoredDenylist(spark, path).ban(ids(spark, "1"))
        product_topic.forward(
            messages(spark, [(1, product("1"))], first_offset=1), "again"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    StoredDenylist(spark, path).unban(ids(spark, "1"))
    remove_last_commit(run)
    start_moderation(product_topic, filtered_topic, log, path, run).awaitTermination()
    assert values(filtered_topic.read(), "msg_offset") == [0]
    assert to_tuples(log.rejected().select("msg_offset", "name")) == [(1, "Item 1")]


def test_denylist_edits_written_mid_stream_apply_as_of_message_time(
    spark, log, run, new_topic, tmp_path
):
    product_topic = new_topic((20, product("1")))
    edits_path = str(tmp_path / "edits")
    config = StreamRun(run.checkpoint, "1 second")
    query = start_moderation(
        product_topic, new_topic(), log, str(tmp_path / "none"), config, edits_path
    )
    try:
        query.processAllAvailable()
        raw(spark, "denylist_edits", [(7, at(10), "ban", "1")]).write.parquet(
            edits_path
        )
        product_topic.forward(
            messages(spark, [(10, product("1")), (9, product("1"))], 1), "later"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    decisions_df = log.audit.read().select("msg_offset", "route", "edit_id")
    assert_same_rows(
        decisions_df, [(0, "allowed", None), (1, "rejected", 7), (2, "allowed", None)]
    )


def test_recommendations_use_full_view_history(spark, store, run, new_topic):
    topic = new_topic()

    def publish_and_process(*payloads):
        topic.publish(messages(spark, enumerate(payloads)).select("msg_key", "payload"))
        start_recommendations(topic, store, run, SMALL_GRID).awaitTermination()
        return store.read(RECOMMENDATIONS)

    assert publish_and_process(make_recommendation_request("1")).isEmpty()
    publish_and_process(view(1, 10), view(1, 11), view("guest", 10))
    recommendations_df = publish_and_process(view(1, 10), view(2, 12))
    assert_same_rows(
        recommendations_df.groupBy("user_id", "view_count").count(),
        [(1, 3, 3), (2, 1, 3)],
    )
    remove_last_commit(run)
    assert (
        publish_and_process(make_recommendation_request("1"), "{").inputFiles()
        == recommendations_df.inputFiles()
    )


def test_each_request_gets_one_response_with_allowed_products(spark, run, new_topic):
    product_factors_df = table(
        spark,
        FACTOR_SCHEMA,
        [(product_id, [float(product_id)]) for product_id in range(1, 5)],
    )
    model = FactorModel(
        table(spark, FACTOR_SCHEMA, [(7, [1.0])]), product_factors_df, AlsSettings(1)
    )
    catalog_rows = (
        {"entry_no": n, **product(product_id)}
        for n, product_id in enumerate(["1", "01", "2", "3"])
    )
    catalog_and_denylist = raw(spark, "catalog_products", catalog_rows), ids(spark, "3")
    request_topic = new_topic(
        *enumerate(
            [
                make_recommendation_request(" 7"),
                make_recommendation_request(" 7"),
                make_recommendation_request(None),
                view(7, 1),
            ]
        )
    )
    response_topic = new_topic()
    start_recommendation_serving(
        request_topic, response_topic, model, *catalog_and_denylist, run
    ).awaitTermination()
    remove_last_commit(run)
    request_topic.forward(
        messages(spark, [(9, make_recommendation_request("guest"))], first_offset=4),
        "later",
    )
    start_recommendation_serving(
        request_topic, response_topic, model, *catalog_and_denylist, run
    ).awaitTermination()
    responses_df = decode_responses(response_topic.read()).select(
        "user_id", "products.product_id"
    )
    assert_same_rows(
        responses_df, [(" 7", ["2", "01"]), (" 7", ["2", "01"]), ("guest", [])]
    )


def test_application_resumes_all_streams(spark, run, tmp_path):
    (tmp_path / "banned.json").write_text(json.dumps({"banned_ids": ["2"]}))
    topic_paths = [
        f"{tmp_path}/{name}" for name in ("products", "filtered", "requests", "lists")
    ]
    product_topic, _, request_topic, response_topic = (
        open_topic(spark, path) for path in topic_paths
    )
    product_topic.forward(
        messages(spark, enumerate([product("1"), product("2"), "{"])), "first"
    )
    request_topic.forward(messages(spark, [(0, view(5, 1))]), "first")

    def run_once() -> ShopApplication:
        app_paths = f"{tmp_path}/shop", f"{tmp_path}/banned.json"
        app = ShopApplication.connect(
            spark, *app_paths, {"maxFilesPerTrigger": "2"}, topic_paths
        )
        app.run(run, SMALL_GRID)
        return app

    run_once()
    product_topic.forward(
        messages(spark, [(3, product(None))], first_offset=3), "later"
    )
    app = run_once()
    assert values(app.archive.read(), "product_id") == [None, "1"]
    assert values(app.moderation.rejected(), "product_id") == ["2"]
    assert values(app.moderation.quarantine.read(), "payload") == [b"{"]
    assert values(app.recommendations.read(RECOMMENDATIONS), "user_id") == [5]
    assert values(decode_responses(response_topic.read()), "products.name") == [
        ["Item 1"]
    ]


@pytest.mark.parametrize("interval", [None, "1 second"])
def test_corrupt_denylist_stops_all_streams(spark, run, new_topic, tmp_path, interval):
    (tmp_path / "banned.json").write_text("{}")
    topics = new_topic((0, product("1"))), new_topic(), new_topic()
    app = ShopApplication(
        spark, str(tmp_path / "shop"), str(tmp_path / "banned.json"), *topics
    )
    with pytest.raises(StreamingQueryException, match="DamagedDenylistError"):
        app.run(StreamRun(run.checkpoint, interval), SMALL_GRID)
    assert not spark.streams.active
    assert topics[1].read().isEmpty()
