"""CLI commands, one per function. Type annotations determine how flag values are converted."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NewType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.times import HOUR
from shelfwise.jobs import archive as archive_jobs
from shelfwise.jobs import catalog, monitoring, recommender
from shelfwise.jobs import search as search_jobs
from shelfwise.jobs.archive import Archive
from shelfwise.jobs.denylist import EditableDenylist
from shelfwise.operators import als
from shelfwise.operators.activity import interactions
from shelfwise.operators.brokers import Dashboard
from shelfwise.operators.factors import IMPLICIT_SETTINGS
from shelfwise.operators.metric_export import DEFAULT_LABELS, DEFAULT_RULES, ExportRule
from shelfwise.operators.recommendations import LIST_LENGTH, recommend_top_products
from shelfwise.plans.registry import all_queries
from shelfwise.schemas import DENYLIST, METRIC_SAMPLE
from shelfwise.sources.parquet import stream_parquet
from shelfwise.sources.scratch import materialize
from shelfwise.sources.snapshots import SnapshotStore
from shelfwise.sources.topics import (
    CLIENT_REQUESTS,
    FILTERED_PRODUCTS,
    PRODUCTS,
    RECOMMENDATIONS,
    Topic,
)
from shelfwise.streaming import upkeep
from shelfwise.streaming.activity import RequestLog, start_sessions, start_trending
from shelfwise.streaming.answers import start_recommendation_serving
from shelfwise.streaming.application import ShopApplication
from shelfwise.streaming.batches import StreamRun
from shelfwise.streaming.catalog import (
    start_archive,
    start_catalog_upsert,
    start_search_index,
)
from shelfwise.streaming.metrics import start_counter_rates
from shelfwise.streaming.moderation import ModerationLog, start_moderation
from shelfwise.streaming.recommendations import start_recommendations
from shelfwise.streaming.responses import start_response_matching

Denylist = NewType("Denylist", DataFrame)

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a directory of raw tables."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"no query {name!r}; choose from: {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)


@command
def list_queries(spark: SparkSession) -> None:
    """List the predefined queries."""
    for name, function in all_queries().items():
        print(f"{name}: {function.__doc__}")


@command
def show(spark: SparkSession, store: SnapshotStore, table: str) -> DataFrame:
    """Read a table from a snapshot store."""
    return upkeep.read_table(store, table)


@command
def compact_store(
    spark: SparkSession,
    store: SnapshotStore,
    small_megabytes: int = upkeep.SMALL_SIZE_THRESHOLD_MB,
) -> None:
    """Compact the small directories a stream has appended to a store. Pause the stream first."""
    upkeep.compact(store, small_megabytes)


@command
def unused_folders(spark: SparkSession, store: SnapshotStore) -> None:
    """List a store's superseded data directories for cleanup by retention tooling."""
    for folder in store.unused_folders():
        print(folder)


@command
def run(
    spark: SparkSession,
    folder: str,
    denylist: str,
    checkpoint: StreamRun,
    feed: Topic = PRODUCTS,
    filtered: Topic = FILTERED_PRODUCTS,
    requests: Topic = CLIENT_REQUESTS,
    responses: Topic | None = None,
) -> None:
    """Run moderation, archiving and recommendations as one application."""
    ShopApplication(spark, folder, denylist, feed, filtered, requests, responses).run(
        checkpoint
    )


@command
def import_catalog(spark: SparkSession, files: str, store: SnapshotStore) -> None:
    """Load JSON array or JSON Lines files into the catalog table."""
    catalog.import_files(store, files)


@command
def publish_feed(
    spark: SparkSession,
    files: str,
    feed: Topic = PRODUCTS,
    adjustments: DataFrame | None = None,
) -> None:
    """Publish each product in the catalog files once, after applying any adjustments."""
    catalog.publish_feed(spark, files, feed, adjustments)


@command
def reprice(spark: SparkSession, store: SnapshotStore, adjustments: DataFrame) -> None:
    """Apply each product's latest price factor to the stored catalog."""
    catalog.reprice(store, store.read(catalog.CATALOG_TABLE), adjustments)


@command
def restock(spark: SparkSession, store: SnapshotStore, adjustments: DataFrame) -> None:
    """Apply each product's latest quantity to the stored catalog."""
    catalog.restock(store, store.read(catalog.CATALOG_TABLE), adjustments)


@command
def merge_feed(
    spark: SparkSession,
    store: SnapshotStore,
    denylist: Denylist,
    feed: Topic = PRODUCTS,
) -> DataFrame:
    """Merge the feed and the denylist into the stored catalog, and count rows by action."""
    merged_df = catalog.merge_feed(
        store, store.read(catalog.CATALOG_TABLE), feed, denylist
    )
    return merged_df.groupBy("action").count()


@command
def validate_feed(
    spark: SparkSession, store: SnapshotStore, feed: Topic = PRODUCTS
) -> DataFrame:
    """Quarantine invalid product messages and count validation errors by field and type."""
    errors_df = catalog.validate_feed(store, feed).selectExpr("inline(faults)")
    return errors_df.groupBy("field", "fault").count()


@command
def build_history(
    spark: SparkSession, store: SnapshotStore, feed: Topic = PRODUCTS
) -> None:
    """Write each product's price and stock history as validity intervals."""
    catalog.build_history(store, feed)


@command
def ban(
    spark: SparkSession,
    denylist: EditableDenylist,
    ids: list[str] | None = None,
    table: DataFrame | None = None,
) -> DataFrame:
    """Add the given ids, or a table's product_id column, to a denylist."""
    return denylist.ban(_build_id_batch(spark, ids, table)).filter("requests > 0")


@command
def unban(
    spark: SparkSession,
    denylist: EditableDenylist,
    ids: list[str] | None = None,
    table: DataFrame | None = None,
) -> DataFrame:
    """Remove the given ids, or a table's product_id column, from a denylist."""
    return denylist.unban(_build_id_batch(spark, ids, table)).filter("requests > 0")


@command
def list_banned(spark: SparkSession, denylist: Denylist) -> DataFrame:
    """List the banned ids."""
    return denylist.orderBy("product_id")


@command
def apply_edits(
    spark: SparkSession, denylist: EditableDenylist, edits: DataFrame
) -> None:
    """Apply a table of ban and unban commands to a denylist, in order."""
    denylist.apply(edits)


@command
def import_denylist(
    spark: SparkSession, source: Denylist, denylist: EditableDenylist
) -> None:
    """Add ids from JSON files or a Parquet table to a denylist."""
    denylist.ban(source)


@command
def export_denylist(
    spark: SparkSession, denylist: EditableDenylist, folder: str
) -> None:
    """Write a denylist as JSON with a banned_ids array."""
    denylist.export(folder)


@command
def moderate(
    spark: SparkSession,
    denylist: str,
    folder: str,
    checkpoint: StreamRun,
    feed: Topic = PRODUCTS,
    filtered: Topic = FILTERED_PRODUCTS,
    edits: str | None = None,
) -> StreamingQuery:
    """Stream allowed products to the filtered topic, and write audit and quarantine records."""
    log = ModerationLog(spark, folder)
    return start_moderation(feed, filtered, log, denylist, checkpoint, edits)


@command
def stream_archive(
    spark: SparkSession,
    archive: Archive,
    checkpoint: StreamRun,
    feed: Topic = FILTERED_PRODUCTS,
) -> StreamingQuery:
    """Stream every product version into the archive."""
    return start_archive(feed, archive, checkpoint)


@command
def archive_folder(spark: SparkSession, archive: Archive, unused: bool = False) -> None:
    """Print the archive's current Parquet directory, or the superseded ones with --unused."""
    for folder in archive.unused_folders() if unused else [archive.folder()]:
        print(folder)


@command
def compact_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """Rewrite the archive to remove duplicate rows."""
    return archive_jobs.compact(archive)


@command
def purge_archive(
    spark: SparkSession, archive: Archive, denylist: Denylist
) -> DataFrame:
    """Rewrite the archive to remove currently banned products."""
    return archive_jobs.purge(archive, denylist)


@command
def restore_archive(
    spark: SparkSession,
    archive: Archive,
    denylist: Denylist,
    folder: str,
    feed: Topic = PRODUCTS,
) -> None:
    """Archive rejected messages for now-unbanned products, using the moderation log in --folder."""
    archive_jobs.restore(
        archive, feed, ModerationLog(spark, folder).rejected(), denylist
    )


@command
def stream_catalog(
    spark: SparkSession,
    store: SnapshotStore,
    denylist: str,
    checkpoint: StreamRun,
    feed: Topic = PRODUCTS,
) -> StreamingQuery:
    """Stream upserts from the feed into a table of current allowed products."""
    return start_catalog_upsert(feed, store, denylist, checkpoint)


@command
def build_index(
    spark: SparkSession,
    index: SnapshotStore,
    denylist: Denylist,
    feed: Topic = PRODUCTS,
) -> None:
    """Rebuild the search index from the feed's current allowed products."""
    search_jobs.index_feed(index, feed, denylist)


@command
def stream_index(
    spark: SparkSession,
    index: SnapshotStore,
    denylist: str,
    checkpoint: StreamRun,
    feed: Topic = PRODUCTS,
) -> StreamingQuery:
    """Stream the feed into the search index."""
    return start_search_index(feed, index, denylist, checkpoint)


@command
def search(
    spark: SparkSession,
    index: SnapshotStore,
    text: str | None = None,
    table: DataFrame | None = None,
    requests: Topic = CLIENT_REQUESTS,
    denylist: Denylist | None = None,
) -> DataFrame:
    """Run and log a single search query, or a table of query_id and query_text."""
    results_df = search_jobs.search_and_log(
        index, _require_exactly_one(text=text, table=table), requests, denylist
    )
    return results_df.orderBy("query_id", "rank")


@command
def train(
    spark: SparkSession,
    log: DataFrame,
    store: SnapshotStore,
    implicit: bool = False,
    seed: int = als.SEED,
) -> DataFrame | None:
    """Train and save an ALS model from a request log, using grid search or implicit feedback."""
    interactions_df = materialize(interactions(log))
    if implicit:
        recommender.train(store, interactions_df, IMPLICIT_SETTINGS, seed)
        return None
    return recommender.train_best_model(store, interactions_df, seed=seed).table(spark)


@command
def publish_from_model(
    spark: SparkSession,
    store: SnapshotStore,
    denylist: Denylist,
    feed: Topic = PRODUCTS,
    responses: Topic = RECOMMENDATIONS,
    count: int = LIST_LENGTH,
) -> None:
    """Publish recommendations for every user from a saved model, without retraining."""
    recommendations_df = recommend_top_products(recommender.load_model(store), count)
    recommender.publish_lists(
        recommendations_df, recommender.get_current_offers(feed), denylist, responses
    )


@command
def publish_recommendations(
    spark: SparkSession,
    denylist: Denylist,
    requests: Topic = CLIENT_REQUESTS,
    feed: Topic = PRODUCTS,
    responses: Topic = RECOMMENDATIONS,
    seed: int = als.SEED,
) -> None:
    """Tune the ALS model on the request topic and publish recommendations for every user."""
    recommender.train_and_publish(requests, feed, denylist, responses, seed=seed)


@command
def enrich_recommendations(
    spark: SparkSession,
    denylist: Denylist,
    feed: Topic = PRODUCTS,
    responses: Topic = RECOMMENDATIONS,
) -> DataFrame:
    """Send the latest lists again with current prices, and show the ids that collide as numbers."""
    _, collisions_df = recommender.republish_enriched(
        responses, feed, denylist, responses
    )
    return collisions_df


@command
def stream_recommendations(
    spark: SparkSession,
    store: SnapshotStore,
    checkpoint: StreamRun,
    requests: Topic = CLIENT_REQUESTS,
    seed: int = als.SEED,
) -> StreamingQuery:
    """Maintain a complete recommendations table from streaming view events."""
    return start_recommendations(requests, store, checkpoint, seed=seed)


@command
def stream_answers(
    spark: SparkSession,
    store: SnapshotStore,
    entries: DataFrame,
    denylist: Denylist,
    checkpoint: StreamRun,
    requests: Topic = CLIENT_REQUESTS,
    responses: Topic = RECOMMENDATIONS,
) -> StreamingQuery:
    """Serve recommendation requests from a saved model and a table of catalog entries."""
    model = recommender.load_model(store)
    return start_recommendation_serving(
        requests, responses, model, entries, denylist, checkpoint
    )


@command
def recommend(
    spark: SparkSession,
    user: str | None = None,
    table: DataFrame | None = None,
    requests: Topic = CLIENT_REQUESTS,
    responses: Topic = RECOMMENDATIONS,
) -> DataFrame:
    """Log and serve recommendation requests for one user, or a table of user_id and msg_time."""
    listings_df = recommender.serve(
        spark, _require_exactly_one(user=user, table=table), requests, responses
    )
    return listings_df.orderBy("user_id", "msg_time", "rank")


@command
def stream_outcomes(
    spark: SparkSession,
    store: SnapshotStore,
    checkpoint: StreamRun,
    requests: Topic = CLIENT_REQUESTS,
    responses: Topic = RECOMMENDATIONS,
    period_seconds: int = HOUR,
) -> StreamingQuery:
    """Match streaming requests to responses, and write matches and timeouts to a table."""
    return start_response_matching(
        requests, responses, store, checkpoint, period_seconds=period_seconds
    )


@command
def stream_log(
    spark: SparkSession,
    folder: str,
    checkpoint: StreamRun,
    requests: Topic = CLIENT_REQUESTS,
) -> StreamingQuery:
    """Stream client events into the typed request log."""
    return RequestLog(spark, folder).start(requests, checkpoint)


@command
def stream_trending(
    spark: SparkSession,
    store: SnapshotStore,
    denylist: str,
    checkpoint: StreamRun,
    requests: Topic = CLIENT_REQUESTS,
    period_seconds: int = HOUR,
) -> StreamingQuery:
    """Compute the most viewed products per hour from streaming view events."""
    return start_trending(requests, store, denylist, checkpoint, period_seconds)


@command
def stream_sessions(
    spark: SparkSession,
    store: SnapshotStore,
    checkpoint: StreamRun,
    requests: Topic = CLIENT_REQUESTS,
    period_seconds: int = HOUR,
) -> StreamingQuery:
    """Sessionize streaming view events."""
    return start_sessions(requests, store, checkpoint, period_seconds=period_seconds)


@command
def export_metrics(
    spark: SparkSession,
    readings: DataFrame,
    store: SnapshotStore,
    rules: list[str] | None = None,
    labels: list[str] | None = None,
) -> None:
    """Export raw broker readings as metric samples. Rules are NAME=PATTERN, labels NAME=VALUE."""
    custom_rules = [
        ExportRule(pattern, name) for name, pattern in map(key_and_value, rules or [])
    ]
    custom_labels = dict(map(key_and_value, labels or []))
    monitoring.export_metrics(
        store, readings, custom_rules or DEFAULT_RULES, custom_labels or DEFAULT_LABELS
    )


@command
def dashboard(
    spark: SparkSession,
    samples: DataFrame,
    store: SnapshotStore,
    messages_in: str = Dashboard.messages_in,
    bytes_in: str = Dashboard.bytes_in,
    bytes_out: str = Dashboard.bytes_out,
    controllers: str = Dashboard.controllers,
    step_seconds: int = Dashboard.step_seconds,
    range_seconds: int = Dashboard.range_seconds,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Compute and store the data points for the broker dashboard panels."""
    dashboard_config = Dashboard(
        messages_in, bytes_in, bytes_out, controllers, step_seconds, range_seconds
    )
    monitoring.refresh_dashboard(store, samples, dashboard_config, start, end)


@command
def roll_up(spark: SparkSession, samples: DataFrame, store: SnapshotStore) -> None:
    """Store five-minute rollups of all time series."""
    monitoring.roll_up(store, samples)


@command
def stream_rates(
    spark: SparkSession, samples: str, store: SnapshotStore, checkpoint: StreamRun
) -> StreamingQuery:
    """Compute per-minute counter rates from samples streamed from a Parquet directory."""
    return start_counter_rates(
        stream_parquet(spark, samples, METRIC_SAMPLE), store, checkpoint
    )


def key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise SystemExit(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _require_exactly_one(**options):
    provided = [value for value in options.values() if value is not None]
    if len(provided) != 1:
        raise SystemExit(
            f"give exactly one of {' and '.join(f'--{name}' for name in options)}"
        )
    return provided[0]


def _build_id_batch(
    spark: SparkSession, ids: list[str] | None, table: DataFrame | None
) -> DataFrame:
    batch = _require_exactly_one(ids=ids, table=table)
    return (
        batch
        if batch is table
        else spark.createDataFrame([(product_id,) for product_id in ids], DENYLIST)
    )
