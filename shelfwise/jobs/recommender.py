"""Train and store recommendation models, and publish and serve their recommendations."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import als, responses
from shelfwise.operators.activity import parse_view_ids
from shelfwise.operators.catalog import get_current_products
from shelfwise.operators.denylist import allowed
from shelfwise.operators.factors import (
    EXPLICIT_SETTINGS,
    PAIR_KEYS,
    AlsSettings,
    FactorModel,
)
from shelfwise.operators.messages import (
    decode_responses,
    encode,
    decode_requests_of_type,
)
from shelfwise.operators.recommendations import LIST_LENGTH, recommend_top_products
from shelfwise.operators.skew import skewed_join
from shelfwise.schemas import MESSAGE_ORDER, RECOMMENDATION_REQUEST, VIEW
from shelfwise.sources.scratch import materialize, scratch_scope
from shelfwise.sources.snapshots import Transaction, SnapshotStore
from shelfwise.sources.topics import Topic

INTERACTIONS_TABLE = "interactions"
USER_FACTORS_TABLE = "user_factors"
PRODUCT_FACTORS_TABLE = "product_factors"
CANDIDATES_TABLE = "candidates"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractedViews:
    """Materialized valid view events, with counts of valid rows and rows dropped for bad ids."""

    views: DataFrame
    usable: int
    dropped: int


def extract_views(messages: DataFrame) -> ExtractedViews:
    """Decode request messages once into training rows, and log how many views were dropped."""
    parsed_views = materialize(
        parse_view_ids(decode_requests_of_type(messages, VIEW, PAIR_KEYS))
    )
    is_valid = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    num_valid, num_dropped = parsed_views.agg(
        F.count_if(is_valid), F.count_if(~is_valid)
    ).first()
    if num_dropped:
        log.warning(
            "%d of %d views were dropped for bad ids",
            num_dropped,
            num_valid + num_dropped,
        )
    return ExtractedViews(parsed_views.filter(is_valid), num_valid, num_dropped)


def store_interactions(store: SnapshotStore, request_topic: Topic) -> DataFrame:
    """Store and return ``interactions``. The ``dropped_views`` property counts invalid views."""
    with scratch_scope(store.spark), store.change() as txn:
        extracted = extract_views(request_topic.read())
        txn.properties["dropped_views"] = extracted.dropped
        return txn.replace(INTERACTIONS_TABLE, extracted.views)


def train(
    store: SnapshotStore,
    views: DataFrame,
    settings: AlsSettings = EXPLICIT_SETTINGS,
    seed: int = als.SEED,
) -> FactorModel:
    """Fit a model with the given settings, save it, and return the stored model."""
    with scratch_scope(store.spark), store.change() as txn:
        return save_model(txn, als.fit(views, settings, seed))


def train_best_model(
    store: SnapshotStore,
    views: DataFrame,
    param_grid: Sequence[AlsSettings] = als.PARAM_GRID,
    seed: int = als.SEED,
) -> als.TuningResult:
    """Run a grid search, refit the best model on all views, and store it with every score."""
    with scratch_scope(store.spark), store.change() as txn:
        tuning_result = als.tune(views, param_grid, seed)
        save_model(txn, als.fit(views, tuning_result.best, seed))
        txn.replace(CANDIDATES_TABLE, tuning_result.table(store.spark))
    return tuning_result


def save_model(txn: Transaction, model: FactorModel) -> FactorModel:
    """Write the model's factors and settings within ``txn``, and return the stored model."""
    txn.properties["settings"] = asdict(model.settings)
    user_factors = txn.replace(USER_FACTORS_TABLE, model.users)
    return FactorModel(
        user_factors, txn.replace(PRODUCT_FACTORS_TABLE, model.products), model.settings
    )


def load_model(store: SnapshotStore) -> FactorModel:
    """Load the latest committed model from ``store``."""
    snapshot = store.snapshot()
    user_factors = snapshot.read(USER_FACTORS_TABLE)
    product_factors = snapshot.read(PRODUCT_FACTORS_TABLE)
    return FactorModel(
        user_factors, product_factors, AlsSettings(**snapshot.properties["settings"])
    )


def train_and_publish(
    request_topic: Topic,
    feed: Topic,
    denylist: DataFrame,
    response_topic: Topic,
    param_grid: Sequence[AlsSettings] = als.PARAM_GRID,
    seed: int = als.SEED,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Tune and fit on the request topic's views, and publish each user's recommendations."""
    views = extract_views(request_topic.read()).views
    with scratch_scope(views.sparkSession):
        best_settings = als.tune(views, param_grid, seed).best
    model = als.fit(views, best_settings, seed)
    return publish_lists(
        recommend_top_products(model, count),
        get_current_offers(feed),
        denylist,
        response_topic,
    )


def publish_lists(
    recommendations: DataFrame, products: DataFrame, denylist: DataFrame, topic: Topic
) -> DataFrame:
    """Publish ``recommendations`` enriched with product names and prices, one message per user.

    Returns every entry with ``published``, ``name`` and ``price``. Products that are banned or
    missing from the current ``products`` are not published.
    """
    allowed_products = allowed(
        products.select("product_id", "name", "price", *MESSAGE_ORDER), denylist
    )
    offers = responses.deduplicate_by_numeric_id(allowed_products).withColumnsRenamed(
        {"product_id": "catalog_id", "product_no": "product_id"}
    )
    enriched = skewed_join(recommendations, offers, "product_id", "left")
    entries = materialize(
        enriched.withColumn("published", F.col("catalog_id").isNotNull())
    )
    response_rows = entries.withColumns(
        {"user_id": F.col("user_id").cast("string"), "product_id": F.col("catalog_id")}
    )
    _publish_to_topic(
        responses.build_responses(response_rows, include=F.col("published")), topic
    )
    return entries.select(*recommendations.columns, "published", "name", "price")


def republish_enriched(
    response_topic: Topic, feed: Topic, denylist: DataFrame, output_topic: Topic
) -> tuple[DataFrame, DataFrame]:
    """Republish each user's latest recommendations with current names and prices.

    A user with no remaining products gets an empty list, which supersedes the old one. Returns the
    published entries and the product ids that collide when parsed as numbers.
    """
    offers = materialize(allowed(get_current_offers(feed), denylist))
    past_responses = decode_responses(response_topic.read(), ["product_id", "rating"])
    latest_lists = materialize(responses.last_lists(past_responses))
    entries = materialize(responses.enrich_with_products(latest_lists, offers))
    user_lists = latest_lists.select("user_id").join(
        responses.build_responses(entries), "user_id", "left"
    )
    _publish_to_topic(
        user_lists.withColumn("products", F.coalesce("products", F.array())),
        output_topic,
    )

    collisions = responses.find_id_collisions(offers)
    if num_collisions := collisions.count():
        log.warning(
            "%d product ids are equal to another one as numbers", num_collisions
        )
    return entries, collisions


def serve(
    spark: SparkSession,
    requests: DataFrame | str,
    request_topic: Topic,
    response_topic: Topic,
) -> DataFrame:
    """Log and answer requests, given as one user id or as rows of ``user_id`` and ``msg_time``.

    A single user id is a live request: if the response topic has no recommendations for it yet,
    the read is retried once after the deadline.
    """
    is_live = isinstance(requests, str)
    if is_live:
        requests = spark.range(1, numPartitions=1).select(
            F.lit(requests).alias("user_id"), F.current_timestamp().alias("msg_time")
        )
    requests = materialize(requests)
    deadline = time.monotonic() + responses.DEADLINE_SECONDS
    events = requests.select(
        F.lit(RECOMMENDATION_REQUEST).alias("request_type"),
        "user_id",
        F.col("msg_time").alias("event_time"),
    )
    request_topic.publish(encode(events, events.columns))

    def fetch_responses() -> DataFrame:
        return responses.answer_requests(
            requests, decode_responses(response_topic.read())
        )

    if is_live:
        if not (result := materialize(fetch_responses())).filter("answered").isEmpty():
            return result
        time.sleep(max(0.0, deadline - time.monotonic()))
    return fetch_responses()


def get_current_offers(feed: Topic) -> DataFrame:
    """Return the latest name and price of every product in the feed."""
    return get_current_products(feed.read(), ["name", "price"])


def _publish_to_topic(user_lists: DataFrame, topic: Topic) -> None:
    topic.publish(encode(user_lists, ["user_id", "products"], key="user_id"))
