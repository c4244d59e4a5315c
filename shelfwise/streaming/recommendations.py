"""Refresh every user's recommendations as view events arrive."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.jobs.recommender import (
    CANDIDATES_TABLE,
    INTERACTIONS_TABLE,
    extract_views,
    save_model,
)
from shelfwise.operators import als
from shelfwise.operators.factors import AlsSettings
from shelfwise.operators.recommendations import LIST_LENGTH, recommend_top_products
from shelfwise.sources.snapshots import Transaction, MergeOnReadTable, SnapshotStore
from shelfwise.sources.topics import Topic
from shelfwise.streaming.batches import StreamRun, update_store

RECOMMENDATIONS = "recommendations"
HISTORY = MergeOnReadTable(INTERACTIONS_TABLE)

# Hyperparameters tuned on a short history may not suit a long one, so retune at this growth factor.
_RETUNE_GROWTH_FACTOR = 10


def start_recommendations(
    request_topic: Topic,
    store: SnapshotStore,
    config: StreamRun,
    param_grid: Sequence[AlsSettings] = als.PARAM_GRID,
    seed: int = als.SEED,
    top_k: int = LIST_LENGTH,
    send: Callable[[DataFrame], object] | None = None,
) -> StreamingQuery:
    """Maintain the full ``recommendations`` table, including each user's ``view_count``.

    ALS is not incremental: each batch with views appends them and retrains on the full history, so
    use a long trigger interval. The history, model and recommendations are committed atomically.
    ``send`` is called at least once with each new set of recommendations.
    """

    def refresh_recommendations(txn: Transaction, messages: DataFrame) -> None:
        extracted = extract_views(messages)
        state = txn.properties
        state["views"] = state.get("views", 0) + extracted.usable
        state["dropped_views"] = state.get("dropped_views", 0) + extracted.dropped
        if not extracted.usable and RECOMMENDATIONS in txn:
            return
        txn.append(HISTORY, extracted.views)
        history = txn.read(INTERACTIONS_TABLE)
        settings = _get_tuned_settings(txn, history, param_grid, seed)
        model = save_model(txn, als.fit(history, settings, seed))
        view_counts = history.groupBy("user_id").agg(F.count("*").alias("view_count"))
        txn.replace(
            RECOMMENDATIONS,
            recommend_top_products(model, top_k).join(view_counts, "user_id"),
        )
        if send is not None:
            send(txn.read(RECOMMENDATIONS))

    return update_store(request_topic.stream(), config, store, refresh_recommendations)


def _get_tuned_settings(
    txn: Transaction, history: DataFrame, param_grid: Sequence[AlsSettings], seed: int
) -> AlsSettings:
    state = txn.properties
    if state["views"] < _RETUNE_GROWTH_FACTOR * state.get("tuned_on_views", 0):
        return AlsSettings(**state["settings"])
    tuning_result = als.tune(history, param_grid, seed)
    txn.replace(CANDIDATES_TABLE, tuning_result.table(history.sparkSession))
    state["tuned_on_views"] = tuning_result.views
    return tuning_result.best
