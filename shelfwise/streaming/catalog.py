"""Streaming jobs that maintain the product archive, catalog and search index.

Denylisting a product filters out its later messages but does not delete stored rows. To apply a ban
retroactively, purge the archive and pass the denylist to searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwise.jobs.archive import Archive
from shelfwise.jobs.denylist import load_denylist
from shelfwise.jobs.search import update_index
from shelfwise.operators.archive import to_archive_rows
from shelfwise.operators.catalog import get_current_products, latest_versions
from shelfwise.operators.denylist import allowed
from shelfwise.sources.snapshots import Transaction, MergeOnReadTable, SnapshotStore
from shelfwise.sources.topics import Topic
from shelfwise.streaming.batches import (
    BatchIdentity,
    StreamRun,
    for_each_batch,
    update_store,
)

CURRENT_PRODUCTS = MergeOnReadTable("products", latest_versions)


def start_archive(topic: Topic, archive: Archive, config: StreamRun) -> StreamingQuery:
    """Append one nested row per message. An archive is bound to its first writer's checkpoint."""

    def append_batch(messages: DataFrame, batch_id: BatchIdentity) -> None:
        if other_query_ids := archive.streams() - {batch_id.query_id}:
            raise ValueError(
                f"the archive is fed by the stream {other_query_ids.pop()}"
            )
        archive.append(to_archive_rows(messages), batch_id.query_id, batch_id.number)

    return for_each_batch(topic.stream(), config, append_batch)


def start_catalog_upsert(
    product_topic: Topic, store: SnapshotStore, denylist_path: str, config: StreamRun
) -> StreamingQuery:
    """Upsert the latest version of each allowed product. Read with ``read_current_catalog``."""

    def upsert_batch(txn: Transaction, messages: DataFrame) -> None:
        txn.append(
            CURRENT_PRODUCTS, _get_latest_allowed_products(messages, denylist_path)
        )

    return update_store(product_topic.stream(), config, store, upsert_batch)


def read_current_catalog(store: SnapshotStore) -> DataFrame:
    """Return one row per product, with all its fields and its source message's ordering columns."""
    return store.snapshot().current(CURRENT_PRODUCTS)


def start_search_index(
    product_topic: Topic, store: SnapshotStore, denylist_path: str, config: StreamRun
) -> StreamingQuery:
    """Incrementally update the index read by ``jobs.search.load_index`` to match a full rebuild."""

    def index_batch(txn: Transaction, messages: DataFrame) -> None:
        update_index(txn, _get_latest_allowed_products(messages, denylist_path))

    return update_store(product_topic.stream(), config, store, index_batch)


def _get_latest_allowed_products(messages: DataFrame, denylist_path: str) -> DataFrame:
    return allowed(
        get_current_products(messages),
        load_denylist(messages.sparkSession, denylist_path),
    )
