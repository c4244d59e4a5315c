"""Build, update and query the stored search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from shelfwise.operators import changes, search, top_search
from shelfwise.operators.catalog import get_current_products, latest_versions
from shelfwise.operators.denylist import allowed
from shelfwise.operators.messages import encode
from shelfwise.operators.search import SearchIndex
from shelfwise.schemas import MESSAGE_ORDER, SEARCH
from shelfwise.sources.scratch import materialize
from shelfwise.sources.snapshots import Transaction, MergeOnReadTable, SnapshotStore
from shelfwise.sources.topics import Topic


def _bucket_sorted_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that clusters and sorts files by bucket. Rebalancing splits skewed terms."""
    rebalanced = rows.hint("rebalance", "shelf", "bucket")
    return rebalanced.sortWithinPartitions("shelf", "bucket", "term").write.partitionBy(
        "shelf"
    )


DOCUMENTS_TABLE = MergeOnReadTable("documents", latest_versions)
POSTINGS_TABLE = MergeOnReadTable(
    "postings", lambda rows: changes.net(rows, "sign"), _bucket_sorted_writer
)
TERMS_TABLE = MergeOnReadTable(
    "terms", lambda rows: changes.net(rows, "df", "occurrences"), _bucket_sorted_writer
)
FIELDS_TABLE = "fields"


def build_index(store: SnapshotStore, products: DataFrame) -> SearchIndex:
    """Fully rebuild the stored index from ``products``, which must have one row per id."""
    with store.change() as txn:
        _write_index(txn, products)
    return load_index(store)


def index_feed(store: SnapshotStore, feed: Topic, denylist: DataFrame) -> SearchIndex:
    """Rebuild the index from the current version of every allowed product in the feed."""
    return build_index(store, allowed(get_current_products(feed.read()), denylist))


def update_index(txn: Transaction, updates: DataFrame) -> None:
    """Upsert products into an index built from the feed.

    ``updates`` must have one row per product and include the message order columns. Only the delta
    is written: postings of superseded versions are retracted with a sign of -1, and the statistics
    are adjusted to match. Updates older than the stored version are ignored.
    """
    if DOCUMENTS_TABLE.name not in txn:
        _write_index(txn, updates)
        return
    updates = materialize(updates)
    existing = txn.read(DOCUMENTS_TABLE.name).join(updates, "product_id", "left_semi")
    existing = materialize(latest_versions(existing))
    stored_order = existing.select(
        "product_id", F.struct(*MESSAGE_ORDER).alias("stored_order")
    )
    is_newer = F.coalesce(F.struct(*MESSAGE_ORDER) > F.col("stored_order"), F.lit(True))
    upserts = (
        updates.join(stored_order, "product_id", "left")
        .filter(is_newer)
        .drop("stored_order")
    )
    superseded = existing.join(upserts, "product_id", "left_semi")

    signed_postings = _build_signed_postings(upserts, 1).unionByName(
        _build_signed_postings(superseded, -1)
    )
    postings_delta = materialize(POSTINGS_TABLE.combine(signed_postings))
    sign = F.col("sign")
    txn.append(DOCUMENTS_TABLE, upserts)
    txn.append(POSTINGS_TABLE, search.with_term_location(postings_delta))
    txn.append(
        TERMS_TABLE, search.with_term_location(search.count_terms(postings_delta, sign))
    )
    field_counts = txn.read(FIELDS_TABLE).unionByName(
        search.count_fields(postings_delta, sign)
    )
    txn.replace(FIELDS_TABLE, search.merge_field_counts(field_counts))


def load_index(store: SnapshotStore, queries: DataFrame | None = None) -> SearchIndex:
    """Load the latest committed index, pruned to the buckets needed by ``queries`` if given."""
    snapshot = store.snapshot()
    bucket_filter = (
        F.lit(True) if queries is None else search.term_bucket_filter(queries)
    )
    return SearchIndex(
        postings=snapshot.current(POSTINGS_TABLE)
        .filter(bucket_filter)
        .drop("sign", "bucket", "shelf"),
        terms=snapshot.current(TERMS_TABLE)
        .filter(bucket_filter)
        .drop("bucket", "shelf"),
        fields=snapshot.read(FIELDS_TABLE),
        documents=snapshot.read(DOCUMENTS_TABLE.name),
        updated=not snapshot.is_combined(DOCUMENTS_TABLE),
    )


def search_and_log(
    store: SnapshotStore,
    queries: DataFrame | str,
    request_topic: Topic,
    denylist: DataFrame | None = None,
) -> DataFrame:
    """Run one query or a DataFrame of queries, log an event for each, and return the result pages.

    Pass a ``denylist`` to exclude products that were banned after being indexed.
    """
    if isinstance(queries, str):
        queries = store.spark.range(1, 2, numPartitions=1).select(
            F.col("id").alias("query_id"), F.lit(queries).alias("query_text")
        )
    index = load_index(store, queries)
    if denylist is not None:
        index = index.hiding(denylist)
    pages = materialize(
        search.build_result_pages(queries, top_search.get_top_documents(index, queries))
    )
    events = pages.filter(F.col("rank") <= 1).select(
        F.lit(SEARCH).alias("request_type"),
        "query_text",
        "results_count",
        F.current_timestamp().alias("event_time"),
    )
    request_topic.publish(encode(events, events.columns))
    return pages


def _write_index(txn: Transaction, products: DataFrame) -> None:
    documents = txn.start(DOCUMENTS_TABLE, products)
    postings = txn.start(
        POSTINGS_TABLE, search.with_term_location(_build_signed_postings(documents, 1))
    )
    txn.start(TERMS_TABLE, search.with_term_location(search.count_terms(postings)))
    txn.replace(FIELDS_TABLE, search.count_fields(postings))


def _build_signed_postings(products: DataFrame, sign: int) -> DataFrame:
    return search.build_postings(products).withColumn("sign", F.lit(sign).cast("long"))
