"""Read and compact the merge-on-read tables written by streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.jobs.search import DOCUMENTS_TABLE, POSTINGS_TABLE, TERMS_TABLE
from shelfwise.sources.snapshots import SnapshotStore
from shelfwise.streaming.activity import HOURLY_VIEWS, SESSIONS, VISITS
from shelfwise.streaming.catalog import CURRENT_PRODUCTS
from shelfwise.streaming.recommendations import HISTORY
from shelfwise.streaming.responses import OUTCOMES, RESPONSES

MERGE_ON_READ_TABLES = (
    CURRENT_PRODUCTS,
    DOCUMENTS_TABLE,
    POSTINGS_TABLE,
    TERMS_TABLE,
    HISTORY,
    HOURLY_VIEWS,
    VISITS,
    SESSIONS,
    RESPONSES,
    OUTCOMES,
)
SMALL_SIZE_THRESHOLD_MB = 1024


def read_table(store: SnapshotStore, name: str) -> DataFrame:
    """Return the current rows of a stored table, applying merge-on-read where needed."""
    tables_by_name = {table.name: table for table in MERGE_ON_READ_TABLES}
    return (
        store.snapshot().current(tables_by_name[name])
        if name in tables_by_name
        else store.read(name)
    )


def compact(store: SnapshotStore, threshold_mb: int = SMALL_SIZE_THRESHOLD_MB) -> None:
    """Compact small directories in merge-on-read tables. Run while the store's query is stopped."""
    with store.change() as txn:
        for table in MERGE_ON_READ_TABLES:
            txn.compact(table, threshold_mb << 20)
