"""End-to-end application: moderation feeds the archive while recommendations run concurrently."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.jobs.archive import Archive
from shelfwise.jobs.denylist import load_denylist
from shelfwise.jobs.recommender import publish_lists
from shelfwise.operators import als
from shelfwise.sources.snapshots import SnapshotStore
from shelfwise.sources.topics import (
    CLIENT_REQUESTS,
    FILTERED_PRODUCTS,
    PRODUCTS,
    Topic,
    open_topic,
)
from shelfwise.streaming.batches import StreamRun
from shelfwise.streaming.catalog import (
    start_archive,
    start_catalog_upsert,
    read_current_catalog,
)
from shelfwise.streaming.moderation import ModerationLog, start_moderation
from shelfwise.streaming.recommendations import start_recommendations

_POLL_SECONDS = 1


class ShopApplication:
    """Runs the moderation, archive and recommendation queries, writing results under ``folder``.

    If a ``responses`` topic is given, each new set of recommendations is also published to it. A
    fourth query then maintains the current product catalog, which supplies names and prices.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        denylist_path: str,
        products: Topic,
        filtered: Topic,
        requests: Topic,
        responses: Topic | None = None,
    ):
        self._spark = spark
        self._denylist_path = denylist_path
        self._products = products
        self._filtered = filtered
        self._requests = requests
        self._responses = responses
        self.moderation = ModerationLog(spark, f"{folder}/moderation")
        self.archive = Archive(spark, f"{folder}/archive")
        self.catalog = SnapshotStore(spark, f"{folder}/catalog")
        self.recommendations = SnapshotStore(spark, f"{folder}/recommendations")

    @classmethod
    def connect(
        cls,
        spark: SparkSession,
        folder: str,
        denylist_path: str,
        options: Mapping[str, str],
        topic_names: Sequence[str] = (PRODUCTS, FILTERED_PRODUCTS, CLIENT_REQUESTS),
    ) -> ShopApplication:
        """Create the application, opening each named topic with the same connection options."""
        topics = (open_topic(spark, name, options) for name in topic_names)
        return cls(spark, folder, denylist_path, *topics)

    def run(
        self, config: StreamRun, param_grid: Sequence[als.AlsSettings] = als.PARAM_GRID
    ) -> None:
        """Run until all queries terminate. If one fails, stop the others and raise its error."""
        with ExitStack() as stack:

            def register_query(query: StreamingQuery) -> StreamingQuery:
                stack.callback(query.stop)
                return query

            def start_catalog_query(base_config: StreamRun) -> StreamingQuery:
                args = (
                    self._products,
                    self.catalog,
                    self._denylist_path,
                    base_config.below("catalog"),
                )
                return register_query(start_catalog_upsert(*args))

            catalog_queries = []
            if self._responses is not None:
                # Backfill the catalog first so the initial recommendations can be joined to it.
                _await_termination(
                    [start_catalog_query(replace(config, interval=None))]
                )
                catalog_queries = (
                    [start_catalog_query(config)] if config.interval else []
                )
            recommendation_query = register_query(
                start_recommendations(
                    self._requests,
                    self.recommendations,
                    config.below("recommendations"),
                    param_grid,
                    send=self._send_lists,
                )
            )
            moderation_query = register_query(
                start_moderation(
                    self._products,
                    self._filtered,
                    self.moderation,
                    self._denylist_path,
                    config.below("moderation"),
                )
            )
            if config.interval is None:
                # With availableNow, the archive query only sees messages forwarded before it starts.
                _await_termination([moderation_query], watching=[recommendation_query])
            archive_query = register_query(
                start_archive(self._filtered, self.archive, config.below("archive"))
            )
            _await_termination(
                [
                    moderation_query,
                    archive_query,
                    recommendation_query,
                    *catalog_queries,
                ]
            )

    def _send_lists(self, recommendations: DataFrame) -> None:
        if self._responses is not None and self.catalog.exists():
            denylist = load_denylist(self._spark, self._denylist_path)
            publish_lists(
                recommendations,
                read_current_catalog(self.catalog),
                denylist,
                self._responses,
            )


def _await_termination(
    queries: Sequence[StreamingQuery], watching: Sequence[StreamingQuery] = ()
) -> None:
    """Block until ``queries`` terminate. Fail fast on an error in ``queries`` or ``watching``."""
    while True:
        active_queries = [query for query in queries if query.isActive]
        for query in (*queries, *watching):
            if error := query.exception():
                raise error
        if not active_queries:
            return
        active_queries[0].awaitTermination(_POLL_SECONDS)
