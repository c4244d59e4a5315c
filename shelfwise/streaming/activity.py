"""Streaming jobs for client events: the typed event log, trending products and sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType
from pyspark.sql.streaming import StreamingQuery

from shelfwise import schemas
from shelfwise.functions.times import DAY, period_index, utc_date
from shelfwise.jobs.denylist import load_denylist
from shelfwise.operators import activity, changes, sessions
from shelfwise.operators.denylist import allowed
from shelfwise.operators.messages import decode_requests
from shelfwise.sources.scratch import materialize
from shelfwise.sources.snapshots import (
    Transaction,
    MergeOnReadTable,
    SnapshotStore,
    get_distinct_periods,
)
from shelfwise.sources.topics import Topic
from shelfwise.streaming.batches import StreamRun, update_store

TRENDING = "trending"
HOURLY_VIEWS = MergeOnReadTable("hourly_views", lambda df: changes.net(df, "views"))
VISITS = MergeOnReadTable("visits", lambda df: changes.net(df, "views"))
SESSIONS = MergeOnReadTable("sessions", lambda df: changes.net(df, "views", "products"))


class RequestLog:
    """A typed log of client events, with a quarantine for malformed messages.

    Both are partitions of one Parquet sink, so each batch is committed to them atomically.
    """

    _LAYOUT = schemas.build_struct(status=StringType(), log_date=DateType())
    _SCHEMA = StructType([*schemas.MESSAGE, *schemas.REQUEST, *_LAYOUT])

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def start(self, topic: Topic, config: StreamRun) -> StreamingQuery:
        """Start a query that appends each message in ``topic`` to the log or the quarantine."""
        is_well_formed = F.col("well_formed")
        log_df = decode_requests(topic.stream()).withColumns(
            {
                "payload": F.when(~is_well_formed, F.col("payload")),
                "status": F.when(is_well_formed, "logged").otherwise("quarantined"),
                "log_date": utc_date("msg_time"),
            }
        )
        writer = config.writer(log_df.select(*self._SCHEMA.fieldNames())).format(
            "parquet"
        )
        return writer.partitionBy(*self._LAYOUT.fieldNames()).start(self._folder)

    def events(self) -> DataFrame:
        """Return the logged events with the columns required by the request log reports."""
        return self._read("logged").select(
            *schemas.MESSAGE_ID,
            F.col("msg_time").alias("logged_at"),
            *schemas.REQUEST_FIELDS,
            "log_date",
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed messages with their original payload and metadata."""
        return self._read("quarantined").select(*schemas.MESSAGE.fieldNames())

    def _read(self, status: str) -> DataFrame:
        log_df = self._spark.read.schema(self._SCHEMA).parquet(self._folder)
        return log_df.filter(F.col("status") == status)


def start_trending(
    topic: Topic,
    store: SnapshotStore,
    denylist_path: str,
    config: StreamRun,
    period_seconds: int = DAY,
) -> StreamingQuery:
    """Maintain each hour's most viewed allowed products in ``trending``, including late views.

    The query is stateless: each batch appends its counts to a stored table. Counts only increase,
    so only an hour's previous top products and the products in the batch need to be re-ranked.
    """
    period = period_index("hour_start", period_seconds)

    def update_trending(txn: Transaction, messages: DataFrame) -> None:
        batch_counts = total_counts = materialize(
            activity.hourly_views(activity.decode_views(messages))
        )
        if HOURLY_VIEWS.name in txn:
            stored_counts = txn.read(
                HOURLY_VIEWS.name, get_distinct_periods(batch_counts, period)
            )
            previous_counts = stored_counts.join(
                batch_counts, ["hour_start", "product_id"], "left_semi"
            )
            total_counts = HOURLY_VIEWS.combine(
                batch_counts.unionByName(previous_counts)
            )
        txn.append(HOURLY_VIEWS, batch_counts, period)
        denylist = load_denylist(messages.sparkSession, denylist_path)
        candidates = activity.trending(allowed(total_counts, denylist))
        txn.merge(TRENDING, candidates, period, activity.trending)

    return update_store(
        topic.stream(), config, store, update_trending, period_seconds=period_seconds
    )


def start_sessions(
    topic: Topic,
    store: SnapshotStore,
    config: StreamRun,
    gap_seconds: int = sessions.GAP_SECONDS,
    period_seconds: int = DAY,
) -> StreamingQuery:
    """Maintain each user's browsing ``sessions``, merging sessions connected by a late view.

    Sessions are partitioned by end time. Each batch recomputes only the sessions its views could
    extend and appends the delta. Read the table with ``Snapshot.current``.
    """
    period = period_index("session_end", period_seconds)
    earliest_end = F.min("session_start") - F.make_dt_interval(secs=F.lit(gap_seconds))

    def read_mergeable_visits(txn: Transaction, new_visits: DataFrame) -> DataFrame:
        if VISITS.name not in txn or new_visits.isEmpty():
            return new_visits.limit(0)
        min_period = new_visits.agg(period_index(earliest_end, period_seconds)).first()[
            0
        ]
        candidates = txn.read(
            VISITS.name, (n for n in txn.periods(VISITS.name) if n >= min_period)
        )
        return materialize(
            VISITS.combine(
                sessions.find_mergeable_sessions(candidates, new_visits, gap_seconds)
            )
        )

    def update_sessions(txn: Transaction, messages: DataFrame) -> None:
        new_visits = materialize(
            sessions.build_unmerged_visits(activity.decode_views(messages), gap_seconds)
        )
        existing_visits = read_mergeable_visits(txn, new_visits)
        merged_visits = materialize(
            sessions.merge_visits(new_visits.unionByName(existing_visits), gap_seconds)
        )
        txn.append(
            VISITS,
            changes.compute_delta(merged_visits, existing_visits, "views"),
            period,
        )
        summaries = map(sessions.summarize_sessions, (merged_visits, existing_visits))
        txn.append(
            SESSIONS, changes.compute_delta(*summaries, "views", "products"), period
        )

    return update_store(
        topic.stream(),
        config,
        store,
        update_sessions,
        gap_seconds=gap_seconds,
        period_seconds=period_seconds,
    )
