"""Match the request stream against the response stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.times import DAY, period_index
from shelfwise.operators.messages import decode_responses, decode_requests_of_type
from shelfwise.operators.ranking import last_per_key
from shelfwise.operators.responses import (
    DEADLINE_SECONDS,
    get_response_sizes,
    match_fresh_responses,
)
from shelfwise.operators.skew import skewed_join
from shelfwise.schemas import MESSAGE_ID, MESSAGE_ORDER, RECOMMENDATION_REQUEST
from shelfwise.sources.scratch import materialize
from shelfwise.sources.snapshots import (
    Transaction,
    MergeOnReadTable,
    SnapshotStore,
    get_distinct_periods,
)
from shelfwise.sources.topics import Topic
from shelfwise.streaming.batches import StreamRun, update_store

OUTCOMES = MergeOnReadTable(
    "outcomes", lambda df: last_per_key(df, MESSAGE_ID, ["version"])
)
RESPONSES = MergeOnReadTable("responses")


def start_response_matching(
    request_topic: Topic,
    response_topic: Topic,
    store: SnapshotStore,
    config: StreamRun,
    deadline_seconds: int = DEADLINE_SECONDS,
    period_seconds: int = DAY,
) -> StreamingQuery:
    """Track whether each recommendation request was answered or timed out in ``outcomes``.

    A stream-stream join would delay the latest requests and drop late messages. Instead, each
    request is evaluated on arrival and re-evaluated if a response for its user arrives later.
    Outcomes are appended with the store's ``version``; read them with ``Snapshot.current``.
    """
    if deadline_seconds > period_seconds:
        raise ValueError("a period must be at least as long as the deadline")
    period = period_index("msg_time", period_seconds)
    earliest_request_time = F.col("msg_time") - F.make_dt_interval(
        secs=F.lit(deadline_seconds)
    )
    request_periods = F.explode(
        F.sequence(period_index(earliest_request_time, period_seconds), period)
    )

    def update_outcomes(txn: Transaction, messages: DataFrame) -> None:
        new_requests = decode_requests_of_type(
            messages.filter("is_request"), RECOMMENDATION_REQUEST, ["user_id"]
        )
        requests = materialize(new_requests.select(*MESSAGE_ORDER, "user_id"))
        new_responses = decode_responses(messages.filter("not is_request"), ["rating"])
        response_sizes = materialize(get_response_sizes(new_responses))
        txn.append(RESPONSES, response_sizes, period)
        if OUTCOMES.name in txn:
            previous_outcomes = _filter_to_batch_users(
                txn.read(
                    OUTCOMES.name, get_distinct_periods(response_sizes, request_periods)
                ),
                response_sizes,
            )
            requests = materialize(
                requests.union(previous_outcomes.select(*requests.columns).distinct())
            )

        response_periods = {
            index + offset
            for index in get_distinct_periods(requests, period)
            for offset in (0, 1)
        }
        candidate_responses = materialize(
            _filter_to_batch_users(txn.read(RESPONSES.name, response_periods), requests)
        )
        outcomes = match_fresh_responses(
            requests, candidate_responses, deadline_seconds
        )
        txn.append(OUTCOMES, outcomes.withColumn("version", F.lit(txn.version)), period)

    request_stream = request_topic.stream().withColumn("is_request", F.lit(True))
    combined_stream = request_stream.unionByName(
        response_topic.stream().withColumn("is_request", F.lit(False))
    )
    return update_store(
        combined_stream,
        config,
        store,
        update_outcomes,
        deadline_seconds=deadline_seconds,
        period_seconds=period_seconds,
    )


def _filter_to_batch_users(df: DataFrame, batch_df: DataFrame) -> DataFrame:
    return skewed_join(
        df, batch_df.select("user_id").distinct(), "user_id", "left_semi"
    )
