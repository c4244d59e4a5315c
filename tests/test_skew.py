"""Lookup joins split skewed partitions when the lookup table is too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import activity, denylist, responses
from shelfwise.operators.catalog import get_latest_entries
from shelfwise.operators.messages import decode_responses
from tests.builders import at, messages, response
from tests.comparison import get_physical_plan

# Disable auto-broadcast and lower the AQE thresholds so a few thousand rows trigger skew handling.
SKEW_TEST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def log(spark):
    """Return view events, half of them for one product, in a session using SKEW_TEST_CONF."""
    session = spark.newSession()
    for key, value in SKEW_TEST_CONF.items():
        session.conf.set(key, value)
    return session.range(20_000, numPartitions=8).select(
        F.col("id").alias("entry_no"),
        F.expr("if(id % 2 = 0, 'hot', string(id % 500))").alias("product_id"),
        F.md5(F.col("id").cast("string")).alias("user_id"),
        F.lit("view").alias("request_type"),
        F.lit(at(0)).alias("event_time"),
    )


def assert_hot_partition_is_split(result_df) -> None:
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "screen", [denylist.allowed, denylist.rejected, denylist.with_ban_flag]
)
def test_denylist_join_splits_skewed_partition(log, screen):
    assert_hot_partition_is_split(
        screen(log, denylist.banned_ids(log.filter("entry_no < 50")))
    )


def test_category_join_splits_skewed_partition(log):
    products_df = get_latest_entries(
        log.withColumn("category", F.lit("toys")), ["category"]
    )
    assert_hot_partition_is_split(activity.category_audience(log, products_df))


def test_first_response_join_splits_skewed_partition(log):
    requests_df = log.select(
        F.col("product_id").alias("user_id"), F.col("user_id").alias("request")
    )
    responses_df = decode_responses(
        messages(log.sparkSession, [(0, response("hot", "1"))])
    )
    assert_hot_partition_is_split(
        responses.join_first_response(requests_df, responses_df)
    )
