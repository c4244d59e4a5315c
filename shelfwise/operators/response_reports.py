"""Daily latency, quality and freshness reports for served recommendations.

``responses`` are rows of ``messages.decode_responses``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ids import parse_numeric_id
from shelfwise.functions.times import utc_date
from shelfwise.operators.denylist import with_ban_flag_at_message_time
from shelfwise.operators.responses import explode_recommendations
from shelfwise.operators.time_joins import join_asof_backward
from shelfwise.schemas import MESSAGE_ORDER
from shelfwise.sources.scratch import materialize


def daily_latency(outcomes: DataFrame) -> DataFrame:
    """Compute daily request and response counts and latency from ``match_fresh_responses`` output.

    Exact percentiles are computed from a histogram to avoid sorting requests. The response
    deadline bounds the histogram's size.
    """
    latency_ms = (F.unix_micros("response_time") - F.unix_micros("msg_time")) / 1000
    histogram = outcomes.groupBy(
        utc_date("msg_time").alias("request_date"), latency_ms.alias("ms")
    ).agg(F.count("*").alias("requests"), F.count("response_time").alias("answered"))
    day_window = Window.partitionBy("request_date")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("answered").over(day_window.orderBy("ms")),
            "total": F.sum("answered").over(day_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("ms"))
        )

    return cumulative.groupBy("request_date").agg(
        F.sum("requests").alias("requests"),
        F.sum("answered").alias("answered"),
        F.try_divide(F.sum(F.col("ms") * F.col("answered")), F.sum("answered")).alias(
            "mean_ms"
        ),
        percentile(50).alias("p50_ms"),
        percentile(95).alias("p95_ms"),
    )


def daily_rating_error(responses: DataFrame, interactions: DataFrame) -> DataFrame:
    """Compute the daily RMSE of published ratings over observed user-product pairs."""
    predictions = explode_recommendations(responses).select(
        utc_date("msg_time").alias("publish_date"),
        parse_numeric_id("user_id").alias("user_id"),
        parse_numeric_id("product_id").alias("product_id"),
        F.pow(1.0 - F.col("rating"), 2).alias("error"),
    )
    join_keys = ["user_id", "product_id"]
    per_pair = (
        predictions.dropna()
        .groupBy("publish_date", *join_keys)
        .agg(F.count("*").alias("predictions"), F.sum("error").alias("error"))
    )
    observed = interactions.select(*join_keys, F.lit(True).alias("viewed")).distinct()
    scored_count = F.sum(F.when(F.col("viewed"), F.col("predictions")))
    return (
        per_pair.join(observed, join_keys, "left")
        .groupBy("publish_date")
        .agg(
            F.sum("predictions").alias("predictions"),
            F.zeroifnull(scored_count).alias("scored"),
            F.sqrt(F.sum(F.when(F.col("viewed"), F.col("error"))) / scored_count).alias(
                "rmse"
            ),
        )
    )


def daily_hit_rate(views: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the daily hit rate of views against the user's latest prior recommendation list."""
    valid_views = materialize(
        views.select("user_id", "product_id", "msg_time").dropna()
    )
    recs = materialize(
        responses.select(
            "user_id", *MESSAGE_ORDER, F.col("products.product_id").alias("ids")
        )
    )
    views_with_recs = join_asof_backward(
        valid_views,
        recs,
        key="user_id",
        time="msg_time",
        order=MESSAGE_ORDER,
        name="list",
        strictly_before=True,
    )
    position = F.nullifzero(F.array_position("list.ids", F.col("product_id")))
    return views_with_recs.groupBy(utc_date("msg_time").alias("view_date")).agg(
        F.count("*").alias("views"),
        F.count("list").alias("covered"),
        F.count(position).alias("hits"),
        F.try_divide(F.count(position), F.count("list")).alias("hit_rate"),
        F.avg(position).alias("mean_rank"),
    )


def daily_entry_faults(
    responses: DataFrame,
    versions: DataFrame,
    denylist: DataFrame,
    denylist_edits: DataFrame,
) -> DataFrame:
    """Count, per day, the recommended products that were unavailable or mispriced when served.

    An entry may be ``banned``, not yet in the feed (``unlisted``), ``sold_out`` or shown at a
    ``stale_price``. These categories are not mutually exclusive.
    """
    entries = explode_recommendations(responses).select(
        "product_id", "msg_time", "price.*"
    )
    entries_with_id = materialize(entries.dropna(subset="product_id"))
    offers = versions.select("product_id", *MESSAGE_ORDER, "price.*", "stock.available")
    entries_with_offers = join_asof_backward(
        materialize(
            with_ban_flag_at_message_time(entries_with_id, denylist, denylist_edits)
        ),
        materialize(offers),
        key="product_id",
        time="msg_time",
        order=MESSAGE_ORDER,
        name="offer",
    )
    is_stale = F.expr("amount != offer.amount or currency != offer.currency")
    return entries_with_offers.groupBy(utc_date("msg_time").alias("publish_date")).agg(
        F.count("*").alias("entries"),
        F.count_if("banned").alias("banned"),
        F.count_if(F.col("offer").isNull()).alias("unlisted"),
        F.count_if(F.col("offer.available") <= 0).alias("sold_out"),
        F.count_if(is_stale).alias("stale_price"),
    )
