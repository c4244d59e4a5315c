"""Incremental sessionization: extend and merge browsing sessions without the original views.

Sessions are stored as *visits*: one row per user, session and product, with the session's start
and end times and the view count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.times import MICROS_PER_SECOND, MINUTE, period_index, utc_date

GAP_SECONDS = 30 * MINUTE

_SESSION_COLUMNS = ("user_id", "session_start", "session_end")


def build_unmerged_visits(
    views: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate views into partial visits for ``merge_visits``, dropping anonymous views."""
    return (
        views.dropna(subset="user_id")
        .groupBy(
            "user_id",
            "product_id",
            period_index("view_time", gap_seconds).alias("cell"),
        )
        .agg(
            F.min("view_time").alias("session_start"),
            F.max("view_time").alias("session_end"),
            F.count("*").alias("views"),
        )
        .select(*_SESSION_COLUMNS, "product_id", "views")
    )


def merge_visits(visits: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Merge each user's visits into sessions when they are at most ``gap_seconds`` apart.

    Visits that start in the same time bucket of that length always share a session. The window
    therefore processes one row per user and bucket: at most 48 a day at the default gap, however
    active the user is.
    """
    bucketed = visits.withColumn("cell", period_index("session_start", gap_seconds))
    bucket_bounds = bucketed.groupBy("user_id", "cell").agg(
        F.min("session_start").alias("start"), F.max("session_end").alias("end")
    )
    user_window = Window.partitionBy("user_id").orderBy("cell")
    previous_end = F.max("end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        F.unix_micros("start") - F.unix_micros(previous_end)
        <= gap_seconds * MICROS_PER_SECOND
    )
    new_session_start = F.when(is_same_session, None).otherwise(F.col("start"))
    session_window = Window.partitionBy("user_id", "session_start")
    session_bounds = (
        bucket_bounds.withColumn("opening", new_session_start)
        .withColumn("session_start", F.max("opening").over(user_window))
        .withColumn("session_end", F.max("end").over(session_window))
    )
    return (
        bucketed.select("user_id", "cell", "product_id", "views")
        .join(session_bounds.select("cell", *_SESSION_COLUMNS), ["user_id", "cell"])
        .groupBy(*_SESSION_COLUMNS, "product_id")
        .agg(F.sum("views").alias("views"))
    )


def find_mergeable_sessions(
    stored_sessions: DataFrame, visits: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Return stored sessions that could merge with new ``visits``. May include false positives."""
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    visit_ranges = visits.groupBy(
        F.col("user_id").alias("visitor"), utc_date("session_start")
    ).agg(
        (F.min("session_start") - gap).alias("start"),
        (F.max("session_end") + gap).alias("end"),
    )
    overlaps = F.expr(
        "user_id = visitor and session_end >= start and session_start <= end"
    )
    return stored_sessions.join(visit_ranges, overlaps, "left_semi")


def summarize_sessions(visits: DataFrame) -> DataFrame:
    """Aggregate merged visits into one row per session, with view and distinct product counts."""
    return visits.groupBy(*_SESSION_COLUMNS).agg(
        F.sum("views").alias("views"), F.count("product_id").alias("products")
    )
