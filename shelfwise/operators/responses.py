"""Explode, enrich and match recommendation responses to requests.

``responses`` is the output of ``messages.decode_responses``. ``requests`` must have ``user_id``
and ``msg_time`` columns; any other columns are passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ids import parse_numeric_id
from shelfwise.functions.money import format_listing
from shelfwise.operators.ranking import first_per_key, last_per_key
from shelfwise.operators.skew import skewed_join
from shelfwise.operators.time_joins import join_asof_forward
from shelfwise.schemas import MESSAGE_ORDER, RESPONSE_ENTRY
from shelfwise.sources.scratch import materialize

# Client timeout for a recommendation response.
DEADLINE_SECONDS = 10


def explode_recommendations(responses: DataFrame) -> DataFrame:
    """Explode ``products`` into rows with a 1-based ``rank``. An empty list yields rank 0."""
    other_cols = [name for name in responses.columns if name != "products"]
    exploded = responses.select(
        *other_cols, F.posexplode_outer("products").alias("position", "entry")
    )
    return exploded.select(
        *other_cols, F.zeroifnull(F.col("position") + 1).alias("rank"), "entry.*"
    )


def build_responses(entries: DataFrame, include: Column | None = None) -> DataFrame:
    """Aggregate ranked entries into one response per user. Expects a single list per user.

    Entries that fail ``include`` are dropped. A user with no remaining entries gets an empty list.
    """
    ranked_entry = F.struct(
        "rank", F.struct(*RESPONSE_ENTRY.fieldNames()).alias("entry")
    )
    included_entry = ranked_entry if include is None else F.when(include, ranked_entry)
    products = F.sort_array(F.collect_list(included_entry))["entry"]
    return entries.groupBy("user_id").agg(products.alias("products"))


def get_first_responses(responses: DataFrame) -> DataFrame:
    """Return each user's first response, as seen by a client reading from the earliest offset."""
    earliest = first_per_key(
        responses.dropna(subset="user_id"), ["user_id"], MESSAGE_ORDER
    )
    return earliest.select(
        "user_id", F.col("msg_time").alias("response_time"), "products"
    )


def last_lists(responses: DataFrame) -> DataFrame:
    """Return the latest recommendation list for each user."""
    latest = last_per_key(
        responses.dropna(subset="user_id"), ["user_id"], MESSAGE_ORDER
    )
    return latest.select("user_id", "products")


def join_first_response(users: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join ``users`` to their first response. ``products`` is empty if there is none."""
    user_responses = skewed_join(
        responses, users.select("user_id").distinct(), "user_id", "left_semi"
    )
    joined = skewed_join(users, get_first_responses(user_responses), "user_id", "left")
    return joined.withColumn("products", F.coalesce("products", F.array()))


def answer_requests(
    requests: DataFrame, responses: DataFrame, deadline_seconds: int = DEADLINE_SECONDS
) -> DataFrame:
    """Build each request's listing from its user's first response, if it met the deadline.

    Adds ``answered``, ``rank``, ``product_id`` and ``line``. Requests without results get rank 0.
    """
    deadline = F.col("msg_time") + F.make_dt_interval(secs=F.lit(deadline_seconds))
    is_answered = F.coalesce(F.col("response_time") < deadline, F.lit(False))
    joined = join_first_response(requests, responses).select(
        *requests.columns,
        is_answered.alias("answered"),
        F.when(is_answered, F.col("products")).alias("products"),
    )
    line = format_listing(F.col("name"), F.col("price"))
    return explode_recommendations(joined).select(
        *requests.columns, "answered", "rank", "product_id", line.alias("line")
    )


def get_response_sizes(responses: DataFrame) -> DataFrame:
    """Return the number of ``entries`` in each response with a non-null ``user_id``."""
    return responses.dropna(subset="user_id").select(
        "user_id", *MESSAGE_ORDER, F.size("products").alias("entries")
    )


def match_fresh_responses(
    requests: DataFrame,
    response_sizes: DataFrame,
    deadline_seconds: int = DEADLINE_SECONDS,
    lookback_seconds: int = 0,
) -> DataFrame:
    """Match each request to its user's first response between the request time and the deadline.

    ``response_sizes`` is the output of ``get_response_sizes``. Responses sent up to
    ``lookback_seconds`` before a request also count as fresh. Adds ``status`` (``answered`` or
    ``timeout``), ``response_time`` and ``entries``.
    """
    fresh_from = F.col("msg_time") - F.make_dt_interval(secs=F.lit(lookback_seconds))
    matched = join_asof_forward(
        requests.withColumn("fresh_from", fresh_from),
        response_sizes,
        key="user_id",
        time="fresh_from",
        order=MESSAGE_ORDER,
        name="response",
        within_seconds=lookback_seconds + deadline_seconds,
    )
    return matched.select(
        *requests.columns,
        F.when(F.col("response").isNull(), "timeout")
        .otherwise("answered")
        .alias("status"),
        F.col("response.msg_time").alias("response_time"),
        "response.entries",
    )


def deduplicate_by_numeric_id(products: DataFrame) -> DataFrame:
    """Deduplicate current product versions by ``product_no``, the numeric id used by the model.

    When several ids parse to the same number, such as ``7`` and ``007``, keep the latest version.
    """
    return last_per_key(_with_numeric_id(products), ["product_no"], MESSAGE_ORDER).drop(
        *MESSAGE_ORDER
    )


def find_id_collisions(products: DataFrame) -> DataFrame:
    """Return the product ids that collide on the model's numeric id, with their ``product_no``."""
    id_mapping = materialize(
        _with_numeric_id(products).select("product_no", "product_id")
    )
    duplicate_ids = id_mapping.groupBy("product_no").count().filter(F.col("count") > 1)
    return id_mapping.join(duplicate_ids, "product_no", "left_semi")


def enrich_with_products(recommendations: DataFrame, products: DataFrame) -> DataFrame:
    """Add product names and prices, drop unmatched entries and rerank. Expects one list per user."""
    entries = explode_recommendations(recommendations).select(
        "user_id",
        F.col("rank").alias("source_rank"),
        parse_numeric_id("product_id").alias("product_no"),
        "rating",
    )
    rank_window = Window.partitionBy("user_id").orderBy("source_rank")
    return skewed_join(
        entries, deduplicate_by_numeric_id(products), "product_no"
    ).select(
        "user_id",
        F.row_number().over(rank_window).alias("rank"),
        "source_rank",
        *RESPONSE_ENTRY.fieldNames(),
    )


def _with_numeric_id(products: DataFrame) -> DataFrame:
    return products.withColumn("product_no", parse_numeric_id("product_id")).dropna(
        subset="product_no"
    )
