"""Serve recommendation requests from a stored model as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType
from pyspark.sql.streaming import StreamingQuery

from shelfwise import schemas
from shelfwise.functions.ids import parse_numeric_id
from shelfwise.operators.denylist import allowed
from shelfwise.operators.factors import FactorModel
from shelfwise.operators.messages import encode, decode_requests_of_type
from shelfwise.operators.ranking import last_per_key
from shelfwise.operators.recommendations import LIST_LENGTH
from shelfwise.operators.responses import build_responses
from shelfwise.operators.retrieval import ProductCells
from shelfwise.operators.skew import skewed_join
from shelfwise.sources.scratch import materialize
from shelfwise.sources.topics import Topic
from shelfwise.streaming.batches import BatchIdentity, StreamRun, for_each_batch

# ``request`` identifies the originating request; ``known`` flags whether the user is in the model.
RESPONSE_SCHEMA = schemas.build_struct(
    user_id=StringType(),
    products=ArrayType(schemas.RESPONSE_ENTRY),
    known=BooleanType(),
    request=schemas.select_fields(schemas.MESSAGE, schemas.MESSAGE_ID),
)


def start_recommendation_serving(
    request_topic: Topic,
    response_topic: Topic,
    model: FactorModel,
    catalog: DataFrame,
    denylist: DataFrame,
    config: StreamRun,
    top_k: int = LIST_LENGTH,
) -> StreamingQuery:
    """Publish one product list per request, with names and prices. Unknown users get an empty list.

    The allowed ``catalog`` entries are indexed once, so each batch only has to score its own users.
    Restart the query to pick up a new model, catalog or denylist.
    """
    response_topic.create()
    allowed_entries = allowed(
        catalog.select("entry_no", "product_id", "name", "price"), denylist
    )
    latest_entries = last_per_key(
        allowed_entries.withColumn("id", parse_numeric_id("product_id")),
        ["id"],
        ["entry_no"],
    )
    candidates = materialize(latest_entries.join(model.products, "id"))
    product_index = ProductCells(candidates.select("id", "features"))

    def serve_batch(messages: DataFrame, batch_id: BatchIdentity) -> None:
        decoded = decode_requests_of_type(
            messages, schemas.RECOMMENDATION_REQUEST, ["user_id"]
        )
        request_id = F.struct(*schemas.MESSAGE_ID).alias("request")
        with_numeric_id = decoded.select(
            request_id, "user_id", parse_numeric_id("user_id").alias("id")
        )
        requests = materialize(with_numeric_id.dropna(subset="user_id"))
        if requests.isEmpty():
            return
        user_factors = materialize(model.users.join(requests, "id", "left_semi"))
        top_products = product_index.best(user_factors, top_k).toDF(
            "user_id", "rank", "id", "rating"
        )
        recommendations = build_responses(
            skewed_join(top_products, candidates, "id")
        ).toDF("id", "products")
        responses = skewed_join(
            requests, user_factors.join(recommendations, "id", "left"), "id", "left"
        ).withColumns(
            {
                "products": F.coalesce("products", F.array()),
                "known": F.isnotnull("features"),
            }
        )
        response_topic.publish(
            encode(responses, RESPONSE_SCHEMA.fieldNames(), key="user_id"),
            str(batch_id),
        )

    return for_each_batch(request_topic.stream(), config, serve_batch)
