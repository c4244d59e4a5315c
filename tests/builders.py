"""Builders for small test DataFrames. All products, users and messages are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise import schemas

START = datetime(2025, 3, 3, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``, which is midnight UTC."""
    return START + timedelta(seconds=seconds)


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted columns are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def raw(
    spark: SparkSession, table_name: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the named raw table."""
    return table(spark, schemas.TABLES[table_name], rows)


def ids(spark: SparkSession, *product_ids: str | None) -> DataFrame:
    return table(spark, schemas.DENYLIST, [(product_id,) for product_id in product_ids])


def messages(
    spark: SparkSession, events: Iterable[tuple[float, object]], first_offset: int = 0
) -> DataFrame:
    """Create one message per ``(seconds, payload)`` pair, in order. Dicts are encoded as JSON."""
    rows = (
        (None, _encode_payload(payload), "test", 0, offset, at(seconds))
        for offset, (seconds, payload) in enumerate(events, first_offset)
    )
    return table(spark, schemas.MESSAGE, rows)


def product(
    product_id: str | None, amount: float | None = 10.0, available=5, **fields
) -> dict:
    """Build a product payload with a name, price and stock."""
    return {
        "product_id": product_id,
        "name": f"Item {product_id}",
        "price": {"amount": amount, "currency": "RUB"},
        "stock": {"available": available, "reserved": 1},
        **fields,
    }


def view(user_id: object, product_id: object, **fields) -> dict:
    return {"type": "view", "user_id": user_id, "product_id": product_id, **fields}


def make_recommendation_request(user_id: str | None) -> dict:
    return {"type": "recommendation_request", "user_id": user_id}


def response(user_id: str | None, *product_ids: str) -> dict:
    return {
        "user_id": user_id,
        "products": [product(product_id, rating=0.5) for product_id in product_ids],
    }


def make_views_df(spark: SparkSession, pairs: Iterable[tuple[int, int]]) -> DataFrame:
    """Create recommender training data from ``(user_id, product_id)`` pairs."""
    rows = [(user_id, product_id, 1.0) for user_id, product_id in pairs]
    return table(spark, "user_id int, product_id int, rating double", rows)


def _encode_payload(payload: object) -> bytes | None:
    if isinstance(payload, Mapping):
        payload = json.dumps(payload)
    return payload.encode() if isinstance(payload, str) else payload
