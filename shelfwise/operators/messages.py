"""Decode and encode the payloads of the product, request and response topics.

Decoders support both batch and streaming DataFrames. They keep the message columns and add
``well_formed`` and the payload fields. Request only the fields you need: the parser skips the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from shelfwise import schemas
from shelfwise.operators.json_records import parse_json_objects, to_json_object


def decode_products(
    messages: DataFrame, fields: Sequence[str] = schemas.PRODUCT_FIELDS
) -> DataFrame:
    """Add ``product_id`` and the given product fields to every message."""
    return _decode(
        messages, schemas.select_fields(schemas.PRODUCT, ["product_id", *fields])
    )


def decode_product_versions(
    messages: DataFrame, fields: Sequence[str] = schemas.PRODUCT_FIELDS
) -> DataFrame:
    """Return the id, given fields and ordering columns of messages that have a ``product_id``."""
    columns = dict.fromkeys(["product_id", *fields, *schemas.MESSAGE_ORDER])
    return (
        decode_products(messages, fields)
        .filter(F.col("product_id").isNotNull())
        .select(*columns)
    )


def decode_requests(
    messages: DataFrame, fields: Sequence[str] = schemas.REQUEST_FIELDS
) -> DataFrame:
    """Add ``request_type`` and the given request fields to every message."""
    return _decode(
        messages, schemas.select_fields(schemas.REQUEST, ["request_type", *fields])
    )


def decode_requests_of_type(
    messages: DataFrame, request_type: str, fields: Sequence[str]
) -> DataFrame:
    """Decode only the requests of ``request_type``, which must be ASCII."""
    # Pre-filter because parsing is expensive. A matching payload must either contain the literal
    # type name or encode some of its characters as Unicode escapes.
    text = F.col("payload").cast("string")
    candidates = messages.filter(
        text.contains(f'"{request_type}"') | text.contains("\\u00")
    )
    return decode_requests(candidates, fields).filter(
        F.col("request_type") == request_type
    )


def decode_responses(
    messages: DataFrame,
    entry_fields: Sequence[str] = tuple(schemas.RESPONSE_ENTRY.fieldNames()),
) -> DataFrame:
    """Return the ordering columns, ``user_id`` and ``products`` of well-formed responses.

    A missing ``products`` field defaults to an empty array.
    """
    products_type = ArrayType(
        schemas.select_fields(schemas.RESPONSE_ENTRY, entry_fields)
    )
    decoded = _decode(
        messages, schemas.build_struct(user_id=StringType(), products=products_type)
    )
    return decoded.filter("well_formed").select(
        *schemas.MESSAGE_ORDER,
        "user_id",
        F.coalesce("products", F.array()).alias("products"),
    )


def encode(df: DataFrame, fields: Sequence[str], key: str | None = None) -> DataFrame:
    """Serialize each row's ``fields`` as a JSON message, keyed by the ``key`` column if given."""
    return df.select(
        (F.col(key) if key else F.lit(None)).cast("binary").alias("msg_key"),
        to_json_object(fields).cast("binary").alias("payload"),
    )


def _decode(messages: DataFrame, schema: StructType) -> DataFrame:
    return parse_json_objects(messages, F.col("payload").cast("string"), schema)
