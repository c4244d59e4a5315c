"""Central definitions of all record and table schemas. Narrower records are projections."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampType()
_STRING_MAP = MapType(_STRING, _STRING)


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Select the named fields from ``schema`` in the given order, ignoring duplicate names."""
    return StructType([schema[name] for name in dict.fromkeys(names)])


PRICE = build_struct(amount=_DOUBLE, currency=_STRING)

PRODUCT = build_struct(
    product_id=_STRING,
    name=_STRING,
    description=_STRING,
    price=PRICE,
    category=_STRING,
    brand=_STRING,
    stock=build_struct(available=_INT, reserved=_INT),
    sku=_STRING,
    tags=ArrayType(_STRING),
    images=ArrayType(build_struct(url=_STRING, alt=_STRING)),
    specifications=_STRING_MAP,
    created_at=_TIMESTAMP,
    updated_at=_TIMESTAMP,
    index_name=_STRING,
    store_id=_STRING,
)
PRODUCT_FIELDS = tuple(PRODUCT.fieldNames())

_CORE_FIELDS = (
    "product_id",
    "name",
    "description",
    "price",
    "category",
    "brand",
    "stock",
)
MODERATION_FIELDS = (*_CORE_FIELDS, "sku", "tags", "specifications")
ARCHIVE_FIELDS = (*_CORE_FIELDS, "tags", "created_at")

REQUEST = build_struct(
    request_type=_STRING,
    query_text=_STRING,
    user_id=_STRING,
    product_id=_STRING,
    event_time=_TIMESTAMP,
    results_count=_INT,
)
REQUEST_FIELDS = tuple(REQUEST.fieldNames())

# ``request_type`` values handled by the jobs.
VIEW = "view"
SEARCH = "search"
RECOMMENDATION_REQUEST = "recommendation_request"

RESPONSE_ENTRY = build_struct(
    product_id=_STRING, name=_STRING, price=PRICE, rating=_DOUBLE
)

DENYLIST = build_struct(product_id=_STRING)
DENYLIST_FILE = build_struct(banned_ids=ArrayType(_STRING))

# Maps column names to JSON keys where the two differ.
JSON_KEYS = {
    "index_name": "index",
    "request_type": "type",
    "query_text": "query",
    "event_time": "timestamp",
}

MESSAGE = build_struct(
    msg_key=BinaryType(),
    payload=BinaryType(),
    topic=_STRING,
    msg_partition=_INT,
    msg_offset=_BIGINT,
    msg_time=_TIMESTAMP,
)
MESSAGE_ID = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_time", *MESSAGE_ID)

METRIC_SAMPLE = build_struct(
    metric=_STRING, labels=_STRING_MAP, ts=_TIMESTAMP, sample_value=_DOUBLE
)

TABLES = {
    "catalog_products": StructType([StructField("entry_no", _BIGINT), *PRODUCT]),
    "product_adjustments": build_struct(
        adjustment_id=_BIGINT,
        adjusted_at=_TIMESTAMP,
        product_id=_STRING,
        price_factor=DecimalType(9, 4),
        new_available=_INT,
    ),
    "product_messages": MESSAGE,
    "request_messages": MESSAGE,
    "response_messages": MESSAGE,
    "banned_products": DENYLIST,
    "denylist_edits": build_struct(
        edit_id=_BIGINT, edited_at=_TIMESTAMP, command=_STRING, product_id=_STRING
    ),
    "denylist_files": build_struct(
        file_id=_BIGINT, saved_at=_TIMESTAMP, file_text=_STRING
    ),
    "request_log": StructType([StructField("logged_at", _TIMESTAMP), *REQUEST]),
    "search_queries": build_struct(query_id=_BIGINT, query_text=_STRING),
    "metric_samples": METRIC_SAMPLE,
    "broker_readings": build_struct(
        raw_name=_STRING, labels=_STRING_MAP, ts=_TIMESTAMP, sample_value=_DOUBLE
    ),
}
