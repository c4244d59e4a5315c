"""Schema validation for product messages."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.functions.evaluation import evaluate_once
from shelfwise.operators.json_records import STRICT_JSON_OPTIONS
from shelfwise.operators.messages import decode_products
from shelfwise.schemas import MODERATION_FIELDS, build_struct

REQUIRED_FIELDS = MODERATION_FIELDS
TYPED_FIELDS = (
    "price.amount",
    "stock.available",
    "stock.reserved",
    "tags",
    "created_at",
)

# Any JSON value can be parsed as a string, so these schemas detect a field regardless of its type.
_REQUIRED_STRING_SCHEMA = build_struct(**dict.fromkeys(REQUIRED_FIELDS, StringType()))
_TYPED_STRING_SCHEMA = (
    "price struct<amount: string>, stock struct<available: string, reserved: string>, "
    "tags string, created_at string"
)


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with all their columns, plus ``product_id`` and ``faults``.

    Each entry in ``faults`` has a ``field`` and a ``fault``: ``malformed`` for an unparseable
    payload, ``missing`` for an absent required field, or ``mistyped`` for a type mismatch.
    """
    decoded = decode_products(messages, [*REQUIRED_FIELDS, "created_at"])
    # Every validation error decodes to a null, so messages without nulls need no further checks.
    validated_fields = (*REQUIRED_FIELDS, *TYPED_FIELDS)
    candidates = decoded.filter(
        reduce(or_, (F.col(path).isNull() for path in validated_fields))
    )
    payload_text = F.when(F.col("well_formed"), F.col("payload").cast("string"))
    reparsed = candidates.withColumns(
        {
            "required": F.from_json(
                payload_text, _REQUIRED_STRING_SCHEMA, STRICT_JSON_OPTIONS
            ),
            "typed": F.from_json(
                payload_text, _TYPED_STRING_SCHEMA, STRICT_JSON_OPTIONS
            ),
        }
    )
    missing = (
        F.when(F.col(f"required.{field}").isNull(), _fault_struct(field, "missing"))
        for field in REQUIRED_FIELDS
    )
    mistyped = (
        F.when(
            F.col(f"typed.{path}").isNotNull() & F.col(path).isNull(),
            _fault_struct(path, "mistyped"),
        )
        for path in TYPED_FIELDS
    )
    faults = F.when(
        F.col("well_formed"), F.array_compact(F.array(*missing, *mistyped))
    ).otherwise(F.array(_fault_struct("payload", "malformed")))
    validated = reparsed.withColumn("faults", evaluate_once(faults))
    return validated.filter(F.size("faults") > 0).select(
        *messages.columns, "product_id", "faults"
    )


def _fault_struct(field: str, fault: str) -> Column:
    return F.struct(F.lit(field).alias("field"), F.lit(fault).alias("fault"))
