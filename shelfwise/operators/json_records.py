"""Strict conversion between JSON text and typed columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shelfwise.functions.evaluation import evaluate_once, let
from shelfwise.functions.times import parse_iso_timestamp
from shelfwise.operators.json_numbers import preserve_number_literals
from shelfwise.schemas import JSON_KEYS, build_struct

# Accept only standard JSON, with strings of any length.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def json_key(column: str) -> str:
    return JSON_KEYS.get(column, column)


def to_json_object(columns: Sequence[str]) -> Column:
    """Serialize the columns to a JSON object with explicit nulls and microsecond timestamps."""
    fields = (F.col(name).alias(json_key(name)) for name in columns)
    return F.to_json(F.struct(*fields), _WRITE_OPTIONS)


def to_wire_schema(schema: StructType) -> StructType:
    """Return the JSON wire schema. Timestamps stay strings, or Spark would accept numbers too."""
    return build_struct(
        **{
            json_key(field.name): (
                StringType() if _is_timestamp(field) else field.dataType
            )
            for field in schema
        }
    )


def from_wire(field: StructField, value: Column) -> Column:
    """Convert a value parsed with ``to_wire_schema`` to its declared name and type."""
    return (parse_iso_timestamp(value) if _is_timestamp(field) else value).alias(
        field.name
    )


def parse_json_objects(df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Parse the JSON in ``text``, adding ``well_formed`` and the fields of ``schema``.

    A record is well-formed if it is exactly one complete UTF-8 JSON object; otherwise all its
    fields are null. A value of the wrong type becomes null without affecting other values.
    """
    # ``from_json`` ignores trailing content, so wrap the text in an array followed by a sentinel.
    # The sentinel is the second element only if the text was exactly one value.
    wrapped = F.concat(F.lit('{"items":['), text, F.lit(',{"_end_mark":true}]}'))
    item_schema = to_wire_schema(schema).add("_end_mark", BooleanType())
    envelope_schema = build_struct(items=ArrayType(item_schema), faulty=StringType())
    parsed = F.from_json(
        wrapped,
        envelope_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "faulty"},
    )

    def parse_object(source: Column) -> Column:
        return F.from_json(source, item_schema, STRICT_JSON_OPTIONS)

    def validate_envelope(envelope: Column) -> Column:
        items = envelope["items"]
        is_corrupt = envelope["faulty"].isNotNull()
        # Reparse only the few corrupt records, to distinguish type mismatches from syntax errors.
        is_complete = (
            (F.size(items) == 2)
            & F.get(items, 1)["_end_mark"]
            & F.is_valid_utf8(text)
            & (~is_corrupt | F.json_object_keys(text).isNotNull())
        )
        record = preserve_number_literals(
            F.get(items, 0), item_schema, text, parse_object
        )
        return F.struct(
            F.when(is_complete, record).alias("object"), is_corrupt.alias("faulty")
        )

    with_object = df.select(
        "*", evaluate_once(let(parsed, validate_envelope)).alias("_parsed")
    )
    record = F.col("_parsed.object")
    is_corrupt = F.col("_parsed.faulty")
    well_formed = record.isNotNull()

    def extract_field(field: StructField) -> Column:
        value = record[json_key(field.name)]
        if _is_struct_array(field):
            parse = partial(_parse_struct_array, field)
            entries = let(
                parse(text),
                lambda array: preserve_number_literals(
                    array, field.dataType, text, parse
                ),
            )
            value = F.coalesce(value, F.when(well_formed & is_corrupt, entries))
        return from_wire(field, value)

    return with_object.select(
        *df.columns, well_formed.alias("well_formed"), *map(extract_field, schema)
    )


def _parse_struct_array(field: StructField, text: Column) -> Column:
    """Parse a struct array, setting non-object entries to null. Spark would drop the whole array."""
    key = json_key(field.name)
    entries = F.from_json(
        text, build_struct(**{key: ArrayType(StringType())}), STRICT_JSON_OPTIONS
    )[key]
    entry_type = field.dataType.elementType
    return F.transform(
        entries,
        lambda entry: F.when(
            entry.startswith("{"), F.from_json(entry, entry_type, STRICT_JSON_OPTIONS)
        ),
    )


def _is_timestamp(field: StructField) -> bool:
    return isinstance(field.dataType, TimestampType)


def _is_struct_array(field: StructField) -> bool:
    data_type = field.dataType
    return isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    )
