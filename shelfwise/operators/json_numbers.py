"""Preserve the original literals of JSON numbers that are parsed as strings.

Spark reformats these numbers, so the id ``200216310.0`` would become ``2.0021631E8``. The rare
values that look reformatted are reparsed with every number in the source JSON quoted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from shelfwise.functions.evaluation import let

# A Unicode noncharacter that marks the inserted quotes.
_NUMBER_MARKER = "﷐"
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
_QUOTED_NUMBER_PATTERN = rf'"?{_NUMBER_MARKER}([0-9.eE+-]+)"?'
_REFORMATTED_PATTERN = (
    r"\A(?:[\[{]|(?:-?(?:[0-9]+\.[0-9]+(?:E-?[0-9]+)?|Infinity)|0)\z)"
)
_MAX_NUMBER_LENGTH = 32


def preserve_number_literals(
    value: Column, data_type: DataType, text: Column, parse: Callable[[Column], Column]
) -> Column:
    """Restore the original number literals in the strings of ``value``, i.e. ``parse(text)``."""
    reparsed = parse(
        F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    )
    restored = let(
        reparsed, lambda quoted: _restore_number_literals(value, quoted, data_type)
    )
    return F.when(_may_be_reformatted(value, data_type), restored).otherwise(value)


def _may_be_reformatted(value: Column, data_type: DataType) -> Column:
    """Check whether any string in ``value`` may contain a number reformatted by Spark."""
    match data_type:
        case StringType():
            return F.left(value, F.lit(_MAX_NUMBER_LENGTH)).rlike(_REFORMATTED_PATTERN)
        case ArrayType():
            return F.exists(
                value,
                lambda element: _may_be_reformatted(element, data_type.elementType),
            )
        case MapType():
            return _may_be_reformatted(
                F.map_values(value), ArrayType(data_type.valueType)
            )
        case StructType():
            return reduce(
                or_,
                (
                    _may_be_reformatted(value[field.name], field.dataType)
                    for field in data_type
                ),
            )
    return F.lit(False)


def _restore_number_literals(
    value: Column, quoted: Column, data_type: DataType
) -> Column:
    """Replace the strings in ``value`` with those in ``quoted``, stripping the inserted quotes."""
    match data_type:
        case StringType():
            return F.coalesce(
                F.regexp_replace(quoted, _QUOTED_NUMBER_PATTERN, "$1"), value
            )
        case ArrayType(elementType=inner_type):
            return F.transform(
                value,
                lambda x, i: _restore_number_literals(x, F.get(quoted, i), inner_type),
            )
        case MapType(valueType=inner_type):
            return F.transform_values(
                value, lambda k, v: _restore_number_literals(v, quoted[k], inner_type)
            )
        case StructType():
            fields = (
                _restore_number_literals(
                    value[field.name], quoted[field.name], field.dataType
                ).alias(field.name)
                for field in data_type
            )
            return F.when(value.isNotNull(), F.struct(*fields))
    return value
