"""Convert string product and user ids to the 32-bit integers required by the ALS model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"


def parse_numeric_id(column: str) -> Column:
    """Parse an id as an int (``' 007 '`` becomes 7). Return null if it is not a 32-bit integer."""
    raw_id = F.col(column)
    return F.when(raw_id.rlike(_INTEGER_PATTERN), raw_id.try_cast("int"))


def id_status(column: str) -> Column:
    """Return an id's parse status: ``missing``, ``not_integer``, ``out_of_range`` or ``ok``."""
    raw_id = F.col(column)
    return (
        F.when(raw_id.isNull(), "missing")
        .when(~raw_id.rlike(_INTEGER_PATTERN), "not_integer")
        .when(raw_id.try_cast("int").isNull(), "out_of_range")
        .otherwise("ok")
    )
