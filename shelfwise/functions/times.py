"""Parse ISO-8601 timestamps and bucket timestamps into epoch-aligned UTC periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)

# Regex replacements that normalize ISO-8601 variants to the full format. In order, they handle:
# missing separators, missing time, missing seconds, a decimal comma, missing time zone.
_TIMESTAMP_NORMALIZATION_RULES = (
    (r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6"),
    (r"\A(\d{4}-\d\d-\d\d)\z", "$1T00:00:00"),
    (r"([T ]\d\d:\d\d)(?![:.,])", "$1:00"),
    (r",", "."),
    (r"([T ][\d:.]+)\z", "$1Z"),
)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, defaulting to UTC. Return null for invalid input."""
    normalized = text
    for pattern, replacement in _TIMESTAMP_NORMALIZATION_RULES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    iso_string = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).when(
        normalized.rlike(_ISO_TIMESTAMP_PATTERN), normalized
    )
    return iso_string.try_cast("timestamp")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the ``[start, end)`` period containing ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), period_seconds * MICROS_PER_SECOND)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``period_seconds``."""
    return F.timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))
