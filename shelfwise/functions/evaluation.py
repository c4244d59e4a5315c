"""Helpers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a predicate pushdown barrier. Use as a top-level column in a ``select``.

    The optimizer inlines a column's expression into every filter on it, which would parse a payload
    once per predicate. Filters cannot be pushed below a generator, so a one-row explode avoids this.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced multiple times."""
    return F.transform(F.array(value), body)[0]
