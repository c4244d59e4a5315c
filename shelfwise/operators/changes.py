"""Tables stored as signed deltas: a row is retracted by appending it with negated measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def net(df: DataFrame, *measures: str) -> DataFrame:
    """Sum ``measures`` grouped by all other columns, dropping groups where every sum is zero."""
    keys = [name for name in df.columns if name not in measures]
    totals = df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))
    return totals.filter(" or ".join(f"{name} != 0" for name in measures)).select(
        *df.columns
    )


def compute_delta(after: DataFrame, before: DataFrame, *measures: str) -> DataFrame:
    """Return the signed deltas that turn ``before`` into ``after``."""
    retractions = before.withColumns({name: -F.col(name) for name in measures})
    return net(after.unionByName(retractions), *measures)
