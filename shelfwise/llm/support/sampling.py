"""Bounded, deterministic sampling of labelled texts for classifier training."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.support.staging import stored
from shelfwise.llm.support.texts import text_or_empty
from shelfwise.operators.ranking import top_per_key

# Spark only pushes a window group limit below the shuffle for up to this many rows per key.
_MAX_RANKING_SIZE = 1000


@dataclass(frozen=True)
class SampleLimits:
    """Per-label sample limits. The text that reaches either limit is the last one included."""

    texts: int
    text_bytes: int


def text_keys() -> tuple[Column, Column]:
    """Return the hash and byte length columns used instead of the full text during sampling."""
    return F.xxhash64(text_or_empty()).alias("key"), F.octet_length(
        text_or_empty()
    ).alias("size")


def sample_texts(
    docs: DataFrame, labelled: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample distinct, untruncated texts in hash order, returning ``label, key, text``.

    ``labelled`` holds a ``label`` and the ``text_keys`` of the candidate documents; null labels are
    ignored. Only the sampled texts are shuffled, and broadcast sizes are bounded by ``limits``.
    """
    distinct_keys = stored(
        labelled.select("label", "key", "size").dropna(subset="label").distinct()
    )
    # Hashes are uniform, so prefilter to the lowest, about twice the sample size, before ranking.
    label_counts = F.broadcast(distinct_keys.groupBy("label").count())
    fraction = (2 * limits.texts + 100) / F.col("count")
    candidates = distinct_keys.join(label_counts, "label").filter(
        F.col("key") <= (2 * fraction - 1) * 2.0**63
    )
    num_buckets = math.ceil(limits.texts / _MAX_RANKING_SIZE)
    bucketed = candidates.withColumn("ranking", F.pmod("key", F.lit(num_buckets)))
    top_keys = top_per_key(
        bucketed, ["label", "ranking"], ["key"], limits.texts // num_buckets
    )
    bytes_before = F.sum("size").over(
        Window.partitionBy("label").orderBy("key")
    ) - F.col("size")
    sampled_keys = top_keys.withColumn("before", bytes_before).filter(
        F.col("before") < limits.text_bytes
    )
    texts = docs.select(text_keys()[0], text_or_empty().alias("text"))
    sampled_texts = texts.join(
        F.broadcast(stored(sampled_keys.select("label", "key"))), "key"
    )
    return sampled_texts.select("label", "key", "text").distinct()
