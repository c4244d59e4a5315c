"""Mix sources to target weights using pivotal sampling (Deville and Tille, 1998).

A source whose target is 1.4 times its word count needs 1.4 copies of each document. Rounding each
independently would miss the target by a random amount. Instead, pairs of documents redistribute
their fractional copies, preserving expected word counts, until one is an integer. Each tree node
passes at most one unresolved fraction to its parent, so a source misses its target by at most half
a document.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.support.staging import stored
from shelfwise.llm.support.texts import text_or_empty
from shelfwise.operators.skew import skewed_join
from shelfwise.shipping import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, source, size``, summing words over rows with the same id and source."""
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
    return stored(docs.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size")))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` for each row of ``sizes``.

    ``sizes`` comes from ``compute_document_sizes``. A budget of ``budget_ratio`` times the total
    word count is allocated to sources by ``weights`` (``source, weight``). Each source is capped at
    ``max_epochs`` times its size, and the shortfall is redistributed to the others by weight. Null
    is treated as a regular source, and sources without a positive weight contribute nothing. Empty
    documents are sampled at the same average rate as others. The result is deterministic for the
    same rows and ``seed``.
    """
    if fan_in < 2:
        raise ValueError("a node must combine at least two fractions")
    ship_package(sizes.sparkSession)
    sources = _compute_source_targets(sizes, weights, budget_ratio, max_epochs)
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    num_leaves = F.ceil(F.col("documents") / fan_in)
    num_nodes = sources.agg(F.max(num_leaves)).first()[0] or 1
    pending = skewed_join(
        sizes.select("doc_id", "size", _source_join_key()), sources, "origin"
    ).select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        F.floor(epochs).alias("whole"),
        (epochs - F.floor(epochs)).alias("fraction"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), num_leaves).alias("node"),
    )

    is_fractional = (F.col("fraction") > 0) & (F.col("fraction") < 1)
    resolved = []
    for level in count():
        hash_bits = F.xxhash64(F.lit(seed), F.lit(level), "source", "doc_id")
        with_draws = pending.withColumn(
            "draw", F.shiftrightunsigned(hash_bits, 11) / 2.0**53
        )
        sampled = stored(
            with_draws.groupBy("source", "node").applyInArrow(
                _apply_pivotal_sampling, pending.schema
            )
        )
        if num_nodes == 1:
            resolved.append(sampled)
            break
        resolved.append(sampled.filter(~is_fractional))
        num_nodes = -(-num_nodes // fan_in)
        pending = sampled.filter(is_fractional).withColumn(
            "node", F.floor(F.col("node") / fan_in)
        )
    copies = (F.col("whole") + F.round("fraction")).cast("int").alias("copies")
    plan = reduce(DataFrame.unionByName, resolved)
    return plan.select("doc_id", "source", "size", "source_size", "target", copies)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its number of ``copies`` in ``plan``."""
    join_key = F.struct("doc_id", "source").alias("key")
    copy_counts = plan.filter(F.col("copies") > 0).select(join_key, "copies")
    rows = docs.select(join_key, F.struct("*").alias("row")).join(copy_counts, "key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pivot(fractions: list[float], sizes: list[int], draws: list[float]) -> list[float]:
    """Round all but one fraction to 0 or 1, preserving expectations and the size-weighted sum."""
    result, pending = list(fractions), None
    for current, (size, draw) in enumerate(zip(sizes, draws)):
        if not size:
            result[current] = float(draw < result[current])
        if not 0 < result[current] < 1:
            continue
        if pending is not None:
            mass = result[pending] * sizes[pending] + result[current] * size
            min_mass = max(0.0, mass - size)
            max_mass = min(mass, sizes[pending])
            pending_wins = (
                draw * (max_mass - min_mass)
                < result[pending] * sizes[pending] - min_mass
            )
            winner, loser = (pending, current) if pending_wins else (current, pending)
            result[winner] = min(1.0, mass / sizes[winner])
            result[loser] = max(0.0, mass - sizes[winner]) / sizes[loser]
        pending = next(
            (i for i in (pending, current) if i is not None and 0 < result[i] < 1), None
        )
    return result


def _apply_pivotal_sampling(node: pa.Table) -> pa.Table:
    # Process long documents first so that the unresolved fraction tends to belong to a short one.
    node = node.sort_by([("size", "descending"), ("doc_id", "ascending")])
    fractions = pivot(
        *(node[name].to_pylist() for name in ("fraction", "size", "draw"))
    )
    return node.drop_columns(["fraction", "draw"]).append_column(
        "fraction", pa.array(fractions)
    )


def _source_join_key() -> Column:
    """Return ``source`` as a null-safe join key."""
    return F.struct("source").alias("origin")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate target word counts by water-filling, so uncapped sources cover any shortfall."""
    totals = sizes.groupBy(_source_join_key()).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = stored(totals.join(source_weights, "origin", "left"))
    weight = F.greatest("weight", F.lit(0.0))
    max_words = (F.col("source_size") * max_epochs).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget_ratio * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words)
            )
        words_per_weight = next_words_per_weight
