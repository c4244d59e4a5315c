"""Build candidate groups of shingle sets from an inverted index, without materializing pairs.

A *member* is a distinct set of ``size`` shingles, identified by its smallest ``doc_id``. Every
matching pair shares at least one group. ``reach`` scores how well a member represents its group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.near_duplicates.sketches import SimilaritySettings
from shelfwise.llm.support.staging import stored
from shelfwise.operators.skew import skewed_join


def find_candidates_by_sketch(
    sketches: DataFrame, exact_duplicates: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return ``group, member, size, reach`` by indexing each sketch's rarest ``values``.

    If at most ``n`` sketch values can be missing from a matching set's sketch, any ``n + 1`` must
    include a shared value. Using the rarest prevents boilerplate from grouping unrelated texts.
    Members in ``exact_duplicates`` are excluded.
    """
    ratio = settings.ratio
    sketch_size = settings.sketch_size
    max_missing = F.least(
        F.lit(math.ceil((1 - settings.lowest_estimate) * sketch_size)),
        F.floor(
            F.col("size") * (ratio.denominator - ratio.numerator) / ratio.numerator
        ),
    )
    prefix_postings = _select_prefix_postings(
        sketches, F.least("size", F.lit(sketch_size)) - max_missing
    )
    return _build_candidate_groups(
        prefix_postings.join(exact_duplicates, "member", "left_anti"), F.lit(True)
    )


def find_candidates_by_full_set(
    shingle_sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Refine groups using all ``values``, with prefix and positional filters (Xiao et al., 2008).

    The overlap of two sets is bounded by the number of values from their rarest shared value
    onward. This separates texts that share a long passage but differ too much elsewhere to match.
    """
    numerator = settings.ratio.numerator
    denominator = settings.ratio.denominator
    positional_filter = (
        F.col("rest") * (numerator + denominator)
        >= (F.col("size") + F.col("smallest")) * numerator
    )
    return _build_candidate_groups(
        _select_prefix_postings(
            shingle_sets, F.ceil(F.col("size") * numerator / denominator)
        ),
        positional_filter,
    )


def _select_prefix_postings(members: DataFrame, min_overlap: Column) -> DataFrame:
    """Select postings that start a suffix of at least ``min_overlap`` values, rarest first."""
    postings = members.select("member", "size", F.explode("values").alias("value"))
    shared_values = stored(postings.groupBy("value").count().filter(F.col("count") > 1))
    frequency_window = Window.partitionBy("member").orderBy(
        F.desc("count"), F.desc("value")
    )
    ranked = postings.join(shared_values, "value").withColumn(
        "rest", F.dense_rank().over(frequency_window).cast("long")
    )
    return ranked.filter(F.col("rest") >= min_overlap).drop("count")


def _build_candidate_groups(postings: DataFrame, predicate: Column) -> DataFrame:
    """Merge posting lists with the same smallest member so near duplicates are compared once."""
    postings = stored(postings)
    list_stats = postings.groupBy("value").agg(
        F.min("member").alias("group"),
        F.min("size").alias("smallest"),
        F.count("*").alias("count"),
    )
    group_postings = skewed_join(
        postings, list_stats.filter(F.col("count") > 1), "value"
    ).filter(predicate)
    reach = F.max(F.col("rest") / F.col("size")).alias("reach")
    return stored(group_postings.groupBy("group", "member", "size").agg(reach))
