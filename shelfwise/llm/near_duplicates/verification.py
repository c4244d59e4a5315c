"""Verify matches within candidate groups, in blocks of bounded size.

Each task returns a ``root`` for every member of its block, forming a spanning forest of the match
graph. The row count is therefore linear in the number of members, even if nearly all pairs match.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.near_duplicates.sketches import (
    SimilaritySettings,
    find_component_roots,
)
from shelfwise.llm.support.staging import stored
from shelfwise.operators.ranking import top_per_key
from shelfwise.operators.skew import skewed_join

_NUM_ANCHORS = 8
# Blocks hold proportionally fewer members when their shingle sets are larger than this.
_TYPICAL_SHINGLE_COUNT = 1024


def screen(
    groups: DataFrame,
    sketches: DataFrame,
    settings: SimilaritySettings,
    block_size: int,
) -> DataFrame:
    """Split groups that fit in one block by sketch similarity, and flag the rest as ``crowded``.

    Members with no estimated match are dropped before their texts are re-read.
    """
    group_flags = groups.groupBy("group").agg(
        (F.count("*") > block_size).alias("crowded")
    )
    flagged = skewed_join(groups, group_flags, "group")
    small_groups = (
        flagged.filter(~F.col("crowded"))
        .join(sketches.drop("size"), "member")
        .distinct()
    )
    components = _find_block_roots(small_groups, ["group"], settings.plausible).filter(
        "has_link"
    )
    screened = components.select(
        F.col("root").alias("group"), "member", "size", "reach"
    )
    return stored(
        screened.withColumn("crowded", F.lit(False)).unionByName(
            flagged.filter("crowded")
        )
    )


def verify_candidate_groups(
    groups: DataFrame,
    shingle_sets: DataFrame,
    settings: SimilaritySettings,
    block_size: int,
) -> DataFrame:
    """Return ``member, root`` edges that span the components of verified matches in ``groups``.

    Large groups are hash-partitioned into blocks, and their most representative members are
    replicated to every block as anchors. One pass therefore connects most of a near-duplicate
    group. Only the remaining members are then compared with the other blocks, two blocks per task.
    """
    members = groups.groupBy("group", "member", "size").agg(
        F.max("reach").alias("reach")
    )
    group_stats = members.groupBy("group").agg(
        _num_blocks(block_size).alias("blocks"), F.count("*").alias("members")
    )
    members = stored(
        skewed_join(members, group_stats.filter(F.col("members") > 1), "group")
    )
    large_groups = members.filter(F.col("blocks") > 1)
    anchors = top_per_key(
        large_groups, ["group"], [F.desc("reach"), "member"], _NUM_ANCHORS
    ).drop("rank")
    block_id = F.pmod(F.xxhash64("member"), F.col("blocks"))
    other_blocks = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), block_id)
    assignments = members.withColumn("block", block_id).union(
        anchors.withColumn("block", F.explode(other_blocks))
    )

    def find_roots(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return stored(
            _find_block_roots(
                df.join(shingle_sets.drop("size"), "member"), keys, settings.linked
            )
        )

    roots = find_roots(assignments, ["group", "block"])
    if not large_groups.isEmpty():
        large_group_roots = roots.join(large_groups, ["group", "member"], "left_semi")
        roots = roots.union(
            find_roots(
                _assign_block_pairs(large_group_roots, block_size),
                ["group", "low", "high"],
            )
        )
    return roots.select("member", "root")


def _assign_block_pairs(roots: DataFrame, block_size: int) -> DataFrame:
    """Pair blocks so members outside a group's largest component are compared with all others."""
    largest_root = F.max(F.struct("count", "root"))["root"].alias("bulk")
    largest_components = (
        roots.groupBy("group", "root").count().groupBy("group").agg(largest_root)
    )
    members = stored(
        skewed_join(roots, largest_components, "group")
        .groupBy("group", "member", "size", "reach")
        .agg(F.bool_and(F.col("root") != F.col("bulk")).alias("outside"))
    )
    is_outside = F.col("outside")
    block_counts = members.groupBy("group").agg(
        _num_blocks(block_size, is_outside).alias("outer"),
        _num_blocks(block_size, ~is_outside).alias("inner"),
    )
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    member_hash = F.xxhash64("member")
    block_id = F.when(is_outside, F.pmod(member_hash, num_outer)).otherwise(
        num_outer + F.pmod(member_hash, num_inner)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_outside, num_outer + num_inner).otherwise(num_outer) - 1
    )
    paired = skewed_join(
        members, block_counts.filter(num_outer > 0), "group"
    ).withColumn("partner", F.explode(F.array_remove(partner_blocks, block_id)))
    return paired.withColumns(
        {"low": F.least(block_id, "partner"), "high": F.greatest(block_id, "partner")}
    )


def _num_blocks(block_size: int, predicate: Column | None = None) -> Column:
    """Count the blocks needed for a group's members, optionally filtered by ``predicate``."""
    load = F.greatest("size", F.lit(_TYPICAL_SHINGLE_COUNT))
    total_load = F.sum(
        load if predicate is None else F.when(predicate, load).otherwise(0)
    )
    return F.ceil(total_load / (block_size * _TYPICAL_SHINGLE_COUNT))


def _find_block_roots(
    df: DataFrame,
    keys: Sequence[str],
    build_adjacency: Callable[[list[np.ndarray]], np.ndarray],
) -> DataFrame:
    """Label each member with the most representative member of its component within the block."""

    def label_components(block: pa.Table) -> pa.Table:
        block = block.sort_by([("reach", "descending"), ("member", "ascending")])
        end_offsets = np.cumsum(pc.list_value_length(block["values"]).to_numpy())
        sets = np.split(pc.list_flatten(block["values"]).to_numpy(), end_offsets[:-1])
        roots = find_component_roots(build_adjacency(sets))
        return (
            block.select(["group", "member", "size", "reach"])
            .append_column("root", block["member"].take(roots))
            .append_column("has_link", pa.array(np.bincount(roots)[roots] > 1))
        )

    output_schema = (
        "group long, member long, size long, reach double, root long, has_link boolean"
    )
    projected = df.select(*keys, "member", "size", "reach", "values")
    return projected.groupBy(*keys).applyInArrow(label_components, output_schema)
