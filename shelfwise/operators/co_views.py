"""Compute exact top-k co-viewed products (partners) without materializing all product pairs.

Products are hash-partitioned into tasks. Each task receives each viewer's basket of viewed products
once, as an array, counts co-views locally and emits only the top partners, so pairs are never
exploded into rows. Two kinds of hot key are handled separately:

* Heavy users, such as crawlers, have a cost quadratic in their basket size. However many there are,
  each is assigned one bit in a per-product viewer bitmap instead. The number of heavy users two
  products share is the popcount of their bitmap intersection, and products with identical bitmaps
  share one list of candidates computed from heavy users alone.
* Hot products, whose viewers' baskets exceed the capacity of one task, fall back to a regular
  aggregation that distributes the work by partner.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.factors import PAIR_KEYS
from shelfwise.operators.ordered import Ordering, with_preceding_sum
from shelfwise.operators.ranking import top_per_key
from shelfwise.operators.recommendations import LIST_LENGTH
from shelfwise.operators.skew import skewed_join
from shelfwise.shipping import ship_package
from shelfwise.sources.scratch import materialize

_WORD_BITS = 64
_MIN_ID = -(1 << 31)

_ITEMS_PER_BASKET = 1024
# Counting one item takes more memory than storing this many ids in a basket.
_IDS_PER_ITEM = 10
# Baskets fill a task's memory budget, so it counts only this fraction of ``items_per_task`` at once.
_BATCH_FRACTION = 0.125
_CO_VIEW_SCHEMA = "product_id int, other_id int, common_viewers long"


def find_co_viewed_products(
    views: DataFrame,
    count: int = LIST_LENGTH,
    heavy_above: int = 2_000,
    items_per_task: int = 1_000_000,
) -> DataFrame:
    """Return each product's top ``count`` partners by ``common_viewers``, with ``jaccard`` scores.

    Ties are broken by the smaller ``other_id``. ``heavy_above`` and ``items_per_task`` only tune
    performance and never affect the result.
    """
    ship_package(views.sparkSession)
    pairs = materialize(views.select(*PAIR_KEYS).distinct())
    heavy_users, num_words = _select_heavy_users(pairs, heavy_above)
    products = materialize(_build_product_bitmaps(pairs, heavy_users, num_words))
    items_per_task = max(1, items_per_task // (1 + num_words))

    def select_views(join_type: str) -> DataFrame:
        filtered = skewed_join(
            pairs.dropna(subset="product_id"), heavy_users, "user_id", join_type
        )
        if not num_words:
            return filtered.withColumn("bits", F.array().cast("array<long>"))
        return filtered.join(products, "product_id")

    # Fetch one extra candidate because self-pairs are only filtered out at the end.
    regular_views = select_views("left_anti").select(
        "user_id", F.struct("product_id", "bits").alias("item")
    )
    candidates = _best_partners(regular_views, regular_views, count + 1, items_per_task)
    if num_words:
        heavy_candidates = _find_co_views_by_bitmap(
            select_views("left_semi"), products, count + 1, items_per_task
        )
        # A pair in both sets has its full count in the first and a partial count in the second.
        candidates = (
            candidates.unionByName(heavy_candidates)
            .groupBy("product_id", "other_id")
            .agg(F.max("common_viewers").alias("common_viewers"))
        )
    top_co_views = _select_top_co_views(
        candidates.filter(F.col("product_id") != F.col("other_id")), count
    )

    viewer_counts = products.select("product_id", "viewers")
    common_viewers = F.col("common_viewers")
    jaccard = common_viewers / (
        F.col("viewers") + F.col("other_viewers") - common_viewers
    )
    return (
        top_co_views.join(viewer_counts, "product_id")
        .join(viewer_counts.toDF("other_id", "other_viewers"), "other_id")
        .select(
            "product_id", "rank", "other_id", common_viewers, jaccard.alias("jaccard")
        )
    )


def _select_heavy_users(pairs: DataFrame, heavy_above: int) -> tuple[DataFrame, int]:
    """Return the heavy users with their bit index (``place``), and the bitmap size in words.

    Bitmaps enlarge every item in the remaining users' baskets, so the threshold is chosen from
    ``heavy_above`` and its successive doublings to minimize the total basket volume.
    """
    basket_size = F.col("count")
    size_bucket = F.greatest(F.ceil(F.log2(basket_size / heavy_above)), F.lit(0))
    basket_sizes = pairs.groupBy("user_id").count().withColumn("grade", size_bucket)
    histogram = (
        basket_sizes.groupBy("grade")
        .agg(F.count("*"), F.sum(F.pow(basket_size, 2)))
        .collect()
    )

    def count_words(cutoff: int) -> int:
        return math.ceil(
            sum(num_users for bucket, num_users, _ in histogram if bucket > cutoff)
            / _WORD_BITS
        )

    def estimate_cost(cutoff: int) -> float:
        return (1 + count_words(cutoff)) * sum(
            num_pairs for bucket, _, num_pairs in histogram if bucket <= cutoff
        )

    cutoff = min([0, *(row.grade for row in histogram)], key=estimate_cost)
    heavy_users = basket_sizes.filter(F.col("grade") > cutoff).select("user_id")
    if not count_words(cutoff):
        return heavy_users.withColumn("place", F.lit(0)).limit(0), 0
    indexed_users = with_preceding_sum(
        materialize(heavy_users), Ordering([], ["user_id"]), F.lit(1), "place"
    )
    return materialize(indexed_users), count_words(cutoff)


def _build_product_bitmaps(
    pairs: DataFrame, heavy_users: DataFrame, num_words: int
) -> DataFrame:
    word_index = F.coalesce(F.floor(F.col("place") / _WORD_BITS), F.lit(-1)).alias(
        "word"
    )
    bit_mask = F.expr(f"shiftleft(1L, int(place % {_WORD_BITS}))")
    by_word = (
        skewed_join(pairs, heavy_users, "user_id", "left")
        .groupBy("product_id", word_index)
        .agg(F.count("*").alias("viewers"), F.bit_or(bit_mask).alias("bits"))
    )
    products = by_word.groupBy("product_id").agg(
        F.sum("viewers").alias("viewers"),
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"),
    )
    zeros = F.array_repeat(F.lit(0).cast("long"), num_words)
    bits = F.transform(zeros, lambda zero, i: F.coalesce(F.col("words")[i], zero))
    return products.select("product_id", "viewers", bits.alias("bits"))


def _find_co_views_by_bitmap(
    heavy_views: DataFrame, products: DataFrame, count: int, items_per_task: int
) -> DataFrame:
    """Return each product's top partners, counting heavy users only.

    Products with identical bitmaps have identical counts, so one representative is computed per
    bitmap, and only the ``count`` smallest ids per bitmap can win a tie.
    """
    smallest_ids = top_per_key(
        products.select("bits", "product_id"), ["bits"], ["product_id"], count
    )
    candidate_views = materialize(
        heavy_views.join(smallest_ids, ["bits", "product_id"])
    )
    representatives = candidate_views.filter(F.col("rank") == 1)
    columns = (
        "user_id",
        F.struct("product_id", F.slice("bits", 1, 0).alias("bits")).alias("item"),
    )
    top_partners = _best_partners(
        representatives.select(*columns),
        candidate_views.select(*columns),
        count,
        items_per_task,
    )
    by_bitmap = top_partners.join(
        representatives.select("product_id", "bits").distinct(), "product_id"
    )
    return products.join(by_bitmap.drop("product_id"), "bits").select(
        *top_partners.columns
    )


def _best_partners(
    subjects: DataFrame, partners: DataFrame, count: int, items_per_task: int
) -> DataFrame:
    """Return each subject's top partners, ranked by shared users plus bitmap overlap.

    Both inputs have a ``user_id`` and an ``item`` struct of ``product_id`` and ``bits``. Only pairs
    that share at least one ``user_id`` are considered.
    """
    basket_sizes = partners.groupBy("user_id").agg(F.count("*").alias("size"))
    chunk_id = F.pmod(F.hash("item"), F.ceil(F.col("size") / _ITEMS_PER_BASKET))
    baskets = (
        partners.join(basket_sizes, "user_id")
        .groupBy("user_id", chunk_id.alias("part"))
        .agg(F.collect_list("item").alias("basket"))
    )
    loads = materialize(
        subjects.join(basket_sizes, "user_id")
        .groupBy("item")
        .agg(F.count("*").alias("viewers"), F.sum("size").alias("load"))
    )
    fits_in_task = F.col("load") <= items_per_task
    hot_items = materialize(loads.filter(~fits_in_task).select("item"))

    # One bitmap word takes as much memory as two ids.
    memory_cost = (
        F.col("viewers") + F.col("load") * (1 + 2 * F.size("item.bits")) / _IDS_PER_ITEM
    )
    total_cost = loads.filter(fits_in_task).agg(F.sum(memory_cost)).first()[0] or 1
    task_id = F.pmod(F.xxhash64("item"), math.ceil(total_cost / items_per_task))
    items_per_batch = math.ceil(items_per_task * _BATCH_FRACTION)
    regular_counts = (
        subjects.join(hot_items, "item", "left_anti")
        # One shuffle serves both the grouping and the join.
        .repartition("user_id")
        .groupBy("user_id", task_id.alias("task"))
        .agg(F.collect_list("item").alias("subjects"))
        .join(baskets, "user_id")
        .select("task", _items_to_arrays("subjects"), _items_to_arrays("basket"))
        .groupBy("task")
        .applyInArrow(
            lambda rows: _count_co_views_in_batches(rows, count, items_per_batch),
            _CO_VIEW_SCHEMA,
        )
    )
    popcounts = F.zip_with(
        "item.bits", "other.bits", lambda a, b: F.bit_count(a.bitwiseAND(b))
    )
    shared_bits = F.aggregate(popcounts, F.lit(0), lambda acc, bits: acc + bits)
    hot_counts = (
        subjects.join(hot_items, "item")
        .join(baskets, "user_id")
        .select("item", F.explode("basket").alias("other"))
        .groupBy("item", "other")
        .agg((F.count("*") + shared_bits).alias("common_viewers"))
        .select(
            "item.product_id",
            F.col("other.product_id").alias("other_id"),
            "common_viewers",
        )
    )
    return regular_counts.unionByName(
        _select_top_co_views(hot_counts, count).drop("rank")
    )


def _items_to_arrays(name: str) -> Column:
    """Convert an array of item structs to much more compact flat ``ids`` and ``bits`` arrays."""
    items = F.col(name)
    ids = items["product_id"]
    bits = F.flatten(items["bits"])
    return F.struct(ids.alias("ids"), bits.alias("bits")).alias(name)


def _count_co_views_in_batches(
    rows: pa.Table, count: int, items_per_batch: int
) -> pa.Table:
    """Compute top partners for ``subjects`` in batches. ``rows`` must contain all their baskets."""
    ids, bits = _unpack_items(rows["subjects"])
    row_indices = np.repeat(np.arange(len(rows)), _get_list_lengths(rows["subjects"]))
    _, subject_indices = np.unique(ids, return_inverse=True)
    loads = np.bincount(
        subject_indices, weights=_get_list_lengths(rows["basket"])[row_indices]
    )
    batch_ids = (loads.cumsum() // items_per_batch)[subject_indices]
    results = []
    for batch_id in np.unique(batch_ids):
        item_indices = np.flatnonzero(batch_ids == batch_id)
        batch_rows, inverse = np.unique(row_indices[item_indices], return_inverse=True)
        # Filter first, because ``take`` on a chunked column would copy the entire column.
        baskets = (
            rows["basket"]
            .filter(np.bincount(batch_rows, minlength=len(rows)) > 0)
            .take(inverse)
        )
        results.append(
            _count_basket_co_views(
                ids[item_indices], bits[item_indices], baskets, count
            )
        )
    return pa.concat_tables(results)


def _count_basket_co_views(
    ids: np.ndarray, bits: np.ndarray, baskets: pa.ChunkedArray, count: int
) -> pa.Table:
    """Return each item's top partners. ``ids``, ``bits`` and ``baskets`` are aligned by row."""
    other_ids, other_bits = _unpack_items(baskets)
    unique_ids, first_row, inverse = np.unique(
        ids, return_index=True, return_inverse=True
    )
    subjects = np.repeat(inverse, _get_list_lengths(baskets))

    # One sort counts the pairs and leaves them ordered by subject and partner id.
    pair_keys = subjects << 32 | other_ids.astype(np.int64) - _MIN_ID
    _, pair_indices, shared_users = np.unique(
        pair_keys, return_index=True, return_counts=True
    )
    subjects = subjects[pair_indices]
    other_ids = other_ids[pair_indices]
    shared_bits = np.bitwise_count(bits[first_row[subjects]] & other_bits[pair_indices])
    common_viewers = shared_users + shared_bits.sum(axis=1, dtype=np.int64)

    sort_order = np.argsort(
        subjects * (common_viewers.max() + 1) - common_viewers, kind="stable"
    )
    ranks = (
        np.arange(len(subjects))
        - subjects.searchsorted(np.arange(len(unique_ids)))[subjects]
    )
    top_indices = sort_order[ranks < count]
    columns = [
        unique_ids[subjects[top_indices]],
        other_ids[top_indices],
        common_viewers[top_indices],
    ]
    return pa.table(columns, ["product_id", "other_id", "common_viewers"])


def _unpack_items(packed_items: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    ids, bits = map(pc.list_flatten, packed_items.flatten())
    words = np.asarray(bits, np.int64).view(np.uint64)
    return ids.to_numpy(), words.reshape(len(ids), len(words) // len(ids))


def _get_list_lengths(packed_items: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(pc.struct_field(packed_items, "ids")).to_numpy()


def _select_top_co_views(partners: DataFrame, count: int) -> DataFrame:
    return top_per_key(
        partners, ["product_id"], [F.desc("common_viewers"), "other_id"], count
    )
