"""Score user-product pairs without copying a factor vector for each pair.

Users are hashed to the rows of a grid and products to its columns, so each pair belongs to one tile
and a hot key is spread over a whole row or column. A vector is sent once to each tile that needs it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.retrieval import as_matrix, find_indices
from shelfwise.shipping import ship_package
from shelfwise.sources.scratch import materialize

_PAIRS_PER_TILE = 4_000_000
_WEIGHTS_PER_TILE = 100_000_000
_PAIRS_PER_BATCH = 4_000


def predict_views(
    counts: DataFrame, users: DataFrame, products: DataFrame, rank: int
) -> DataFrame:
    """Return ``views`` and ``prediction`` for each pair whose user and product both have factors.

    ``counts`` is the output of ``count_views_per_pair``.
    """
    spark = counts.sparkSession
    ship_package(spark)
    counts = counts.select("user_id", "product_id", F.col("views").cast("long"))
    counts = materialize(counts.dropna(subset=["user_id", "product_id"]))
    tile_capacity = min(_PAIRS_PER_TILE, _WEIGHTS_PER_TILE / rank)
    num_tiles = max(
        spark.sparkContext.defaultParallelism, math.ceil(counts.count() / tile_capacity)
    )
    grid_rows = math.isqrt(num_tiles)
    grid_cols = math.ceil(num_tiles / grid_rows)
    tile_id = F.pmod(F.hash("user_id"), grid_rows) * grid_cols + F.pmod(
        F.xxhash64("product_id"), grid_cols
    )
    pairs = counts.withColumn("tile", tile_id.cast("int"))

    def replicate_factors(id_column: str, factors: DataFrame) -> DataFrame:
        required_ids = pairs.select("tile", F.col(id_column).alias("id")).distinct()
        return required_ids.join(factors, "id").withColumn("side", F.lit(id_column))

    tile_factors = replicate_factors("user_id", users).union(
        replicate_factors("product_id", products)
    )
    grouped_pairs, grouped_factors = (
        df.toDF(*df.columns)
        .repartitionById(grid_rows * grid_cols, "tile")
        .groupBy("tile")
        for df in (pairs, tile_factors)
    )
    return grouped_pairs.cogroup(grouped_factors).applyInArrow(
        _predict_tile, "views long, prediction double"
    )


def _predict_tile(pairs: pa.Table, copies: pa.Table) -> pa.Table:
    factors = {
        side: copies.filter(pc.field("side") == side)
        for side in ("user_id", "product_id")
    }
    indices = [
        find_indices(factors[side]["id"].to_numpy(), pairs[side].to_numpy())
        for side in factors
    ]
    matched_idx = np.flatnonzero(np.minimum(*indices) >= 0)
    predictions = np.empty(len(matched_idx))
    if len(matched_idx):
        users, products = (
            as_matrix(table["features"], np.float32) for table in factors.values()
        )
        user_idx, product_idx = (idx[matched_idx] for idx in indices)
        for start in range(0, len(matched_idx), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            terms = (
                users[user_idx[batch]].astype(np.float64) * products[product_idx[batch]]
            )
            predictions[batch] = terms.sum(axis=1)
    return pa.table(
        {"views": pairs["views"].take(matched_idx), "prediction": predictions}
    )
