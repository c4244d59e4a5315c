"""Approximate nearest neighbours using shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

Each curve sorts all vectors over a different randomly projected and shifted grid. Similar vectors
are close together on at least one curve, so each query searches a window around its position on
every curve. Candidates are scored by exact cosine similarity, and the top results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.support.hilbert import hilbert_indexes
from shelfwise.llm.support.ordering import in_order
from shelfwise.llm.support.staging import stored
from shelfwise.operators.ranking import top_per_key
from shelfwise.shipping import ship_package

_AXES, _BITS = 10, 6
_SCORES_PER_BATCH = 1 << 21
_MAX_BLOCK_SIZE = 8192
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_SCORED_SCHEMA = "query long, point long, score double"


@dataclass(frozen=True)
class CurveSettings:
    """Settings for building and searching the index.

    The grids are centred on ``fit_vectors`` sampled vectors. The distance between neighbours along
    a curve depends on the data, so the window size is estimated from ``probes`` sample queries: it
    is the smallest size, at least ``min_window``, that reaches the target ``recall``.
    """

    curves: int = 16
    recall: float = 0.96
    probes: int = 256
    min_window: int = 32
    fit_vectors: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class _Grids:
    """The projection, mean, standard deviation and shift for each axis of each curve."""

    directions: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, settings: CurveSettings) -> _Grids:
        rng = np.random.default_rng(settings.seed)
        dim = sample.shape[1]
        bases = np.linalg.qr(
            rng.normal(size=(settings.curves, max(dim, _AXES), _AXES))
        )[0]
        directions = np.concatenate(bases, axis=1)[:dim]
        projected = sample @ directions
        shifts = rng.random(directions.shape[1])
        return cls(
            directions, projected.mean(axis=0), projected.std(axis=0) + 1e-9, shifts
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each point's Hilbert index on every curve."""
        for batch in batches:
            vectors = _to_normalized_matrix(batch["embedding"], len(self.directions))
            z_scores = (vectors @ self.directions - self.centres) / self.spreads
            unit_coords = 0.5 + 0.5 * np.tanh(0.85 * z_scores)
            cells = (unit_coords + self.shifts) / 2 * (1 << _BITS)
            keys = hilbert_indexes(cells.reshape(len(vectors), -1, _AXES), _BITS)
            yield pa.record_batch(
                [batch["point"], pa.array(list(keys))], ["point", "keys"]
            )


def find_nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    count: int = 5,
    settings: CurveSettings = CurveSettings(),
) -> DataFrame:
    """Find each query's ``count`` nearest neighbours by cosine similarity, excluding itself.

    Returns ``query_id, rank, vec_id, score``, with ties broken by the smaller id. ``vectors`` must
    have ``vec_id`` and ``embedding``; other columns are used only by ``is_query``. Rows with a null
    id are dropped, as are vectors that are null, zero or contain a null or non-finite component.
    Rows are deduplicated, an id with several vectors gets its highest score, and shorter vectors
    are zero-padded.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    points, id_mapping = _deduplicate_vectors(vectors, is_query)
    total, dim, has_queries = points.agg(
        F.count("*"), F.max(F.size("embedding")), F.bool_or("asked")
    ).first()
    if not has_queries:
        return spark.createDataFrame([], _RESULT_SCHEMA)

    grids = _Grids.fit(_sample_points(points, settings.fit_vectors, dim)[1], settings)
    encoded = stored(points.mapInArrow(grids.encode, "point long, keys array<long>"))
    keys = encoded.select("point", F.posexplode("keys").alias("curve", "key"))
    positions = in_order(keys, ["curve", "key", "point"]).rows.select(
        "row.point", "row.curve", (F.col("position") % total).alias("place")
    )
    window = _estimate_window_size(points, positions, dim, count, settings)
    return _rerank(
        _merge_windows(points, positions, total, window, count + 1),
        points,
        id_mapping,
        count,
    )


def _deduplicate_vectors(
    vectors: DataFrame, is_query: Column
) -> tuple[DataFrame, DataFrame]:
    """Return one *point* per distinct vector, and the mapping from ``vec_id`` to point.

    Deduplicating prevents identical vectors from filling a search window.
    """
    max_value = F.array_max("embedding")
    min_value = F.array_min("embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & ~F.exists("embedding", F.isnull)
        & (max_value < math.inf)
        & (min_value > -math.inf)
        & ((max_value != 0) | (min_value != 0))
    )
    valid_rows = vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.coalesce(is_query, F.lit(False)).alias("asked"),
        F.array(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")).alias(
            "digest"
        ),
    )
    points = stored(
        valid_rows.groupBy("digest").agg(
            F.min("vec_id").alias("point"),
            F.bool_or("asked").alias("asked"),
            F.first("embedding").alias("embedding"),
        )
    )
    id_mapping = valid_rows.drop("embedding").join(
        points.select("digest", "point"), "digest"
    )
    return points.drop("digest"), stored(id_mapping.drop("digest").distinct())


def _sample_points(
    points: DataFrame, size: int, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    sample = points.orderBy(F.xxhash64("point")).limit(size).toArrow()
    return sample["point"].to_numpy(), _to_normalized_matrix(sample["embedding"], dim)


def _estimate_window_size(
    points: DataFrame, places: DataFrame, dim: int, count: int, settings: CurveSettings
) -> int:
    """Estimate how many positions to search on each side of a query to reach the target recall."""
    probe_ids, probes = _sample_points(points.filter("asked"), settings.probes, dim)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_normalized_matrix(batch["embedding"], dim)
            yield from _best(
                probe_ids, probes, batch["point"].to_numpy(), vectors, count + 1
            )

    scored = points.mapInArrow(brute_force_search, _SCORED_SCHEMA).filter(
        F.col("query") != F.col("point")
    )
    ground_truth = stored(
        top_per_key(scored, ["query"], [F.desc("score"), "point"], count)
    )
    pair = F.array("query", "point")
    endpoints = ground_truth.select(pair.alias("pair"), F.explode(pair).alias("point"))
    gaps = (
        places.join(F.broadcast(endpoints), "point")
        .groupBy("pair", "curve")
        .agg((F.max("place") - F.min("place")).alias("gap"))
    )
    min_gaps = [gap for _, gap in gaps.groupBy("pair").agg(F.min("gap")).collect()]
    estimate = np.quantile(min_gaps or [0], settings.recall, method="higher")
    return max(int(estimate), settings.min_window)


def _merge_windows(
    points: DataFrame, places: DataFrame, total: int, window: int, count: int
) -> DataFrame:
    """Return ``query, point`` for the top ``count`` points in blocks overlapping a query's windows.

    Scoring uses the original vectors, since quantized ones cannot distinguish near-duplicates.
    """
    block_size = min(max(window // 2, 16), _MAX_BLOCK_SIZE)
    radius = F.when(F.col("asked"), window).otherwise(0)
    blocks = F.sequence(
        F.floor(F.greatest(F.col("place") - radius, F.lit(0)) / block_size),
        F.floor(F.least(F.col("place") + radius, F.lit(total - 1)) / block_size),
    )
    block_rows = places.join(points, "point").withColumn("block", F.explode(blocks))
    in_block = (F.floor(F.col("place") / block_size) == F.col("block")).alias("at_home")

    def search_block(block: pa.Table) -> pa.Table:
        ids, is_query, in_block = (
            block[name].to_numpy() for name in ("point", "asked", "at_home")
        )
        dim = pc.max(pc.list_value_length(block["embedding"])).as_py()
        vectors = _to_normalized_matrix(block["embedding"], dim)
        matches = _best(
            ids[is_query], vectors[is_query], ids[in_block], vectors[in_block], count
        )
        schema = pa.schema(
            {"query": pa.int64(), "point": pa.int64(), "score": pa.float64()}
        )
        return pa.Table.from_batches(matches, schema)

    block_rows = block_rows.select(
        "curve", "block", "point", "asked", "embedding", in_block
    )
    scored = block_rows.groupBy("curve", "block").applyInArrow(
        search_block, _SCORED_SCHEMA
    )
    # A pair can appear on several curves, with scores that differ by floating-point rounding.
    deduplicated = scored.groupBy("query", "point").agg(F.max("score").alias("score"))
    merged = top_per_key(deduplicated, ["query"], [F.desc("score"), "point"], count)
    self_pairs = points.filter("asked").select(F.col("point").alias("query"), "point")
    return stored(merged.select("query", "point").union(self_pairs).distinct())


def _rerank(
    pairs: DataFrame, points: DataFrame, id_mapping: DataFrame, count: int
) -> DataFrame:
    def select_vectors(name: str) -> DataFrame:
        embedding = F.col("embedding").cast("array<double>")
        return points.select(
            F.col("point").alias(name), embedding.alias(f"{name}_vector")
        )

    def dot(left: str, right: str) -> Column:
        products = F.zip_with(f"{left}_vector", f"{right}_vector", lambda x, y: x * y)
        return F.aggregate(
            products, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))
        )

    norms = F.sqrt(dot("query", "query")) * F.sqrt(dot("point", "point"))
    cosine = F.try_divide(dot("query", "point"), norms)
    scored = pairs.join(select_vectors("query"), "query").join(
        select_vectors("point"), "point"
    )
    scored = scored.select("query", "point", cosine.alias("score"))
    # Duplicate vectors tie, so only their `count` smallest ids, excluding the query's, can rank.
    candidate_ids = top_per_key(id_mapping, ["point"], ["vec_id"], count + 1).select(
        "point", "vec_id"
    )
    rank_order = [F.desc("score"), "vec_id"]
    top_candidates = top_per_key(
        scored.join(candidate_ids, "point"), ["query"], rank_order, count + 1
    )
    queries = id_mapping.filter("asked").select(
        F.col("point").alias("query"), F.col("vec_id").alias("query_id")
    )
    matches = queries.join(top_candidates.hint("rebalance"), "query").filter(
        F.col("query_id") != F.col("vec_id")
    )
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_per_key(deduplicated, ["query_id"], rank_order, count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _best(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    count: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``count`` nearest ids among unit vectors, breaking ties by smaller id."""
    if not len(ids):
        return
    id_order = np.argsort(ids)
    vectors = vectors[id_order]
    ids, group_starts = np.unique(ids[id_order], return_index=True)
    count = min(count, len(ids))
    batch_size = max(1, _SCORES_PER_BATCH // len(vectors))
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ vectors.T
        if len(ids) < len(vectors):
            scores = np.maximum.reduceat(scores, group_starts, axis=1)
        rows, columns = np.nonzero(
            scores >= np.partition(scores, -count)[:, -count, None]
        )
        score_order = np.lexsort((-scores[rows, columns], rows))
        top_indices = score_order[
            np.arange(len(rows)) - np.searchsorted(rows, rows) < count
        ]
        rows = rows[top_indices]
        columns = columns[top_indices]
        arrays = [
            query_ids[start + rows],
            ids[columns],
            scores[rows, columns].astype(np.float64),
        ]
        yield pa.record_batch(arrays, ["query", "point", "score"])


def _to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    has_value = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
