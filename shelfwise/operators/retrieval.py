"""Top-k maximum inner product search over product vectors, without scoring all pairs.

Products are clustered into cells of bounded size, each summarized by a cone and a box that bound
its scores (Ram and Gray, "Maximum Inner-Product Search using Cone Trees", 2012). The vectors with
the largest norms, which score highest for most queries, go in a dedicated leader cell. A query
first probes that cell and the one with the best-scoring centroid. The resulting scores set a
threshold, and it then probes only the cells whose upper bound exceeds that threshold. Queries and
products are equi-joined on the cell; only the summaries are broadcast.

Queries and products have an int ``id`` and a ``features`` column, and are read several times.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.vectors import squared_norm, vector_sum
from shelfwise.operators.ranking import top_per_key
from shelfwise.shipping import ship_package
from shelfwise.sources.scratch import materialize

# Cell summaries in columnar form, and a function returning a query-by-cell mask of cells to probe.
CellSummaries = dict[str, np.ndarray]
CellSelector = Callable[[CellSummaries, np.ndarray, np.ndarray], np.ndarray]

_LEADER_CELL_ID = -1
_CLUSTERING_PASSES = 3
_QUERIES_PER_GROUP = 2_000
_MAX_SCORES_PER_BATCH = 1 << 17
# A bound this close to the threshold differs only by rounding error. The factors themselves have
# seven significant digits.
_TOLERANCE = 1e-12

_SUMMARY_SCHEMA = (
    "cell long, centre array<double>, low array<double>, high array<double>, "
    "length double, angle double"
)
_SCORE_SCHEMA = "id int, product_id int, score double"


class ProductCells:
    """A reusable search index of product vectors clustered into cells."""

    def __init__(self, products: DataFrame):
        spark = products.sparkSession
        ship_package(spark)
        total = products.count()
        self._cells = materialize(_assign_cells(products, total)) if total else None
        self._summaries = (
            spark.sparkContext.broadcast(_collect_cell_summaries(self._cells))
            if total
            else None
        )

    def best(
        self,
        queries: DataFrame,
        count: int,
        excluded: DataFrame | None = None,
        further_cells: int | None = None,
    ) -> DataFrame:
        """Return each query's top ``count`` products: ``id``, ``rank``, ``product_id``, ``score``.

        ``excluded`` holds distinct (``id``, ``product_id``) pairs to skip. The result is exact
        unless ``further_cells`` is set, which limits the additional cells probed by queries that
        already have ``count`` results.
        """
        if self._cells is None:
            return _rank_top_k(
                queries.sparkSession.createDataFrame([], _SCORE_SCHEMA), count
            )
        if excluded is not None:
            cell_assignments = self._cells.select(
                F.col("id").alias("product_id"), "cell"
            )
            excluded = materialize(excluded.join(cell_assignments, "product_id"))

        def probe_cells(barred: DataFrame, select_cells: CellSelector) -> DataFrame:
            routed_queries = materialize(
                _with_candidate_cells(barred, self._summaries, select_cells)
            )
            probes = routed_queries.withColumn("cell", F.explode("cells")).drop("cells")
            exclusions = (
                None
                if excluded is None
                else _filter_to_probed_cells(excluded, routed_queries)
            )
            return _score(probes, self._cells, exclusions, count)

        initial_queries = queries.withColumn("bar", F.lit(-math.inf))
        initial_top_k = materialize(
            _rank_top_k(probe_cells(initial_queries, _select_initial_cells), count)
        )
        thresholds = initial_top_k.filter(F.col("rank") == count).select(
            "id", F.col("score").alias("bar")
        )
        with_thresholds = queries.join(thresholds, "id", "left").fillna(
            -math.inf, "bar"
        )
        extra_scores = probe_cells(
            with_thresholds, partial(_select_cells_above_threshold, limit=further_cells)
        )
        return _rank_top_k(initial_top_k.drop("rank").unionByName(extra_scores), count)


def search_top_products(
    queries: DataFrame,
    products: DataFrame,
    count: int,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Build a ``ProductCells`` index and run a single exact search."""
    return ProductCells(products).best(queries, count, excluded)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=dtype).reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def find_indices(known: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    """Return the index of each lookup id in the distinct ``known`` ids, or -1 if it is missing."""
    return pc.index_in(lookup_ids, pa.array(known)).fill_null(-1).to_numpy()


def _rank_top_k(scores: DataFrame, count: int) -> DataFrame:
    ranked = top_per_key(scores, ["id"], [F.desc("score"), "product_id"], count)
    return ranked.select("id", "rank", "product_id", "score")


def _assign_cells(products: DataFrame, total: int) -> DataFrame:
    """Assign each product a ``cell``: the leader cell, a k-means cluster, or part of a large one.

    Cells hold about ``4 * sqrt(total)`` products. With 32-bit ids, there are at most 2 ** 15 cells.
    """
    cell_size = math.ceil(4 * math.sqrt(total))
    num_clusters = math.ceil(total / cell_size)
    centroids = as_matrix(
        products.orderBy(F.xxhash64("id")).limit(num_clusters).toArrow()["features"]
    )
    for _ in range(_CLUSTERING_PASSES):
        by_cluster = _with_cluster(products, centroids).groupBy("cluster")
        sums = (
            by_cluster.agg(vector_sum(F.col("features")), F.count("*"))
            .toArrow()
            .sort_by("cluster")
        )
        centroids = as_matrix(sums[1]) / sums[2].to_numpy()[:, None]
        if len(centroids) == 1:
            break

    top_by_norm = products.orderBy(squared_norm("features").desc(), "id").limit(
        cell_size
    )
    clustered = _with_cluster(products.join(top_by_norm, "id", "left_anti"), centroids)
    split_counts = clustered.groupBy("cluster").agg(
        F.ceil(F.count("*") / cell_size).alias("parts")
    )
    cell = (
        F.pmod(F.hash("id"), F.col("parts")) * num_clusters + F.col("cluster")
    ).alias("cell")
    return (
        clustered.join(F.broadcast(split_counts), "cluster")
        .select("id", "features", cell)
        .unionByName(top_by_norm.withColumn("cell", F.lit(_LEADER_CELL_ID)))
    )


def _with_cluster(products: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add a ``cluster`` column with the index of each product's nearest centroid."""

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, _MAX_SCORES_PER_BATCH // len(centroids))
        half_sq_norms = (centroids**2).sum(axis=1) / 2
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                similarity = as_matrix(chunk["features"]) @ centroids.T - half_sq_norms
                yield chunk.append_column(
                    "cluster", pa.array(similarity.argmax(axis=1))
                )

    return products.mapInArrow(
        assign_clusters, products.withColumn("cluster", F.lit(0).cast("long")).schema
    )


def _collect_cell_summaries(cells: DataFrame) -> CellSummaries:
    table = (
        cells.groupBy("cell")
        .applyInArrow(_summarize_cell, _SUMMARY_SCHEMA)
        .toArrow()
        .sort_by("cell")
    )
    return {
        name: as_matrix(column) if pa.types.is_list(column.type) else column.to_numpy()
        for name, column in zip(table.column_names, table.columns)
    }


def _summarize_cell(cell: pa.Table) -> pa.Table:
    vectors = as_matrix(cell["features"])
    centroid = vectors.mean(axis=0)
    summary = {
        "cell": cell["cell"][0].as_py(),
        "centre": centroid,
        "low": vectors.min(axis=0),
        "high": vectors.max(axis=0),
        "length": np.linalg.norm(vectors, axis=1).max(),
        "angle": _angles(vectors, centroid[None]).max(),
    }
    return pa.Table.from_pylist([summary])


def _angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    cosines = np.divide(
        left @ right.T,
        norm_products,
        out=np.ones_like(norm_products),
        where=norm_products > 0,
    )
    return np.arccos(cosines.clip(-1, 1))


def _upper_bounds(cells: CellSummaries, vectors: np.ndarray) -> np.ndarray:
    """Compute an upper bound on the product scores for each query and cell."""
    box_bounds = (
        vectors.clip(min=0) @ cells["high"].T + vectors.clip(max=0) @ cells["low"].T
    )
    min_angles = (_angles(vectors, cells["centre"]) - cells["angle"]).clip(0, np.pi / 2)
    cone_bounds = np.outer(np.linalg.norm(vectors, axis=1), cells["length"]) * np.cos(
        min_angles
    )
    return np.minimum(box_bounds, cone_bounds)


def _select_initial_cells(
    cells: CellSummaries, vectors: np.ndarray, bars: np.ndarray
) -> np.ndarray:
    best_indices = np.einsum("qf,cf->qc", vectors, cells["centre"]).argmax(axis=1)
    return (cells["cell"][best_indices, None] == cells["cell"]) | (
        cells["cell"] == _LEADER_CELL_ID
    )


def _select_cells_above_threshold(
    cells: CellSummaries, vectors: np.ndarray, bars: np.ndarray, limit: int | None
) -> np.ndarray:
    bounds = _upper_bounds(cells, vectors)
    bounds -= _TOLERANCE * np.abs(bounds)
    bounds[_select_initial_cells(cells, vectors, bars)] = -np.inf
    probe_mask = bounds > bars[:, None]
    if limit is not None:
        ranks = (-bounds).argsort(axis=1).argsort(axis=1)
        probe_mask &= (ranks < limit) | np.isinf(bars)[:, None]
    return probe_mask


def _with_candidate_cells(
    barred: DataFrame, summaries: Broadcast, select_cells: CellSelector
) -> DataFrame:
    """Add the ``cells`` chosen by ``select_cells``, dropping queries with none to probe.

    ``barred`` holds the queries, with each one's score threshold in the ``bar`` column.
    """

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = summaries.value
        chunk_size = max(1, _MAX_SCORES_PER_BATCH // len(cells["cell"]))
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                probe_mask = select_cells(
                    cells, as_matrix(chunk["features"]), chunk["bar"].to_numpy()
                )
                probe_counts = probe_mask.sum(axis=1)
                offsets = np.append(0, probe_counts.cumsum()).astype(np.int32)
                cell_lists = pa.ListArray.from_arrays(
                    offsets, cells["cell"][probe_mask.nonzero()[1]]
                )
                yield chunk.append_column("cells", cell_lists).filter(probe_counts > 0)

    queries = barred.select("id", "features", "bar")
    output_template = queries.withColumn("cells", F.lit(None).cast("array<long>"))
    return queries.mapInArrow(route_queries, output_template.schema)


def _filter_to_probed_cells(
    excluded: DataFrame, routed_queries: DataFrame
) -> DataFrame:
    """Keep the ``excluded`` pairs in cells their query probes. Others cannot affect its results."""
    query_cells = routed_queries.select(F.col("id").alias("visitor"), "cells")
    is_probed = (F.col("id") == F.col("visitor")) & F.array_contains(
        "cells", F.col("cell")
    )
    return excluded.join(query_cells, is_probed, "left_semi")


def _score(
    visits: DataFrame, cells: DataFrame, excluded: DataFrame | None, count: int
) -> DataFrame:
    """Return the top ``count`` products above the threshold per query-cell pair in ``visits``."""
    # Probes are skewed towards a few hot cells, so salt the queries and replicate each cell per salt.
    # The salt counts have one row per cell, which bounds the size of the broadcast.
    salt_counts = visits.groupBy("cell").agg(
        F.ceil(F.count("*") / _QUERIES_PER_GROUP).alias("groups")
    )
    salted = visits.join(F.broadcast(salt_counts), "cell").withColumn(
        "group", F.pmod(F.hash("id"), F.col("groups"))
    )
    replicated = cells.join(F.broadcast(salt_counts), "cell").select(
        F.col("cell").alias("product_cell"),
        F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("product_group"),
        F.col("id").alias("product_id"),
        F.col("features").alias("product_features"),
    )
    if excluded is not None:
        # Collect per cell so that the cell size bounds the array, even for the most active user.
        exclusion_lists = excluded.groupBy("id", "cell").agg(
            F.collect_list("product_id").alias("skipped")
        )
        salted = salted.join(exclusion_lists, ["id", "cell"], "left")
    cogrouped = salted.groupBy("cell", "group").cogroup(
        replicated.groupBy("product_cell", "product_group")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _score_group(left, right, count), _SCORE_SCHEMA
    )


def _score_group(visits: pa.Table, products: pa.Table, count: int) -> pa.Table:
    results = {"id": [], "product_id": [], "score": []}
    if len(visits) and len(products):
        products = products.sort_by("product_id")
        product_ids = products["product_id"].to_numpy()
        factors = as_matrix(products["product_features"]).T.copy()
        for queries in visits.to_batches(
            max(1, _MAX_SCORES_PER_BATCH // len(products))
        ):
            scores = as_matrix(queries["features"]) @ factors
            if "skipped" in queries.column_names:
                excluded_ids = queries["skipped"]
                excluded_indices = product_ids.searchsorted(
                    pc.list_flatten(excluded_ids).to_numpy()
                )
                scores[
                    pc.list_parent_indices(excluded_ids).to_numpy(), excluded_indices
                ] = -np.inf
            query_ids = queries["id"].to_numpy()
            thresholds = queries["bar"].to_numpy()
            row_indices = np.arange(len(queries))
            for _ in range(count):
                best_indices = scores.argmax(axis=1)
                best_scores = scores[row_indices, best_indices]
                scores[row_indices, best_indices] = -np.inf
                above_threshold = best_scores > thresholds
                results["id"].append(query_ids[above_threshold])
                results["product_id"].append(product_ids[best_indices[above_threshold]])
                results["score"].append(best_scores[above_threshold])
    dtypes = (pa.int32(), pa.int32(), pa.float64())
    columns = [
        pa.chunked_array(chunks, dtype)
        for chunks, dtype in zip(results.values(), dtypes)
    ]
    return pa.table(columns, names=list(results)).combine_chunks()
