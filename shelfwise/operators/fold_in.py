"""ALS fold-in: solve for user or product factors while holding the other side fixed."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.vectors import vector_sum
from shelfwise.operators import least_squares
from shelfwise.operators.factors import AlsSettings, FactorModel, count_views_per_pair
from shelfwise.operators.retrieval import as_matrix, as_vectors
from shelfwise.shipping import ship_package


def fold_in_new_users(model: FactorModel, views: DataFrame) -> DataFrame:
    """Compute factors for unseen users with ``solve_factors``, without retraining the model."""
    counts = count_views_per_pair(views).toDF("id", "partner", "views")
    return solve_factors(
        counts.join(model.users, "id", "left_anti"), model.products, model.settings
    )


def solve_factors(
    counts: DataFrame, fixed_factors: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Return ``id``, ``features`` and ``known_views`` for ids with a partner in ``fixed_factors``.

    ``counts`` holds the ``views`` per ``id`` and ``partner``. Spark sums each id's normal
    equations, so each id reduces to one small row regardless of its view count.
    """
    ship_package(counts.sparkSession)
    gram = None
    if settings.implicit:
        gram_terms = fixed_factors.withColumns({"id": F.lit(0), "views": F.lit(1)})
        gram_row = _compute_partial_sums(gram_terms, AlsSettings(settings.rank)).first()
        gram = gram_row and np.array(gram_row.sums)
    with_factors = counts.join(fixed_factors.toDF("partner", "features"), "partner")
    return _compute_partial_sums(with_factors, settings).mapInArrow(
        partial(_solve_batches, gram, settings),
        "id int, features array<float>, known_views long",
    )


def _compute_partial_sums(terms: DataFrame, settings: AlsSettings) -> DataFrame:
    return (
        terms.select("id", "features", F.col("views").cast("long"))
        .sortWithinPartitions("id")
        .mapInArrow(
            partial(_sum_batches, settings), "id int, sums array<double>, views long"
        )
        .groupBy("id")
        .agg(
            vector_sum(F.col("sums")).alias("sums"), F.sum("views").alias("known_views")
        )
    )


def _sum_batches(
    settings: AlsSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        factors = as_matrix(batch["features"])
        views = np.append(batch["views"], 0)
        ids, run_lengths = np.unique(batch["id"], return_counts=True)
        for run_indices, row_indices in least_squares.batch_runs_by_size(
            run_lengths, settings.rank
        ):
            sums = as_vectors(
                least_squares.sums(factors[row_indices], views[row_indices], settings)
            )
            yield pa.record_batch(
                {
                    "id": ids[run_indices],
                    "sums": sums,
                    "views": views[row_indices].sum(axis=1),
                }
            )


def _solve_batches(
    gram: np.ndarray | None, settings: AlsSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = as_vectors(
            least_squares.solve(as_matrix(batch["sums"]), gram, settings)
        )
        yield batch.select(["id", "known_views"]).add_column(1, "features", features)
