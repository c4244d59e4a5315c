"""Training and tuning of the factor model. ``views`` are rows from ``activity.interactions``.

Training is deterministic given the views, settings and seed, at any scale and on any cluster.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.als_blocks import PAIRS_PER_BLOCK, Blocks
from shelfwise.operators.factors import (
    EXPLICIT_SETTINGS,
    FACTOR_SCHEMA,
    PAIR_KEYS,
    AlsSettings,
    FactorModel,
    count_views_per_pair,
)
from shelfwise.sources.parquet import empty_table
from shelfwise.sources.scratch import materialize

SEED = 42

# Hyperparameter grid over rank, iterations and regularization.
PARAM_GRID = tuple(
    AlsSettings(*params) for params in itertools.product((10, 50), (5, 10), (0.01, 0.1))
)
TRAIN_FRACTION = 0.8

# Maximum iterations between factor checkpoints, which bounds recomputation after executor loss.
_CHECKPOINT_INTERVAL = 5
_DRAWS_PER_ROW = 10_000


@dataclass(frozen=True)
class TuningResult:
    """Validation error of each candidate on one split. Errors are None if no views were scored."""

    errors: dict[AlsSettings, float | None]
    views: int
    training_views: int
    scored_views: int

    @property
    def best(self) -> AlsSettings:
        """The candidate with the lowest error. Ties go to the first candidate."""
        return min(self.errors, key=lambda settings: self.errors[settings] or 0.0)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per candidate."""
        counts = (self.views, self.training_views, self.scored_views)
        rows = [
            (
                i,
                settings.rank,
                settings.iterations,
                settings.regularization,
                *counts,
                rmse,
                settings == self.best,
            )
            for i, (settings, rmse) in enumerate(self.errors.items(), start=1)
        ]
        return spark.createDataFrame(
            rows,
            "candidate int, model_rank int, iterations int, regularization double, views long, "
            "training_views long, scored_views long, rmse double, is_best boolean",
        )


def fit(
    views: DataFrame,
    settings: AlsSettings = EXPLICIT_SETTINGS,
    seed: int = SEED,
    pairs_per_block: int = PAIRS_PER_BLOCK,
) -> FactorModel:
    """Fit the model and materialize its factors. Return an empty model if there are no views."""
    blocks = Blocks.of(
        materialize(count_views_per_pair(views)), pairs_per_block, settings.rank
    )
    if not blocks.count:
        empty_factors = empty_table(views.sparkSession, FACTOR_SCHEMA)
        return FactorModel(empty_factors, empty_factors, settings)
    checkpoints = _get_checkpoint_iterations([settings])
    *_, factor_dfs = blocks.sweeps(
        [settings], checkpoints, seed, users_only=checkpoints[:-1]
    )
    return FactorModel(*(df.select("id", "features") for df in factor_dfs), settings)


def tune(
    views: DataFrame,
    grid: Sequence[AlsSettings] = PARAM_GRID,
    seed: int = SEED,
    train_fraction: float = TRAIN_FRACTION,
) -> TuningResult:
    """Fit and evaluate every candidate on one random train/validation split of the views.

    All candidates are fitted in one run. Those with fewer iterations are scored at checkpoints.
    """
    split = materialize(_split(count_views_per_pair(views), seed, train_fraction))
    total_views, training_views = split.agg(F.sum("views"), F.sum("training")).first()
    pairs = split.selectExpr(
        *PAIR_KEYS, "views - training as held_out", "training as views"
    )
    checkpoints = _get_checkpoint_iterations(grid)
    model_by_candidate = {
        settings: replace(settings, iterations=checkpoints[-1]) for settings in grid
    }
    models = list(dict.fromkeys(model_by_candidate.values()))
    blocks = Blocks.of(pairs, weights=sum(model.rank for model in models))

    scored_views, errors = 0, dict.fromkeys(grid)
    if training_views:
        scored_in_blocks = "user_id" not in blocks.split_sides
        users_only = checkpoints if scored_in_blocks else ()
        snapshots = blocks.sweeps(
            models, checkpoints, seed, users_only, ends_with_scores=scored_in_blocks
        )
        for iteration, factor_dfs in zip(checkpoints, snapshots):
            if completed := [
                settings for settings in grid if settings.iterations == iteration
            ]:
                scored_views, model_errors = blocks.held_out_errors(models, *factor_dfs)
                errors.update(
                    {
                        settings: model_errors[model_by_candidate[settings]]
                        for settings in completed
                    }
                )
    return TuningResult(errors, total_views or 0, training_views or 0, scored_views)


def _split(counts: DataFrame, seed: int, train_fraction: float) -> DataFrame:
    """Count each pair's ``training`` views, sampled by hashing the seed, pair and view index."""
    chunk_starts = F.sequence(F.lit(1), "views", F.lit(_DRAWS_PER_ROW))
    view_indices = F.sequence(
        "start", F.least("views", F.col("start") + (_DRAWS_PER_ROW - 1))
    )
    threshold = (2 * train_fraction - 1) * 2.0**63
    sampled = F.filter(
        view_indices,
        lambda index: F.xxhash64(F.lit(seed), *PAIR_KEYS, index) < threshold,
    )
    chunked = counts.withColumn("start", F.explode(chunk_starts))
    return chunked.groupBy(*PAIR_KEYS, "views").agg(
        F.sum(F.size(sampled)).alias("training")
    )


def _get_checkpoint_iterations(grid: Sequence[AlsSettings]) -> list[int]:
    """Return the iterations after which factors are checkpointed, in ascending order."""
    final_iters = {settings.iterations for settings in grid}
    return sorted(
        {
            *final_iters,
            *range(
                _CHECKPOINT_INTERVAL, max(final_iters, default=0), _CHECKPOINT_INTERVAL
            ),
        }
    )
