"""Batched solvers for the small per-id least-squares problems of ALS, run within a task.

An id's normal equations are packed into one row of *sums*: the flattened matrix, the right-hand
side and the rating count. Partial sums are additive, so the result does not depend on how the
ratings are partitioned across tasks.
See Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets" (2008).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfwise.operators.factors import AlsSettings

_MAX_ELEMENTS_PER_BATCH = 1 << 16
_MIN_ROWS_PER_ID = 10
_MAX_FULL_EXCHANGES = 3
_MIN_REGULARIZATION = 1e-9


def sums_length(rank: int) -> int:
    return rank * rank + rank + 1


def batch_runs_by_size(
    sizes: np.ndarray, rank: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch non-empty runs of similar size, yielding run indices and row indices padded with -1."""
    starts = np.cumsum(sizes) - sizes
    widths = (sizes > 0) << np.ceil(np.log2(sizes.clip(min=1))).astype(int)
    for width in np.unique(widths[sizes > 0]):
        run_indices = np.flatnonzero(widths == width)
        offsets = np.arange(width)
        batch_size = max(
            1, _MAX_ELEMENTS_PER_BATCH // (rank * max(_MIN_ROWS_PER_ID, width))
        )
        for batch in np.split(
            run_indices, range(batch_size, len(run_indices), batch_size)
        ):
            yield batch, np.where(
                offsets < sizes[batch, None], starts[batch, None] + offsets, -1
            )


def sums(
    fixed_factors: np.ndarray, views: np.ndarray, settings: AlsSettings
) -> np.ndarray:
    """Build each id's packed normal equations from ``fixed_factors`` and their view counts."""
    fixed_factors = fixed_factors.astype(np.float64)
    observed = views > 0
    # With implicit feedback, `solve` adds the Gram matrix, which counts every pair once as
    # unobserved. Observed pairs add extra confidence and have a preference of 1.
    weights = views * settings.alpha if settings.implicit else views.astype(np.float64)
    rhs_weights, ratings = (
        (weights + observed, observed) if settings.implicit else (weights, views)
    )
    matrices = (fixed_factors.mT * weights[:, None]) @ fixed_factors
    rhs = (rhs_weights[:, None] @ fixed_factors)[:, 0]
    return np.column_stack([matrices.reshape(len(views), -1), rhs, ratings.sum(axis=1)])


def solve(
    rows: np.ndarray, gram: np.ndarray | None, settings: AlsSettings
) -> np.ndarray:
    """Solve fully aggregated normal equations for non-negative factors.

    Implicit feedback requires ``gram``, the Gram matrix of all fixed factors.
    """
    rank = settings.rank
    matrices = rows[:, : rank * rank] + (
        gram.ravel()[: rank * rank] if settings.implicit else 0
    )
    matrices[:, :: rank + 1] += rows[:, -1:] * max(
        settings.regularization, _MIN_REGULARIZATION
    )
    rhs = rows[:, rank * rank : -1]
    return solve_non_negative(matrices.reshape(-1, rank, rank), rhs).astype(np.float32)


def solve_from_factors(
    fixed_factors: np.ndarray,
    views: np.ndarray,
    gram: np.ndarray | None,
    settings: AlsSettings,
) -> np.ndarray:
    """Compute the equivalent of ``solve(sums(...))`` for ids whose fixed factors are all given.

    With explicit feedback the solution is a linear combination of the fixed factors, so ids with
    few of them use the smaller dual system, with one equation per fixed factor. The normal
    equations are then built only for ids whose solution has a negative component.
    """
    num_ids, width = views.shape
    if settings.implicit or width >= settings.rank:
        return solve(sums(fixed_factors, views, settings), gram, settings)
    sqrt_weights = np.sqrt(views, dtype=np.float64)[..., None]
    scaled = fixed_factors * sqrt_weights
    diagonal = np.arange(width)
    systems = scaled @ scaled.mT
    penalties = views.sum(axis=1) * max(settings.regularization, _MIN_REGULARIZATION)
    systems[:, diagonal, diagonal] += penalties.reshape(num_ids, 1)
    factors = (np.linalg.solve(systems, sqrt_weights).mT @ scaled)[:, 0]
    if (infeasible := (factors < 0).any(axis=1)).any():
        factors[infeasible] = solve(
            sums(fixed_factors[infeasible], views[infeasible], settings), gram, settings
        )
    return factors.astype(np.float32)


def solve_non_negative(matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the exact x >= 0 that minimizes ``x A x / 2 - b x`` for each A and b.

    Uses block principal pivoting (Judice and Pires, 1994), which exchanges all infeasible variables
    between the free and active sets. If progress stalls, it falls back to single pivots, which
    guarantees termination.
    """
    num_systems, rank = rhs.shape
    solutions, free = np.zeros_like(rhs), np.ones_like(rhs, bool)
    min_infeasible, stalls = np.full(num_systems, rank + 1), np.zeros(num_systems, int)
    tol = 1e-10 * np.abs(rhs).max(axis=1, keepdims=True, initial=0)
    unsolved, systems = np.arange(num_systems), matrices
    for _ in range(1000 * rank):
        candidate = np.linalg.solve(systems, (rhs * free)[..., None])
        gradients = (matrices @ candidate)[..., 0] - rhs
        solutions[unsolved] = candidate[..., 0]
        infeasible = np.where(free, candidate[..., 0] < 0, gradients < -tol)
        num_infeasible = infeasible.sum(axis=1)
        if not num_infeasible.any():
            return solutions
        stalls, min_infeasible = np.where(
            num_infeasible < min_infeasible, 0, stalls + 1
        ), np.minimum(num_infeasible, min_infeasible)
        first_infeasible = infeasible & (infeasible.cumsum(axis=1) == 1)
        free = free ^ np.where(
            stalls[:, None] < _MAX_FULL_EXCHANGES, infeasible, first_infeasible
        )
        unsolved, matrices, rhs, free, min_infeasible, stalls, tol = (
            arr[num_infeasible > 0]
            for arr in (unsolved, matrices, rhs, free, min_infeasible, stalls, tol)
        )
        systems = np.where(free[:, None] & free[..., None], matrices, np.eye(rank))
    raise ArithmeticError(f"{len(unsolved)} factors did not converge")
