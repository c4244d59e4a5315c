"""Histogram-based bin packing of piece lengths into sequences (based on Krell et al., 2021).

The cost depends on the sequence capacity, not on the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A combination of piece ``lengths`` shared by ``repeats`` sequences."""

    lengths: Counter[int]
    repeats: int


def plan_layouts(
    histogram: np.ndarray, num_buckets: int = 64, depth: int = 6
) -> list[Layout]:
    """Plan layouts for all pieces in ``histogram``, indexed by length from 0 to the capacity."""
    remaining = histogram.astype(np.int64)
    return [
        *fit_layouts(remaining, num_buckets, depth),
        *pack_residual_best_fit(remaining),
    ]


def fit_layouts(
    histogram: np.ndarray, num_buckets: int, depth: int
) -> Iterator[Layout]:
    """Yield exact-fit layouts of up to ``depth`` pieces, chosen by non-negative least squares.

    There would be too many patterns over exact lengths, so lengths are rounded into ``num_buckets``
    buckets. Each pattern is then filled with the best-fitting lengths from its buckets. Allocated
    pieces are subtracted from ``histogram`` in place.
    """
    capacity = len(histogram) - 1
    num_buckets = min(num_buckets, capacity)
    bucket_by_length = np.rint(np.arange(capacity + 1) * num_buckets / capacity).astype(
        int
    )
    patterns, packing_matrix = _enumerate_patterns(num_buckets, depth)
    repeats = nonnegative_least_squares(
        packing_matrix, np.bincount(bucket_by_length, histogram)[1:]
    )
    counts = np.floor(repeats + 1e-6).astype(np.int64)
    for index in np.flatnonzero(counts):
        candidates = [
            np.flatnonzero(bucket_by_length == bucket) for bucket in patterns[index]
        ]
        remaining_repeats = int(counts[index])
        while remaining_repeats and (lengths := _find_exact_fit(histogram, candidates)):
            layout = _allocate_layout(histogram, lengths, remaining_repeats)
            remaining_repeats -= layout.repeats
            yield layout


def pack_residual_best_fit(histogram: np.ndarray) -> Iterator[Layout]:
    """Pack all remaining pieces by best fit, longest first, consuming ``histogram`` in place."""
    capacity = len(histogram) - 1
    while histogram.any():
        remaining = histogram.copy()
        lengths = Counter()
        free_space = capacity
        while (candidates := np.flatnonzero(remaining[: free_space + 1])).size:
            length = int(candidates[-1])
            if lengths and length < free_space:
                # Prefer two pieces that fill the free space exactly over one that leaves a gap.
                paired = candidates[
                    remaining[free_space - candidates] > (2 * candidates == free_space)
                ]
                length = int(paired[-1]) if paired.size else length
            count = max(1, min(int(remaining[length]), free_space // length - 1))
            lengths[length] += count
            remaining[length] -= count
            free_space -= length * count
        yield _allocate_layout(histogram, lengths, int(histogram.max()))


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` minimizing ``||matrix @ x - target||`` (Lawson and Hanson, 1974)."""
    solution = np.zeros(matrix.shape[1])
    passive_set = np.empty(0, np.intp)
    residual = target.astype(np.float64)
    tolerance = 1e-10 * max(1.0, float(np.abs(target).max()))
    while (neg_gradient := residual @ matrix).max() > tolerance:
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while (trial := np.linalg.lstsq(matrix[:, passive_set], target)[0]).min() <= 0:
            current = solution[passive_set]
            step_limits = np.where(
                trial <= 0, current / np.maximum(current - trial, 1e-300), np.inf
            )
            solution[passive_set] = current + step_limits.min() * (trial - current)
            solution[passive_set[step_limits.argmin()]] = 0
            passive_set = np.delete(passive_set, step_limits.argmin())
        solution[passive_set] = trial
        prev_error = residual @ residual
        residual = target - matrix[:, passive_set] @ trial
        if residual @ residual >= prev_error:
            break
    return solution


@lru_cache(maxsize=1)
def _enumerate_patterns(
    total: int, depth: int
) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """Return the integer partitions of ``total`` into up to ``depth`` parts, with part counts."""

    def iter_partitions(
        remainder: int, max_size: int, max_parts: int
    ) -> Iterator[tuple[int, ...]]:
        if not remainder:
            yield ()
        elif max_parts:
            for first in range(
                min(remainder, max_size), (remainder - 1) // max_parts, -1
            ):
                yield from (
                    (first, *tail)
                    for tail in iter_partitions(remainder - first, first, max_parts - 1)
                )

    patterns = list(iter_partitions(total, total, depth))
    part_counts = np.array(
        [np.bincount(pattern, minlength=total + 1)[1:] for pattern in patterns], float
    )
    return patterns, part_counts.T


def _find_exact_fit(
    histogram: np.ndarray, candidates: list[np.ndarray]
) -> Counter[int] | None:
    """Pick one available length per candidate array to fill a sequence exactly, or return None."""
    free_space = len(histogram) - 1
    available = [lengths[histogram[lengths] > 0].tolist() for lengths in candidates]
    # Subset-sum bitsets, one per slot: bit s is set if the slots after it can add up to s.
    suffix_masks = [1]
    for options in available[:0:-1]:
        reachable = 0
        for length in options:
            reachable |= suffix_masks[-1] << length
        suffix_masks.append(reachable)
    selected: Counter[int] = Counter()
    for options, mask in zip(available, reversed(suffix_masks)):
        feasible = [
            n
            for n in options
            if n <= free_space
            and mask >> free_space - n & 1
            and histogram[n] > selected[n]
        ]
        if not feasible:
            return None
        length = max(feasible, key=lambda n: histogram[n] // (selected[n] + 1))
        selected[length] += 1
        free_space -= length
    return selected


def _allocate_layout(
    histogram: np.ndarray, lengths: Counter[int], max_repeats: int
) -> Layout:
    repeats = min(
        max_repeats,
        *(int(histogram[length]) // count for length, count in lengths.items()),
    )
    for length, count in lengths.items():
        histogram[length] -= count * repeats
    return Layout(lengths, repeats)
