"""Shingle sets, bottom-k sketches, and pairwise comparison of a block within a single task."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import xxhash

from shelfwise.llm.support.texts import iter_text_chunks

# Overlaps from longer posting lists are counted by matrix multiplication instead of pair by pair.
_SHORT_POSTING_LIST_SIZE = 8
_MAX_MATRIX_CELLS = 1 << 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and sketch accuracy for near-duplicate matching.

    Two texts match if the Jaccard similarity of their shingle sets (``shingle_words`` words per
    shingle) is at least ``threshold``. Sketches of ``sketch_size`` values have a false negative
    probability below ``miss``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 96
    miss: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def lowest_estimate(self) -> float:
        """The estimate cutoff that limits the false negative rate to ``miss`` (Chernoff bound)."""
        size, threshold = self.sketch_size, self.threshold
        for overlap in range(math.floor(threshold * size), 0, -1):
            estimate = overlap / size
            kl_divergence = estimate * math.log(estimate / threshold) + (
                1 - estimate
            ) * math.log((1 - estimate) / (1 - threshold))
            if size * kl_divergence >= -math.log(self.miss):
                return estimate
        return 0.0

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. The leading hashes form the sketch."""
        hashed_chunks = (
            map(xxhash.xxh3_64_intdigest, chunk.lower().split())
            for chunk in iter_text_chunks(text)
        )
        word_hashes = np.concatenate(
            [np.fromiter(chunk, np.uint64) for chunk in hashed_chunks]
        )
        width = min(self.shingle_words, len(word_hashes))
        num_shingles = len(word_hashes) - width + 1
        hashes = word_hashes[:num_shingles].copy()
        for offset in range(1, width):
            hashes *= _HASH_MULTIPLIER
            hashes += word_hashes[offset : offset + num_shingles]
        hashes = np.sort(hashes.view(np.int64))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def plausible(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of pairs whose sketch similarity estimate allows a match.

        Two sketches contain every value of the sets' union up to the smaller of their maxima.
        """
        sketches = [values[: self.sketch_size] for values in sets]
        max_hash = np.iinfo(np.int64).max
        cutoffs = np.array(
            [s[-1] if len(s) == self.sketch_size else max_hash for s in sketches]
        )
        sample_sizes = np.array(
            [sketch.searchsorted(cutoffs, "right") for sketch in sketches], np.int32
        )
        overlaps = count_pairwise_overlaps(sketches)
        return (overlaps > 0) & (
            overlaps
            >= self.lowest_estimate * (sample_sizes + sample_sizes.T - overlaps)
        )

    def linked(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of pairs that pass both the sketch and exact Jaccard checks."""
        sizes = np.array([len(values) for values in sets])
        overlaps = count_pairwise_overlaps(sets)
        union_sizes = sizes[:, None] + sizes - overlaps
        meets_threshold = (
            overlaps * self.ratio.denominator >= union_sizes * self.ratio.numerator
        )
        return self.plausible(sets) & meets_threshold


def count_pairwise_overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every pair of ``sets`` using an inverted index."""
    num_sets = len(sets)
    sizes = [len(values) for values in sets]
    values = np.concatenate(sets)
    sort_order = np.argsort(values)
    values, set_ids = (
        values[sort_order],
        np.repeat(np.arange(num_sets), sizes)[sort_order],
    )
    list_ids = np.concatenate([[0], np.cumsum(values[1:] != values[:-1])])
    is_long_list = np.bincount(list_ids) > _SHORT_POSTING_LIST_SIZE
    in_long_list = is_long_list[list_ids]

    overlaps = np.zeros((num_sets, num_sets), np.int64)
    short_list_ids = list_ids[~in_long_list]
    short_set_ids = set_ids[~in_long_list]
    for offset in range(1, _SHORT_POSTING_LIST_SIZE):
        pair_starts = np.flatnonzero(
            short_list_ids[offset:] == short_list_ids[:-offset]
        )
        if not pair_starts.size:
            break
        np.add.at(
            overlaps,
            (short_set_ids[pair_starts], short_set_ids[pair_starts + offset]),
            1,
        )
    overlaps += overlaps.T

    columns = (np.cumsum(is_long_list) - 1)[list_ids[in_long_list]]
    set_ids = set_ids[in_long_list]
    num_columns = int(is_long_list.sum())
    batch_size = max(1, _MAX_MATRIX_CELLS // num_sets)
    for start in range(0, num_columns, batch_size):
        batch = slice(*np.searchsorted(columns, [start, start + batch_size]))
        incidence = np.zeros(
            (num_sets, min(batch_size, num_columns - start)), np.float32
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Map each node of a symmetric adjacency matrix to the smallest index in its component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
