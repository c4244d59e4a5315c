from __future__ import annotations

import itertools
from random import Random

import numpy as np
import pytest

from shelfwise.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from shelfwise.llm.near_duplicates.sketches import count_pairwise_overlaps
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, words


def compute_expected_groups(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (id_a, shingles_a), (id_b, shingles_b) in itertools.combinations(
        shingles.items(), 2
    ):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            merged = components[id_a] | components[id_b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles[n]), min(components[n]), n == min(components[n]))
        for n, _ in rows
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build a corpus with clustered and chained near duplicates, a shared passage, and threshold and edge cases."""
    rng = Random(1)
    base_words, chain_words, shared_passage, boundary_words = (
        words(rng, count) for count in (150, 260, 100, 104)
    )

    def mutate_words(num_edits: int) -> list[str]:
        positions = rng.sample(range(len(base_words)), num_edits)
        return [
            f"{word}{rng.randrange(3)}" if i in positions else word
            for i, word in enumerate(base_words)
        ]

    word_lists = [
        *(mutate_words(rng.randint(1, 4)) for _ in range(120)),
        *(chain_words[start : start + 100] for start in range(0, 160, 6)),
        *(shared_passage + words(rng, rng.randint(5, 40)) for _ in range(60)),
        *(
            boundary_words,
            boundary_words[:89],
            boundary_words[16:],
            boundary_words[:72],
        ),
    ]
    short_texts = ["Few WORDS", "few\twords ", "words few", "É", "é"]
    all_texts = [
        *map(" ".join, word_lists),
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
        *[generate_prose(rng, 30_000)] * 2,
    ]
    doc_rows = list(zip(rng.sample(range(-100, 900), len(all_texts)), all_texts))
    return doc_rows + doc_rows[:3]


@pytest.mark.parametrize(("percent", "block_members"), [(85, 512), (85, 12), (80, 30)])
def test_connected_components_match_brute_force(spark, rows, percent, block_members):
    result_df = find_near_duplicates(
        documents(spark, rows), SimilaritySettings(percent / 100), block_members
    )
    assert_same_rows(result_df, compute_expected_groups(rows, percent))


def test_pairwise_overlaps_are_exact_for_short_and_long_lists():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.zipf(1.3, size)) for size in rng.integers(1, 300, 40)]
    assert count_pairwise_overlaps(sets).tolist() == [
        [len(np.intersect1d(a, b)) for b in sets] for a in sets
    ]


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    rng = np.random.default_rng(3)
    settings = SimilaritySettings(0.85)
    for _ in range(500):
        hashes = rng.integers(-(2**63), 2**63 - 1, 1800)
        sets = [
            np.sort(subset) for subset in (hashes[:1000], hashes[:850], hashes[800:])
        ]
        assert settings.plausible(sets)[0].tolist() == [True, True, False]


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_prose(Random(4), 200)
    expected = [
        (1, text),
        (3, None),
        (4, None),
        (None, text),
        (5, "one text"),
        (5, "and another"),
    ]
    docs = documents(spark, [*expected, (1, text), (2, text + " more")])
    assert_same_rows(drop_near_duplicates(docs), documents(spark, expected))
