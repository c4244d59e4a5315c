from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from shelfwise.llm import mixing
from tests.builders import table
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def plan(spark, docs, weights: dict, **options):
    weights_df = table(spark, "source string, weight double", weights.items())
    return mixing.plan_mix(mixing.compute_document_sizes(docs), weights_df, **options)


def test_pivotal_sampling_preserves_weighted_total_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    fractions = [0.3, 0.9, 0.5, 0.0, 0.2, 0.7, 1.0, 0.4]
    sizes = [900, 300, 300, 50, 20, 3, 2, 0]
    samples = np.array(
        [mixing.pivot(fractions, sizes, rng.random(8)) for _ in range(20_000)]
    )
    assert samples @ sizes == pytest.approx(np.dot(fractions, sizes))
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() == 1
    assert samples.mean(axis=0) == pytest.approx(fractions, abs=0.012)


def test_deep_tree_reduction_meets_source_targets_regardless_of_partitioning(spark):
    rng = Random(1)
    sources = ["hot"] * 200 + ["tiny"] * 3 + [None] * 60 + ["unwanted"] * 20
    rows = [
        (doc_id, "w " * rng.randint(1, 40), None, source)
        for doc_id, source in enumerate(sources)
    ]
    docs = documents(spark, rows)
    weights = {"hot": 1, "tiny": 5, None: 2, "absent": 9}
    plan_df = plan(spark, docs, weights, fan_in=8)
    assert_same_rows(plan(spark, docs.repartition(7), weights, fan_in=8), plan_df)

    input_sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for _, source, word_count, source_size, targets[source], copies in to_tuples(
        plan_df
    ):
        assert abs(copies - targets[source] / source_size) < 1
        input_sizes[source] += word_count
        sampled_sizes[source] += word_count * copies
    remaining = input_sizes.total() - 3 * input_sizes["tiny"]
    null_target = min(2 * remaining / 3, 3 * input_sizes[None])
    expected = {
        "tiny": 3 * input_sizes["tiny"],
        "hot": remaining - null_target,
        None: null_target,
        "unwanted": 0,
    }
    assert targets == pytest.approx(expected)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 20 for source in input_sizes
    )


def test_apply_mix_replicates_full_rows_according_to_plan(spark):
    rows = [(doc_id, text, None, "few") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id", None, "few"), rows[3], (50, "long " * 200_000, None, None)]
    docs = documents(spark, rows)
    plan_df = plan(spark, docs, {"few": 1, None: 1})
    sizes = dict(to_tuples(plan_df.select("doc_id", "size")))
    assert sizes == {
        0: 0,
        1: 0,
        2: 0,
        3: 2,
        4: 2,
        5: 1,
        6: 2,
        7: 4,
        None: 2,
        50: 200_000,
    }
    input_rows = to_tuples(docs)
    assert_same_rows(
        mixing.apply_mix(docs, plan_df), input_rows[:-1] * 3 + input_rows[-1:]
    )


@pytest.mark.parametrize("rows", [[], [(1, "", None, "a")]])
def test_mix_is_empty_when_corpus_has_no_words(spark, rows):
    docs = documents(spark, rows)
    assert mixing.apply_mix(docs, plan(spark, docs, {"a": 1})).isEmpty()
