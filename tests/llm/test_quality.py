from __future__ import annotations

from random import Random

import numpy as np
import pytest

from shelfwise.llm import quality
from shelfwise.llm.quality import attention
from shelfwise.llm.quality.passages import PASSAGE_BYTES
from tests.builders import table
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, words
from tests.llm.gradients import assert_gradients

LABEL_SCHEMA = "doc_id long, quality int"


def generate_spam(rng: Random) -> str:
    return "$$$ ".join(words(rng, 100)).upper()


def generate_examples(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs. Every third text has one spam paragraph and is labelled 0."""
    rng, examples = Random(seed), []
    for i in range(count):
        paragraphs = [generate_prose(rng, 100) for _ in range(rng.randint(1, 8))]
        if i % 3 == 0:
            paragraphs[rng.randrange(len(paragraphs))] = generate_spam(rng)
        examples.append(("\n".join(paragraphs), int(i % 3 > 0)))
    return examples


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_examples(1, 300))
    docs = documents(
        spark, [*enumerate(texts), (0, texts[0]), (900, "unrated"), (None, "no id")]
    )
    label_rows = [
        *enumerate(labels),
        (0, labels[0]),
        (900, None),
        (900, 7),
        (901, 0),
        (None, 1),
    ]
    return quality.fit_quality_model(
        docs, table(spark, LABEL_SCHEMA, label_rows), steps=300
    )


def test_cross_entropy_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss(weights) -> float:
        probabilities = attention.AttentionPooling(
            weights, attention.encode(weights, features), sizes
        ).chance
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    initial_weights = attention.init_weights(features, rng)
    assert_gradients(
        compute_loss,
        initial_weights,
        attention.compute_gradients(initial_weights, features, sizes, labels),
    )


def test_filter_keeps_only_high_quality_unseen_documents(spark, model):
    texts, labels = zip(*generate_examples(2, 90))
    docs = documents(spark, [*enumerate(texts)] * 2)
    assert_same_rows(
        quality.filter_by_quality_score(docs, model),
        [row for row in to_tuples(docs) if labels[row[0]]],
    )


def test_attention_detects_spam_at_end_of_long_text(model):
    rng = Random(3)
    clean_text = generate_prose(rng, 4000).encode()
    pooled = model.pool([clean_text + generate_spam(rng).encode()])
    assert pooled.attention[len(clean_text) // PASSAGE_BYTES :].sum() > 0.5
    assert pooled.chance[0] < quality.QUALITY_THRESHOLD < model.scores([clean_text])[0]


def test_edge_case_scores_are_in_range_and_independent_of_batching(spark, model):
    texts = [*EDGE_CASE_TEXTS, "long " * 1_000_000]
    scores = dict(
        to_tuples(documents(spark, enumerate(texts)).select("doc_id", model.score()))
    )
    for doc_id, text in enumerate(texts):
        assert 0 <= scores[doc_id] <= 1
        assert [scores[doc_id]] == pytest.approx(
            model.scores([(text or "").encode()]), abs=1e-5
        )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, [(1, "one"), (2, None)])
    constant_model = quality.fit_quality_model(docs, table(spark, LABEL_SCHEMA, labels))
    assert to_tuples(docs.select(constant_model.score())) == [(score,), (score,)]
