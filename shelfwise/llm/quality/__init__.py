"""Document quality classifier using attention-based multiple-instance learning.

Labels are document-level, but the signal often comes from a few passages. The model encodes each
passage, pools the encodings with learned attention weights, and scores the pooled vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.quality import attention
from shelfwise.llm.quality.passages import count_passages, iter_passage_features
from shelfwise.llm.support.descent import Weights, adam
from shelfwise.llm.support.sampling import SampleLimits, sample_texts, text_keys
from shelfwise.llm.support.staging import stored
from shelfwise.llm.support.texts import apply_text_udf

QUALITY_THRESHOLD = 0.3

_TEXTS_PER_STEP = 64


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier. If either class was missing, it has no weights and predicts ``prior``."""

    prior: float
    weights: Weights | None = None

    def pool(self, texts: list[bytes]) -> attention.AttentionPooling:
        encoded = [
            attention.encode(self.weights, batch)
            for batch in iter_passage_features(texts)
        ]
        return attention.AttentionPooling(
            self.weights, np.concatenate(encoded), count_passages(texts)
        )

    def scores(self, texts: list[bytes]) -> list[float]:
        return (
            self.pool(texts).chance.tolist()
            if self.weights
            else [self.prior] * len(texts)
        )

    def score(self) -> Column:
        """Return the probability of label 1 for the ``text`` column, treating null as empty."""
        return apply_text_udf(self.scores, pa.float64())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(2000, 6 << 20),
    steps: int = 1500,
    seed: int = 0,
) -> QualityModel:
    """Fit a classifier for ``labels.quality`` on a stratified sample of untruncated texts.

    Labels other than 0 and 1, or without a matching document, are ignored. Texts are deduplicated
    per label. Minibatches follow the true class distribution, so scores are probabilities. With
    only one class, the model always predicts that label; with no labels, it predicts 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    labelled = stored(
        docs.select("doc_id", *text_keys()).join(valid_labels.distinct(), "doc_id")
    )
    prior = labelled.select("label", "key").distinct().agg(F.avg("label")).first()[0]
    if prior in (None, 0, 1):
        return QualityModel(0.5 if prior is None else prior)
    sampled = sample_texts(docs, labelled, sample_limits).withColumn(
        "text", F.col("text").cast("binary")
    )
    table = sampled.toArrow().sort_by([("label", "ascending"), ("key", "ascending")])
    texts = table["text"].to_pylist()
    train_labels = table["label"].to_numpy()
    return QualityModel(prior, _train(texts, train_labels, prior, steps, seed))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    return docs.filter(model.score() >= threshold)


def _train(
    texts: list[bytes], labels: np.ndarray, prior: float, steps: int, seed: int
) -> Weights:
    rng = np.random.default_rng(seed)
    features = np.concatenate(list(iter_passage_features(texts)))
    bag_sizes = count_passages(texts)
    bags = np.split(features, np.cumsum(bag_sizes)[:-1])
    sampling_probs = (np.array([1 - prior, prior]) / np.bincount(labels))[labels]
    targets = labels.astype(np.float32)

    def compute_batch_gradients(weights: Weights) -> Weights:
        indices = rng.choice(len(bags), _TEXTS_PER_STEP, p=sampling_probs)
        batch = np.concatenate([bags[i] for i in indices])
        return attention.compute_gradients(
            weights, batch, bag_sizes[indices], targets[indices]
        )

    initial_weights = attention.init_weights(features, rng)
    return adam(initial_weights, compute_batch_gradients, steps, rate=0.004, decay=0.3)
