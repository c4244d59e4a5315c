"""Gated attention pooling over bags of instances (Ilse, Tomczak and Welling, ICML 2018).

A bag is a contiguous block of rows in the feature matrix; ``sizes`` gives each bag's row count.
"""

from __future__ import annotations

import numpy as np

from shelfwise.llm.support.descent import Weights


def init_weights(
    features: np.ndarray,
    rng: np.random.Generator,
    hidden_size: int = 32,
    attention_size: int = 16,
) -> Weights:
    def init_normal(*shape: int) -> np.ndarray:
        return rng.normal(size=shape) / np.sqrt(shape[0])

    return {
        "centre": features.mean(axis=0),
        "encoder": init_normal(features.shape[1], hidden_size),
        "encoder_bias": np.zeros(hidden_size),
        "content": init_normal(hidden_size, attention_size),
        "gate": init_normal(hidden_size, attention_size),
        "attention": init_normal(attention_size),
        "output": init_normal(hidden_size),
        "output_bias": np.zeros(1),
    }


def encode(weights: Weights, features: np.ndarray) -> np.ndarray:
    return np.tanh(
        (features - weights["centre"]) @ weights["encoder"] + weights["encoder_bias"]
    )


class AttentionPooling:
    """Forward pass over encoded instances; ``chance`` is each bag's probability of label 1."""

    def __init__(self, weights: Weights, encoded: np.ndarray, sizes: np.ndarray):
        offsets = np.cumsum(sizes) - sizes
        self.content = np.tanh(encoded @ weights["content"])
        self.gate = _sigmoid(encoded @ weights["gate"])
        scores = (self.content * self.gate) @ weights["attention"]
        exp_scores = np.exp(
            scores - np.repeat(np.maximum.reduceat(scores, offsets), sizes)
        )
        self.attention = exp_scores / np.repeat(
            np.add.reduceat(exp_scores, offsets), sizes
        )
        self.pooled = np.add.reduceat(self.attention[:, None] * encoded, offsets)
        self.chance = _sigmoid(self.pooled @ weights["output"] + weights["output_bias"])


def compute_gradients(
    weights: Weights, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return the gradients of the cross-entropy loss, averaged over bags."""
    encoded = encode(weights, features)
    forward = AttentionPooling(weights, encoded, sizes)
    grad_logits = (forward.chance - labels) / len(labels)
    grad_values = np.repeat(grad_logits, sizes) * forward.attention
    bag_values = np.repeat(forward.pooled @ weights["output"], sizes)
    grad_scores = grad_values * (encoded @ weights["output"] - bag_values)
    grad_product = grad_scores[:, None] * weights["attention"]
    grad_content = grad_product * forward.gate * (1 - forward.content**2)
    grad_gate = grad_product * forward.content * forward.gate * (1 - forward.gate)
    grad_preactivation = (1 - encoded**2) * (
        grad_values[:, None] * weights["output"]
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    return {
        "encoder": (features - weights["centre"]).T @ grad_preactivation,
        "encoder_bias": grad_preactivation.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": grad_scores @ (forward.content * forward.gate),
        "output": grad_logits @ forward.pooled,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
