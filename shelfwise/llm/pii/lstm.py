"""Character-level bidirectional LSTM that computes emission scores for each tag and position.

The last array axis is the batch of windows. Both directions are computed in the same time step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from shelfwise.llm.support.descent import Weights

VOCAB_SIZE = 128
PADDING = 0

# ASCII maps to itself, except that all digits share one symbol. Non-ASCII bytes map to "x".
_BYTE_TO_SYMBOL = bytes(
    (
        ord("0")
        if chr(byte) in "0123456789"
        else max(byte, 1) if byte < VOCAB_SIZE else ord("x")
    )
    for byte in range(256)
)


class StepState(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed: np.ndarray
    hidden: np.ndarray


def to_symbols(text: str) -> bytes:
    """Encode ``text`` as one symbol per code point, never emitting ``PADDING``."""
    return text.encode("latin-1", "replace").translate(_BYTE_TO_SYMBOL)


def init_weights(
    num_outputs: int,
    rng: np.random.Generator,
    embedding: int = 7,
    hidden_size: int = 10,
) -> Weights:
    input_size = embedding + hidden_size + 1
    gates = (
        rng.normal(size=(2, 4 * hidden_size, input_size)) * 0.5 / np.sqrt(input_size)
    )
    gates[:, hidden_size : 2 * hidden_size, -1] = np.linspace(0, 1.5, hidden_size)
    return {
        "embedding": rng.normal(size=(embedding, VOCAB_SIZE)) * 0.3,
        "gates": gates,
        "output": rng.normal(size=(2, num_outputs, hidden_size)) / np.sqrt(hidden_size),
        "output_bias": np.full((num_outputs, 1), -1.0),
    }


def steps(weights: Weights, symbols: np.ndarray) -> Iterator[StepState]:
    """Run both directions over ``symbols``, shaped (position, window), yielding each state."""
    embedded = weights["embedding"].take(symbols, axis=1)
    embed_dim = len(embedded)
    hidden_size = weights["output"].shape[2]
    hidden = cell = np.zeros((2, hidden_size, symbols.shape[1]), embedded.dtype)
    for t in range(len(symbols)):
        inputs = np.empty(
            (2, embed_dim + hidden_size + 1, symbols.shape[1]), embedded.dtype
        )
        inputs[0, :embed_dim], inputs[1, :embed_dim] = (
            embedded[:, t],
            embedded[:, -1 - t],
        )
        inputs[:, embed_dim:-1], inputs[:, -1] = hidden, 1
        gates = weights["gates"] @ inputs
        np.tanh(gates, out=gates)
        # The input, forget and output gates are sigmoids, computed by scaling and shifting tanh.
        sigmoids = gates[:, : 3 * hidden_size]
        sigmoids *= 0.5
        sigmoids += 0.5
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        prev_cell, cell = cell, forget_gate * cell
        cell += input_gate * candidate
        cell_tanh = np.tanh(cell)
        hidden = output_gate * cell_tanh
        yield StepState(inputs, gates, prev_cell, cell_tanh, hidden)


def compute_emissions(
    weights: Weights, states: Iterable[StepState], shape: tuple[int, int]
) -> np.ndarray:
    """Return (position, output, window) scores from the ``steps`` over symbols of ``shape``."""
    bias = weights["output_bias"]
    scores = np.empty((shape[0], len(bias), shape[1]), bias.dtype)
    scores[:] = bias
    for t, state in enumerate(states):
        forward, backward = weights["output"] @ state.hidden
        scores[t] += forward
        scores[-1 - t] += backward
    return scores


def gradients(
    weights: Weights,
    symbols: np.ndarray,
    states: list[StepState],
    grad_scores: np.ndarray,
) -> Weights:
    """Backpropagate the emission gradients through time and return the weight gradients."""
    embed_dim = len(weights["embedding"])
    grads = {name: np.zeros_like(weights[name]) for name in ("gates", "output")}
    grad_embedded = np.zeros((embed_dim, *symbols.shape), grad_scores.dtype)
    grad_outputs = np.stack([grad_scores, grad_scores[::-1]], axis=1)
    grad_hidden = grad_cell = 0
    for t in reversed(range(len(states))):
        state = states[t]
        input_gate, forget_gate, output_gate, candidate = _split_gates(state.gates)
        grads["output"] += grad_outputs[t] @ state.hidden.mT
        grad_hidden = grad_hidden + weights["output"].mT @ grad_outputs[t]
        grad_cell = grad_cell + grad_hidden * output_gate * (1 - state.squashed**2)
        grad_gates = np.concatenate(
            [
                grad_cell * candidate * 2 * input_gate * (1 - input_gate),
                grad_cell * state.cell_before * 2 * forget_gate * (1 - forget_gate),
                grad_hidden * state.hidden * 2 * (1 - output_gate),
                grad_cell * input_gate * (1 - candidate**2),
            ],
            axis=1,
        )
        grads["gates"] += grad_gates @ state.inputs.mT
        grad_inputs = weights["gates"].mT @ grad_gates
        grad_embedded[:, t] += grad_inputs[0, :embed_dim]
        grad_embedded[:, -1 - t] += grad_inputs[1, :embed_dim]
        grad_hidden = grad_inputs[:, embed_dim:-1]
        grad_cell = grad_cell * forget_gate
    symbol_grads = [
        np.bincount(symbols.ravel(), row.ravel(), VOCAB_SIZE) for row in grad_embedded
    ]
    grad_bias = grad_scores.sum(axis=(0, 2))[:, None]
    return grads | {"embedding": np.array(symbol_grads), "output_bias": grad_bias}


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(2, 4, -1, gates.shape[2]).swapaxes(0, 1)
