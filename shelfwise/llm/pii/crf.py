"""A linear-chain conditional random field (CRF) over BIO (begin, inside, outside) tags.

Tag 0 is the outside tag. Its emission score is always 0, so score arrays omit it. Kind ``k`` has
begin tag ``2k + 1`` and inside tag ``2k + 2``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np

OUTSIDE_TAG = 0

_FORBIDDEN_TRANSITION_SCORE = -100.0


def constrain_transitions(transitions: np.ndarray) -> np.ndarray:
    """Mask transition scores so that an inside tag can only follow a tag of the same kind."""
    from_tag, to_tag = np.indices(transitions.shape)
    is_inside = (to_tag > 0) & (to_tag % 2 == 0)
    return np.where(
        is_inside & (from_tag != to_tag) & (from_tag != to_tag - 1),
        _FORBIDDEN_TRANSITION_SCORE,
        transitions,
    )


def compute_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients of the windows' mean negative log-likelihood using forward-backward."""
    length, batch_size = tags.shape
    padded = np.pad(scores.astype(np.float64), ((0, 0), (1, 0), (0, 0)))
    exp_emissions = np.exp(padded - padded.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    alpha = exp_emissions.copy()
    beta = np.ones_like(exp_emissions)
    scales = np.empty((length, 1, batch_size))
    for t in range(length):
        if t:
            alpha[t] *= exp_transitions.T @ alpha[t - 1]
        scales[t] = alpha[t].sum(axis=0)
        alpha[t] /= scales[t]
    exp_emissions /= scales
    for t in range(length - 1, 0, -1):
        beta[t - 1] = exp_transitions @ (exp_emissions[t] * beta[t])
    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    expected_counts = exp_transitions * (
        alpha[:-1] @ (exp_emissions * beta)[1:].mT
    ).sum(axis=0)
    transition_grads = expected_counts - (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    score_grads = (alpha * beta - one_hot)[:, 1:] / batch_size
    return score_grads.astype(scores.dtype), transition_grads / batch_size


def decode_spans(
    blocks: Iterable[np.ndarray], transitions: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(kind, start, end)`` for each span on the best path through one long sequence.

    ``blocks`` are consecutive score arrays indexed by tag and position. The result matches Viterbi
    decoding of the whole sequence, but positions that a score bound proves to have the outside tag
    are skipped.
    """
    pending = np.empty((len(transitions) - 1, 0), np.float32)
    offset = 0
    sentinel = np.full((len(pending), 1), -1e30, np.float32)
    for block in chain(blocks, [sentinel]):
        scores = np.concatenate([pending, block], axis=1)
        consumed = scores.shape[1]
        for start, end in _find_candidate_ranges(scores, transitions):
            if end == scores.shape[1]:
                consumed = start
                break
            tags = viterbi(scores[:, start:end], transitions)
            boundaries = np.flatnonzero(
                (tags == OUTSIDE_TAG) | (tags % 2 == 1)
            ).tolist()
            for span_start, span_end in pairwise([*boundaries, len(tags)]):
                if tags[span_start] % 2:
                    yield int(
                        tags[span_start]
                    ) // 2, offset + start + span_start, offset + start + span_end
        pending = scores[:, consumed:]
        offset = offset + consumed


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best tag path for ``scores[tag, position]``, assuming outside tags surround it."""
    path_scores = np.zeros((scores.shape[1], len(transitions)))
    path_scores[:, 1:] = scores.T
    path_scores[0] += transitions[OUTSIDE_TAG]
    for t in range(1, len(path_scores)):
        path_scores[t] += (path_scores[t - 1][:, None] + transitions).max(axis=0)
    tags = np.empty(len(path_scores), np.intp)
    next_tag = OUTSIDE_TAG
    for t in reversed(range(len(path_scores))):
        tags[t] = next_tag = (path_scores[t] + transitions[:, next_tag]).argmax()
    return tags


def _find_candidate_ranges(
    scores: np.ndarray, transitions: np.ndarray
) -> list[list[int]]:
    """Find the ranges where a run of entity tags could score as high as the all-outside path.

    A run starts with a begin tag. Its gain at each later position is bounded by the best sum of
    emission and incoming transition scores. A run that reaches the end of ``scores`` may also gain
    from its continuation in the next block.
    """
    outside_score = transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    max_incoming = (transitions[1:, 1:].max(axis=0)[:, None] - outside_score).astype(
        scores.dtype
    )
    cumulative_gain = np.cumsum((scores + max_incoming).max(axis=0), dtype=np.float64)
    begin_gain = (
        scores[::2].max(axis=0)
        + (transitions[OUTSIDE_TAG, 1::2].max() - outside_score)
        - cumulative_gain
    )
    cumulative_gain[-1] += 2 * np.ptp(transitions)
    upper_bound = (
        np.maximum.accumulate(begin_gain)
        + np.maximum.accumulate(cumulative_gain[::-1])[::-1]
    )
    is_candidate = (
        upper_bound + transitions[1:, OUTSIDE_TAG].max() - outside_score > -1e-3
    )
    return (
        np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
