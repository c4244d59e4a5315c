"""PII detection with a character-level BiLSTM-CRF.

The model processes each text in overlapping windows. Each position is scored by the window that
gives it context on both sides, and tags are then decoded over the whole text, so no span is split
or duplicated at a window boundary. Rules supply training labels, and their spans are always kept.

Predicted spans must pass validation for their PII kind, so inference skips texts that cannot
contain a valid span.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.pii import crf, lstm
from shelfwise.llm.pii.examples import WindowSampler
from shelfwise.llm.pii.rules import (
    PII_KINDS,
    Span,
    may_contain_pii,
    find_rule_spans,
    refine_span,
)
from shelfwise.llm.support.descent import Weights, adam
from shelfwise.llm.support.sampling import SampleLimits, sample_texts, text_keys
from shelfwise.llm.support.texts import apply_text_udf

_NUM_TAGS = 2 * len(PII_KINDS) + 1
_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_TRAINING_WINDOWS, _TRAINING_LENGTH = 48, 80
_TRANSITION_PENALTY = 0.1
_MASKED_SCORE = -1000.0


@dataclass(frozen=True)
class Tagger:
    """Sliding-window PII tagger.

    Each window scores ``core`` positions, with ``margin`` positions of context on either side.
    """

    weights: Weights
    core: int = 384
    margin: int = 32
    windows_at_once: int = 500

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Predict the spans in each text, independently of the other texts in the batch."""
        if not texts:
            return []
        padding = bytes([lstm.PADDING])
        sizes = [
            -(-(len(text) + self.margin) // self.core) * self.core for text in texts
        ]
        padded = (
            lstm.to_symbols(text).ljust(size, padding)
            for text, size in zip(texts, sizes)
        )
        stream = b"".join([padding * self.margin, *padded, padding * self.margin])
        offsets = list(accumulate(sizes, initial=0))
        predictions: list[list[Span]] = [[] for _ in texts]
        transitions = crf.constrain_transitions(self.weights["transitions"])
        for kind, start, end in crf.decode_spans(self._scores(stream), transitions):
            text_index = bisect_right(offsets, start) - 1
            predictions[text_index].append(
                Span(
                    PII_KINDS[kind],
                    start - offsets[text_index],
                    end - offsets[text_index],
                )
            )
        return predictions

    def findings(
        self, encoded_texts: list[bytes]
    ) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's rule-based spans plus its valid, non-overlapping predicted spans."""
        texts = [text.decode(errors="replace") for text in encoded_texts]
        candidate_indices = np.flatnonzero(may_contain_pii(encoded_texts)).tolist()
        predictions = dict(
            zip(candidate_indices, self.spans([texts[i] for i in candidate_indices]))
        )
        return [
            _merge_with_rule_spans(text, predictions.get(i, []))
            for i, text in enumerate(texts)
        ]

    def _scores(self, stream: bytes) -> Iterator[np.ndarray]:
        symbols = np.frombuffer(stream, np.uint8)
        windows = sliding_window_view(symbols, self.core + 2 * self.margin)[
            :: self.core
        ]
        core = slice(self.margin, self.margin + self.core)
        for start in range(0, len(windows), self.windows_at_once):
            batch = np.ascontiguousarray(
                windows[start : start + self.windows_at_once].T
            )
            scores = lstm.compute_emissions(
                self.weights, lstm.steps(self.weights, batch), batch.shape
            )
            core_scores = scores[core].transpose(1, 2, 0).reshape(_NUM_TAGS - 1, -1)
            core_scores[:, np.flatnonzero(batch[core].T == lstm.PADDING)] = (
                _MASKED_SCORE
            )
            yield core_scores


def label_by_rules(
    docs: DataFrame, limits: SampleLimits = SampleLimits(300, 1 << 20)
) -> DataFrame:
    """Return rule-labelled ``text, spans`` for a sample stratified by PII kind, including none."""
    spans = apply_text_udf(
        lambda texts: [
            find_rule_spans(text.decode(errors="replace")) for text in texts
        ],
        pa.list_(pa.struct(_SPAN_FIELDS)),
    )
    label = F.coalesce(F.get(spans, 0)["kind"], F.lit("none")).alias("label")
    sample = sample_texts(docs, docs.select(label, *text_keys()), limits)
    return sample.select("text", spans.alias("spans"))


def fit_tagger(
    examples: DataFrame, max_texts: int = 2000, steps: int = 700, seed: int = 0
) -> Tagger:
    """Train on up to ``max_texts`` rows of ``text`` and ``spans`` (``kind, start, end``).

    Null texts are ignored, as are spans that are incomplete, of unknown kind or out of bounds.
    If there are no spans, the model learns to predict none.
    """
    sample = (
        examples.dropna(subset="text")
        .orderBy(F.xxhash64("text", "spans"))
        .limit(max_texts)
    )
    valid_spans = F.filter(
        "spans",
        lambda span: span["kind"].isin(*PII_KINDS)
        & span["start"].between(0, span["end"] - 1)
        & (span["end"] <= F.length("text")),
    )
    labelled = [
        (text, [Span(span.kind, span.start, span.end) for span in spans or ()])
        for text, spans in sample.select("text", valid_spans).collect()
    ]
    return train(WindowSampler(labelled, _TRAINING_LENGTH, seed), steps, seed)


def train(sampler: WindowSampler, steps: int, seed: int) -> Tagger:
    def compute_gradients(weights: Weights) -> Weights:
        grads = window_gradients(weights, *sampler.batch(_TRAINING_WINDOWS))
        # L2-regularize the transitions so emissions dominate and non-PII text stays unambiguous.
        grads["transitions"] += _TRANSITION_PENALTY * weights["transitions"]
        return grads

    initial_weights = lstm.init_weights(_NUM_TAGS - 1, np.random.default_rng(seed))
    return Tagger(
        adam(
            initial_weights | {"transitions": np.zeros((_NUM_TAGS, _NUM_TAGS))},
            compute_gradients,
            steps,
            0.02,
        )
    )


def window_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> Weights:
    """Compute the gradient of the mean negative log-likelihood of the windows' ``tags``."""
    states = list(lstm.steps(weights, symbols))
    scores = lstm.compute_emissions(weights, states, symbols.shape)
    score_grads, transition_grads = crf.compute_gradients(
        scores, crf.constrain_transitions(weights["transitions"]), tags
    )
    return lstm.gradients(weights, symbols, states, score_grads) | {
        "transitions": transition_grads
    }


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column of ``kind, start, end, by_rule`` structs, sorted by kind and start.

    A null or empty text has no spans. An existing ``spans`` column is replaced.
    """
    return_type = pa.list_(pa.struct(_SPAN_FIELDS | {"by_rule": pa.bool_()}))
    return docs.withColumn("spans", apply_text_udf(tagger.findings, return_type))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind, e.g. ``<email>``, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = text.substr(acc["end"] + 1, span["start"] - acc["end"])
        appended = F.concat(
            acc["text"], gap_text, F.format_string("<%s>", span["kind"])
        )
        redacted = F.when(span["start"] < acc["end"], acc["text"]).otherwise(appended)
        return F.struct(
            redacted.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    def to_sort_key(span: Column) -> Column:
        start, end = (span[name].cast("int").alias(name) for name in ("start", "end"))
        return F.struct(
            start, (-span["end"]).alias("long_first"), end, span["kind"].alias("kind")
        )

    return F.aggregate(
        F.array_sort(F.transform(spans, to_sort_key)),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def _merge_with_rule_spans(
    text: str, learned: list[Span]
) -> list[tuple[str, int, int, bool]]:
    merged = [(*span, True) for span in find_rule_spans(text)]
    if learned:
        covered = np.zeros(len(text), bool)
        for _, start, end, _ in merged:
            covered[start:end] = True
        for kind, start, end in filter(
            None, (refine_span(text, span) for span in learned)
        ):
            if not covered[start:end].any():
                covered[start:end] = True
                merged.append((kind, start, end, False))
    return sorted(merged, key=lambda span: (PII_KINDS.index(span[0]), span[1]))
