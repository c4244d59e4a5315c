"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with static counts. A text is assigned the language whose
tree encodes it in the fewest bits, using escape method C with full exclusion (Moffat, 1990).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.support.sampling import SampleLimits, sample_texts, text_keys
from shelfwise.llm.support.texts import iter_text_batches, apply_text_udf, text_or_empty
from shelfwise.shipping import ship_package

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it can pad the context before the start of a text.
_START_BYTE = 0xFF
_BLOCK_BYTES = 3 << 20


@dataclass(frozen=True)
class ContextTree:
    """One language's contexts of every order, flattened into sorted arrays.

    A node's key is its bytes prefixed with a 1 bit. ``excluded`` is the total count of a context's
    symbols in the next shorter context, where they are excluded after an escape.
    """

    order: int
    symbols: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded: np.ndarray

    @classmethod
    def from_counts(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> ContextTree:
        """Build a tree from n-grams of ``order + 1`` bytes and their counts."""
        nodes = np.concatenate(
            [_encode_node_keys(ngrams, size) for size in range(1, order + 2)]
        )
        symbols, first_idx, inverse = np.unique(
            nodes, return_index=True, return_inverse=True
        )
        counts = np.bincount(inverse, np.tile(counts, order + 1))
        backoff_counts = np.where(
            first_idx >= len(ngrams), counts[inverse[first_idx - len(ngrams)]], 0
        )
        contexts, context_idx, escapes = np.unique(
            symbols >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts)
        excluded = np.bincount(context_idx, backoff_counts)
        return cls(order, symbols, counts, contexts, totals, escapes, excluded)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for size in range(self.order + 1, 0, -1):
            nodes = _encode_node_keys(ngrams[pending], size)
            symbol_idx, has_symbol = _lookup_keys(self.symbols, nodes)
            context_idx, has_context = _lookup_keys(self.contexts, nodes >> 8)
            freq = np.where(
                has_symbol, self.counts[symbol_idx], self.escapes[context_idx]
            )[has_context]
            rows = pending[has_context]
            context_idx = context_idx[has_context]
            total_freq = (
                self.totals[context_idx] + self.escapes[context_idx] - excluded[rows]
            )
            bits[rows] += np.log2(total_freq / freq)
            excluded[rows] = self.excluded[context_idx]
            pending = pending[~has_symbol]
        bits[pending] += np.log2(256 - self.escapes[0])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return bits per text and language, scoring each distinct n-gram only once per block."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for ngrams, text_slice, offsets in _iter_ngram_blocks(texts, self.order):
            encoded = pc.dictionary_encode(ngrams)
            distinct_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            valid_idx = np.flatnonzero(distinct_ngrams & 0xFF != _START_BYTE)
            valid_idx = valid_idx[np.argsort(distinct_ngrams[valid_idx])]
            bits = np.zeros(len(distinct_ngrams))
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[valid_idx] = tree.bits(distinct_ngrams[valid_idx])
                lengths[text_slice, lang_idx] += np.add.reduceat(bits[indices], offsets)
        return lengths

    def best(self, texts: list[bytes]) -> list[tuple[str, float, float | None]]:
        """Return each text's most likely language, probability (uniform prior) and code length."""
        if not self.trees:
            return [(UNDETERMINED, 0.0, None)] * len(texts)
        lengths = self.code_lengths(texts)
        min_lengths = lengths.min(axis=1)
        probabilities = 1 / np.exp2(min_lengths[:, None] - lengths).sum(axis=1)
        languages = np.array(list(self.trees), object)[lengths.argmin(axis=1)]
        return list(zip(languages, probabilities.tolist(), min_lengths.tolist()))


def fit_language_model(
    docs: DataFrame,
    order: int = 4,
    sample_limits: SampleLimits = SampleLimits(1000, 2 << 20),
) -> LanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on a sample of full texts per ``lang``.

    Rows with a null ``lang`` or a null or empty ``text`` are ignored, and duplicates count once.
    """
    if not 1 <= order <= 6:
        raise ValueError("the order must be between 1 and 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in pc.unique(batch["label"]):
                for texts in iter_text_batches(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    for ngrams, _, _ in _iter_ngram_blocks(texts, order):
                        distinct_ngrams, freqs = np.unique(
                            ngrams[ngrams & 0xFF != _START_BYTE], return_counts=True
                        )
                        columns = [
                            pa.repeat(label, len(distinct_ngrams)),
                            distinct_ngrams,
                            freqs,
                        ]
                        yield pa.record_batch(columns, ["lang", "gram", "count"])

    ship_package(docs.sparkSession)
    labelled_keys = docs.select(F.col("lang").alias("label"), *text_keys())
    texts = sample_texts(docs, labelled_keys, sample_limits).select(
        "label", F.col("text").cast("binary")
    )
    partial_counts = texts.mapInArrow(
        count_ngrams, "lang string, gram long, count long"
    )
    counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(pc.unique(counts["lang"]).to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        ngrams, freqs = lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy()
        trees[lang] = ContextTree.from_counts(ngrams, freqs, order)
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_bits`` columns to ``docs``.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model
    has no languages. Ties go to the first language by name. Existing columns with these names are
    overwritten.
    """
    return_type = pa.struct(
        {"lang": pa.string(), "score": pa.float64(), "bits": pa.float64()}
    )
    prediction = apply_text_udf(model.best, return_type)
    has_letter = text_or_empty().rlike(r"\p{L}")
    return docs.withColumns(
        {
            "lang_pred": F.when(has_letter, prediction["lang"]).otherwise(UNDETERMINED),
            "lang_score": F.when(has_letter, prediction["score"]).otherwise(0.0),
            "lang_bits": F.when(has_letter, prediction["bits"]),
        }
    )


def _iter_ngram_blocks(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield blocks of byte n-grams, with the slice of texts covered and their start offsets."""
    padding = bytes([_START_BYTE]) * order
    buffer = b"".join(
        [
            bytes([_START_BYTE]) * 7,
            *(part for text in texts for part in (text, padding)),
        ]
    )
    windows = np.ndarray((len(buffer) - 7,), ">i8", buffer, strides=(1,))
    offsets = np.cumsum([0, *(len(text) + order for text in texts[:-1])])
    for block_start in range(0, len(windows), _BLOCK_BYTES):
        ngrams = (
            windows[block_start : block_start + _BLOCK_BYTES]
            & (1 << 8 * (order + 1)) - 1
        )
        first_idx = np.searchsorted(offsets, block_start, "right") - 1
        text_slice = slice(
            first_idx, np.searchsorted(offsets, block_start + len(ngrams))
        )
        yield ngrams, text_slice, np.maximum(offsets[text_slice] - block_start, 0)


def _encode_node_keys(ngrams: np.ndarray, size: int) -> np.ndarray:
    sentinel_bit = 1 << 8 * size
    return ngrams & sentinel_bit - 1 | sentinel_bit


def _lookup_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == query_keys
