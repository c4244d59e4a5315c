"""Split texts into passages and extract byte, word and repetition frequency features."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np

PASSAGE_BYTES = 512

# This byte never occurs in UTF-8, so it can safely pad a text's last passage.
_PADDING_BYTE = 0xFF
_PASSAGES_PER_BATCH = 512
_WORD_BUCKETS, _WORD_LENGTHS = 128, 20

# Byte classes, numbered from 1. All other ASCII characters belong to class 0.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, _PADDING_BYTE)),
    b".,;:?",
    b" \t",
    b"\n\v\f\r",
    bytes([_PADDING_BYTE]),
)
_LAST_IN_WORD, _FIRST_BLANK = 4, 6
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next((n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
        for byte in range(256)
    ],
    np.uint8,
)

# A word's hash is the sum of these per-byte values, which ignore case and punctuation.
_RANDOM_HASH_VALUES = np.frombuffer(hashlib.shake_128(b"words").digest(4 * 256), "<u4")
_BYTE_HASH = _RANDOM_HASH_VALUES[list(bytes(range(256)).lower())] * (
    (_BYTE_TO_CLASS > 0) & (_BYTE_TO_CLASS <= _LAST_IN_WORD)
)


def count_passages(texts: list[bytes]) -> np.ndarray:
    """Return the number of passages in each text. An empty text counts as one passage."""
    return np.array([max(1, -(-len(text) // PASSAGE_BYTES)) for text in texts])


def iter_passage_features(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Yield batches of feature vectors with one row per passage, in input order."""
    counts = count_passages(texts)
    padded = (
        text.ljust(n * PASSAGE_BYTES, bytes([_PADDING_BYTE]))
        for text, n in zip(texts, counts)
    )
    passages = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, PASSAGE_BYTES)
    text_sizes = np.repeat([len(text) for text in texts], counts)
    for start in range(0, len(passages), _PASSAGES_PER_BATCH):
        batch = slice(start, start + _PASSAGES_PER_BATCH)
        yield _extract_features(passages[batch], text_sizes[batch])


def _extract_features(passages: np.ndarray, text_sizes: np.ndarray) -> np.ndarray:
    num_passages = len(passages)
    passage_indices = np.arange(num_passages)[:, None]

    def histogram(rows: np.ndarray, values: np.ndarray | int, bins: int) -> np.ndarray:
        counts = np.bincount(
            (rows * bins + values).ravel(), minlength=num_passages * bins
        )
        return counts.reshape(num_passages, bins).astype(np.float32)

    classes = _BYTE_TO_CLASS.take(passages)
    byte_counts = histogram(passage_indices, passages, 256)
    length = np.maximum(PASSAGE_BYTES - byte_counts[:, _PADDING_BYTE:], 1)
    class_bigram_counts = histogram(
        passage_indices,
        classes[:, :-1] * _NUM_BYTE_CLASSES + classes[:, 1:],
        _NUM_BYTE_CLASSES**2,
    )

    in_word = classes < _FIRST_BLANK
    is_word_start = in_word.copy()
    is_word_end = in_word.copy()
    is_word_start[:, 1:] &= ~in_word[:, :-1]
    is_word_end[:, :-1] &= ~in_word[:, 1:]
    starts = np.flatnonzero(is_word_start)
    ends = np.flatnonzero(is_word_end)
    rows = starts // PASSAGE_BYTES
    word_hashes = np.add.reduceat(
        _BYTE_HASH.take(passages).ravel(), starts, dtype=np.uint32
    )
    word_count = np.maximum(histogram(rows, 0, 1), 1)

    def compute_repetition_rate(keys: np.ndarray) -> np.ndarray:
        return histogram(keys[1:][keys[1:] == keys[:-1]] >> 32, 0, 1) / word_count

    unigram_keys = rows << 32 | word_hashes
    bigram_keys = (rows[1:] << 32 | word_hashes[:-1] * np.uint32(31) + word_hashes[1:])[
        rows[1:] == rows[:-1]
    ]
    features = [
        byte_counts[:, :_PADDING_BYTE] / length,
        class_bigram_counts[:, :-1] / length,
        histogram(rows, np.minimum(ends - starts, _WORD_LENGTHS - 1), _WORD_LENGTHS)
        / word_count,
        histogram(rows, word_hashes % _WORD_BUCKETS, _WORD_BUCKETS) / word_count,
        compute_repetition_rate(unigram_keys),
        compute_repetition_rate(np.sort(unigram_keys)),
        compute_repetition_rate(np.sort(bigram_keys)),
        length / PASSAGE_BYTES,
        np.minimum(text_sizes[:, None] / 4.0 ** np.arange(2, 8), 1),
    ]
    return np.sqrt(np.concatenate(features, axis=1, dtype=np.float32))
