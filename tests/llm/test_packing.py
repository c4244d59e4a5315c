from __future__ import annotations

import itertools
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm import packing
from shelfwise.llm.packing import patterns, tokens
from shelfwise.llm.support.texts import MAX_BATCH_BYTES
from tests.builders import table
from tests.comparison import to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

WORD_TOKENIZER_PATH = packing.get_tokenizer_path("word_bpe_49k.json")
WORD_TOKENIZER_JSON = WORD_TOKENIZER_PATH.read_text(encoding="utf-8")
EDGE_CASE_FRAGMENTS = [
    *"aJZsé'’.,<=!|1 \t\n\x1c\x85 ̸́̌İΣß中🙂",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain() -> Tokenizer:
    return Tokenizer.from_file(str(WORD_TOKENIZER_PATH))


def encode_texts(encoder: tokens.TextEncoder, *texts: str) -> list[list[int]]:
    return [
        unpack_token_ids(ids)
        for ids in encoder.encode([text.encode() for text in texts])
    ]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    text=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
    | st.text()
)
def test_cached_word_encoding_matches_full_text_encoding(plain, text):
    encoder = tokens.encoder_for(WORD_TOKENIZER_JSON)
    assert encoder.by_word
    assert encode_texts(encoder, text, "", text) == [
        plain.encode(sample).ids for sample in (text, "", text)
    ]


def test_full_word_cache_does_not_change_token_ids(plain, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 500)
    encoder = tokens.TextEncoder(WORD_TOKENIZER_JSON)
    for text in (generate_prose(Random(seed), 100).title() for seed in range(20)):
        assert encode_texts(encoder, text, text) == [plain.encode(text).ids] * 2


def test_whitespace_preserving_tokenizer_encodes_full_text():
    tokenizer_json = packing.get_tokenizer_path("byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    (actual,) = encode_texts(tokens.TextEncoder(tokenizer_json), "Two  words.\n")
    assert actual == Tokenizer.from_str(tokenizer_json).encode("Two  words.\n").ids


@pytest.mark.parametrize("seed", range(5))
def test_nonnegative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(3, size=(12, 40)).astype(float)
    target = rng.random(12) ** 4 * 100
    solution = patterns.nonnegative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[solution > 0]).max() < 1e-6
    )


@pytest.mark.parametrize(
    ("lengths", "fewest"),
    [
        ({}, 0),
        ({1: 10**12}, 10**12 // 4096),
        ({4096: 5, 2049: 7}, 12),
        ({1030: 300}, 100),
        ({2048: 3, 1000: 8}, 4),
        ({1800: 600, 1300: 600, 996: 600}, 600),
    ],
)
def test_layouts_are_optimal_for_edge_case_histograms(lengths, fewest):
    histogram = np.bincount([0, *lengths], [0, *lengths.values()], minlength=4097)
    layouts = patterns.plan_layouts(histogram)
    packed_counts = Counter()
    for length_counts, repeats in layouts:
        assert sum(length * count for length, count in length_counts.items()) <= 4096
        packed_counts.update(
            {length: count * repeats for length, count in length_counts.items()}
        )
    assert (packed_counts, sum(layout.repeats for layout in layouts)) == (
        Counter(lengths),
        fewest,
    )


def test_fitted_layouts_pack_most_of_corpus_with_minimal_padding():
    lengths = (
        np.random.default_rng(2).lognormal(6.5, 1, 100_000).clip(1, 4096).astype(int)
    )
    histogram = np.bincount(lengths, minlength=4097)
    fitted_count = sum(
        layout.repeats for layout in patterns.fit_layouts(histogram, 64, 6)
    )
    residual_count = sum(
        layout.repeats for layout in patterns.pack_residual_best_fit(histogram)
    )
    assert fitted_count > 5 * residual_count
    assert fitted_count + residual_count <= 1.002 * lengths.sum() / 4096


def test_sequences_contain_every_input_token_exactly_once(spark, plain):
    rng = Random(3)
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_prose(rng, 5000)]
    rows = list(
        enumerate(texts + [generate_prose(rng, rng.randint(1, 25)) for _ in range(200)])
    )
    rows += [rows[-1]] * 100 + [(None, "no id")]
    expected = Counter(
        (doc_id, piece)
        for doc_id, text in rows
        for piece in itertools.batched([*plain.encode(text or "").ids, 1], 64)
    )
    packed_df = packing.pack(
        packing.tokenize_and_split(documents(spark, rows), WORD_TOKENIZER_PATH, 1, 64),
        64,
    )
    actual = Counter()
    sequences = to_tuples(packing.build_sequences(packed_df))
    for _, ids, doc_ids, offsets in sequences:
        assert len(unpack_token_ids(ids)) <= 64 and offsets[0] == 0
        actual.update(
            zip(doc_ids, map(tuple, np.split(unpack_token_ids(ids), offsets[1:])))
        )
    assert actual == expected
    assert (
        len(sequences)
        <= 1.01 * sum(len(piece) for _, piece in expected.elements()) / 64 + 1
    )
    assert packed_df.filter("start != 64 * piece").isEmpty()


def test_empty_input_produces_no_pieces(spark):
    assert packing.pack(
        packing.tokenize_and_split(documents(spark, []), WORD_TOKENIZER_PATH, 1)
    ).isEmpty()


def test_raises_when_piece_exceeds_sequence_length(spark):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        packing.pack(
            table(spark, "doc_id long, piece int, length long", [(1, 0, 9)]), 8
        )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    session = spark.newSession()
    docs = session.range(200, numPartitions=1).selectExpr(
        "id doc_id", "repeat('a ', 50000) text"
    )
    packing.tokenize_and_split(docs, WORD_TOKENIZER_PATH, end_id=1)
    batch_sizes_df = docs.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size long",
    )
    assert max(size for (size,) in to_tuples(batch_sizes_df)) < 2 * MAX_BATCH_BYTES
