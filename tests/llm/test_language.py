from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from shelfwise.llm import language
from tests.comparison import to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_prose

PPM_ORDER = 3


def generate_examples(seed: int, count: int, length: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (doc_id, generate_prose(rng, length, lang), lang)
        for doc_id in range(count)
        for lang in SYLLABLES
    ]


def compute_expected_bits(training_texts: list[bytes], text: bytes) -> float:
    """Compute the reference PPM code length byte by byte, using escape method C and full exclusion."""
    context_counts = defaultdict(Counter)
    for padded in (b"\xff" * PPM_ORDER + sample for sample in training_texts):
        for pos in range(PPM_ORDER, len(padded)):
            for order in range(PPM_ORDER + 1):
                context_counts[padded[pos - order : pos]][padded[pos]] += 1
    padded, bits = b"\xff" * PPM_ORDER + text, 0.0
    for pos in range(PPM_ORDER, len(padded)):
        excluded = set()
        for order in range(PPM_ORDER, -1, -1):
            if counts := context_counts[padded[pos - order : pos]]:
                denominator = len(counts) + sum(
                    n for byte, n in counts.items() if byte not in excluded
                )
                bits -= math.log2(counts.get(padded[pos], len(counts)) / denominator)
                if padded[pos] in counts:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(90, None, "zz"), (91, "", "zz"), (92, "no label", None)]
    return language.fit_language_model(
        documents(spark, generate_examples(1, 20, 40) * 2 + invalid_rows), PPM_ORDER
    )


def test_code_lengths_match_reference_across_block_boundaries(model, monkeypatch):
    monkeypatch.setattr(language, "_BLOCK_BYTES", 37)
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    texts += [text.encode() for _, text, _ in generate_examples(2, 1, 30)]
    assert list(model.trees) == list(SYLLABLES)
    for lang, lengths in zip(model.trees, model.code_lengths(texts).T):
        training_texts = [
            text.encode()
            for _, text, label in generate_examples(1, 20, 40)
            if label == lang
        ]
        assert lengths == pytest.approx(
            [compute_expected_bits(training_texts, text) for text in texts]
        )


@pytest.mark.parametrize("context", [b"ing", b"zth", b"???", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = np.arange(256) + (int.from_bytes(context) << 8)
    assert np.exp2(-model.trees["aa"].bits(ngrams)).sum() == pytest.approx(1)


def test_identifies_language_of_unseen_documents_using_full_text(spark, model):
    rng = Random(3)
    mixed_language_text = (
        generate_prose(rng, 2000, "aa") + generate_prose(rng, 2000, "cc") * 300
    )
    rows = [*generate_examples(4, 30, 8), (100, mixed_language_text, "cc")] * 2
    result_df = language.identify_languages(documents(spark, rows), model)
    assert result_df.filter(
        "lang = lang_pred and lang_score between 0.5 and 1"
    ).count() == len(rows)


def test_texts_without_letters_are_undetermined(spark, model):
    result_df = language.identify_languages(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), model
    )
    predictions_df = result_df.select("text", "lang_pred", "lang_score", "score")
    for text, lang, score, extra in to_tuples(predictions_df):
        has_letter = any(character.isalpha() for character in text or "")
        assert (lang != "und", score > 0, extra) == (has_letter, has_letter, "extra")


def test_predicts_undetermined_without_training_data(spark):
    empty_model = language.fit_language_model(documents(spark, []))
    result_df = language.identify_languages(documents(spark, [(1, "a")]), empty_model)
    assert result_df.first().lang_pred == "und"
    assert language.identify_languages(documents(spark, []), empty_model).isEmpty()
