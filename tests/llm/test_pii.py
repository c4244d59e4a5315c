"""Tests for PII detection. All addresses and numbers are synthetic or published example values."""

from __future__ import annotations

import itertools
import re
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.llm import pii
from shelfwise.llm.pii import crf, lstm, rules
from tests.builders import table
from tests.comparison import to_tuples, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, words
from tests.llm.gradients import assert_gradients

CARD_NUMBER = "4111111111111111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_é🙂@.+-( 0",
    "b@c.d",
    "1.2.",
    "255",
    "256",
    "0007",
    "+1 555",
    "4111 1111",
    CARD_NUMBER,
]
OBFUSCATED_FRAGMENTS = [
    *"a1/)]",
    " [at] ",
    "(at]",
    "(dot)",
    "1[.]",
    "2(.)3",
    "(202) ",
    "5-01",
    "1111/",
]


def compute_expected_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and not luhn_sum % 10
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def generate_examples(seed: int, count: int) -> list[str]:
    rng = Random(seed)

    def generate_value() -> str:
        email = "{}.{}@{}.example.com".format(*words(rng, 3))
        ip_address = ".".join(["10", *(str(rng.randrange(256)) for _ in range(3))])
        phone = f"+1 (202) 555-01{rng.randint(10, 99)}"
        return rng.choice([email, ip_address, CARD_NUMBER, phone, "so"])

    return [
        f"{generate_prose(rng, rng.randint(1, 90))} {generate_value()} {generate_prose(rng, 30)}"
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    docs = documents(spark, enumerate(generate_examples(1, 300) + EDGE_CASE_TEXTS))
    return pii.fit_tagger(pii.label_by_rules(docs))


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_rule_spans_match_reference_regexes(text):
    assert pii.find_rule_spans(text) == compute_expected_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a.", "+1"])
def test_rules_handle_very_long_repetitive_input(unit):
    assert pii.find_rule_spans(f"@ 9{unit * 300_000}x.1.1.1 {'9' * 9000}.1.1.1") == []


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS + OBFUSCATED_FRAGMENTS), max_size=8).map(
        "".join
    )
)
@example(text="é(at]b[dot)c")
@example(text="1 2/3[.]4")
@example(text="202555013")
@example(text="+1 (.-.) 2025 5501")
def test_prefilter_has_no_false_negatives(text):
    refined_spans = [
        rules.refine_span(text, rules.Span(kind, 0, len(text)))
        for kind in pii.PII_KINDS
    ]
    if any(refined_spans) or pii.find_rule_spans(text):
        assert rules.may_contain_pii([text.encode()]) == [True]


def test_gradients_match_brute_force_negative_log_likelihood():
    rng = np.random.default_rng(2)
    symbols = rng.integers(lstm.VOCAB_SIZE, size=(4, 1))
    tags = np.array([[0], [1], [2], [0]])
    initial_weights = lstm.init_weights(2, rng) | {
        "transitions": rng.normal(size=(3, 3))
    }

    def compute_loss(weights) -> float:
        emissions = lstm.compute_emissions(
            weights, lstm.steps(weights, symbols), symbols.shape
        )[:, :, 0]
        transitions = crf.constrain_transitions(weights["transitions"])

        def score_path(path) -> float:
            emission_score = sum(
                emissions[step, tag - 1] for step, tag in enumerate(path) if tag
            )
            return emission_score + sum(
                transitions[pair] for pair in itertools.pairwise(path)
            )

        path_scores = [
            score_path(path) for path in itertools.product(range(3), repeat=4)
        ]
        return np.logaddexp.reduce(path_scores) - score_path(tags[:, 0])

    assert_gradients(
        compute_loss,
        initial_weights,
        pii.window_gradients(initial_weights, symbols, tags),
    )


@pytest.mark.parametrize("seed", range(8))
def test_blockwise_decoding_matches_full_sequence_viterbi(seed):
    rng = np.random.default_rng(seed)
    transitions = crf.constrain_transitions(2 * rng.normal(size=(9, 9)))
    emissions = rng.normal(-9, 5, size=(8, 1500)).astype(np.float32)
    emissions[1, 59::60] = 30
    tags = np.zeros(1500, int)
    for kind, start, end in crf.decode_spans(
        np.array_split(emissions, 23, axis=1), transitions
    ):
        tags[start:end], tags[start] = 2 * kind + 2, 2 * kind + 1
    assert tags.any() and tags.tolist() == crf.viterbi(emissions, transitions).tolist()


@pytest.mark.parametrize("layout", [{}, {"core": 20, "windows_at_once": 300}])
def test_model_alone_detects_unseen_spans_across_window_boundaries(tagger, layout):
    texts = generate_examples(3, 200)
    predictions = replace(tagger, **layout).spans(texts)
    assert (
        np.mean(
            [
                spans == compute_expected_spans(text)
                for text, spans in zip(texts, predictions)
            ]
        )
        >= 0.95
    )


def test_model_detects_alternate_formats_and_ignores_non_pii_numbers(spark, tagger):
    cases = {
        "(202) 555-0134": "<phone>",
        "anther [at] example [dot] org": "<email>",
        "10[.]20[.]30[.]40": "<ip>",
        "4111/1111/1111/1111": "<card>",
        f"🙂 {CARD_NUMBER}@example.com or 10.0.0.1": "🙂 <email> or <ip>",
        **{
            non_pii: non_pii
            for non_pii in (
                "2024-03-01",
                "1,200,000.50",
                "4111111111111112",
                "300.1.2.3",
            )
        },
    }
    docs = documents(spark, enumerate(f"Then only {case} stands." for case in cases))
    detected_df = pii.detect_pii(docs, tagger)
    redacted_df = detected_df.withColumn(
        "text", pii.redact_spans(F.col("text"), F.col("spans"))
    )
    expected = [f"Then only {replacement} stands." for replacement in cases.values()]
    assert values(redacted_df, "text", by="doc_id") == expected


def test_model_runs_only_on_texts_passing_prefilter(tagger, monkeypatch):
    pii_texts = [
        "Write to anther [at] example [dot] org.",
        "Call (202) 555-0134.",
        "At 10.0.0.1",
    ]
    clean_texts = ["", "Meet at noon.", "It cost 1,200,000.50 on 2024-03-01."]
    model_inputs = []
    original_to_symbols = lstm.to_symbols
    monkeypatch.setattr(
        lstm,
        "to_symbols",
        lambda text: model_inputs.append(text) or original_to_symbols(text),
    )
    assert tagger.findings([text.encode() for text in clean_texts]) == [[], [], []]
    tagger.findings(
        [text.encode() for pair in zip(clean_texts, pii_texts) for text in pair]
    )
    assert model_inputs == pii_texts


def test_prefilter_does_not_change_findings(tagger):
    alternate_formats = [
        "Then only (202) 555-0134 stands.",
        "Then only 10[.]20[.]30[.]40 stands.",
    ]
    encoded = [
        (text or "").encode()
        for text in [*EDGE_CASE_TEXTS, *generate_examples(5, 40), *alternate_formats]
        * 2
    ]
    # Synthetic byte strings that are not valid UTF-8.
    encoded += [b"\xff\xe2\x82 only (202) 555-0134 stands.", b"2025\xff550134"]
    texts = [text.decode(errors="replace") for text in encoded]
    expected = list(map(pii._merge_with_rule_spans, texts, tagger.spans(texts)))
    assert {by_rule for spans in expected for *_, by_rule in spans} == {True, False}
    assert tagger.findings(encoded) == expected


def test_edge_case_texts_have_no_spans_and_long_text_is_fully_scanned(spark, tagger):
    long_text = generate_prose(Random(4), 100_000)
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *[(None, f"{long_text} {CARD_NUMBER}")] * 2],
    )
    spans_df = pii.detect_pii(docs, tagger).select(F.inline("spans"))
    assert (
        to_tuples(spans_df)
        == [("card", len(long_text) + 1, len(long_text) + 17, True)] * 2
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("a", None), ("ab", [("ip", 1, 9), ("x", 0, 1)])]]
)
def test_returns_only_rule_spans_without_valid_labels(spark, rows):
    schema = "text string, spans array<struct<kind:string,start:long,end:long>>"
    labelled_df = table(spark, schema, rows)
    assert pii.fit_tagger(labelled_df, steps=30).findings([b"at 10.0.0.1"]) == [
        [("ip", 3, 11, True)]
    ]
