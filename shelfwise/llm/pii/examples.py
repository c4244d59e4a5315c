"""Sample and augment training windows from labelled texts.

A tagger trained only on standard formats would add nothing to the rules, so labelled values are
also reformatted in their original context, or replaced with non-PII numbers as hard negatives.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

import numpy as np

from shelfwise.llm.pii.crf import OUTSIDE_TAG
from shelfwise.llm.pii.lstm import PADDING, to_symbols
from shelfwise.llm.pii.rules import PII_KINDS, Span

# Common top-level domains.
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io")
# The model maps all digits to the same symbol, so these formats represent any number.
_PHONE_FORMATS = (
    "(000) 000-0000",
    "000-000-0000",
    "000.000.0000",
    "0-000-000-0000",
    "00 00 00 00 00",
    "+00 00 0000 0000",
    "+00000000000",
)
# Dates, times, amounts, versions and reference numbers.
_NON_PII_FORMATS = (
    "0000-00-00",
    "00.00.0000",
    "00/00/0000",
    "0000-00-00 00:00:00",
    "0000-0000",
    "0,000,000.00",
    "000 000 000",
    "0.000000000",
    "v0.00.0",
    "00.0.00000",
    "#000000",
    "000-0-00-000000-0",
    "0000000000",
    "(0000)",
    "00, 00, 000, 0",
    "00%",
)


class WindowSampler:
    """Samples batches of fixed-length windows with their tags."""

    def __init__(
        self, examples: Sequence[tuple[str, Sequence[Span]]], length: int, seed: int
    ):
        self._length = length
        self._random = Random(seed)
        self._texts = [
            (text, _spans_to_tags(len(text), spans)) for text, spans in examples
        ] or [("", b"")]
        spans_by_kind: dict[str, list[tuple[int, Span]]] = {}
        for text_index, (_, spans) in enumerate(examples):
            for span in spans:
                spans_by_kind.setdefault(span.kind, []).append((text_index, span))
        self._spans = list(spans_by_kind.values())

    def batch(self, batch_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample a batch of symbols and tags, each of shape ``(length, batch_size)``."""
        samples = [self._draw() for _ in range(batch_size)]
        symbols, tags = (
            np.frombuffer(b"".join(part), np.uint8) for part in zip(*samples)
        )
        return symbols.reshape(batch_size, -1).T, tags.reshape(batch_size, -1).T

    def _draw(self) -> tuple[bytes, bytes]:
        rng, length = self._random, self._length
        if not self._spans or rng.random() < 0.3:
            text, tags = rng.choice(self._texts)
            start = rng.randint(0, len(text))
            ngram = slice(start, start + rng.randint(1, 8))
            if rng.random() < 0.2 and not any(tags[ngram]):
                # Train on repetitive text so that spam does not make the hidden state drift.
                return self._cut(text[ngram] * length, tags[ngram] * length, 0)
            return self._cut(text, tags, start - length // 2)
        text_index, (kind, start, end) = rng.choice(rng.choice(self._spans))
        text, tags = self._texts[text_index]
        value, choice = text[start:end], rng.random()
        if choice < 0.25:
            value = _generate_non_pii_value(rng)
            value_tags = _spans_to_tags(len(value), [])
        else:
            value = _augment_value(kind, value, rng) if choice < 0.8 else value
            value_tags = _spans_to_tags(len(value), [Span(kind, 0, len(value))])
        punctuation = rng.choice(["", "", ".", ","])
        # Occasionally drop the context on a side, so the value starts or ends the text.
        left_size, right_size = (length * (rng.random() < 0.9) for _ in range(2))
        left = slice(max(0, start - left_size), start)
        right = slice(end, end + right_size)
        value_offset = rng.randint(0, max(0, length - len(value)))
        return self._cut(
            text[left] + value + punctuation + text[right],
            tags[left]
            + value_tags
            + _spans_to_tags(len(punctuation), [])
            + tags[right],
            len(text[left]) - value_offset,
        )

    def _cut(self, text: str, tags: bytes, start: int) -> tuple[bytes, bytes]:
        window = slice(max(start, 0), start + self._length)
        left_padding = max(-start, 0)
        return tuple(
            (bytes([fill]) * left_padding + content).ljust(self._length, bytes([fill]))
            for content, fill in (
                (to_symbols(text[window]), PADDING),
                (tags[window], OUTSIDE_TAG),
            )
        )


def _spans_to_tags(length: int, spans: Sequence[Span]) -> bytes:
    """Convert spans to one BIO tag per position. If spans overlap, only the first is kept."""
    tags = bytearray([OUTSIDE_TAG]) * length
    for kind, start, end in spans:
        if not any(tags[start:end]):
            begin_tag = 2 * PII_KINDS.index(kind) + 1
            tags[start:end] = bytes([begin_tag]).ljust(
                end - start, bytes([begin_tag + 1])
            )
    return bytes(tags)


def _augment_value(kind: str, value: str, rng: Random) -> str:
    if kind == "email":
        template = rng.choice([" [{}] ", "[{}]", " ({}) ", "({})"])
        if rng.random() < 0.5:
            value = re.sub(r"(?<=[a-z])(?:\.[^@]*(?=@)|[0-9]+)", "", value)
        if rng.random() < 0.5:
            value = re.sub(r"@[^.]+\.(?=.+\.)", "@", value)
        if rng.random() < 0.7:
            value = re.sub(r"[a-z]+(?=.*\.)", lambda _: _word(rng), value)
            value = f"{value.rpartition('.')[0]}.{rng.choice(_TOP_LEVEL_DOMAINS)}"
        dot = rng.choice([".", template.format("dot")])
        return value.replace(".", dot).replace("@", template.format("at"))
    if kind == "ip":
        return value.replace(".", rng.choice(["[.]", "(.)"]))
    if kind == "card":
        digits = re.sub(r"[^0-9]", "", value)
        return rng.choice(" -./").join(re.findall(r".{1,4}", digits)) or value
    return rng.choice(_PHONE_FORMATS)


def _word(rng: Random) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase + "aeiou" * 3, k=rng.randint(2, 9))
    )


def _generate_non_pii_value(rng: Random) -> str:
    if rng.random() < 0.35:
        return "".join(rng.choices("0123456789abcdef", k=rng.randint(6, 40)))
    return rng.choice(_NON_PII_FORMATS)
