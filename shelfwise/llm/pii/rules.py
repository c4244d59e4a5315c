"""Linear-time detection of PII in standard formats, using regexes and validation checks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

PII_KINDS = ("email", "ip", "card", "phone")

# A match cannot start in the middle of a run of its leading character class. Enforcing this with a
# lookbehind stops the search from retrying at every position of a very long run.
_LOCAL_PART_CHARS = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_EMAIL_AT_RUN_START = re.compile(rf"(?<!{_LOCAL_PART_CHARS}){_EMAIL.pattern}")
_NUMERIC_PII_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9]++)+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_DIGITS = re.compile(r"[0-9]+")

# Loose patterns that also match obfuscated values, used to refine predicted span boundaries.
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_AT = r"(?:@| ?[\[(]at[\])] ?)"
_LOOSE_EMAIL = re.compile(
    rf"\b[\w%+-]++(?:{_DOT}[\w%+-]+){{0,9}}{_AT}[\w-]++(?:{_DOT}[\w-]+)+"
)
_DIGIT_SEPARATOR = r"[\x20()\[\]./-]"
_LOOSE_NUMBER = re.compile(
    rf"(?<!\w)[+(]?[0-9]++(?:{_DIGIT_SEPARATOR}{{1,3}}[0-9]++)*+(?!\w)"
)
_BOUNDARY_TOLERANCE = 64

# Every value that passes ``_is_valid`` contains an at sign, nine digits or four digit groups.
_PREFILTER_PATTERN = rf"{_AT}|[0-9](?:{_DIGIT_SEPARATOR}*[0-9]){{8}}|[0-9](?:{_DIGIT_SEPARATOR}+[0-9]+){{3}}"


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind, dropping invalid ones."""
    matches = (
        [("email", match) for match in _iter_email_matches(text)] if "@" in text else []
    )
    if any(digit in text for digit in "0123456789"):
        matches += [
            (kind, m)
            for kind, pattern in _NUMERIC_PII_PATTERNS.items()
            for m in pattern.finditer(text)
        ]
    return [
        Span(kind, *match.span())
        for kind, match in matches
        if _is_valid(kind, match[0])
    ]


def refine_span(text: str, span: Span) -> Span | None:
    """Align a predicted span with the valid value it overlaps, or return None if there is none."""
    pattern = _LOOSE_EMAIL if span.kind == "email" else _LOOSE_NUMBER
    for match in pattern.finditer(
        text, max(0, span.start - _BOUNDARY_TOLERANCE), span.end + _BOUNDARY_TOLERANCE
    ):
        if (
            match.start() < span.end
            and match.end() > span.start
            and _is_valid(span.kind, match[0])
        ):
            return Span(span.kind, *match.span())
    return None


def may_contain_pii(texts: list[bytes]) -> list[bool]:
    """Prefilter UTF-8 texts: False means ``refine_span`` would return None for every span."""
    return pc.match_substring_regex(
        pa.array(texts, pa.large_binary()), _PREFILTER_PATTERN
    ).to_pylist()


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    numbers = _DIGITS.findall(value)
    if kind == "ip":
        return len(numbers) == 4 and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in numbers
        )
    digits = "".join(numbers)
    if kind == "card":
        return 13 <= len(digits) <= 19 and _passes_luhn(digits)
    return 9 <= len(digits) <= 15


def _iter_email_matches(text: str) -> Iterator[re.Match]:
    end = 0
    while match := _EMAIL.match(text, end) or _EMAIL_AT_RUN_START.search(text, end):
        yield match
        end = match.end()


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
