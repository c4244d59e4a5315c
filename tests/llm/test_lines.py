from __future__ import annotations

from random import Random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.lines import LineMatchRules, dedup_lines
from shelfwise.llm.lines.edit_distance import (
    passes_char_count_filter,
    tally,
    within_edit_distance,
)
from shelfwise.llm.lines.segments import segment_keys, segment_widths
from tests.builders import table
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose


def mutate_text(rng: Random, text: str, num_edits: int, alphabet: str = "abxy") -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def compute_expected_cleaned_rows(
    rows: list[tuple], rules: LineMatchRules
) -> list[tuple]:
    """Deduplicate lines by comparing all pairs. Assumes fuzzy match candidates are ASCII."""
    doc_lines = {doc_id: text.split("\n") for doc_id, text in rows if text is not None}
    line_records = [
        {"doc": doc_id, "number": line_number, "line": line.strip(" \t\v\f\r")}
        for doc_id, text_lines in doc_lines.items()
        for line_number, line in enumerate(text_lines)
    ]
    duplicates_sql = f"""
        SELECT a.doc, a.number FROM lines a, lines b
        WHERE [b.doc, b.number] < [a.doc, a.number] AND a.line != ''
        AND CASE
            WHEN a.line = b.line THEN true
            WHEN abs(length(a.line) - length(b.line)) > {rules.max_edits} THEN false
            ELSE levenshtein(a.line, b.line) * {rules.full_length}
                <= {rules.max_edits} * least(length(a.line), length(b.line), {rules.full_length})
            END"""
    duplicates = set(
        duckdb.from_arrow(pa.Table.from_pylist(line_records))
        .query("lines", duplicates_sql)
        .fetchall()
    )
    retained = {
        n: [line for i, line in enumerate(doc_lines[n]) if (n, i) not in duplicates]
        for n in doc_lines
    }
    return [
        (
            (n, "\n".join(retained[n]), len(doc_lines[n]) - len(retained[n]))
            if n in doc_lines
            else (n, None, 0)
        )
        for n, _ in rows
    ]


@pytest.mark.parametrize("limit", [0, 1, 2, 3, 5])
def test_banded_distance_matches_levenshtein_and_filters_have_no_false_negatives(
    spark, limit
):
    rng = Random(limit)
    texts = [
        "".join(rng.choices("abé🙂", k=rng.randint(0, n))) for n in [12, 250] * 1500
    ]
    pairs = [
        (text, mutate_text(rng, text, rng.randint(0, limit + 3), "ab中"))
        for text in texts
    ]
    a, b = F.col("a"), F.col("b")

    def build_blocking_keys(line):
        widths = segment_widths(F.length(line), limit)
        return F.transform(
            widths, lambda width: segment_keys(line, F.length(line), width, limit)
        )

    shares_key = F.arrays_overlap(
        F.slice(build_blocking_keys(a)[0], 1, limit + 1),
        F.flatten(build_blocking_keys(b)),
    )
    result_df = table(spark, "a string, b string", pairs).select(
        F.levenshtein(a, b) <= limit,
        within_edit_distance(a, b, limit),
        passes_char_count_filter(tally(a), tally(b), limit)
        & F.when(F.least(F.length(a), F.length(b)) > 2 * limit, shares_key).otherwise(
            True
        ),
    )
    outcomes = set(to_tuples(result_df.toDF("close", "verified", "passes")))
    assert (
        {(True, True, True)}
        < outcomes
        <= {(True,) * 3, (False,) * 3, (False, False, True)}
    )


@pytest.mark.parametrize(
    ("rules", "growth"), [(LineMatchRules(), 1000), (LineMatchRules(2, 5), 6)]
)
def test_removes_near_duplicates_of_any_earlier_line(spark, rules, growth):
    rng = Random(7)
    base_lines = [
        generate_prose(rng, count) for count in (1, 2, 5, 6, 7, 7, 8, 11, 22, 45)
    ]
    lines = [
        mutate_text(rng, rng.choice(base_lines), rng.randint(0, 6)) for _ in range(300)
    ]
    visitor_ids = (rng.randrange(10**7) for _ in range(150))
    lines += [
        f"This page was last changed by visitor {visitor_id:07}"
        for visitor_id in visitor_ids
    ]
    lines += ["All rights reserved.", "  All rights reserved.\r", "", "}"] * 40
    rng.shuffle(lines)
    texts = [*("\n".join(lines[start::90]) for start in range(90)), *EDGE_CASE_TEXTS]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows.append(rows[0])
    result_df = dedup_lines(documents(spark, rows), rules, growth)
    assert result_df.columns == [*documents(spark, []).columns, "n_removed"]
    assert_same_rows(
        result_df.select("doc_id", "text", "n_removed"),
        compute_expected_cleaned_rows(rows, rules),
    )


def test_removes_short_duplicate_lines_and_empties_duplicate_documents(spark):
    text = f"Hi.\n\n{generate_prose(Random(10), 12)}\nx"
    rows = [(0, text), (1, text), (2, "Ho.\n\n Hi.")]
    result_df = dedup_lines(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(result_df, [rows[0], (1, ""), (2, "Ho.\n")])


def test_edit_threshold_scales_with_shorter_line_length(spark):
    rng = Random(11)
    # Synthetic lines of random letters, each followed by a deliberately corrupted copy.
    base_lines = [
        "".join(rng.choices("abcdefgh", k=length)) for length in [*range(1, 72)] * 20
    ]
    rows = list(
        enumerate(
            f"{line}\n{mutate_text(rng, line, rng.randint(1, 4))}"
            for line in base_lines
        )
    )
    result_df = dedup_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_removed"
    )
    assert_same_rows(result_df, compute_expected_cleaned_rows(rows, LineMatchRules()))


def test_handles_very_long_lines_and_null_or_duplicate_ids(spark):
    line = generate_prose(Random(8), 30_000, "bb")
    rows = [
        (None, line),
        (1, f"Ж{line[1:]}!!\nfirst text"),
        (1, f"second text\nЖЖ{line}??"),
    ]
    result_df = dedup_lines(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(result_df, [rows[0], (1, "first text"), rows[2]])


def test_ascii_line_matches_non_ascii_near_duplicates(spark):
    line = generate_prose(Random(9), 20)
    variants = [
        f"{line[:pos]}é{line[pos : pos + 30]}中{line[pos + 31 :]}"
        for pos in range(0, 60, 7)
    ]
    rows = list(enumerate([line, *variants]))
    result_df = dedup_lines(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(result_df, [rows[0], *((doc_id, "") for doc_id, _ in rows[1:])])


def test_similar_non_matching_lines_do_not_cause_quadratic_shuffle(spark, monkeypatch):
    # Each synthetic line has two deliberately corrupted letters, so any two are four edits apart.
    base = "".join(Random(12).choices("abcdefgh", k=400))
    variants = [
        f"{base[:pos]}{base[pos : pos + 2].upper()}{base[pos + 2 :]}"
        for pos in range(0, 400, 5)
    ]
    rows = list(enumerate([*variants, f"{variants[40]}!"]))
    docs = documents(spark, rows)
    shuffle_row_counts = []
    original_distinct = type(docs).distinct

    def distinct_spy(candidates_df):
        shuffle_row_counts.append(candidates_df.count())
        return original_distinct(candidates_df)

    monkeypatch.setattr(type(docs), "distinct", distinct_spy)
    result_df = dedup_lines(docs, growth=5).select("doc_id", "text")
    assert_same_rows(result_df, [*rows[:-1], (len(variants), "")])
    assert max(shuffle_row_counts) < 20 * len(rows)
