from __future__ import annotations

from random import Random

import pytest

from shelfwise.llm import exact_duplicates as exact
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

LONG_TEXT = generate_prose(Random(1), 80_000)
TEXTS = [*EDGE_CASE_TEXTS, "X", "x ", "é", "é", "a" * 50_000]
TEXTS += [LONG_TEXT, LONG_TEXT + ".", LONG_TEXT[9000:] + LONG_TEXT[:9000]]


def test_chunking_is_lossless_and_stable_under_insertion():
    chunker = exact.Chunker()
    text = LONG_TEXT.encode()
    chunks = list(chunker.chunks(text))
    assert b"".join(chunks) == text
    assert all(
        chunker.min_bytes <= len(chunk) <= chunker.max_bytes for chunk in chunks[:-1]
    )
    assert len(set(chunker.chunks(b"a new start" + text)) - set(chunks)) <= 2


def test_recipes_reconstruct_texts_from_chunk_store(spark):
    docs = documents(spark, enumerate(TEXTS))
    chunker = exact.Chunker()
    chunk_store = dict(to_tuples(exact.build_chunk_store(docs, chunker)))
    for text, recipe in to_tuples(docs.select("text", exact.recipe(chunker))):
        assert b"".join(chunk_store[chunk_id] for chunk_id in recipe).decode() == (
            text or ""
        )
    assert sum(map(len, chunk_store.values())) < 1.1 * len(LONG_TEXT)


@pytest.mark.parametrize("id_bytes", [12, 1], ids=["wide ids", "ids that collide"])
def test_groups_documents_by_identical_text(spark, id_bytes):
    rows = [
        *enumerate([*TEXTS, *TEXTS[::2], *map(str, range(300))]),
        (3, "x"),
        (None, "x"),
    ]
    expected = []
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        canonical_id = max(other_id for other_id in member_ids if other_id is not None)
        expected.append(
            (doc_id, canonical_id, len(member_ids), doc_id == canonical_id, "extra")
        )
    chunker = exact.Chunker(id_bytes=id_bytes)
    assert_same_rows(
        exact.find_exact_duplicates(documents(spark, rows), ["recipe"], chunker),
        expected,
    )
