"""Tests for the corpus queries and pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.llm import queries, queries_sql, sharding
from shelfwise.llm.packing import build_sequences, get_tokenizer_path
from shelfwise.llm.support.staging import stored
from shelfwise.llm.tables import TABLE_COLUMNS, read_table
from tests.builders import table
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.llm.test_near_duplicates import compute_expected_groups
from tests.llm.test_pii import compute_expected_spans

PER_DOCUMENT_QUERIES = (
    queries.document_languages,
    queries.source_mix,
    queries.packed_pieces,
    queries.quality_scores,
    queries.near_duplicate_groups,
    queries.personal_data_spans,
    queries.exact_duplicate_groups,
    queries.deduplicated_lines,
    queries.document_shards,
)
ALL_QUERIES = (corpus_pipeline.run, *PER_DOCUMENT_QUERIES, queries.embedding_neighbours)


def to_pandas(df) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.set_index("doc_id").sort_index(kind="stable") if "doc_id" in pdf else pdf


@pytest.fixture(scope="module")
def sql(data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        yield lambda statement: connection.sql(statement).df()


@pytest.fixture(scope="module")
def docs(sql):
    return sql(
        "FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id"
    ).set_index("doc_id")


def assign_folds(docs: pd.DataFrame, num_folds: int) -> np.ndarray:
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_folds for doc_id in docs.index]
    )


def test_document_languages(spark, data_dir, docs):
    actual = to_pandas(queries.document_languages(spark, data_dir))
    assert (actual.held_out == (assign_folds(docs, 4) == 2)).all()
    assert (actual.lang_pred == docs.lang)[actual.held_out].mean() > 0.98


def test_embedding_neighbours(spark, data_dir, sql):
    actual = to_pandas(queries.embedding_neighbours(spark, data_dir))
    expected = sql(queries_sql.TRUE_NEIGHBOURS)
    matched = actual.merge(expected, on=["query_id", "vec_id"])
    assert len(actual) == len(expected) and len(matched) >= 0.9 * len(expected)
    assert np.allclose(matched.score_x, matched.score_y, rtol=1e-12)


def test_source_mix(spark, data_dir, sql):
    actual = to_pandas(queries.source_mix(spark, data_dir))
    sizes = sql(queries_sql.SOURCE_SIZES).set_index("doc_id").sort_index()
    assert actual[["size", "source_size"]].equals(sizes[["size", "source_size"]])
    assert np.ptp(actual.target / sizes.weight) < 1e-6
    source_stats = actual.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(sizes["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_packed_pieces(spark, data_dir, docs):
    actual = to_pandas(queries.packed_pieces(spark, data_dir))
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.TOKENIZER_FILE)))
    tokens_by_doc = {
        doc_id: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in docs.text.items()
    }
    assert sorted(zip(actual.index, actual.start, actual.ids_crc32)) == [
        (doc_id, start, zlib.crc32(token_ids[start : start + 4096]))
        for doc_id, token_ids in tokens_by_doc.items()
        for start in range(0, len(token_ids), 4096)
    ]
    sorted_pieces = actual.reset_index().sort_values("offset")
    end_offsets = sorted_pieces.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - sorted_pieces.length == sorted_pieces.offset
    ).all() and end_offsets.max() <= 4096
    assert actual.sequence_id.nunique() <= actual.length.sum() / 4096 + 2


def test_quality_scores(spark, data_dir, docs):
    actual = to_pandas(queries.quality_scores(spark, data_dir))
    assert (actual.held_out == (assign_folds(docs, 5) == 0)).all()
    assert (actual.predicted == (actual.score >= 0.3)).all()
    assert (actual.predicted == docs.quality)[
        actual.held_out & docs.quality.notna()
    ].mean() > 0.96


def test_near_duplicate_groups(spark, data_dir, docs):
    actual = to_pandas(queries.near_duplicate_groups(spark, data_dir))
    assert list(actual.itertuples(name=None)) == compute_expected_groups(
        list(docs.text.items()), 85
    )


def test_personal_data_spans(spark, data_dir, docs):
    actual = to_pandas(queries.personal_data_spans(spark, data_dir))
    for text, row in zip(docs.text, actual.itertuples(), strict=True):
        expected_spans = [
            ":".join(map(str, span)) for span in compute_expected_spans(text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))
    assert actual.n_learned.sum() <= 2


def test_exact_duplicate_groups(spark, data_dir, sql):
    expected = sql(queries_sql.EXACT_DUPLICATE_GROUPS).set_index("doc_id").sort_index()
    assert to_pandas(queries.exact_duplicate_groups(spark, data_dir)).equals(expected)


def test_deduplicated_lines(spark, data_dir, docs):
    actual = to_pandas(queries.deduplicated_lines(spark, data_dir))
    input_lines, output_lines = (
        pdf.text.str.split("\n").explode() for pdf in (docs, actual)
    )
    assert output_lines[output_lines.str.strip() != ""].is_unique
    assert (
        set(output_lines) - {""} <= set(input_lines)
        and output_lines.nunique() > 0.98 * input_lines.nunique()
    )


def test_document_shards(spark, data_dir, docs):
    actual = to_pandas(queries.document_shards(spark, data_dir))
    assert list(actual.text_crc32) == [zlib.crc32(text.encode()) for text in docs.text]
    assert list(actual["size"]) == [len(text.encode()) + 1 for text in docs.text]
    assert np.ptp(np.bincount(actual.shard, minlength=16)) <= 1
    assert actual.sort_values(["shard", "slot"]).curve_index.is_monotonic_increasing


def test_shard_files_contain_all_documents(spark, tmp_path, monkeypatch):
    input_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, ""), (0, "other")] * 2
    )
    pq.write_table(input_df.toArrow(), tmp_path / "documents.parquet")
    paths, original_write = [], sharding.write_shards
    monkeypatch.setattr(
        sharding,
        "write_shards",
        lambda *args, **kwargs: paths.append(args[1])
        or original_write(*args, **kwargs),
    )
    result_df = queries.document_shards(spark, str(tmp_path))
    assert len(paths) == 1
    written_df = spark.read.parquet(paths[0])
    columns = TABLE_COLUMNS["documents"]
    assert_same_rows(written_df.select(*columns), to_tuples(input_df.select(*columns)))
    assignment_columns = ["doc_id", "shard", "slot"]
    assert_same_rows(
        result_df.select(*assignment_columns),
        to_tuples(written_df.select(*assignment_columns)),
    )


def test_each_pipeline_stage_transforms_its_input(spark, data_dir, docs):
    df = read_table(spark, data_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert df.dtypes == read_table(spark, data_dir, "documents").dtypes
        df = stored(stage(spark, df, data_dir))
        stage_outputs.append(to_pandas(df))
    filtered, cleaned, deduplicated, mixed, packed = stage_outputs
    labels = docs.quality.dropna()
    assert (labels.index.isin(filtered.index) == labels).mean() > 0.98
    assert cleaned.n_chars.sum() < filtered.n_chars.sum()
    assert (cleaned.n_chars == cleaned.text.str.len()).all()
    groups = compute_expected_groups(list(cleaned.text.items()), 80)
    assert list(deduplicated.index) == [
        doc_id for doc_id, *_, is_canonical in groups if is_canonical
    ]
    assert set(mixed.index) < set(deduplicated.index) and mixed.index.has_duplicates
    assert list(packed.index[packed.piece == 0]) == list(mixed.index)


def test_final_pipeline_stage_preserves_all_tokens(spark, data_dir, docs):
    _, stage = corpus_pipeline.PIPELINE_STAGES[-1]
    packed_df = stage(spark, read_table(spark, data_dir, "documents"), data_dir)
    sequences = to_pandas(build_sequences(packed_df)).set_index("sequence_id").ids
    token_bytes_by_doc = dict.fromkeys(docs.index, b"")
    for piece in to_pandas(packed_df).sort_values("start").itertuples():
        token_bytes = sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        assert zlib.crc32(token_bytes) == piece.ids_crc32
        token_bytes_by_doc[piece.Index] += token_bytes
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.TOKENIZER_FILE)))
    for doc_id, text in docs.text.items():
        assert np.frombuffer(token_bytes_by_doc[doc_id], "<u4").tolist() == [
            *tokenizer.encode(text).ids,
            1,
        ]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2], ids=["empty", "odd"])
def test_all_queries_handle_empty_and_edge_case_tables(spark, tmp_path, texts):
    tables = {
        "documents": documents(spark, enumerate(texts)),
        "labels": table(
            spark, "doc_id long, quality int, toxic int", zip(range(len(texts)))
        ),
        "embeddings": table(
            spark, "vec_id long, embedding array<float>", zip(range(len(texts)))
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        results = dict(
            zip(
                ALL_QUERIES,
                pool.map(
                    lambda query: to_pandas(query(spark, str(tmp_path))), ALL_QUERIES
                ),
            )
        )
    assert all(
        list(results[query].index) == list(range(len(texts)))
        for query in PER_DOCUMENT_QUERIES
    )
    assert results[queries.embedding_neighbours].empty
    assert results[corpus_pipeline.run].empty == (not texts)
