from __future__ import annotations

import itertools
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.support.components import find_connected_components
from shelfwise.llm.support.hilbert import hilbert_index, hilbert_indexes
from shelfwise.llm.support.ordering import in_order
from shelfwise.llm.support.sampling import SampleLimits, sample_texts, text_keys
from shelfwise.llm.support.texts import iter_text_chunks
from tests.builders import table
from tests.comparison import to_tuples, values
from tests.llm.corpus import documents


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    indexes = hilbert_indexes(cells, bits)
    assert sorted(indexes) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indexes)], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_index_expression_matches_numpy_implementation(spark):
    cells = np.random.default_rng(0).integers(1 << 21, size=(200, 3))
    df = table(
        spark, "n int, x int, y int, z int", [(n, *row) for n, row in enumerate(cells)]
    )
    indexed_df = df.withColumn(
        "index", hilbert_index([F.col(name) for name in "xyz"], 21)
    )
    assert values(indexed_df, "index", by="n") == hilbert_indexes(cells, 21).tolist()


def test_positions_and_running_totals_span_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    amounts = [7] * 200 + list(range(300))
    ordered = in_order(
        table(session, "amount int", zip(amounts)), ["amount"], F.col("amount")
    )
    amounts.sort()
    rows = to_tuples(ordered.rows.select("position", "row.amount", "weight_before"))
    assert sorted(rows) == list(
        zip(range(500), amounts, itertools.accumulate(amounts, initial=0))
    )
    assert (ordered.count, ordered.total_weight) == (500, sum(amounts))
    assert len(ordered.rows.inputFiles()) > 4


def test_sample_returns_distinct_untruncated_texts_within_limits(spark):
    rows = [(n, f"{n:0100}", "long") for n in range(50)] + [
        (n, str(n), "short") for n in range(50)
    ]
    docs_df = documents(
        spark, [*rows, *[(0, "same", "copies")] * 50, (0, "unlabelled", None)]
    )
    labelled_df = docs_df.select(F.col("lang").alias("label"), *text_keys())
    sample_df = sample_texts(
        docs_df, labelled_df, SampleLimits(texts=20, text_bytes=450)
    )
    assert dict(to_tuples(sample_df.groupBy("label").count())) == {
        "long": 5,
        "short": 20,
        "copies": 1,
    }


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = Random(1).sample(range(100, 140), 40)
    edges = [*itertools.pairwise(chain), *((999, n) for n in range(-5, 50)), (500, 500)]
    actual = dict(
        to_tuples(find_connected_components(table(spark, "a long, b long", edges * 2)))
    )
    assert actual == dict.fromkeys(range(101, 140), 100) | dict.fromkeys(
        [*range(-4, 50), 999], -5
    )


def test_text_chunks_do_not_split_words():
    text = b"one  two\nthreeeeeeeeeee four "
    assert [
        word for chunk in iter_text_chunks(text, 4) for word in chunk.split()
    ] == text.split()
