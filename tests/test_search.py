from __future__ import annotations

import math
import random
import re

import pytest

from shelfwise import schemas
from shelfwise.jobs.search import build_index, load_index, search_and_log, update_index
from shelfwise.operators import search, top_search
from shelfwise.operators.catalog import get_current_products
from shelfwise.operators.messages import decode_requests
from shelfwise.operators.search import FIELD_BOOSTS, RelevanceSettings, SearchIndex
from tests.builders import ids, messages, product, raw, table
from tests.comparison import assert_same_rows, get_physical_plan, to_tuples, values

SAMPLE_PRODUCTS = [
    ("1", "Red kettle", "Steel kettle with a red lid", "Acme", "Kitchen"),
    ("2", "Blue mug", "Mug for any kettle", "Acme", "Kitchen"),
    ("3", "Desk lamp", "Small lamp", "Red", "Office"),
    ("4", "Синий чайник", "Чайник с Wi-Fi", "Nord", "Kitchen"),
]


def make_products_df(spark, documents):
    rows = [
        product(row[0], tags=["tagged"], **dict(zip(FIELD_BOOSTS, row[1:])))
        for row in documents
    ]
    return table(spark, schemas.PRODUCT, rows)


def make_queries_df(spark, *queries):
    return raw(spark, "search_queries", enumerate(queries))


def compute_expected_top_hits(
    documents: list[tuple], queries: list[str], count: int
) -> list[tuple]:
    """Return the top hits for each query by brute-force BM25 scoring of every product."""

    def score_field(query: str, text: str | None, field_idx: int) -> float:
        tokens = (text or "").split()
        corpus = [row[field_idx].split() for row in documents if row[field_idx]]
        norm = 1.2 * (0.25 + 0.75 * len(tokens) * len(corpus) / sum(map(len, corpus)))
        score = 0.0
        for term in filter(tokens.count, query.split()):
            doc_freq = sum(term in doc_tokens for doc_tokens in corpus)
            idf = math.log(1 + (len(corpus) - doc_freq + 0.5) / (doc_freq + 0.5))
            score += idf * 2.2 * tokens.count(term) / (tokens.count(term) + norm)
        return score

    top_hits = []
    for query_id, query in enumerate(queries):
        boosts = list(enumerate(FIELD_BOOSTS.values(), start=1))
        scores = {
            row[0]: max(
                boost * score_field(query, row[field_idx], field_idx)
                for field_idx, boost in boosts
            )
            for row in documents
        }
        hits = sorted(
            filter(scores.get, scores), key=lambda hit: (-round(scores[hit], 6), hit)
        )
        top_hits += [
            (query_id, rank, hit, scores[hit])
            for rank, hit in enumerate(hits[:count], 1)
        ]
    return top_hits


@pytest.fixture(scope="module")
def shelf(spark):
    return SearchIndex.over(make_products_df(spark, SAMPLE_PRODUCTS))


@pytest.fixture(scope="module")
def warehouse(spark):
    """Return random documents, queries and an index, with Zipf-distributed terms and many ties."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)]
    weights = [1 / rank for rank in range(1, 61)]

    def make_text(max_words: int) -> str:
        return " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, max_words)))

    documents = [
        (str(n), make_text(3), make_text(14) or None, make_text(1), make_text(1))
        for n in range(70)
    ]
    queries = [
        *(make_text(4) for _ in range(40)),
        " ".join(vocabulary * 2),
        "unknown",
        "w59 unknown",
    ]
    return documents, queries, SearchIndex.over(make_products_df(spark, documents))


def test_scores_match_known_values(spark, shelf):
    queries_df = make_queries_df(
        spark, "red kettle", "ЧАЙНИК", "kitchen", "kettles", "!!", "tagged", None
    )
    hits = to_tuples(
        top_search.get_top_documents(shelf, queries_df).orderBy("query_id", "rank")
    )
    assert [(query, hit, round(score, 6)) for query, _, hit, score, *_ in hits] == [
        (0, "1", 7.223837),
        (0, "3", 1.203973),
        (0, "2", 0.693147),
        (1, "4", 3.611918),
        (2, "1", 0.356675),
        (2, "2", 0.356675),
        (2, "4", 0.356675),
    ]


def test_best_field_has_highest_boosted_score(spark, shelf):
    def get_best_fields(relevance: RelevanceSettings):
        scores_df = search.score_best_fields(
            shelf, make_queries_df(spark, "red"), relevance
        )
        return scores_df.select("product_id", "best_field", "matched_fields")

    assert_same_rows(
        get_best_fields(RelevanceSettings()), [("1", "name", 2), ("3", "brand", 1)]
    )
    description_boosted = RelevanceSettings({"name": 1.0, "description": 9.0})
    assert_same_rows(get_best_fields(description_boosted), [("1", "description", 2)])


def test_top_documents_match_brute_force(spark, warehouse):
    documents, queries, index = warehouse
    hits_df = top_search.get_top_documents(index, make_queries_df(spark, *queries))
    assert_same_rows(
        hits_df.select(hits_df.columns[:4]),
        compute_expected_top_hits(documents, queries, 10),
    )


@pytest.mark.parametrize("count", [1, 10])
def test_score_bound_pruning_preserves_top_hits(spark, warehouse, count):
    documents, queries, index = warehouse
    hits_df = top_search.get_top_hits(index, make_queries_df(spark, *queries), count)
    assert_same_rows(hits_df, compute_expected_top_hits(documents, queries, count))


def test_first_page_counts_match_brute_force(spark, warehouse):
    documents, queries, index = warehouse
    expected = {
        query_id: rank
        for query_id, rank, *_ in compute_expected_top_hits(documents, queries, 10)
    }
    assert (
        dict(
            to_tuples(
                top_search.count_first_page_results(
                    index, make_queries_df(spark, *queries)
                )
            )
        )
        == expected
    )


def test_result_counts_separate_visible_and_banned_matches(spark):
    products_df = make_products_df(spark, [(str(i), "mug", "a mug") for i in range(14)])
    queries_df = make_queries_df(spark, "Mug mug a", "none", None)
    counts_df = search.count_results(products_df, ids(spark, "0", "1"), queries_df)
    assert_same_rows(counts_df, [(0, 12, 10, 2), (1, 0, 0, 0), (2, 0, 0, 0)])


def test_every_search_is_logged_even_without_hits(spark, store, new_topic):
    build_index(store, make_products_df(spark, SAMPLE_PRODUCTS))
    request_topic = new_topic()
    pages_df = search_and_log(
        store, make_queries_df(spark, "kettle", "nothing", None), request_topic
    )
    assert_same_rows(
        pages_df.select("query_id", "rank", "line", "results_count"),
        [
            (0, 1, "Red kettle - 10.00 RUB", 2),
            (0, 2, "Blue mug - 10.00 RUB", 2),
            (1, 0, None, 0),
            (2, 0, None, 0),
        ],
    )
    events_df = decode_requests(request_topic.read()).filter("event_time is not null")
    assert_same_rows(
        events_df.select("request_type", "query_text", "results_count"),
        [("search", "kettle", 2), ("search", "nothing", 0), ("search", None, 0)],
    )


def test_denylist_filters_already_indexed_products(spark, store, new_topic):
    build_index(store, make_products_df(spark, SAMPLE_PRODUCTS))
    page_df = search_and_log(store, "kettle", new_topic(), denylist=ids(spark, "1"))
    assert to_tuples(page_df.select("rank", "product_id", "results_count")) == [
        (1, "2", 1)
    ]


def test_documents_are_filtered_to_hits_before_shuffle(spark, store):
    for second, name in enumerate(["Old kettle", "New kettle"]):
        with store.change() as txn:
            feed_df = messages(spark, [(second, product("1", name=name))])
            update_index(txn, get_current_products(feed_df))
    hits_df = top_search.get_top_documents(
        load_index(store), make_queries_df(spark, "kettle")
    )
    plan_tree = get_physical_plan(hits_df).partition("\n\n")[0]
    assert (
        plan_tree.index("Exchange")
        < plan_tree.rindex("Aggregate")
        < plan_tree.index("LeftSemi")
    )
    assert values(hits_df, "name") == ["New kettle"]


def test_rebuild_replaces_index(spark, store):
    build_index(store, make_products_df(spark, SAMPLE_PRODUCTS))
    build_index(store, make_products_df(spark, [("9", "Green kettle")]))
    assert values(load_index(store).terms, "term") == ["green", "kettle"]


@pytest.mark.parametrize("terms", [1, 161])
def test_updated_index_scan_is_pruned_for_any_term_count(
    spark, store, new_topic, warehouse, terms
):
    documents = warehouse[0]
    queries = [f"w{i}" for i in range(terms)]
    for batch in (documents[:40], documents[30:]):
        updates = [
            (0, product(row[0], **dict(zip(FIELD_BOOSTS, row[1:])))) for row in batch
        ]
        with store.change() as txn:
            update_index(txn, get_current_products(messages(spark, updates)))
    plan = get_physical_plan(
        load_index(store, make_queries_df(spark, *queries)).postings
    )
    assert re.search(r"PartitionFilters: \[.*shelf", plan)
    assert re.search(r"PushedFilters: \[.*bucket", plan)
    pages_df = search_and_log(
        store, make_queries_df(spark, *queries), new_topic()
    ).filter("rank > 0")
    hits_df = pages_df.select("query_id", "rank", "product_id", "score")
    assert_same_rows(hits_df, compute_expected_top_hits(documents, queries, 10))


def test_token_positions_restart_for_each_field(spark):
    tokens_df = search.analyze(
        make_products_df(spark, [("1", "Wi-Fi wi", None, "Nord")])
    ).drop("product_id")
    expected = [
        ("name", 1, "wi"),
        ("name", 2, "fi"),
        ("name", 3, "wi"),
        ("brand", 1, "nord"),
    ]
    assert_same_rows(tokens_df, expected)


def test_duplicate_query_term_is_matched_once(spark, shelf):
    scores_df = search.field_scores(shelf, make_queries_df(spark, "red red lid"))
    expected = [("1", "name", 1), ("1", "description", 2), ("3", "brand", 1)]
    assert_same_rows(scores_df.select("product_id", "field", "matched_terms"), expected)


def test_facets_count_each_matching_product_once(spark):
    rows = [
        product("1", 5.0, 0, category="mugs"),
        product("2", 9.0, category="mugs"),
        product("3"),
    ]
    products_df = table(spark, schemas.PRODUCT, rows)
    queries_df = make_queries_df(spark, "item 1")
    expected = [(0, "mugs", "RUB", 2, 1, 5.0, 9.0), (0, None, "RUB", 1, 1, 10.0, 10.0)]
    assert_same_rows(search.category_facets(products_df, queries_df), expected)
