"""Queries on the search index and its results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs import search as search_jobs
from shelfwise.operators import search, top_search
from shelfwise.operators.catalog import get_current_products, get_latest_entries
from shelfwise.operators.denylist import allowed
from shelfwise.operators.search import SEARCH_FIELDS, SearchIndex
from shelfwise.plans.common import new_stream_run, scratch_store, scratch_topic
from shelfwise.sources.scratch import materialize
from shelfwise.sources.tables import ShopTables
from shelfwise.sources.topics import CLIENT_REQUESTS
from shelfwise.streaming.catalog import start_search_index


def analyze_product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each catalog entry's searchable fields and return the tokens with positions."""
    return search.analyze(
        ShopTables(spark, data_dir).read("catalog_products"), "entry_no"
    )


def search_term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term statistics used to rank allowed catalog products."""
    return SearchIndex.over(
        _read_allowed_products(ShopTables(spark, data_dir))
    ).dictionary()


def search_field_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unboosted score of each matching field, for explaining and tuning relevance."""
    tables = ShopTables(spark, data_dir)
    return search.field_scores(
        SearchIndex.over(_read_allowed_products(tables)), tables.read("search_queries")
    )


def search_best_field_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits for each query, with the boosted score and best-matching field."""
    tables = ShopTables(spark, data_dir)
    index = SearchIndex.over(_read_allowed_products(tables))
    return search.score_best_fields(index, tables.read("search_queries"))


def search_top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top ten allowed products from the raw feed, with price and stock."""
    tables = ShopTables(spark, data_dir)
    products = get_current_products(
        tables.read("product_messages"), [*SEARCH_FIELDS, "price", "stock"]
    )
    index = SearchIndex.over(
        materialize(allowed(products, tables.read("banned_products")))
    )
    return top_search.get_top_documents(index, tables.read("search_queries")).select(
        "query_id", "rank", "product_id", "score", "name", "price.*", "stock.available"
    )


def search_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each query's matches, results shown on a page, and matches hidden by the denylist."""
    tables = ShopTables(spark, data_dir)
    return search.count_results(
        get_latest_entries(tables.read("catalog_products"), SEARCH_FIELDS),
        tables.read("banned_products"),
        tables.read("search_queries"),
    )


def search_category_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each query's matches by category and currency, with availability and price range."""
    tables = ShopTables(spark, data_dir)
    return search.category_facets(
        _read_allowed_products(tables, "price", "stock"), tables.read("search_queries")
    )


def search_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged search queries against the currently allowed catalog products."""
    tables = ShopTables(spark, data_dir)
    return top_search.replay_log(
        SearchIndex.over(_read_allowed_products(tables)), tables.read("request_log")
    )


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an index of the feed's allowed products, and return its postings."""
    tables = ShopTables(spark, data_dir)
    index = search_jobs.index_feed(
        scratch_store(spark),
        tables.topic("product_messages"),
        tables.read("banned_products"),
    )
    return index.postings.join(index.terms.drop("occurrences"), ["field", "term"])


def search_and_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all queries on a stored index, log one event per query, and return the listing lines."""
    tables = ShopTables(spark, data_dir)
    store = scratch_store(spark)
    search_jobs.build_index(store, _read_allowed_products(tables, "price"))
    results = search_jobs.search_and_log(
        store, tables.read("search_queries"), scratch_topic(spark, CLIENT_REQUESTS)
    )
    return results.select(
        "query_id", "rank", "product_id", "score", "line", "results_count"
    )


def stream_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a stored index and return its term dictionary."""
    tables = ShopTables(spark, data_dir)
    store = scratch_store(spark)
    feed = tables.topic("product_messages")
    denylist_path = tables.path("banned_products")
    start_search_index(
        feed, store, denylist_path, new_stream_run(spark)
    ).awaitTermination()
    dictionary = search_jobs.load_index(store).dictionary()
    return dictionary.select("field", "term", "df", "occurrences", "field_products")


def _read_allowed_products(tables: ShopTables, *extra_fields: str) -> DataFrame:
    """Read allowed catalog products with their searchable fields and ``extra_fields``."""
    products = get_latest_entries(
        tables.read("catalog_products"), [*SEARCH_FIELDS, *extra_fields]
    )
    return allowed(products, tables.read("banned_products"))
