"""Exact top-k search for any number of queries, up to a full search log.

Exhaustive scoring is O(queries * products), since common terms match a fixed share of the catalog.
Score bounds are used to prune most postings before they are joined. This is MaxScore, from Turtle
and Flood, "Query Evaluation: Strategies and Optimizations" (1995), expressed as joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import tokens
from shelfwise.operators.activity import filter_by_type
from shelfwise.operators.ranking import top_per_key
from shelfwise.operators.search import (
    DEFAULT_RELEVANCE,
    PAGE_SIZE,
    SCORE_DECIMALS,
    RelevanceSettings,
    SearchIndex,
    extract_query_terms,
    rank_hits,
)
from shelfwise.operators.skew import skewed_join
from shelfwise.schemas import SEARCH
from shelfwise.sources.scratch import materialize

_TERM_KEYS = ["field", "term"]
_FIELD_SCORE_KEYS = ["query_id", "product_id", "field"]

# Scores within this margin may tie after rounding, so they must not be pruned.
_TIE_MARGIN = 2 * 10.0**-SCORE_DECIMALS


def get_top_documents(
    index: SearchIndex,
    queries: DataFrame,
    count: int = PAGE_SIZE,
    relevance: RelevanceSettings = DEFAULT_RELEVANCE,
) -> DataFrame:
    """Return each query's top hits joined with their documents."""
    hits = materialize(get_top_hits(index, queries, count, relevance))
    documents = index.documents_of(hits)
    document_columns = [name for name in documents.columns if name != "product_id"]
    return skewed_join(hits, documents, "product_id").select(
        *hits.columns, *document_columns
    )


def get_top_hits(
    index: SearchIndex,
    queries: DataFrame,
    count: int = PAGE_SIZE,
    relevance: RelevanceSettings = DEFAULT_RELEVANCE,
) -> DataFrame:
    """Return each query's top products with ``rank`` and ``score``, using MaxScore pruning."""
    terms = extract_query_terms(queries)
    matched_terms = index.dictionary().join(terms, "term", "left_semi")
    impact = relevance.boost() * relevance.term_score()
    impacts = materialize(
        index.postings.join(matched_terms, _TERM_KEYS)
        .select(*_TERM_KEYS, "product_id", impact.alias("impact"))
        .dropna()
    )
    clauses = materialize(_build_bounded_clauses(terms, impacts, count))
    clause_score = F.col("repeats") * F.col("impact")

    # Generate candidates from essential terms only, keeping those that can reach the threshold.
    # The join fans out, so repartition the postings across tasks first.
    candidates = (
        impacts.repartition("product_id")
        .join(clauses.filter("essential"), _TERM_KEYS)
        .filter(clause_score >= F.col("least_gain"))
        .groupBy(*_FIELD_SCORE_KEYS, "least_partial")
        .agg(F.sum(clause_score).alias("partial"))
        .filter(F.col("partial") >= F.col("least_partial"))
    )
    # Look up non-essential terms only for the remaining candidates.
    non_essential = clauses.filter("not essential").select(
        "query_id", *_TERM_KEYS, "repeats"
    )
    scores = (
        candidates.join(non_essential, ["query_id", "field"], "left")
        .join(impacts, [*_TERM_KEYS, "product_id"], "left")
        .groupBy(*_FIELD_SCORE_KEYS)
        .agg((F.max("partial") + F.zeroifnull(F.sum(clause_score))).alias("score"))
        .groupBy("query_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    return rank_hits(scores, count)


def count_first_page_results(
    index: SearchIndex, queries: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Count the first-page ``results`` of each query that has at least one match.

    Any term with at least ``page_size`` postings fills the page, so only shorter lists are read.
    """
    rare_terms = index.terms.filter(F.col("df") < page_size)
    rare_postings = index.postings.join(rare_terms, _TERM_KEYS, "left_semi").select(
        "term", "product_id"
    )
    common_terms = index.terms.filter(F.col("df") >= page_size).select(
        "term", F.lit(True).alias("fills")
    )
    term_matches = rare_postings.unionByName(common_terms, allowMissingColumns=True)
    capped_count = F.least(F.count_distinct("product_id"), F.lit(page_size))
    result_count = (
        F.when(F.bool_or("fills"), page_size).otherwise(capped_count).cast("int")
    )
    matched = extract_query_terms(queries).join(term_matches, "term")
    return matched.groupBy("query_id").agg(result_count.alias("results"))


def replay_log(index: SearchIndex, log: DataFrame) -> DataFrame:
    """Rerun each distinct logged query and return its logged and current results."""
    # Normalize case and token order so that equivalent queries are evaluated once.
    normalized_text = F.array_join(F.sort_array(tokens("query_text")), " ")
    query_stats = materialize(
        filter_by_type(log, SEARCH)
        .filter(F.col("query_text").isNotNull())
        .groupBy("query_text")
        .agg(F.count("*").alias("searches"), F.max("results_count").alias("logged_max"))
        .withColumn("words", normalized_text)
    )
    # Use a numeric query ID rather than the text, since every candidate row carries it.
    query_ids = materialize(
        query_stats.select("words")
        .distinct()
        .withColumn("query_id", F.monotonically_increasing_id())
    )
    queries = query_ids.withColumnRenamed("words", "query_text")
    return (
        query_stats.join(query_ids, "words")
        .join(count_first_page_results(index, queries), "query_id", "left")
        .join(get_top_hits(index, queries, count=1), "query_id", "left")
        .select(
            "query_text",
            "searches",
            "logged_max",
            F.zeroifnull("results").alias("results_now"),
            F.col("product_id").alias("top_product_id"),
            F.col("score").alias("top_score"),
        )
    )


def _build_bounded_clauses(
    terms: DataFrame, impacts: DataFrame, count: int
) -> DataFrame:
    """Return one row per query, field and term, with the score bounds used to prune its postings.

    A query's threshold is a score that ``count`` products reach with a single term. A term is
    ``essential`` if its upper bound plus those of all lower-scoring terms reaches the threshold.
    """
    impact = F.col("impact")
    query_term_freq = F.col("repeats")
    term_bounds = (
        top_per_key(impacts, _TERM_KEYS, [impact.desc()], count)
        .groupBy(*_TERM_KEYS)
        .agg(
            F.max(impact).alias("greatest"),
            F.max(F.when(F.col("rank") == count, impact).otherwise(0.0)).alias(
                "assured"
            ),
        )
    )
    upper_bound = query_term_freq * F.col("greatest")
    query_window = Window.partitionBy("query_id")
    field_window = Window.partitionBy("query_id", "field")
    clauses = terms.join(term_bounds, "term").withColumns(
        {
            "threshold": F.max(query_term_freq * F.col("assured")).over(query_window)
            - _TIE_MARGIN,
            "with_weaker": F.sum(upper_bound).over(
                field_window.orderBy(upper_bound, "term")
            ),
            "all_others": F.sum(upper_bound).over(field_window) - upper_bound,
        }
    )
    threshold = F.col("threshold")
    is_essential = F.col("with_weaker") >= threshold
    non_essential_bound = F.sum(F.when(is_essential, 0.0).otherwise(upper_bound)).over(
        field_window
    )
    return clauses.select(
        "query_id",
        *_TERM_KEYS,
        "repeats",
        is_essential.alias("essential"),
        (threshold - F.col("all_others")).alias("least_gain"),
        (threshold - non_essential_bound).alias("least_partial"),
    )
