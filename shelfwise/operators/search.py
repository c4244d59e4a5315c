"""Full-text search: an inverted index as tables, and best-field BM25 ranking as joins on it.

See Robertson and Zaragoza, "The Probabilistic Relevance Framework: BM25 and Beyond" (2009).
``queries`` have a unique ``query_id`` of any type and a ``query_text``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.evaluation import evaluate_once
from shelfwise.functions.money import format_listing
from shelfwise.functions.text import tokens, word_counts
from shelfwise.operators.catalog import latest_versions
from shelfwise.operators.denylist import allowed, with_ban_flag
from shelfwise.operators.ranking import top_per_key
from shelfwise.sources.scratch import materialize

# The searched fields and their boosts, in the order that breaks ties between fields.
FIELD_BOOSTS = {"name": 3.0, "description": 1.0, "brand": 1.0, "category": 1.0}
SEARCH_FIELDS = tuple(FIELD_BOOSTS)
PAGE_SIZE = 10

# Scores are compared at this many decimals, so that the order of a sum cannot reorder hits.
SCORE_DECIMALS = 6

# Stored terms lie in hash buckets, and runs of buckets in folders that are called shelves.
TERM_BUCKETS = 4096
BUCKETS_PER_SHELF = 256


@dataclass(frozen=True)
class RelevanceSettings:
    """The tunable parts of the ranking."""

    boosts: Mapping[str, float] = field(default_factory=FIELD_BOOSTS.copy)
    k1: float = 1.2
    b: float = 0.75

    def boost(self) -> Column:
        """The boost of a row's ``field``."""
        pairs = (F.lit(item) for pair in self.boosts.items() for item in pair)
        return F.create_map(*pairs)[F.col("field")]

    def term_score(self) -> Column:
        """BM25 of one term in one field, from ``idf``, ``tf``, ``dl`` and ``mean_length``."""
        length_norm = 1 - self.b + self.b * F.col("dl") / F.col("mean_length")
        return (
            F.col("idf")
            * (self.k1 + 1)
            * F.col("tf")
            / (F.col("tf") + self.k1 * length_norm)
        )


DEFAULT_RELEVANCE = RelevanceSettings()


@dataclass(frozen=True)
class SearchIndex:
    """The results of ``build_postings``, ``count_terms`` and ``count_fields`` for some products.

    An index that was ``updated`` in place still has superseded versions among its ``documents``.
    """

    postings: DataFrame
    terms: DataFrame
    fields: DataFrame
    documents: DataFrame
    updated: bool = False

    @classmethod
    def over(cls, products: DataFrame) -> SearchIndex:
        """A throwaway index of ``products``, which have one row per id."""
        postings = materialize(build_postings(products))
        return cls(postings, count_terms(postings), count_fields(postings), products)

    def hiding(self, denylist: DataFrame) -> SearchIndex:
        """An index that finds no banned product. The others keep their scores."""
        return replace(self, postings=allowed(self.postings, denylist))

    def documents_of(self, hits: DataFrame) -> DataFrame:
        """The current documents of some hits. While these are few, no other one is shuffled."""
        found = self.documents.join(hits, "product_id", "left_semi")
        return latest_versions(found) if self.updated else found

    def dictionary(self) -> DataFrame:
        """Each field's terms with all the statistics that scoring needs."""
        products = F.col("field_products")
        df = F.col("df")
        # There is one row per searched field, so the broadcast is bounded.
        return self.terms.join(F.broadcast(self.fields), "field").select(
            "field",
            "term",
            "df",
            "occurrences",
            "field_products",
            "mean_length",
            F.log(1 + (products - df + 0.5) / (df + 0.5)).alias("idf"),
        )


def with_term_location(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``bucket`` and ``shelf`` that their term is stored in."""
    bucket = F.pmod(F.xxhash64("term"), F.lit(TERM_BUCKETS)).cast("int")
    return rows.withColumns(
        {"bucket": bucket, "shelf": (bucket / BUCKETS_PER_SHELF).cast("int")}
    )


def term_bucket_filter(queries: DataFrame) -> Column:
    """A filter for the stored terms that ``queries`` may need. It lists buckets, never terms."""
    asked = queries.select(F.explode(tokens("query_text")).alias("term"))
    located = with_term_location(asked).select("bucket").distinct()
    buckets = sorted(row.bucket for row in located.collect())
    shelves = sorted({bucket // BUCKETS_PER_SHELF for bucket in buckets})
    return F.col("shelf").isin(shelves) & F.col("bucket").isin(buckets)


def analyze(products: DataFrame, id_column: str = "product_id") -> DataFrame:
    """One row per token of the searched fields, with its position in its field from 1."""
    occurrences = _unpivot_search_fields(products, id_column).select(
        id_column, "field", F.posexplode(tokens("text")).alias("position", "token")
    )
    token_no = (F.col("position") + 1).alias("token_no")
    return occurrences.select(id_column, "field", token_no, "token")


def build_postings(products: DataFrame) -> DataFrame:
    """One row per field, term and product, with the term's count ``tf`` among ``dl`` tokens.

    Terms are counted within each text, so the postings, the largest table here, need no shuffle.
    """
    words = F.col("words")
    texts = _unpivot_search_fields(products, "product_id").select(
        "field",
        "product_id",
        evaluate_once(F.sort_array(tokens("text"))).alias("words"),
    )
    postings = texts.withColumn("dl", F.size(words)).select(
        "field", "product_id", "dl", F.inline(word_counts(words)).alias("term", "tf")
    )
    return postings.select("field", "term", "product_id", "tf", "dl")


def count_terms(postings: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Products and occurrences per field and term. Postings with a ``sign`` of -1 subtract."""
    return postings.groupBy("field", "term").agg(
        F.sum(F.lit(sign)).alias("df"), F.sum(F.col("tf") * sign).alias("occurrences")
    )


def count_fields(postings: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Products, tokens and mean length per field. Postings with a ``sign`` of -1 subtract."""
    occurrences = F.col("tf") * sign
    # The shares of a text's terms add up to one, which counts the texts without a ``distinct``.
    shares = {"field_products": occurrences / F.col("dl"), "field_tokens": occurrences}
    return merge_field_counts(postings.withColumns(shares))


def merge_field_counts(counts: DataFrame) -> DataFrame:
    """Several results of ``count_fields`` as one."""
    products = F.round(F.sum("field_products")).cast("long")
    words = F.sum("field_tokens")
    return counts.groupBy("field").agg(
        products.alias("field_products"),
        words.alias("field_tokens"),
        F.try_divide(words, products).alias("mean_length"),
    )


def extract_query_terms(queries: DataFrame) -> DataFrame:
    """Each query's distinct terms, with how often it ``repeats`` them."""
    words = queries.select("query_id", F.explode(tokens("query_text")).alias("term"))
    return words.groupBy("query_id", "term").agg(F.count("*").alias("repeats"))


def field_scores(
    index: SearchIndex,
    queries: DataFrame,
    relevance: RelevanceSettings = DEFAULT_RELEVANCE,
) -> DataFrame:
    """The unboosted score of every product field that shares a term with a query."""
    # Once their size is known, few clauses are broadcast and the postings stay where they are.
    clauses = materialize(extract_query_terms(queries).join(index.dictionary(), "term"))
    gain = F.col("repeats") * relevance.term_score()
    return (
        index.postings.join(clauses, ["field", "term"])
        .select("query_id", "product_id", "field", gain.alias("gain"))
        # One shuffle serves this sum and the choice of the best field after it.
        .repartition("query_id", "product_id")
        .groupBy("query_id", "product_id", "field")
        .agg(
            F.sum("gain").alias("score"),
            F.count("*").cast("int").alias("matched_terms"),
        )
    )


def score_best_fields(
    index: SearchIndex,
    queries: DataFrame,
    relevance: RelevanceSettings = DEFAULT_RELEVANCE,
) -> DataFrame:
    """Every hit with the score of its best field after boosting. Fields never add up."""
    score, name = F.col("score"), F.col("field")
    per_field = (
        F.max(F.when(name == each, score * boost)).alias(each)
        for each, boost in relevance.boosts.items()
    )
    hits = (
        field_scores(index, queries, relevance)
        .filter(name.isin(*relevance.boosts))
        .groupBy("query_id", "product_id")
        .agg(*per_field, F.count("*").cast("int").alias("matched_fields"))
    )
    best = F.array_max(F.array(*relevance.boosts))
    winners = (
        F.when(quantize_score(F.col(each)) == quantize_score(best), each)
        for each in relevance.boosts
    )
    return hits.select(
        "query_id",
        "product_id",
        best.alias("score"),
        F.coalesce(*winners).alias("best_field"),
        "matched_fields",
    )


def quantize_score(score: Column) -> Column:
    """A score as a whole number of its last compared decimal, which sorts faster than ``round``."""
    return F.floor(score * 10**SCORE_DECIMALS + 0.5)


def rank_hits(scores: DataFrame, count: int) -> DataFrame:
    """Each query's best ``count`` scored products; ties go to the least id."""
    order = [quantize_score(F.col("score")).desc(), "product_id"]
    ranked = top_per_key(scores, ["query_id"], order, count)
    return ranked.select("query_id", "rank", "product_id", "score")


def build_result_pages(queries: DataFrame, hits: DataFrame) -> DataFrame:
    """Every query with the listing ``line`` of each of its ``top_hits`` and its ``results_count``.

    A query without hits keeps one row, of rank 0.
    """
    line = format_listing(F.col("name"), F.col("price")).alias("line")
    listed = hits.select("query_id", "rank", "product_id", "score", line)
    page_length = F.count("rank").over(Window.partitionBy("query_id")).cast("int")
    pages = queries.join(listed, "query_id", "left").withColumn(
        "results_count", page_length
    )
    return pages.fillna(0, "rank")


def matches(
    products: DataFrame, queries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """One row per query and product that share a term, with the product's ``columns``."""
    words = F.array_distinct(tokens(F.concat_ws(" ", *SEARCH_FIELDS)))
    product_terms = products.select(
        "product_id", *columns, F.explode(words).alias("term")
    )
    asked = extract_query_terms(queries).drop("repeats")
    return product_terms.join(asked, "term").drop("term").distinct()


def count_results(
    products: DataFrame, denylist: DataFrame, queries: DataFrame
) -> DataFrame:
    """Per query: allowed matches, how many of them a page shows, and matches that are banned."""
    banned = F.col("banned")
    counts = (
        matches(with_ban_flag(products, denylist), queries, ["banned"])
        .groupBy("query_id")
        .agg(
            F.count_if(~banned).alias("matches"),
            F.least(F.count_if(~banned), F.lit(PAGE_SIZE))
            .cast("int")
            .alias("results_count"),
            F.count_if(banned).alias("hidden"),
        )
    )
    return queries.select("query_id").join(counts, "query_id", "left").fillna(0)


def category_facets(products: DataFrame, queries: DataFrame) -> DataFrame:
    """All matches of each query by category and currency, with availability and price range."""
    matched = matches(
        products,
        queries,
        ["category", "price.currency", "price.amount", "stock.available"],
    )
    return matched.groupBy("query_id", "category", "currency").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("available") > 0).alias("in_stock"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def _unpivot_search_fields(products: DataFrame, id_column: str) -> DataFrame:
    return products.unpivot(id_column, list(SEARCH_FIELDS), "field", "text")
