"""DuckDB SQL equivalents of the search queries."""

from shelfwise.plans.common_sql import (
    EFFECTIVE_CATALOG_CTE,
    LATEST_ALLOWED_CTE,
    LISTING_LINE_EXPR,
    DENYLIST_CTE,
    words,
)

_INDEX = f"""tokens AS (
    SELECT product_id, field, unnest({words("text")}) AS term, len({words("text")})::INT AS dl
    FROM (SELECT product_id, name, description, brand, category FROM products)
    UNPIVOT (text FOR field IN (name, description, brand, category))
), postings AS (
    SELECT field, term, product_id, count(*)::INT AS tf, dl FROM tokens GROUP BY ALL
), fields AS (
    SELECT field, count(DISTINCT product_id) AS field_products,
        count(*) / field_products AS mean_length
    FROM tokens GROUP BY field
), dictionary AS (
    SELECT field, term, count(*) AS df, sum(tf)::BIGINT AS occurrences, field_products, mean_length,
        ln(1 + (field_products - df + 0.5) / (df + 0.5)) AS idf
    FROM postings JOIN fields USING (field) GROUP BY field, term, field_products, mean_length)"""

_FULL_CATALOG_INDEX = f"{EFFECTIVE_CATALOG_CTE}, products AS (FROM in_force), {_INDEX}"
_ALLOWED_CATALOG_INDEX = f"""{EFFECTIVE_CATALOG_CTE},
    products AS (FROM in_force ANTI JOIN banned_products USING (product_id)), {_INDEX}"""
_FEED_INDEX = f"{LATEST_ALLOWED_CTE}, products AS (FROM latest_allowed), {_INDEX}"


def _scores(queries_table: str = "search_queries") -> str:
    return f"""field_scores AS (
    SELECT query_id, product_id, field,
        sum(idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / mean_length))) AS score,
        count(DISTINCT term)::INT AS matched_terms
    FROM (SELECT query_id, unnest({words("query_text")}) AS term FROM {queries_table})
    JOIN postings USING (term) JOIN dictionary USING (field, term) GROUP BY ALL
), hits AS (
    SELECT query_id, product_id, max(boosted) AS score,
        first(field ORDER BY round(boosted, 6) DESC,
            list_position(['name', 'description', 'brand', 'category'], field)) AS best_field,
        count(*)::INT AS matched_fields
    FROM (SELECT *, score * if(field = 'name', 3, 1) AS boosted FROM field_scores) GROUP BY ALL
), pages AS (
    SELECT query_id, product_id, score,
        least(count(*) OVER (PARTITION BY query_id), 10)::INT AS results_count,
        row_number() OVER (
            PARTITION BY query_id ORDER BY round(score, 6) DESC, product_id)::INT AS rank
    FROM hits QUALIFY rank <= 10)"""


ANALYZE_PRODUCT_TEXT = f"""
SELECT entry_no, field, generate_subscripts({words("text")}, 1)::INT AS token_no,
    unnest({words("text")}) AS token
FROM (SELECT entry_no, name, description, brand, category FROM catalog_products)
UNPIVOT (text FOR field IN (name, description, brand, category))
"""

SEARCH_TERM_STATISTICS = f"WITH {_ALLOWED_CATALOG_INDEX} FROM dictionary"

SEARCH_FIELD_SCORES = f"WITH {_ALLOWED_CATALOG_INDEX}, {_scores()} FROM field_scores"

SEARCH_BEST_FIELD_SCORES = f"WITH {_ALLOWED_CATALOG_INDEX}, {_scores()} FROM hits"

SEARCH_TOP_HITS = f"""
WITH {_FEED_INDEX}, {_scores()}
SELECT query_id, rank, product_id, score, name, amount, currency, available
FROM pages JOIN products USING (product_id)
"""

SEARCH_RESULT_COUNTS = f"""
WITH {_FULL_CATALOG_INDEX}, {_scores()}, {DENYLIST_CTE}
SELECT query_id, count(hits.product_id) - count(listed.product_id) AS matches,
    least(matches, 10)::INT AS results_count, count(listed.product_id) AS hidden
FROM search_queries LEFT JOIN hits USING (query_id) LEFT JOIN listed USING (product_id)
GROUP BY query_id
"""

SEARCH_CATEGORY_FACETS = f"""
WITH {_ALLOWED_CATALOG_INDEX}, {_scores()}
SELECT query_id, category, currency, count(*) AS matches,
    count(*) FILTER (available > 0) AS in_stock, min(amount) AS min_amount,
    max(amount) AS max_amount
FROM hits JOIN products USING (product_id) GROUP BY ALL
"""

SEARCH_LOG_REPLAY = f"""
WITH {_ALLOWED_CATALOG_INDEX}, logged AS (
    SELECT query_text AS query_id, query_text, count(*) AS searches,
        max(results_count) AS logged_max
    FROM request_log WHERE request_type = 'search' AND query_text IS NOT NULL GROUP BY ALL
), {_scores("logged")}
SELECT query_text, searches, logged_max, coalesce(results_count, 0) AS results_now,
    product_id AS top_product_id, score AS top_score
FROM logged LEFT JOIN (FROM pages WHERE rank = 1) USING (query_id)
"""

SEARCH_INDEX_BUILD = f"""
WITH {_FEED_INDEX}
SELECT field, term, product_id, tf, dl, df FROM postings JOIN dictionary USING (field, term)
"""

SEARCH_AND_LOG = f"""
WITH {_ALLOWED_CATALOG_INDEX}, {_scores()}
SELECT query_id, coalesce(rank, 0) AS rank, product_id, score, {LISTING_LINE_EXPR} AS line,
    coalesce(results_count, 0) AS results_count
FROM search_queries LEFT JOIN pages USING (query_id) LEFT JOIN products USING (product_id)
"""

STREAM_SEARCH_INDEX = f"""
WITH {_FEED_INDEX} SELECT field, term, df, occurrences, field_products FROM dictionary
"""
