"""DuckDB SQL equivalents of the recommender queries that need no trained model."""

from shelfwise.plans.common_sql import REQUESTS_CTE, try_cast_int, select_valid_views

_SEEN_CTE = f"""seen AS (SELECT DISTINCT * FROM {select_valid_views("request_log")}),
    audience AS (SELECT product_id, count(*) AS viewers FROM seen GROUP BY ALL)"""

COLD_START_FALLBACK = f"""
WITH {REQUESTS_CTE}, {_SEEN_CTE}, leaders AS (
    SELECT row_number() OVER (ORDER BY viewers DESC, a.product_id)::INT AS rank, a.*
    FROM audience a ANTI JOIN banned_products b ON a.product_id = {try_cast_int("b.product_id")}
    QUALIFY rank <= 5
), cold AS (
    SELECT DISTINCT r.user_id
    FROM requests r ANTI JOIN seen ON seen.user_id = {try_cast_int("r.user_id")}
    WHERE request_type = 'recommendation_request' AND r.user_id IS NOT NULL)
FROM cold, leaders
"""

CO_VIEWED_PRODUCTS = f"""
WITH {_SEEN_CTE}, shared AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS common_viewers
    FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT s.product_id,
    row_number() OVER (
        PARTITION BY s.product_id ORDER BY common_viewers DESC, other_id)::INT AS rank,
    other_id, common_viewers, common_viewers / (a.viewers + b.viewers - common_viewers) AS jaccard
FROM shared s JOIN audience a USING (product_id) JOIN audience b ON b.product_id = other_id
QUALIFY rank <= 5
"""
