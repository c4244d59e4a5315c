"""DuckDB reference SQL for the activity queries."""

from shelfwise.plans.common_sql import (
    REQUESTS_CTE,
    try_cast_int,
    select_valid_views,
    utc_day,
    words,
)

_SEARCHES_CTE = f"""searched AS (
    SELECT *, coalesce(array_to_string({words("query_text")}, ' '), '') AS phrase,
        coalesce(event_time, logged_at) AS searched_at
    FROM request_log WHERE request_type = 'search')"""

_TOPIC_VIEWS_CTE = f"""{REQUESTS_CTE}, viewed AS (
    SELECT user_id, product_id, coalesce(event_time, msg_time) AS view_time
    FROM requests WHERE request_type = 'view')"""


def _id_status(column: str) -> str:
    return rf"""CASE WHEN {column} IS NULL THEN 'missing'
        WHEN NOT regexp_full_match({column}, '\s*[+-]?[0-9]+\s*') THEN 'not_integer'
        WHEN {try_cast_int(column)} IS NULL THEN 'out_of_range' ELSE 'ok' END"""


VIEW_INTERACTIONS = f"""
WITH {REQUESTS_CTE} SELECT user_id, product_id, 1.0::DOUBLE AS rating FROM {select_valid_views("requests")}
"""

VIEW_ID_REJECTS = f"""
SELECT {utc_day("logged_at")} AS log_date, {_id_status("user_id")} AS user_status,
    {_id_status("product_id")} AS product_status, count(*) AS views
FROM request_log WHERE request_type = 'view' GROUP BY ALL
"""

TOP_SEARCHES_DAILY = f"""
WITH {_SEARCHES_CTE}, daily AS (
    SELECT {utc_day("searched_at")} AS search_date, phrase, count(*) AS searches,
        count(DISTINCT user_id) AS users, avg(results_count) AS mean_results
    FROM searched WHERE phrase <> '' GROUP BY ALL)
SELECT search_date,
    row_number() OVER (PARTITION BY search_date ORDER BY searches DESC, phrase)::INT AS rank,
    phrase, searches, users, mean_results
FROM daily QUALIFY rank <= 10
"""

ZERO_RESULT_SEARCHES = f"""
WITH {_SEARCHES_CTE}
SELECT phrase, count(*) AS searches, count(*) FILTER (results_count = 0) AS zero_searches,
    zero_searches / searches AS zero_share,
    max(searched_at) FILTER (results_count = 0) AS last_zero_at
FROM searched WHERE results_count IS NOT NULL GROUP BY phrase HAVING zero_searches > 0
"""

STREAM_REQUEST_LOG = f"""
WITH {REQUESTS_CTE} SELECT * EXCLUDE (msg_time), {utc_day("msg_time")} AS log_date FROM requests
"""

STREAM_TRENDING_PRODUCTS = f"""
WITH {_TOPIC_VIEWS_CTE}, hourly AS (
    SELECT time_bucket(INTERVAL 1 HOUR, view_time) AS hour_start, product_id, count(*) AS views
    FROM viewed ANTI JOIN banned_products USING (product_id)
    WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY views DESC, product_id)::INT AS rank,
    product_id, views
FROM hourly QUALIFY rank <= 10
"""

STREAM_VIEW_SESSIONS = f"""
WITH {_TOPIC_VIEWS_CTE}, marked AS (
    SELECT *, coalesce(view_time > INTERVAL 30 MINUTE
        + lag(view_time) OVER (PARTITION BY user_id ORDER BY view_time), true) AS opens
    FROM viewed WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY user_id ORDER BY view_time) AS session_no
    FROM marked)
SELECT user_id, min(view_time) AS session_start, max(view_time) AS session_end, count(*) AS views,
    count(DISTINCT product_id) AS products
FROM numbered GROUP BY user_id, session_no
"""

SEARCH_CLICK_THROUGH = f"""
WITH {_SEARCHES_CTE}, searches AS (
    SELECT DISTINCT user_id, searched_at, phrase FROM searched WHERE user_id IS NOT NULL
), viewed AS (
    SELECT row_number() OVER () AS view_no, user_id, product_id,
        coalesce(event_time, logged_at) AS viewed_at
    FROM request_log WHERE request_type = 'view' AND product_id IS NOT NULL
), credited AS (
    FROM viewed JOIN searches USING (user_id)
    WHERE searched_at < viewed_at AND searched_at >= viewed_at - INTERVAL 30 MINUTES
    QUALIFY row_number() OVER (PARTITION BY view_no ORDER BY searched_at DESC, phrase) = 1)
SELECT phrase, count(DISTINCT (user_id, searched_at)) AS searches,
    count(DISTINCT (user_id, searched_at)) FILTER (view_no IS NOT NULL) AS followed,
    count(view_no) AS views, followed / count(DISTINCT (user_id, searched_at)) AS click_rate,
    first(product_id ORDER BY product_views DESC NULLS LAST, product_id) AS top_product_id
FROM searches LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY phrase, product_id) AS product_views FROM credited
) USING (user_id, searched_at, phrase)
GROUP BY phrase
"""
