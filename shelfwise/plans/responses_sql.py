"""DuckDB SQL equivalents of the response queries."""

from shelfwise.plans.common_sql import (
    BAN_PERIODS_CTE,
    FEED_CTE,
    LATEST_ALLOWED_CTE,
    LISTING_LINE_EXPR,
    NEWEST_FIRST,
    OLDEST_FIRST,
    REQUESTS_CTE,
    RESPONSES_CTE,
    try_cast_int,
    select_valid_views,
    utc_day,
)

_RECOMMENDATION_REQUESTS = f"""{REQUESTS_CTE}, {RESPONSES_CTE},
    asked AS (FROM requests WHERE request_type = 'recommendation_request')"""

_OUTCOMES = f"""{_RECOMMENDATION_REQUESTS}, outcomes AS (
    SELECT q.msg_partition, q.msg_offset, q.msg_time, q.user_id,
        if(r.msg_time IS NULL, 'timeout', 'answered') AS status, r.msg_time AS response_time,
        len(r.products)::INT AS entries
    FROM asked q LEFT JOIN responses r ON r.user_id = q.user_id AND r.msg_time >= q.msg_time
        AND r.msg_time < q.msg_time + INTERVAL 10 SECOND
    QUALIFY row_number() OVER (PARTITION BY q.msg_partition, q.msg_offset
        ORDER BY r.msg_time, r.msg_partition, r.msg_offset) = 1)"""

_PRODUCTS_WITH_NUMERIC_ID = f"""{LATEST_ALLOWED_CTE}, numbered AS (
    SELECT *, {try_cast_int("product_id")} AS product_no FROM latest_allowed
    WHERE product_no IS NOT NULL)"""

RECOMMENDATION_ROWS = f"""
WITH {RESPONSES_CTE}
SELECT msg_partition, msg_offset, coalesce(rank, 0)::INT AS rank, responses.user_id, product_id,
    rating, name, amount, currency
FROM responses LEFT JOIN entries USING (msg_partition, msg_offset)
"""

LOOKUP_FIRST_RECOMMENDATIONS = f"""
WITH {RESPONSES_CTE}, users AS (
    SELECT DISTINCT user_id FROM request_log
    WHERE request_type = 'recommendation_request' AND user_id IS NOT NULL)
SELECT user_id, msg_time AS response_time, coalesce(len(products), 0)::INT AS entries,
    coalesce(array_to_string([entry.product_id FOR entry IN products], ','), '') AS product_ids
FROM users LEFT JOIN responses USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {OLDEST_FIRST}) = 1
"""

SERVE_RECOMMENDATION_REQUESTS = f"""
WITH {_RECOMMENDATION_REQUESTS}, answers AS (
    SELECT q.msg_partition, q.msg_offset, q.user_id, r.msg_partition AS answer_partition,
        r.msg_offset AS answer_offset
    FROM asked q LEFT JOIN responses r
        ON r.user_id = q.user_id AND r.msg_time < q.msg_time + INTERVAL 10 SECOND
    QUALIFY row_number() OVER (PARTITION BY q.msg_partition, q.msg_offset
        ORDER BY r.msg_time, r.msg_partition, r.msg_offset) = 1)
SELECT a.msg_partition, a.msg_offset, coalesce(rank, 0)::INT AS rank, a.user_id,
    answer_offset IS NOT NULL AS answered, product_id, {LISTING_LINE_EXPR} AS line
FROM answers a LEFT JOIN entries e
    ON e.msg_partition = answer_partition AND e.msg_offset = answer_offset
"""

ENRICH_RECOMMENDATIONS = f"""
WITH {RESPONSES_CTE}, {_PRODUCTS_WITH_NUMERIC_ID}, offers AS (
    FROM numbered QUALIFY row_number() OVER (PARTITION BY product_no ORDER BY {NEWEST_FIRST}) = 1
), last_lists AS (
    FROM responses WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {NEWEST_FIRST}) = 1)
SELECT e.user_id, row_number() OVER (PARTITION BY e.user_id ORDER BY e.rank)::INT AS rank,
    e.rank::INT AS source_rank, o.product_id, o.name, o.amount, o.currency, e.rating
FROM entries e SEMI JOIN last_lists USING (msg_partition, msg_offset)
JOIN offers o ON o.product_no = {try_cast_int("e.product_id")}
"""

PRODUCT_ID_COLLISIONS = f"""
WITH {_PRODUCTS_WITH_NUMERIC_ID}
SELECT product_no, product_id FROM numbered QUALIFY count(*) OVER (PARTITION BY product_no) > 1
"""

STREAM_MATCH_RESPONSES = f"WITH {_OUTCOMES} SELECT * EXCLUDE (msg_time) FROM outcomes"

RESPONSE_LATENCY_DAILY = f"""
WITH {_OUTCOMES}, timed AS (
    SELECT {utc_day("msg_time")} AS request_date,
        (epoch_us(response_time) - epoch_us(msg_time)) / 1000 AS ms
    FROM outcomes)
SELECT request_date, count(*) AS requests, count(ms) AS answered, avg(ms) AS mean_ms,
    list(ms ORDER BY ms NULLS LAST)[ceil(0.5 * answered)::BIGINT] AS p50_ms,
    list(ms ORDER BY ms NULLS LAST)[ceil(0.95 * answered)::BIGINT] AS p95_ms
FROM timed GROUP BY request_date
"""

PUBLISHED_RATING_RMSE = f"""
WITH {REQUESTS_CTE}, {RESPONSES_CTE}, predicted AS (
    SELECT {utc_day("msg_time")} AS publish_date, {try_cast_int("user_id")} AS user_no,
        {try_cast_int("product_id")} AS product_no, rating
    FROM entries WHERE rating IS NOT NULL AND user_no IS NOT NULL AND product_no IS NOT NULL)
SELECT publish_date, count(*) AS predictions, count(user_id) AS scored,
    sqrt(avg((1 - rating) ** 2) FILTER (user_id IS NOT NULL)) AS rmse
FROM predicted LEFT JOIN (SELECT DISTINCT * FROM {select_valid_views("requests")})
    ON user_id = user_no AND product_id = product_no
GROUP BY ALL
"""

PUBLISHED_LIST_HIT_RATE = f"""
WITH {REQUESTS_CTE}, {RESPONSES_CTE}, shown AS (
    SELECT v.msg_time, r.msg_time AS sent_at,
        list_position([entry.product_id FOR entry IN r.products], v.product_id) AS place
    FROM requests v LEFT JOIN responses r ON r.user_id = v.user_id AND r.msg_time < v.msg_time
    WHERE request_type = 'view' AND v.user_id IS NOT NULL AND v.product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY v.msg_partition, v.msg_offset
        ORDER BY r.msg_time DESC, r.msg_partition DESC, r.msg_offset DESC) = 1)
SELECT {utc_day("msg_time")} AS view_date, count(*) AS views, count(sent_at) AS covered,
    count(place) AS hits, hits / nullif(covered, 0) AS hit_rate, avg(place) AS mean_rank
FROM shown GROUP BY view_date
"""

AUDIT_PUBLISHED_RECOMMENDATIONS = f"""
WITH {RESPONSES_CTE}, {FEED_CTE}, {BAN_PERIODS_CTE}, offers AS (
    SELECT product_id, msg_time, amount, currency, available FROM feed
    QUALIFY row_number() OVER (PARTITION BY product_id, msg_time ORDER BY {NEWEST_FIRST}) = 1)
SELECT {utc_day("e.msg_time")} AS publish_date, count(*) AS entries, count(period_no) AS banned,
    count(*) - count(o.msg_time) AS unlisted, count(*) FILTER (available <= 0) AS sold_out,
    count(*) FILTER (e.amount <> o.amount OR e.currency <> o.currency) AS stale_price
FROM entries e ASOF LEFT JOIN offers o ON e.product_id = o.product_id AND e.msg_time >= o.msg_time
LEFT JOIN ban_periods p ON p.product_id = e.product_id
    AND e.msg_time >= coalesce(banned_from, '-infinity')
    AND e.msg_time < coalesce(banned_until, 'infinity')
WHERE e.product_id IS NOT NULL GROUP BY publish_date
"""
