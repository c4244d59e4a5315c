"""DuckDB SQL equivalents of the moderation queries."""

from shelfwise.plans.common_sql import (
    BAN_PERIODS_CTE,
    COMMANDS_CTE,
    FEED_CTE,
    LATEST_CTE,
    DENYLIST_CTE,
    join_elements,
    json_object,
    json_text,
    pairs,
)

MODERATION_RECORDS = f"""
WITH {FEED_CTE}
SELECT msg_partition, msg_offset, product_id, name, description, amount, currency, category, brand,
    available, reserved, sku, {join_elements("tags")} AS tags,
    {pairs("specifications", "|")} AS specifications
FROM feed WHERE doc IS NOT NULL
"""

ALLOWED_CATALOG = """
SELECT entry_no, product_id, name, category, store_id, price.amount AS amount,
    price.currency AS currency
FROM catalog_products ANTI JOIN banned_products USING (product_id)
"""

REJECTED_PRODUCT_AUDIT = f"""
WITH {LATEST_CTE}
SELECT product_id, count(*) AS rejected, min(feed.msg_time) AS first_seen,
    max(feed.msg_time) AS last_seen, latest.name, latest.store_id,
    count(DISTINCT feed.name) AS distinct_names
FROM feed JOIN latest USING (product_id) SEMI JOIN banned_products USING (product_id)
GROUP BY ALL
"""

DENYLIST_FILE_LOAD = f"""
WITH judged AS (
    SELECT file_id, {json_object("file_text")} AS doc,
        CASE WHEN file_text IS NULL THEN 'missing' WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc, '$.banned_ids') = 'ARRAY' THEN 'ok' ELSE 'no_list' END AS status
    FROM denylist_files
), ids AS (
    SELECT file_id, unnest(list_distinct({json_text("banned_ids[*]")})) AS product_id
    FROM judged WHERE status = 'ok')
SELECT file_id, product_id, status FROM judged LEFT JOIN ids USING (file_id)
"""

DENYLIST_MAINTENANCE = f"""
WITH {BAN_PERIODS_CTE}
SELECT product_id, banned_from AS banned_since FROM ban_periods WHERE banned_until IS NULL
"""


def _batch_outcome(command: str, if_listed: str, if_unlisted: str) -> str:
    return f"""
WITH {DENYLIST_CTE}, batch AS (
    SELECT product_id, count(*) AS requests FROM denylist_edits
    WHERE command = '{command}' AND product_id IS NOT NULL GROUP BY ALL)
SELECT product_id,
    CASE WHEN requests IS NULL THEN 'kept' WHEN listed.product_id IS NULL THEN '{if_unlisted}'
        ELSE '{if_listed}' END AS status,
    coalesce(requests, 0) AS requests
FROM listed FULL JOIN batch USING (product_id)
"""


BAN_PRODUCTS = _batch_outcome("ban", "already_banned", "added")
UNBAN_PRODUCTS = _batch_outcome("unban", "removed", "not_found")

DENYLIST_EDIT_OUTCOMES = f"""
WITH {COMMANDS_CTE}
SELECT edit_id, e.product_id,
    CASE WHEN bans THEN if(was_listed, 'already_banned', 'added')
        WHEN NOT bans THEN if(was_listed, 'removed', 'not_found') ELSE 'ignored' END AS outcome,
    ((SELECT count(*) FROM listed) + sum(coalesce(bans::INT - was_listed::INT, 0))
        OVER (ORDER BY e.edited_at, edit_id))::BIGINT AS list_size
FROM denylist_edits e LEFT JOIN commands USING (edit_id)
"""

BANNED_PRODUCT_VIEWS = f"""
WITH {BAN_PERIODS_CTE}
SELECT p.product_id, period_no::INT AS period_no, banned_from, banned_until,
    count(event_time) AS views, count(DISTINCT user_id) AS viewers
FROM ban_periods p LEFT JOIN request_log v
    ON v.product_id = p.product_id AND request_type = 'view'
    AND event_time >= coalesce(banned_from, '-infinity')
    AND event_time < coalesce(banned_until, 'infinity')
GROUP BY ALL
"""

STREAM_MODERATION = f"""
WITH {FEED_CTE}, {DENYLIST_CTE}
SELECT msg_partition, msg_offset,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN product_id IN (FROM listed) THEN 'rejected'
        ELSE 'allowed' END AS route,
    decode(msg_key) AS msg_key, product_id, name, created_at
FROM feed
"""

STREAM_MODERATION_LIVE_DENYLIST = f"""
WITH {FEED_CTE}, {COMMANDS_CTE}
SELECT msg_partition, msg_offset, f.product_id,
    CASE WHEN doc IS NULL THEN 'malformed'
        WHEN coalesce(bans, f.product_id IN (FROM listed)) THEN 'rejected'
        ELSE 'allowed' END AS route,
    edit_id
FROM feed f LEFT JOIN commands c ON c.product_id = f.product_id AND edited_at <= msg_time
QUALIFY row_number() OVER (
    PARTITION BY msg_partition, msg_offset ORDER BY edited_at DESC, edit_id DESC) = 1
"""

DENYLIST_FILE_EDIT = f"""
WITH {COMMANDS_CTE}, loaded AS ({DENYLIST_FILE_LOAD}), received AS (
    FROM commands JOIN denylist_files ON coalesce(saved_at, '-infinity') <= edited_at
    QUALIFY row_number() OVER (
        PARTITION BY edit_id ORDER BY saved_at DESC NULLS LAST, file_id DESC) = 1
), standing AS (
    SELECT file_id, product_id FROM (
        SELECT file_id, product_id, edited_at, edit_id, bans FROM received
        UNION ALL SELECT file_id, product_id, NULL, NULL, true FROM loaded)
    WHERE product_id IS NOT NULL
        AND file_id IN (SELECT file_id FROM loaded WHERE status IN ('ok', 'missing'))
    GROUP BY ALL HAVING last(bans ORDER BY edited_at NULLS FIRST, edit_id))
SELECT file_id, product_id, status,
    (SELECT count(*) FROM received WHERE file_id = f.file_id) AS edits
FROM (SELECT DISTINCT file_id, status FROM loaded) f LEFT JOIN standing USING (file_id)
"""

ARCHIVE_RESTORE_UNBANNED = f"""
WITH routed AS (
    SELECT *, route = 'rejected' AND product_id NOT IN (
        SELECT product_id FROM ({DENYLIST_MAINTENANCE})) AS restored
    FROM ({STREAM_MODERATION_LIVE_DENYLIST}) JOIN product_messages USING (msg_partition, msg_offset)
    WHERE route <> 'malformed')
SELECT product_id, count(*) FILTER (route = 'allowed') AS rows_before,
    count(*) FILTER (route = 'allowed' OR restored) AS rows_after,
    count(*) - rows_after AS still_withheld,
    min(msg_time) FILTER (restored) AS first_restored,
    max(msg_time) FILTER (restored) AS last_restored
FROM routed GROUP BY product_id
"""
