"""DuckDB reference SQL for the catalog queries."""

from shelfwise.plans.common_sql import (
    BAN_PERIODS_CTE,
    FEED_CTE,
    EFFECTIVE_CATALOG_CTE,
    LATEST_CTE,
    LATEST_ALLOWED_CTE,
    DENYLIST_CTE,
    NEWEST_FIRST,
    OLDEST_FIRST,
    cast_money,
    join_elements,
)

PRODUCT_FEED_VALIDATION = f"""
WITH {FEED_CTE}
SELECT msg_partition, msg_offset, 'payload' AS field, 'malformed' AS fault, product_id
FROM feed WHERE doc IS NULL
UNION ALL
SELECT msg_partition, msg_offset, field, 'missing', product_id
FROM feed, unnest(['product_id', 'name', 'description', 'price', 'category', 'brand', 'stock',
    'sku', 'tags', 'specifications']) required(field)
WHERE doc IS NOT NULL AND json_extract_string(doc, '$.' || field) IS NULL
UNION ALL
SELECT msg_partition, msg_offset, field, 'mistyped', product_id
FROM feed, LATERAL (VALUES ('price.amount', amount IS NULL), ('stock.available', available IS NULL),
    ('stock.reserved', reserved IS NULL), ('tags', tags IS NULL),
    ('created_at', created_at IS NULL)) typed(field, unreadable)
WHERE unreadable AND json_extract_string(doc, '$.' || field) IS NOT NULL
"""

REPRICE_CATALOG = f"""
WITH factors AS (
    FROM product_adjustments WHERE price_factor IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY adjusted_at DESC, adjustment_id DESC) = 1)
SELECT entry_no, product_id, price.amount AS old_amount, price_factor,
    coalesce(round({cast_money("price.amount")} * price_factor, 2)::DOUBLE, price.amount) AS new_amount,
    price.currency AS currency
FROM catalog_products LEFT JOIN factors USING (product_id)
"""

RESTOCK_CATALOG = """
WITH quantities AS (
    FROM product_adjustments WHERE new_available IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY adjusted_at DESC, adjustment_id DESC) = 1)
SELECT entry_no, product_id, stock.available AS old_available,
    coalesce(new_available, stock.available) AS available, stock.reserved AS reserved,
    adjusted_at AS restocked_at
FROM catalog_products LEFT JOIN quantities USING (product_id)
"""

COMPOUND_REPRICING = f"""
WITH RECURSIVE {EFFECTIVE_CATALOG_CTE}, steps AS MATERIALIZED (
    SELECT adjustment_id, product_id, price_factor,
        row_number() OVER (PARTITION BY product_id ORDER BY adjusted_at, adjustment_id) AS round_no
    FROM product_adjustments WHERE price_factor IS NOT NULL
), walk(adjustment_id, product_id, round_no, amount_before, amount_after) AS (
    SELECT NULL::BIGINT, product_id, 0::BIGINT, NULL::DECIMAL(18, 2),
        try_cast(amount::VARCHAR AS DECIMAL(18, 2))
    FROM in_force
    UNION ALL
    SELECT s.adjustment_id, s.product_id, s.round_no, w.amount_after,
        try_cast(round(w.amount_after::DECIMAL(28, 2) * s.price_factor, 2) AS DECIMAL(18, 2))
    FROM walk w JOIN steps s ON s.product_id = w.product_id AND s.round_no = w.round_no + 1)
FROM walk WHERE round_no > 0
"""

CURRENT_CATALOG = f"""
WITH {LATEST_CTE}
SELECT product_id, name, category, brand, amount, currency, available, reserved, store_id,
    msg_time, versions
FROM latest
"""

STREAM_CATALOG_UPSERT = f"""
WITH {LATEST_ALLOWED_CTE}
SELECT product_id, name, category, amount, currency, available, reserved, {OLDEST_FIRST}
FROM latest_allowed
"""

CATALOG_MERGE_FEED = f"""
WITH {LATEST_CTE}, {EFFECTIVE_CATALOG_CTE}, {DENYLIST_CTE}, old AS (
    SELECT product_id, struct_pack(name, category, amount, currency, available, reserved) AS stored
    FROM in_force
), new AS (
    SELECT product_id, struct_pack(name, category, amount, currency, available, reserved) AS fed
    FROM latest
), merged AS (
    SELECT *, product_id IN (FROM listed) AS banned FROM old FULL JOIN new USING (product_id))
SELECT product_id,
    CASE WHEN banned THEN if(stored IS NULL, 'blocked', 'deleted')
        WHEN stored IS NULL THEN 'inserted' WHEN fed IS NULL THEN 'kept'
        WHEN stored IS DISTINCT FROM fed THEN 'updated' ELSE 'refreshed' END AS action,
    unnest(if(banned, NULL, coalesce(fed, stored)))
FROM merged
"""

STREAM_PRODUCT_ARCHIVE = f"""
WITH {FEED_CTE}
SELECT product_id, name, description, amount, currency, category, brand, available, reserved,
    {join_elements("tags")} AS tags, created_at
FROM feed
"""

ARCHIVE_COMPACTION = f"""
WITH {FEED_CTE}, versions AS (
    SELECT product_id, count(*) AS copies FROM feed WHERE product_id IS NOT NULL
    GROUP BY product_id, name, description, amount, currency, category, brand, available, reserved,
        tags, created_at)
SELECT product_id, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after
FROM versions GROUP BY ALL
"""

ARCHIVE_PURGE_BANNED = f"""
WITH {FEED_CTE}, {BAN_PERIODS_CTE}, banned AS (
    SELECT product_id AS purged FROM ban_periods WHERE banned_until IS NULL)
SELECT category, count(*) AS rows_before, count(*) - count(purged) AS rows_after,
    count(DISTINCT purged) AS purged_products
FROM feed LEFT JOIN banned ON product_id = purged GROUP BY ALL
"""

PRICE_STOCK_HISTORY = f"""
WITH {FEED_CTE}, marked AS (
    SELECT *, struct_pack(amount, currency, available, reserved) AS offer,
        offer IS DISTINCT FROM lag(offer) OVER (
            PARTITION BY product_id ORDER BY {OLDEST_FIRST}) AS changed
    FROM feed WHERE product_id IS NOT NULL
), numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY product_id ORDER BY {OLDEST_FIRST}) AS period_no
    FROM marked)
SELECT product_id, period_no::BIGINT AS period_no, min(msg_time) AS valid_from,
    lead(min(msg_time)) OVER (PARTITION BY product_id ORDER BY period_no) AS valid_to,
    amount, currency, available, reserved, count(*) AS messages
FROM numbered GROUP BY product_id, period_no, amount, currency, available, reserved
"""

STOCKOUT_PERIODS = f"""
WITH {FEED_CTE}, levels AS (
    SELECT *, count_if(available > 0) OVER in_order AS restocks,
        row_number() OVER in_order AS position,
        lead(msg_time) OVER in_order AS next_time, lead(available) OVER in_order AS next_available
    FROM feed WHERE product_id IS NOT NULL AND available IS NOT NULL
    WINDOW in_order AS (PARTITION BY product_id ORDER BY {OLDEST_FIRST}))
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY restocks) AS period_no,
    min(msg_time) AS out_from, arg_max_null(next_time, position) AS back_at,
    arg_max_null(next_available, position) AS back_available, count(*) AS messages
FROM levels WHERE available <= 0 GROUP BY product_id, restocks
"""

VIEWS_AT_PRICE = f"""
WITH {FEED_CTE}, offers AS (
    SELECT product_id, msg_time, amount, available FROM feed
    QUALIFY row_number() OVER (PARTITION BY product_id, msg_time ORDER BY {NEWEST_FIRST}) = 1
), viewed AS (
    FROM request_log
    WHERE request_type = 'view' AND product_id IS NOT NULL AND event_time IS NOT NULL)
SELECT v.product_id, count(*) AS views, count(msg_time) AS matched_views,
    count(*) FILTER (available <= 0) AS sold_out_views, min(amount) AS min_amount,
    max(amount) AS max_amount, avg(amount) AS mean_amount
FROM viewed v ASOF LEFT JOIN offers o ON v.product_id = o.product_id AND v.event_time >= o.msg_time
GROUP BY ALL
"""

INVENTORY_BY_STORE_CATEGORY = f"""
WITH {LATEST_ALLOWED_CTE}
SELECT store_id, category, currency, count(*) AS products,
    count(*) FILTER (available <= 0) AS sold_out, coalesce(sum(available), 0)::BIGINT AS available,
    coalesce(sum(reserved), 0)::BIGINT AS reserved,
    coalesce(sum({cast_money("amount")} * available), 0)::DECIMAL(38, 2) AS stock_value
FROM latest_allowed GROUP BY store_id, category, currency
"""
