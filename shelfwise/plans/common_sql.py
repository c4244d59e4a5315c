"""DuckDB SQL fragments shared by the reference queries.

The reference queries define the expected results as simply as possible, using windows over entire
keys and all-pairs joins, and share no logic with the Spark code.
"""

from __future__ import annotations

NEWEST_FIRST = "msg_time DESC, msg_partition DESC, msg_offset DESC"
OLDEST_FIRST = "msg_time, msg_partition, msg_offset"


def json_text(path: str, document: str = "doc") -> str:
    return f"json_extract_string({document}, '$.{path}')"


def json_number(path: str, document: str = "doc") -> str:
    return f"""CASE WHEN json_type({document}, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN {json_text(path, document)}::DOUBLE END"""


def json_int(path: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({json_text(path)} AS INT) END"""


def json_timestamp(path: str) -> str:
    return f"try_cast({json_text(path)} AS TIMESTAMPTZ)"


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN if(json_type({text}) = 'OBJECT', {text}, NULL) END"


def try_cast_int(column: str) -> str:
    return rf"try_cast(nullif(regexp_extract({column}, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INT)"


def words(column: str) -> str:
    return rf"regexp_extract_all(lower({column}), '[\p{{L}}\p{{M}}\p{{N}}_]+')"


def utc_day(column: str) -> str:
    return f"({column} AT TIME ZONE 'UTC')::DATE"


def cast_money(column: str) -> str:
    return f"{column}::VARCHAR::DECIMAL(28, 2)"


def join_elements(elements: str, separator: str = "|") -> str:
    return f"if({elements} IS NULL, NULL, coalesce(array_to_string({elements}, '{separator}'), ''))"


def pairs(map_column: str, separator: str) -> str:
    formatted_entries = (
        f"[p.key || '=' || p.value FOR p IN list_sort(map_entries({map_column}))]"
    )
    return join_elements(formatted_entries, separator)


def _parse_payloads(table: str) -> str:
    return f"(SELECT *, {json_object('try(decode(payload))')} AS doc FROM {table})"


LISTING_LINE_EXPR = f"name || ' - ' || {cast_money('amount')} || ' ' || currency"

FEED_CTE = f"""feed AS (
    SELECT msg_key, msg_partition, msg_offset, msg_time, doc,
        {json_text("product_id")} AS product_id, {json_text("name")} AS name,
        {json_text("description")} AS description, {json_number("price.amount")} AS amount,
        {json_text("price.currency")} AS currency, {json_text("category")} AS category,
        {json_text("brand")} AS brand, {json_int("stock.available")} AS available,
        {json_int("stock.reserved")} AS reserved, {json_text("sku")} AS sku,
        if(json_type(doc, '$.tags') = 'ARRAY', {json_text("tags[*]")}, NULL) AS tags,
        try_cast(json_extract(doc, '$.specifications') AS MAP(VARCHAR, VARCHAR)) AS specifications,
        {json_timestamp("created_at")} AS created_at, {json_text("store_id")} AS store_id
    FROM {_parse_payloads("product_messages")})"""

LATEST_CTE = f"""{FEED_CTE}, latest AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS versions
    FROM feed WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {NEWEST_FIRST}) = 1)"""

LATEST_ALLOWED_CTE = f"""{LATEST_CTE},
    latest_allowed AS (FROM latest ANTI JOIN banned_products USING (product_id))"""

EFFECTIVE_CATALOG_CTE = """in_force AS (
    SELECT *, price.amount AS amount, price.currency AS currency,
        stock.available AS available, stock.reserved AS reserved
    FROM catalog_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY entry_no DESC) = 1)"""

DENYLIST_CTE = "listed AS (SELECT DISTINCT product_id FROM banned_products WHERE product_id IS NOT NULL)"

# Flag each edit with whether its product was on the denylist immediately before it.
COMMANDS_CTE = f"""{DENYLIST_CTE}, commands AS (
    SELECT *, command = 'ban' AS bans,
        coalesce(lag(command = 'ban') OVER (PARTITION BY product_id ORDER BY edited_at, edit_id),
            product_id IN (FROM listed)) AS was_listed
    FROM denylist_edits WHERE command IN ('ban', 'unban') AND product_id IS NOT NULL)"""

BAN_PERIODS_CTE = f"""{COMMANDS_CTE}, turns AS (
    SELECT product_id, edited_at, edit_id, bans FROM commands WHERE bans <> was_listed
    UNION ALL SELECT product_id, NULL, NULL, true FROM listed
), ban_periods AS (
    SELECT product_id, count_if(bans) OVER in_turn AS period_no, edited_at AS banned_from,
        lead(edited_at) OVER in_turn AS banned_until
    FROM turns WINDOW in_turn AS (PARTITION BY product_id ORDER BY edited_at NULLS FIRST, edit_id)
    QUALIFY bans)"""

REQUESTS_CTE = f"""requests AS (
    SELECT msg_partition, msg_offset, msg_time, {json_text("type")} AS request_type,
        {json_text("query")} AS query_text, {json_text("user_id")} AS user_id,
        {json_text("product_id")} AS product_id, {json_timestamp("timestamp")} AS event_time,
        {json_int("results_count")} AS results_count
    FROM {_parse_payloads("request_messages")} WHERE doc IS NOT NULL)"""

RESPONSES_CTE = f"""responses AS (
    SELECT msg_partition, msg_offset, msg_time, {json_text("user_id")} AS user_id,
        list_transform(json_extract(doc, '$.products[*]'), lambda entry, rank: struct_pack(
            rank := rank, product_id := {json_text("product_id", "entry")},
            rating := {json_number("rating", "entry")}, name := {json_text("name", "entry")},
            amount := {json_number("price.amount", "entry")},
            currency := {json_text("price.currency", "entry")})) AS products
    FROM {_parse_payloads("response_messages")} WHERE doc IS NOT NULL
), entries AS (SELECT * EXCLUDE (products), unnest(products, recursive := true) FROM responses)"""


def select_valid_views(table: str) -> str:
    return f"""(FROM (SELECT {try_cast_int("user_id")} AS user_id, {try_cast_int("product_id")} AS product_id
        FROM {table} WHERE request_type = 'view')
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL)"""
