from __future__ import annotations

import json

from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators.messages import (
    decode_products,
    decode_requests,
    decode_responses,
    encode,
    decode_requests_of_type,
)
from shelfwise.operators.payload_profile import profile_payloads
from shelfwise.operators.validation import find_invalid_messages
from tests.builders import at, messages, product, table
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    sum_shuffle_metric,
    to_tuples,
    values,
)

COMPLETE_PRODUCT = product(
    "007",
    description='Two lines\nwith "quotes", a \\ and 🙂',
    category="Кухня",
    brand=" Nord ",
    sku="",
    tags=["a", None],
    images=[{"url": "u", "alt": None}, None],
    specifications={"size": "L", "colour": None},
    created_at=at(0.000001),
    updated_at=at(86_399),
    index_name="products",
    store_id="s1",
)
VALID_PRODUCT_JSON = {
    **COMPLETE_PRODUCT,
    "created_at": "2025-03-03T00:00:00Z",
    "updated_at": None,
}

# Synthetic payloads, deliberately malformed for these tests.
MALFORMED = [
    None,
    "",
    " ",
    "null",
    "17",
    '"text"',
    '[{"product_id": "1"}]',
    '{"product_id": "1"} and more',
    '{"product_id": "1"}{"product_id": "2"}',
    '{"product_id": "1"}, {"product_id": "2"}',
    '{"product_id": "1",}',
    "{'product_id': '1'}",
    '{"product_id": "1", "price": {"amount": NaN}}',
    '{"product_id": "1", "tags": "x", "unknown": [1, }',
    b'{"product_id": "\xff"}',
]


def test_malformed_payloads_decode_to_null_fields(spark):
    decoded = decode_products(messages(spark, enumerate(MALFORMED)))
    actual = to_tuples(decoded.select("well_formed", *schemas.PRODUCT_FIELDS))
    assert actual == [(False, *[None] * 15)] * len(MALFORMED)


def test_payload_truncated_at_any_position_is_malformed(spark):
    text = json.dumps(VALID_PRODUCT_JSON)
    decoded = decode_products(
        messages(spark, ((0, text[:end]) for end in range(len(text) + 1)))
    )
    assert values(decoded.filter("well_formed"), "msg_offset") == [len(text)]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    payloads = [
        {},
        {"product_id": 17, "name": True, "unknown": {"product_id": "inner"}},
        {"price": {"amount": "9.5", "currency": "RUB"}, "name": "after"},
        {"stock": {"available": 3.5, "reserved": 2}, "tags": "word", "name": "after"},
        {"stock": {"available": 2**31, "reserved": [1]}, "price": [1], "name": "after"},
        {"price": {"amount": 4}, "tags": [1, None, {"a": 1}], "created_at": 1740960000},
    ]
    decoded = decode_products(messages(spark, enumerate(payloads))).filter(
        "well_formed"
    )
    actual = decoded.select(
        "product_id", "name", "price.*", "stock.*", "tags", "created_at"
    )
    assert to_tuples(actual) == [
        (None, None, None, None, None, None, None, None),
        ("17", "true", None, None, None, None, None, None),
        (None, "after", None, "RUB", None, None, None, None),
        (None, "after", None, None, None, 2, None, None),
        (None, "after", None, None, None, None, None, None),
        (None, None, 4.0, None, None, None, ["1", None, '{"a":1}'], None),
    ]


def test_encode_decode_round_trip(spark):
    products = table(spark, schemas.PRODUCT, [COMPLETE_PRODUCT, {}])
    encoded = encode(products, schemas.PRODUCT_FIELDS, key="product_id")
    assert to_tuples(decode_products(encoded).select(*products.columns)) == to_tuples(
        products
    )
    (key, payload), (null_key, _) = to_tuples(encoded)
    assert (key, null_key, json.loads(payload)["index"]) == (b"007", None, "products")


def test_downstream_filters_do_not_reparse_payload(spark, tmp_path):
    messages(spark, [(0, product("1"))]).write.parquet(str(tmp_path / "feed"))
    decoded = decode_products(
        spark.read.parquet(str(tmp_path / "feed")), ["name", "price"]
    )
    filtered = decoded.filter(
        "product_id is not null and price.amount > 0 and name != ''"
    )
    plan = get_physical_plan(filtered)
    # The second from_json conditionally reparses numbers, which requires rewriting the JSON text.
    assert plan.count("from_json(") == 2
    assert plan.count('concat({"items":[') == 1
    assert plan.count("jsonObjectKeys(") == 1


def test_decode_requests_maps_json_keys_to_column_names(spark):
    event = {"type": "search", "query": "mug", "timestamp": "2025-03-03T03:00:00+03:00"}
    decoded = decode_requests(
        messages(spark, [(0, {**event, "user_id": 4, "results_count": "x"})])
    )
    assert to_tuples(decoded.select(*schemas.REQUEST_FIELDS)) == [
        ("search", "mug", "4", None, at(0), None)
    ]


def test_request_types_match_exactly_after_unescaping(spark):
    payloads = [
        {"type": "view"},
        r'{"type": "vi\u0065w"}',
        {"type": "View"},
        {"type": "view "},
        {"type": "search", "query": "view"},
        {},
    ]
    views = decode_requests_of_type(messages(spark, enumerate(payloads)), "view", [])
    assert values(views, "msg_offset") == [0, 1]


def test_decode_responses_preserves_positions_of_invalid_entries(spark):
    payloads = [
        {"user_id": 1},
        {"products": "none"},
        {
            "products": [
                {"product_id": 5, "rating": "high"},
                None,
                3,
                {"product_id": "6"},
            ]
        },
        "cut off {",
    ]
    decoded = decode_responses(messages(spark, enumerate(payloads)))
    assert to_tuples(decoded.select("user_id", "products.product_id")) == [
        ("1", []),
        (None, []),
        (None, ["5", None, None, "6"]),
    ]


def test_validation_reports_each_error_and_preserves_payload(spark):
    mistyped = {
        **VALID_PRODUCT_JSON,
        "price": {"amount": "1"},
        "stock": {"available": "many", "reserved": None},
        "tags": "word",
        "created_at": "yesterday",
    }
    payloads = [
        VALID_PRODUCT_JSON,
        {**VALID_PRODUCT_JSON, "product_id": 7, "tags": []},
        "{",
        {},
        mistyped,
    ]
    invalid_df = find_invalid_messages(messages(spark, enumerate(payloads)))
    mistyped_fields = ("price.amount", "stock.available", "tags", "created_at")
    assert_same_rows(
        invalid_df.select("msg_offset", F.inline("faults")),
        [
            (2, "payload", "malformed"),
            *((3, field, "missing") for field in schemas.MODERATION_FIELDS),
            *((4, field, "mistyped") for field in mistyped_fields),
        ],
    )
    assert values(invalid_df, "payload", by="msg_offset")[:2] == [b"{", b"{}"]


def test_numbers_decoded_as_strings_preserve_original_format(spark):
    payload = r"""{"product_id": 200216310.0, "name": "1.5", "description": "say \"2.50\" \\",
        "brand": {"rated":[1.50]}, "sku": -0, "price": {"amount": 1.50, "currency": 1e2},
        "tags": [1.50, "1.50", null, 7], "specifications": {"gap": 0.0001}}"""
    (row,) = decode_products(messages(spark, [(0, payload)])).collect()
    assert (row.product_id, row.name, row.sku) == ("200216310.0", "1.5", "-0")
    assert (row.description, row.brand) == ('say "2.50" \\', '{"rated":[1.50]}')
    assert (tuple(row.price), row.tags) == ((1.5, "1e2"), ["1.50", "1.50", None, "7"])
    assert row.specifications == {"gap": "0.0001"}
    responses = messages(
        spark, [(0, '{"products": [{"product_id": 1.10, "rating": 0.50}, 3]}')]
    )
    decoded = decode_responses(responses, ["product_id", "rating"])
    assert values(decoded, "products") == [
        [{"product_id": "1.10", "rating": 0.5}, None]
    ]


def test_profile_counts_values_by_path_and_type(spark):
    payloads = [
        '{"a": [1, 2.5, {"b": null}, []], "\\u0078": "1"}',
        '{"a[]": 1e999, "x": true}',
    ]
    messages_df = messages(
        spark, enumerate([*payloads, "{}", "[1]", '{"a": 1} x', None])
    )
    assert_same_rows(
        profile_payloads(messages_df.withColumn("source", F.lit("feed"))).drop(
            "source"
        ),
        [
            ("$", "object", 3, 3, at(0), at(2)),
            ("$.a", "array", 1, 1, at(0), at(0)),
            ("$.a[]", "number", 3, 2, at(0), at(1)),
            ("$.a[]", "object", 1, 1, at(0), at(0)),
            ("$.a[]", "array", 1, 1, at(0), at(0)),
            ("$.a[].b", "null", 1, 1, at(0), at(0)),
            ("$.x", "string", 1, 1, at(0), at(0)),
            ("$.x", "boolean", 1, 1, at(1), at(1)),
        ],
    )


def test_profile_does_not_shuffle_message_ids_for_non_repeating_paths(spark):
    payload = {f"field_{i}": {"amount": 1.5} for i in range(10)} | {"tags": ["a", "b"]}
    messages_df = messages(spark, [(second, payload) for second in range(1000)])
    profile = profile_payloads(messages_df.withColumn("source", F.lit("feed")))
    assert sum_shuffle_metric(profile, "shuffleRecordsWritten") < 4 * 1000
    assert values(profile, "messages") == [1000] * 23


def test_profile_counts_message_once_when_key_paths_collide(spark):
    wide_payload = {f"a{i}": None for i in range(300)}
    payloads = [
        wide_payload | {"x.y.z": 1, "x": {"y": {"z": 2}}},
        '{"x": {"y\\u002ez": 1, "y": {"z": 2}}}',
        {"x": {"y": {"z": 1}}},
        {"x[]": 1, "x": [2, 3]},
    ]
    profile = profile_payloads(
        messages(spark, enumerate(payloads)).withColumn("source", F.lit("feed"))
    )
    assert_same_rows(
        profile.filter("json_type = 'number'").select(
            "path", "occurrences", "messages"
        ),
        [("$.x.y.z", 5, 3), ("$.x[]", 3, 1)],
    )


def test_profile_handles_duplicate_ids_null_ids_and_empty_input(spark):
    schema = "source string, msg_partition int, msg_offset long, msg_time timestamp, payload binary"
    rows = [
        *[("feed", 0, 0, at(0), b'{"a": 1}')] * 2,
        ("feed", 0, 0, at(1), b'{"a": 2, "b": 2}'),
        ("feed", 1, 0, at(2), b'{"a": 3}'),
        ("feed", 0, None, at(3), b'{"a": 4, "c": 4}'),
        ("feed", None, 1, at(4), b'{"c": 5}'),
        ("feed", 0, 2, at(5), None),
        *[(None, 1, 0, at(6), b"{}")] * 2,
    ]
    assert_same_rows(
        profile_payloads(table(spark, schema, rows)),
        [
            ("feed", "$", "object", 6, 2, at(0), at(4)),
            ("feed", "$.a", "number", 5, 2, at(0), at(3)),
            ("feed", "$.b", "number", 1, 1, at(1), at(1)),
            ("feed", "$.c", "number", 2, 0, at(3), at(4)),
            (None, "$", "object", 2, 1, at(6), at(6)),
        ],
    )
    assert profile_payloads(table(spark, schema, [])).isEmpty()
