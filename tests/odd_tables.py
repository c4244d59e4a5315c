"""Generate small raw tables of synthetic and deliberately corrupted rows.

Values are sampled from small pools, so ties, duplicates and nulls are common. Timestamps fall on
both sides of the Unix epoch to cover date boundaries and negative epoch values.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwise.operators.brokers import Dashboard
from shelfwise.schemas import TABLES

IDS = [
    "1",
    "1",
    "1",
    "01",
    " 1",
    "2",
    "+3",
    "-4",
    "2147483647",
    "2147483648",
    "x",
    "X",
    "",
    None,
]
MORE_IDS = [str(number) for number in range(10, 30)]
WORDS = [
    "red",
    "Red",
    "mug",
    "ЧАЙ",
    "чай",
    "é",
    "é",
    "a_b",
    "0.5",
    "🙂",
    "\n",
    "ｚ",
    "𝐳",
]
AMOUNTS = [2.5, 2.675, -2.675, 0.0, -0.0, 0.004, 1e-9, 19.99, 123456789012.345, None]
COUNTS = [0, 0, 3, -1, 2**31 - 1, None]
FACTORS = ["1.07", "0.5", "0", "-1.0001", "99.9999", None]
TYPES = [
    "view",
    "view",
    "view",
    "search",
    "search",
    "recommendation_request",
    "View",
    None,
]
METRICS = [
    Dashboard.messages_in,
    Dashboard.bytes_in,
    Dashboard.bytes_out,
    Dashboard.controllers,
]
RAW_NAMES = [
    "kafka.server<type=A, name=B><>Value",
    "kafka_network<type=Я, name=B, name=$1><>Value",
    "kafka.server<type=A, name=><>Value",
    "kafka.log<type=A, name=B><>Value",
]


class EdgeCaseRowGenerator:
    """Generate one row per call. Each public method is named for a table and takes a row index."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def catalog_products(self, index: int) -> dict:
        timestamps = {
            "created_at": self._maybe(self._time()),
            "updated_at": self._time(),
        }
        return {"entry_no": self._scattered(index), **self._product(), **timestamps}

    def product_adjustments(self, index: int) -> tuple:
        factor = self._pick(FACTORS)
        quantity = self._pick(COUNTS)
        adjustment = factor and Decimal(factor), quantity
        return self._scattered(index), self._time(), self._id(), *adjustment

    def product_messages(self, index: int) -> tuple:
        wrong_types = [
            {"price": {"amount": "1"}},
            {"stock": {"available": 1.5}},
            {"tags": "x"},
        ]
        overrides = self._pick(
            [*wrong_types, {"product_id": 2}, {"price": 5}, *[{}] * 9]
        )
        return self._message(
            index, {**self._product(), "created_at": self._iso(), **overrides}
        )

    def request_messages(self, index: int) -> tuple:
        _, request_type, query, user_id, product_id, _, num_results = self.request_log(
            index
        )
        event = {
            "type": request_type,
            "query": query,
            "user_id": user_id,
            "product_id": product_id,
        }
        return self._message(
            index, {**event, "timestamp": self._iso(), "results_count": num_results}
        )

    def response_messages(self, index: int) -> tuple:
        products = self._list(
            lambda: {**self._product(), "rating": self._pick([0.5, -2, None])}
        )
        return self._message(index, {"user_id": self._pick(IDS), "products": products})

    def banned_products(self, index: int) -> tuple:
        return (self._pick(["2", "01", "", "10", "nobody", None]),)

    def denylist_edits(self, index: int) -> tuple:
        command = self._pick(["ban", "ban", "unban", "unban", "list_banned", "Ban"])
        return self._scattered(index), self._time(), command, self._pick(IDS)

    def denylist_files(self, index: int) -> tuple:
        banned_ids = self._pick(
            [self._list(lambda: self._pick([*IDS, 1, True])), "1", {}]
        )
        return index, None, self._json({"banned_ids": banned_ids})

    def request_log(self, index: int) -> tuple:
        event = self._pick(TYPES), self._text(), self._pick(IDS), self._id()
        return self._time(), *event, self._maybe(self._time()), self._pick(COUNTS)

    def search_queries(self, index: int) -> tuple:
        return self._scattered(index), self._text()

    def metric_samples(self, index: int) -> tuple:
        labels = self._labels(["topic", "cluster"], ["a", ""])
        value = self._pick([0.0, 1.0, 1.0, 2.0, 50.0, -3.0, math.nan, -math.inf, None])
        return self._pick([*METRICS, "up"]), labels, self._time(), value

    def broker_readings(self, index: int) -> tuple:
        labels = self._labels(["a", "A", "a1", "Kafka_ID"], WORDS)
        return (
            self._pick(RAW_NAMES),
            labels,
            self._time(),
            self._pick([1.0, math.nan, None]),
        )

    def _product(self) -> dict:
        price = {
            "amount": self._pick(AMOUNTS),
            "currency": self._pick(["RUB", "", None]),
        }
        stock = {"available": self._pick(COUNTS), "reserved": self._pick([1, None])}
        return {
            "product_id": self._id(),
            **{
                field: self._text() for field in ("name", "description", "brand", "sku")
            },
            **{
                field: self._pick(["red", "", None])
                for field in ("category", "store_id")
            },
            "price": self._maybe(price),
            "stock": self._maybe(stock),
            "tags": self._list(self._text),
            "images": self._list(lambda: {"url": self._text(), "alt": self._text()}),
            "specifications": self._labels(["a", "a1", "b"], WORDS),
        }

    def _message(self, index: int, content: dict) -> tuple:
        key, payload = self._id(), self._json(content)
        encoded = (None if text is None else text.encode() for text in (key, payload))
        return (
            *encoded,
            "topic",
            index % 3,
            40 * self._scattered(index // 3),
            self._time(),
        )

    def _json(self, content: dict) -> str | None:
        sampled_fields = {
            key: value for key, value in content.items() if self._maybe(True)
        }
        text = json.dumps(sampled_fields, ensure_ascii=self._pick([True, False]))
        return self._pick(
            [None, "", "{}", text[:-1], f"[{text}]", f"{text},", *[text] * 40]
        )

    def _time(self) -> datetime:
        seconds = 5 * self._random.randint(-20, 20) + self._pick(
            [0, 0, 0, 0, 1e-6, 1900, -86_400]
        )
        return datetime.fromtimestamp(0, UTC) + timedelta(seconds=seconds)

    def _iso(self) -> str | None:
        text = self._time().isoformat()
        return self._pick(
            [text, text[:-6], text.replace("+00:00", "+03:00"), "soon", None]
        )

    def _labels(self, names: list[str], values: list[str]) -> dict | None:
        sampled_names = self._random.sample(names, self._random.randint(0, len(names)))
        return self._maybe(
            {name: self._maybe(self._pick(values)) for name in sampled_names}
        )

    def _list(self, make_item) -> list | None:
        return self._maybe(
            [self._maybe(make_item()) for _ in range(self._random.randrange(4))]
        )

    def _text(self) -> str | None:
        return self._maybe(
            " ".join(self._random.choices(WORDS, k=self._random.randrange(4)))
        )

    def _id(self) -> str | None:
        return self._pick(self._pick([IDS, IDS, MORE_IDS]))

    def _maybe(self, value):
        return value if self._random.random() < 0.9 else None

    def _scattered(self, index: int) -> int:
        """Map ``index`` to a unique, non-monotonic and possibly negative integer."""
        return index * 389 % 1009 - 500


def write_edge_case_tables(
    output_dir: Path, seed: int = 0, num_rows: int = 400
) -> None:
    generator = EdgeCaseRowGenerator(seed)
    for name, schema in TABLES.items():
        rows = map(getattr(generator, name), range(num_rows))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
