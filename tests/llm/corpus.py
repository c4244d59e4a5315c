"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["th", "er", "on", "an", "ing", "wh", "ly", "st", "ou", "ed"],
    "bb": ["sch", "ü", "ung", "ei", "ß", "ge", "tz", "en", "pf", "er"],
    "cc": ["ñ", "ción", "os", "ja", "ll", "ue", "ado", "í", "rr", "an"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34",
    "\x00",
    "🙂 é́ 中文",
    "a\r\n\r\nb\vc\fd",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key value count size score rank label group member root place position weight index"
    " lines cuts document copies kept length recipe digest point tag"
).split()


def words(rng: Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_prose(rng: Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(words(rng, num_words, lang)).capitalize() + "."


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a document DataFrame plus ``CONFLICTING_COLUMNS``. Rows may omit trailing columns."""
    return with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
