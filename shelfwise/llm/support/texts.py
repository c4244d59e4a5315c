"""Helpers for text columns and for processing texts in bounded batches in Python workers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfwise.shipping import ship_package

MAX_BATCH_BYTES = 2 << 20
MAX_BATCH_TEXTS = 2048

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Build a key for joining results back to documents, even with null or duplicate ids."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("content"))


def prepare_text_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and limit the size of Arrow batches sent to Python.

    Spark's default batches of up to 64 MB are held off-heap, several times in the JVM and again in
    each worker, and both retain that memory for later steps. A batch size already configured on the
    session is not overridden.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, MAX_BATCH_BYTES)


def apply_text_udf(
    func: Callable[[list[bytes]], list], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF that maps UTF-8 texts to one value each."""
    prepare_text_tasks(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(batch), return_type) for batch in iter_text_batches(texts)
        ]
        return pa.concat_arrays(results or [pa.array([], return_type)])

    return F.arrow_udf(process_batch, from_arrow_type(return_type))(
        text_or_empty().cast("binary")
    )


def iter_text_batches(
    texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Yield batches of whole texts in order, bounded to keep the derived arrays small."""
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text.as_py())
        batch_bytes += len(batch[-1])
        if batch_bytes >= max_bytes or len(batch) == MAX_BATCH_TEXTS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def iter_text_chunks(text: bytes, chunk_size: int = 1 << 20) -> Iterator[bytes]:
    """Yield chunks of about ``chunk_size`` bytes, splitting ``text`` only at whitespace."""
    start = 0
    while match := _WHITE_SPACE.search(text, start + chunk_size):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]
