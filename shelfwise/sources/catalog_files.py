"""Catalog files: UTF-8 JSON with one nested document per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.json_records import (
    STRICT_JSON_OPTIONS,
    from_wire,
    json_key,
    to_wire_schema,
)
from shelfwise.schemas import PRODUCT


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read products from a file or directory, with all their fields and an ``entry_no``.

    ``entry_no`` orders entries by file path, then by position within the file.

    The files must be all JSON arrays or all JSON Lines. An array is read by a single task, while
    JSON Lines is splittable, so prefer it for very large files. The read fails if a file does not
    match the product schema.
    """
    reader = spark.read.schema(to_wire_schema(PRODUCT)).options(
        **STRICT_JSON_OPTIONS, mode="FAILFAST"
    )
    documents = reader.json(
        path, multiLine=_is_json_array_input(spark, path), encoding="UTF-8"
    )
    entry_no = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    fields = (from_wire(field, F.col(json_key(field.name))) for field in PRODUCT)
    return documents.select(entry_no.alias("entry_no"), *fields)


def _is_json_array_input(spark: SparkSession, path: str) -> bool:
    """Return whether the files are JSON arrays, detected by a ``[`` before the first object.

    Reading a JSON Lines file in multiline mode would silently return only its first product.
    """
    chunks = spark.read.text(path, lineSep="{").filter("_metadata.file_block_start = 0")
    indexed_chunks = chunks.select(
        "_metadata.file_path",
        F.monotonically_increasing_id().alias("place"),
        F.col("value").contains("[").alias("opens_list"),
    )
    file_formats = indexed_chunks.groupBy("file_path").agg(
        F.min_by("opens_list", "place").alias("is_array")
    )
    array_count, file_count = file_formats.agg(
        F.count_if("is_array"), F.count("*")
    ).first()
    if 0 < array_count < file_count:
        raise ValueError(f"{path} mixes JSON arrays with JSON Lines")
    return array_count > 0
