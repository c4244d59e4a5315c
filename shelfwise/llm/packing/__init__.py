"""Pack documents into training sequences using length patterns.

Only the histogram of piece lengths is collected to the driver. Layouts planned from it become
ranges of slots, and each piece is assigned a slot by its global position when sorted by length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.packing.patterns import plan_layouts
from shelfwise.llm.packing.tokens import (
    BYTES_PER_BATCH,
    ID_BYTES,
    encoder_for,
    serialize_token_ids,
)
from shelfwise.llm.support.ordering import in_order
from shelfwise.llm.support.texts import (
    iter_text_batches,
    prepare_text_tasks,
    text_or_empty,
)

SEQUENCE_CAPACITY = 4096

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: Path | str,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it if it exceeds ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian 32-bit
    integers. A null or empty text yields only ``end_id``, and duplicate rows yield duplicate
    pieces. The tokenizer file is read once on the driver and broadcast. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    prepare_text_tasks(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = serialize_token_ids([end_id])

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition.value)
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_text_batches(batch["text"], BYTES_PER_BATCH):
                rows = []
                for encoded, doc_id in zip(encoder.encode(texts), doc_ids):
                    ids = encoded + eos_bytes
                    for piece, start in enumerate(
                        range(0, len(ids) // ID_BYTES, capacity)
                    ):
                        chunk = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                        rows.append(
                            (doc_id, piece, start, len(chunk) // ID_BYTES, chunk)
                        )
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], schema=_PIECES_SCHEMA
                )
            # Arrow's memory pool would otherwise retain space from old copies of the word cache.
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Pieces of
    equal length are ordered by a hash of ``doc_id`` and ``piece``, so the result is deterministic
    and adjacent pieces are unrelated. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    sort_keys = ["length", F.xxhash64("doc_id", "piece")]
    ordered = in_order(pieces, sort_keys).rows.select("row", "row.length", "position")
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in ordered.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        histogram[length] = count

    # Each layout exhausts a length or a pattern, so the capacity bounds the broadcast table's size.
    placements = F.broadcast(
        pieces.sparkSession.createDataFrame(_build_placement_table(histogram))
    )
    slot_index = F.col("position") - F.col("first_position")
    assigned = ordered.join(placements, "length").filter(
        (slot_index >= 0) & (slot_index < F.col("slots"))
    )
    slot_in_sequence = F.call_function("div", slot_index, F.col("repeats"))
    packed_row = (
        F.col("row")
        .withField(
            "sequence_id", F.col("first_sequence") + slot_index % F.col("repeats")
        )
        .withField("offset", F.col("first_offset") + slot_in_sequence * F.col("length"))
    )
    return assigned.select(packed_row.alias("row")).select("row.*")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences: ``sequence_id, ids, doc_ids, offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _build_placement_table(histogram: np.ndarray) -> pa.Table:
    """Map ranges of piece positions to sequences and offsets, one row per layout and length."""
    next_position = np.cumsum(histogram) - histogram
    rows, sequence_id = [], 0
    for lengths, repeats in plan_layouts(histogram):
        offset = 0
        for length, count in lengths.items():
            rows.append(
                (
                    length,
                    next_position[length],
                    count * repeats,
                    repeats,
                    sequence_id,
                    offset,
                )
            )
            next_position[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    names = [
        "length",
        "first_position",
        "slots",
        "repeats",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(names)).T), names)
