"""Exact duplicate detection using content-defined chunking.

Each text is split at boundaries chosen by a rolling hash and represented by its *recipe*, the
ordered list of its chunk IDs. Chunk bytes are deduplicated within each task and shuffled once to
check for ID collisions. After that, equal recipes imply equal texts, so only recipes are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.support.staging import stored
from shelfwise.llm.support.texts import apply_text_udf
from shelfwise.operators.skew import skewed_join

# The gear hash shifts and adds one fixed random word per byte, giving a 32-byte rolling window.
_GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(4 * 256), "<u4")
_HASH_WINDOW_BYTES = 32
_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class Chunker:
    """Splits text into chunks of about ``min_bytes + 2 ** cut_bits`` bytes, keyed by digest."""

    min_bytes: int = 256
    cut_bits: int = 10
    max_bytes: int = 8192
    id_bytes: int = 12

    def chunks(self, text: bytes) -> Iterator[bytes]:
        start = 0
        for boundary in self._cuts(text):
            while boundary - start > self.max_bytes:
                yield text[start : start + self.max_bytes]
                start += self.max_bytes
            if boundary - start >= self.min_bytes or start < boundary == len(text):
                yield text[start:boundary]
                start = boundary

    def identify(self, chunk: bytes) -> bytes:
        return hashlib.sha256(chunk).digest()[: self.id_bytes]

    def _cuts(self, text: bytes) -> Iterator[int]:
        """Yield the offsets of candidate chunk boundaries, followed by the end of the text."""
        if len(text) > self.min_bytes:
            data = np.frombuffer(text, np.uint8)
            for offset in range(0, len(data), _BLOCK_BYTES):
                overlap = min(offset, _HASH_WINDOW_BYTES)
                hashes = _GEAR_TABLE.take(
                    data[offset - overlap : offset + _BLOCK_BYTES]
                )
                for shift in (1, 2, 4, 8, 16):
                    hashes[shift:] += hashes[:-shift] << shift
                matches = np.flatnonzero(
                    hashes[overlap:] < 1 << _HASH_WINDOW_BYTES - self.cut_bits
                )
                yield from (matches + offset + 1).tolist()
        yield len(text)


def recipe(chunker: Chunker) -> Column:
    """Return the ordered chunk IDs for the ``text`` column."""
    return apply_text_udf(
        lambda texts: [
            list(map(chunker.identify, chunker.chunks(text))) for text in texts
        ],
        pa.list_(pa.binary()),
    )


def build_chunk_store(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return one ``chunk_id, chunk`` row per distinct chunk.

    Every text can be reconstructed from its recipe and this store.
    """

    def chunk_with_ids(texts: list[bytes]) -> list[list[tuple[bytes, bytes]]]:
        return [
            [(chunker.identify(part), part) for part in chunker.chunks(text)]
            for text in texts
        ]

    return_type = pa.list_(pa.struct({"chunk_id": pa.binary(), "chunk": pa.binary()}))
    return docs.select(F.inline(apply_text_udf(chunk_with_ids, return_type))).distinct()


def verified(docs: DataFrame, chunker: Chunker) -> Chunker:
    """Return ``chunker`` with its IDs widened until there are no collisions in ``docs``."""
    while True:
        chunks_per_id = build_chunk_store(docs, chunker).groupBy("chunk_id").count()
        if stored(chunks_per_id.filter(F.col("count") > 1)).isEmpty():
            return chunker
        if chunker.id_bytes >= hashlib.sha256().digest_size:
            raise RuntimeError("two different chunks have the same SHA-256 digest")
        chunker = replace(chunker, id_bytes=2 * chunker.id_bytes)


def find_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), chunker: Chunker = Chunker()
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` and the ``carry`` columns for each input row.

    Texts are compared byte for byte, with null treated as empty. The largest ``doc_id`` in each
    duplicate group is kept; a null ID is kept only if the group has no non-null ID. Repeated rows
    each count towards ``group_size`` and get the same result. Other columns are ignored.
    """
    doc_recipes = stored(
        docs.select(
            F.struct("doc_id", *carry).alias("row"),
            recipe(verified(docs, chunker)).alias("recipe"),
        )
    )
    groups = doc_recipes.groupBy("recipe").agg(
        F.max("row.doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return skewed_join(doc_recipes, groups, "recipe").select(
        "row.doc_id",
        "keep_id",
        "group_size",
        F.col("row.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *(F.col("row")[name].alias(name) for name in carry),
    )
