"""Product version archive, stored as a plain Parquet directory with atomic batch appends.

    <path>/generation-<n>/delivery=<writer_id>-<batch_id>/

``Archive.folder()`` is the latest generation and works with any Parquet reader. Compaction and
purges stage the next generation and commit it by rename, so readers never see a partial rewrite.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import archive as rules
from shelfwise.operators.denylist import allowed
from shelfwise.sources.files import HadoopPath
from shelfwise.sources.parquet import ParquetAppendLog, empty_table, read_parquet
from shelfwise.sources.snapshots import ConcurrentWriteError
from shelfwise.sources.topics import Topic

ROW_SCHEMA = schemas.select_fields(schemas.PRODUCT, schemas.ARCHIVE_FIELDS)

_GENERATION_PREFIX = "generation-"
_DELIVERY_PREFIX = "delivery="
_MERGED_MANIFEST_FILE = "_absorbed.json"
_REWRITE, _RESTORE = "rewrite", "restore"


class Archive:
    """Product version archive rooted at ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = HadoopPath(spark, path)
        self.restored = ParquetAppendLog(
            spark, str(self._root / "restored"), schemas.MESSAGE
        )

    def folder(self) -> str:
        """Return the current Parquet directory, which contains each archived row once."""
        return str(self._generation(self._latest()))

    def read(self) -> DataFrame:
        if not self._generation(self._latest()).exists():
            return empty_table(self._spark, ROW_SCHEMA)
        return read_parquet(self._spark, self.folder(), ROW_SCHEMA)

    def deliveries(self) -> dict[str, int]:
        """Return each writer's last committed batch id, including batches merged by a rewrite."""
        generation_dir = self._generation(self._latest())
        last_batch_ids = (
            json.loads((generation_dir / _MERGED_MANIFEST_FILE).read_text())
            if (generation_dir / _MERGED_MANIFEST_FILE).exists()
            else {}
        )
        for name in generation_dir.names():
            writer_id, _, batch_id = name.removeprefix(_DELIVERY_PREFIX).rpartition("-")
            last_batch_ids[writer_id] = int(batch_id)
        return last_batch_ids

    def streams(self) -> set[str]:
        """Return the writer ids, excluding the internal rewrite and restore jobs."""
        return self.deliveries().keys() - {_REWRITE, _RESTORE}

    def append(self, df: DataFrame, writer_id: str, batch_id: int) -> None:
        """Atomically append ``df``, unless the writer has committed this batch or a later one."""
        if self.deliveries().get(writer_id, -1) < batch_id:
            staging_dir = self._pending()
            df.select(*ROW_SCHEMA.fieldNames()).write.parquet(str(staging_dir))
            generation_dir = self._generation(self._latest())
            generation_dir.make_folder()
            staging_dir.rename(
                generation_dir / _format_delivery_name(writer_id, batch_id)
            )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Write a new generation by applying ``transform`` to all rows. Return (before, after)."""
        generation = self._latest()
        last_batch_ids = self.deliveries()
        before_df = self.read()
        staging_dir = self._pending()
        transform(before_df).write.parquet(
            str(staging_dir / _format_delivery_name(_REWRITE, generation + 1))
        )
        (staging_dir / _MERGED_MANIFEST_FILE).write_text(json.dumps(last_batch_ids))
        if self.deliveries() != last_batch_ids:
            staging_dir.delete()
            raise ConcurrentWriteError(
                f"{self._root} was written to during its rewrite"
            )
        staging_dir.rename(self._generation(generation + 1))
        return before_df, self.read()

    def unused_folders(self) -> list[str]:
        """List superseded generation directories, which can be deleted once readers finish."""
        return [
            str(self._generation(generation)) for generation in self._generations()[:-1]
        ]

    def _generations(self) -> list[int]:
        names = (
            name for name in self._root.names() if name.startswith(_GENERATION_PREFIX)
        )
        return [int(name.removeprefix(_GENERATION_PREFIX)) for name in names]

    def _latest(self) -> int:
        return max(self._generations(), default=0)

    def _generation(self, generation: int) -> HadoopPath:
        return self._root / f"{_GENERATION_PREFIX}{generation:06d}"

    def _pending(self) -> HadoopPath:
        return self._root / f"_pending-{uuid.uuid4().hex}"


def rebuild(archive: Archive, topic: Topic) -> DataFrame:
    """Overwrite the archive with one row per message currently in ``topic``, and return it."""
    return archive.rewrite(lambda _: rules.to_archive_rows(topic.read()))[1]


def compact(archive: Archive) -> DataFrame:
    """Drop duplicates and rows without an id. Return before and after row counts per product."""
    return rules.compaction_report(*archive.rewrite(rules.without_copies))


def purge(archive: Archive, denylist: DataFrame) -> DataFrame:
    """Drop all versions of banned products. Return before and after row counts per category.

    Old files remain on disk until deleted separately; ``archive.unused_folders()`` lists them.
    """
    return rules.purge_report(
        *archive.rewrite(lambda df: allowed(df, denylist)), denylist
    )


def restore(
    archive: Archive, feed: Topic, rejected_df: DataFrame, denylist: DataFrame
) -> None:
    """Backfill rejected ``feed`` messages for products that are no longer banned, exactly once.

    ``rejected_df`` holds message ids and ``product_id``, like the moderation rejection log. Selected
    messages are logged to ``archive.restored`` first, so a rerun completes an interrupted restore.
    """

    def commit_batch(batch_id: int, messages_df: DataFrame) -> None:
        logged_df = archive.restored.append(messages_df, f"{_RESTORE}-{batch_id:012d}")
        if not logged_df.isEmpty():
            archive.append(rules.to_archive_rows(logged_df), _RESTORE, batch_id)

    next_batch_id = len(archive.restored.entries())
    if next_batch_id:
        commit_batch(next_batch_id - 1, feed.read().filter(F.lit(False)))
    join_keys = list(schemas.MESSAGE_ID)
    restorable_df = allowed(rejected_df, denylist).join(
        archive.restored.read(), join_keys, "left_anti"
    )
    commit_batch(next_batch_id, feed.read().join(restorable_df, join_keys, "left_semi"))


def _format_delivery_name(writer_id: str, batch_id: int) -> str:
    return f"{_DELIVERY_PREFIX}{writer_id}-{batch_id:012d}"
