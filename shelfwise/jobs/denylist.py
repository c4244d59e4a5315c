"""Load, edit, save and export the denylist."""

from __future__ import annotations

import logging
import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import denylist
from shelfwise.operators.json_records import to_json_object
from shelfwise.schemas import DENYLIST
from shelfwise.sources.files import HadoopPath
from shelfwise.sources.parquet import empty_table
from shelfwise.sources.scratch import materialize
from shelfwise.sources.snapshots import Snapshot, SnapshotStore

BANNED_TABLE = "banned"

_STORE_FOLDERS = {"data", "versions"}

log = logging.getLogger(__name__)


class DamagedDenylistError(ValueError):
    """The denylist cannot be read. Treating it as empty would unban everything."""


def load_denylist(spark: SparkSession, path: str) -> DataFrame:
    """Return the distinct banned ids at ``path``, or an empty DataFrame if it does not exist.

    ``path`` is a ``StoredDenylist``, a ``.parquet`` table with a ``product_id`` column, or one or
    more JSON files that each hold an object with a ``banned_ids`` array.
    """
    location = HadoopPath(spark, path)
    if not location.exists():
        log.warning("there is no denylist at %s, so nothing is banned", path)
        return empty_table(spark, DENYLIST)
    if str(path).rstrip("/").endswith(".parquet"):
        table = spark.read.parquet(path)
        if "product_id" not in table.columns:
            raise DamagedDenylistError(f"{path} has no product_id column")
        return denylist.banned_ids(table)
    if _STORE_FOLDERS.intersection(location.names()) and not location.is_file():
        return StoredDenylist(spark, path).list().select("product_id")
    return _load_json_files(spark, path)


def open_denylist(spark: SparkSession, path: str) -> EditableDenylist:
    """Open the denylist at ``path`` for editing. A new ``.json`` path becomes a single file."""
    location = HadoopPath(spark, path)
    is_file = location.is_file() if location.exists() else str(path).endswith(".json")
    is_json = is_file and not str(path).endswith(".parquet")
    return JsonDenylist(spark, path) if is_json else StoredDenylist(spark, path)


class EditableDenylist(ABC):
    """A denylist that moderators edit. Each edit loads the latest list and rewrites it in full."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = HadoopPath(spark, path)

    @abstractmethod
    def list(self) -> DataFrame:
        """Return each banned ``product_id`` with its ``banned_since`` timestamp."""

    @abstractmethod
    def _edit(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the list, save the result, and return the previous list."""

    def reset(self, ids: DataFrame) -> None:
        """Overwrite the list with ``ids``."""
        self._edit(lambda _: denylist.with_ban_times(ids))

    def ban(self, ids: DataFrame) -> DataFrame:
        """Add a batch of ids, and return the status of every id involved."""

        def add_new_ids(previous: DataFrame) -> DataFrame:
            new_ids = denylist.allowed(denylist.banned_ids(ids), previous)
            return previous.unionByName(
                new_ids.withColumn("banned_since", F.current_timestamp())
            )

        return denylist.ban(self._edit(add_new_ids), ids)

    def unban(self, ids: DataFrame) -> DataFrame:
        """Remove a batch of ids, and return the status of every id involved."""
        return denylist.unban(
            self._edit(lambda previous: denylist.allowed(previous, ids)), ids
        )

    def apply(self, edits: DataFrame) -> None:
        """Apply a log of ``ban`` and ``unban`` commands in the order they were issued."""
        self._edit(lambda previous: denylist.apply_edits(previous, edits))

    def export(self, path: str, ids_per_file: int = 1_000_000) -> None:
        """Export the list to the new directory ``path`` as JSON files with a ``banned_ids`` array.

        Each file records its ``part`` number and the total ``parts``. Loading requires all parts.
        """
        ids = self.list().select("product_id")
        num_files = max(1, math.ceil(ids.count() / ids_per_file))
        buckets = ids.groupBy(
            F.pmod(F.xxhash64("product_id"), num_files).alias("id")
        ).agg(F.sort_array(F.collect_list("product_id")).alias("ids"))
        records = (
            self._spark.range(num_files, numPartitions=num_files)
            .join(buckets, "id", "left")
            .select(
                (F.col("id") + 1).alias("part"),
                F.lit(num_files).alias("parts"),
                F.coalesce("ids", F.array()).alias("banned_ids"),
            )
        )
        json_rows = records.select(to_json_object(records.columns))
        json_rows.write.option("maxRecordsPerFile", 1).text(path)


class StoredDenylist(EditableDenylist):
    """A denylist of any size, with ban timestamps, backed by a dedicated snapshot store."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._store = SnapshotStore(spark, path)

    def list(self) -> DataFrame:
        return self._listed(self._store.snapshot())

    def _edit(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        if not self._store.exists():
            # Commit an empty first version, so that data without a version always means corruption.
            with self._store.change():
                self.list()
        with self._store.change() as txn:
            previous = self._listed(txn)
            txn.replace(BANNED_TABLE, transform(previous))
        return previous

    def _listed(self, snapshot: Snapshot) -> DataFrame:
        if BANNED_TABLE in snapshot:
            return snapshot.read(BANNED_TABLE)
        untracked_entries = set(self._path.names()) - {"versions"}
        unexpected_entries = (
            snapshot.folders() if snapshot.version else untracked_entries
        )
        if unexpected_entries or str(self._path).endswith(".parquet"):
            raise DamagedDenylistError(
                f"{self._path} is not a readable, editable denylist; if it holds a Parquet table "
                "or several JSON files, import these into a new one"
            )
        return denylist.with_ban_times(empty_table(self._spark, DENYLIST))


class JsonDenylist(EditableDenylist):
    """A denylist in one JSON file, without ban timestamps. Suits lists that fit in a single task.

    A missing file is treated as an empty list, and a corrupt file is never overwritten.
    """

    def list(self) -> DataFrame:
        return denylist.with_ban_times(load_denylist(self._spark, str(self._path)))

    def _edit(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        previous = self.list()
        record = transform(previous).agg(
            F.sort_array(F.collect_list("product_id")).alias("banned_ids")
        )
        staging_dir = self._path.sibling(f"_pending-{uuid.uuid4().hex}")
        try:
            record.select(to_json_object(["banned_ids"])).write.text(str(staging_dir))
            (part_file,) = staging_dir.names()
            # Drop the checksum sidecar, which would make the file unreadable after a manual edit.
            (staging_dir / f".{part_file}.crc").delete()
            (staging_dir / part_file).replace(self._path)
        finally:
            staging_dir.delete()
        return previous


def _load_json_files(spark: SparkSession, path: str) -> DataFrame:
    raw_files = spark.read.text(path, wholetext=True).toDF("file_text")
    with_part_info = raw_files.withColumn(
        "mark", F.from_json("file_text", "part long, parts long")
    )
    # Read the files only once, so that the returned list is the one that was validated.
    parsed_files = materialize(denylist.parse_files(with_part_info).drop("file_text"))
    num_valid, found_parts, expected_parts, num_exports = parsed_files.agg(
        F.count_if(F.col("status") == "ok"),
        F.count_distinct("mark.part"),
        F.max("mark.parts"),
        F.count_distinct("mark.parts"),
    ).first()
    # Spark yields no row for an empty file, so derive the corrupt count from the valid count.
    num_corrupt = (
        max(len(raw_files.inputFiles()), len(HadoopPath(spark, path).names()))
        - num_valid
    )
    if num_corrupt:
        raise DamagedDenylistError(
            f"{path}: {num_corrupt} file(s) without a readable banned_ids array"
        )
    if num_exports and (num_exports, found_parts) != (1, expected_parts):
        raise DamagedDenylistError(
            f"{path} holds {found_parts} of the {expected_parts} parts of an export"
        )
    return parsed_files.select(F.explode("banned_ids").alias("product_id")).distinct()
