"""Versioned table storage with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist. Instead, every write here
goes to a new Parquet directory, and a small versioned manifest, written last, lists each table's
directories. Readers use the latest manifest, so they see either the old state or the new one.

    <path>/data/<table>-<id>/            plain Parquet, immutable once written
    <path>/versions/<n>/manifest.json
"""

from __future__ import annotations

import copy
import json
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shelfwise.functions.times import HOUR
from shelfwise.sources.files import HadoopPath
from shelfwise.sources.parquet import empty_table
from shelfwise.sources.scratch import materialize

MergeFunction = Callable[[DataFrame], DataFrame]

_MANIFEST = "manifest.json"
_PERIOD = "period"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. None of this transaction's writes became visible."""


def keep_all(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This is the ``MergeFunction`` for tables without a key."""
    return rows


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that appends each batch's changes as a new segment without rewriting existing ones.

    ``combine`` reduces changes to one row per key, such as the latest or the sum, and must support
    partial aggregation. ``writer`` controls the file layout of tables not partitioned by period.
    """

    name: str
    combine: MergeFunction = keep_all
    writer: Callable[[DataFrame], DataFrameWriter] = lambda rows: rows.write


def get_distinct_periods(rows: DataFrame, period: Column) -> list[int]:
    """Collect the distinct periods in ``rows``: one per hour or day, regardless of row count."""
    return [row[0] for row in rows.select(period).distinct().collect()]


class Snapshot:
    """A single version of a store, with its tables and JSON ``properties``."""

    def __init__(self, spark: SparkSession, root: HadoopPath, manifest: dict):
        self._spark = spark
        self._root = root
        self.manifest = manifest
        self.version: int = manifest["version"]
        self.properties: dict = manifest["properties"]
        self._tables: dict = manifest["tables"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def folders(self) -> set[str]:
        """Return the directories that this version references, relative to the store root."""
        return {segment for table in self._tables for segment in self._segments(table)}

    def periods(self, table: str) -> list[int]:
        """Return the non-empty periods of a time-partitioned table."""
        return sorted(set(self._segments(table).values()))

    def read(self, table: str, periods: Iterable[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the partitions for ``periods``."""
        if table not in self:
            raise FileNotFoundError(
                f"no table {table!r} has been stored in {self._root}"
            )
        segments = self._segments(table)
        selected_periods = set(segments.values() if periods is None else periods)
        return self._read_folders(
            table, [path for path in segments if segments[path] in selected_periods]
        )

    def current(self, table: MergeOnReadTable) -> DataFrame:
        """Read a merge-on-read table with all its changes applied."""
        rows = self.read(table.name)
        return rows if self.is_combined(table) else table.combine(rows)

    def is_combined(self, table: MergeOnReadTable) -> bool:
        """Return whether each partition has a single segment, so reads need no merge."""
        return len(self._segments(table.name)) == len(self.periods(table.name))

    def with_stored(
        self, table: str, rows: DataFrame, periods: Iterable[int]
    ) -> DataFrame:
        """Union ``rows`` with the same columns of ``table`` in ``periods``, if the table exists."""
        if table not in self:
            return rows
        return rows.unionByName(self.read(table, periods).select(*rows.columns))

    def _read_folders(self, table: str, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table]["schema"])
        if not paths:
            return empty_table(self._spark, schema)
        root = str(self._root)
        # Each directory is partitioned independently, which Spark otherwise reports as a conflict.
        reader = self._spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*(f"{root}/{path}" for path in paths))

    def _segments(self, table: str) -> dict[str, int | None]:
        return self._tables[table]["segments"] if table in self else {}


class Transaction(Snapshot):
    """The uncommitted next version of a store. Reads see the transaction's own writes."""

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        self._record(table, rows, {self._write(table, rows.write): None})
        return self.read(table)

    def start(self, table: MergeOnReadTable, rows: DataFrame) -> DataFrame:
        """Overwrite a merge-on-read table with pre-merged ``rows`` and return the stored result."""
        self._tables.pop(table.name, None)
        self.append(table, rows)
        return self.read(table.name)

    def append(
        self, table: MergeOnReadTable, rows: DataFrame, period: Column | None = None
    ) -> None:
        """Append pre-merged ``rows``, partitioned by ``period`` for time-partitioned tables."""
        if period is None:
            new_segments = {self._write(table.name, table.writer(rows)): None}
        else:
            new_segments = self._write_periods(table.name, rows, period)
        self._record(table.name, rows, self._segments(table.name) | new_segments)

    def compact(self, table: MergeOnReadTable, small_bytes: int) -> None:
        """Merge segments smaller than ``small_bytes`` within each partition."""
        segments = self._segments(table.name)
        small_segments = defaultdict(list)
        for path, period in segments.items():
            if (self._root / path).size() < small_bytes:
                small_segments[period].append(path)
        for period, paths in small_segments.items():
            if len(paths) > 1:
                rows = table.combine(self._read_folders(table.name, paths))
                segments[self._write(table.name, table.writer(rows))] = period
                for path in paths:
                    del segments[path]

    def replace_periods(
        self,
        table: str,
        rows: DataFrame,
        period: Column,
        periods_to_clear: Iterable[int] = (),
    ) -> list[int]:
        """Overwrite the partitions present in ``rows`` and return their periods.

        Partitions in ``periods_to_clear`` are cleared even if there are no new rows for them.
        """
        new_segments = self._write_periods(table, rows, period)
        replaced_periods = {*periods_to_clear, *new_segments.values()}
        retained_segments = {
            path: p
            for path, p in self._segments(table).items()
            if p not in replaced_periods
        }
        self._record(table, rows, {**retained_segments, **new_segments})
        return list(new_segments.values())

    def merge(
        self,
        table: str,
        rows: DataFrame,
        period: Column,
        merge_fn: MergeFunction = keep_all,
    ) -> DataFrame:
        """Merge pre-merged ``rows`` into their partitions and return those partitions' rows."""
        if table in self:
            rows = materialize(rows)
            rows = merge_fn(
                self.with_stored(table, rows, get_distinct_periods(rows, period))
            )
        return self.read(table, self.replace_periods(table, rows, period))

    def upsert(
        self, table: str, rows: DataFrame, period: Column, keys: Sequence[str]
    ) -> None:
        """Upsert ``rows`` by ``keys``, rewriting only the partitions present in ``rows``."""
        if table in self:
            rows = materialize(rows)
            existing_rows = self.read(table, get_distinct_periods(rows, period))
            rows = rows.unionByName(existing_rows.join(rows, list(keys), "left_anti"))
        self.replace_periods(table, rows, period)

    def _write_periods(
        self, table: str, rows: DataFrame, period: Column
    ) -> dict[str, int]:
        # Rebalancing limits the file count while spreading skewed partitions across tasks.
        rebalanced = rows.withColumn(_PERIOD, period).hint("rebalance", _PERIOD)
        path = self._write(table, rebalanced.write.partitionBy(_PERIOD))
        partition_names = (self._root / path).names()
        return {
            f"{path}/{name}": int(name.partition("=")[2]) for name in partition_names
        }

    def _write(self, table: str, writer: DataFrameWriter) -> str:
        path = f"data/{table}-{uuid.uuid4().hex}"
        writer.parquet(str(self._root / path))
        return path

    def _record(
        self, table: str, rows: DataFrame, segments: dict[str, int | None]
    ) -> None:
        self._tables[table] = {"schema": rows.schema.jsonValue(), "segments": segments}


class SnapshotStore:
    """A directory of tables that are committed together atomically.

    Directories written by this instance are deleted once they have been superseded for
    ``retention_seconds``. Those from earlier runs are only reported, by ``unused_folders``.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention_seconds: float = 6 * HOUR
    ):
        self.spark = spark
        self._root = HadoopPath(spark, path)
        self._retention_seconds = retention_seconds
        self._known_version = 0
        self._written: set[str] = set()
        self._superseded_at: dict[str, float] = {}

    def exists(self) -> bool:
        return self._latest_version() > 0

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty version 0 if there is none."""
        version = self._latest_version()
        manifest = {"version": 0, "properties": {}, "tables": {}}
        if version:
            manifest = json.loads(
                (self._version_folder(version) / _MANIFEST).read_text()
            )
        return Snapshot(self.spark, self._root, manifest)

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction and return the stored result."""
        with self.change() as txn:
            return txn.replace(table, rows)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits the next version if the block exits without an error."""
        base = self.snapshot()
        manifest = {**copy.deepcopy(base.manifest), "version": base.version + 1}
        txn = Transaction(self.spark, self._root, manifest)
        yield txn
        self._commit(txn)
        self._retire(base.folders(), txn.folders())

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the latest version. Do not call during a write."""
        referenced_dirs = self.snapshot().folders()
        parent_dirs = {path.rpartition("/")[0] for path in referenced_dirs}
        candidates = []
        for name in (self._root / "data").names():
            path = f"data/{name}"
            if path in parent_dirs:
                candidates += [
                    f"{path}/{partition}" for partition in (self._root / path).names()
                ]
            else:
                candidates.append(path)
        return [
            str(self._root / path) for path in candidates if path not in referenced_dirs
        ]

    def _version_folder(self, version: int) -> HadoopPath:
        return self._root / f"versions/{version:012d}"

    def _latest_version(self) -> int:
        """Find the latest version, starting from a listing as old ones may have been deleted."""
        if not self._version_folder(self._known_version).exists():
            self._known_version = max(
                map(int, (self._root / "versions").names()), default=0
            )
        while self._version_folder(self._known_version + 1).exists():
            self._known_version += 1
        return self._known_version

    def _commit(self, txn: Transaction) -> None:
        manifest_json = json.dumps(txn.manifest)
        staging_dir = self._root / f"versions/_pending-{uuid.uuid4().hex}"
        (staging_dir / _MANIFEST).write_text(manifest_json)
        target = self._version_folder(txn.version)
        with suppress(FileExistsError):
            staging_dir.rename(target)
        # If two renames race, the second moves its directory inside the target and reports success.
        if (target / _MANIFEST).read_text() != manifest_json:
            raise ConcurrentWriteError(
                f"version {txn.version} of {self._root} already exists"
            )

    def _retire(self, previous_dirs: set[str], current_dirs: set[str]) -> None:
        now = time.monotonic()
        self._superseded_at.update(dict.fromkeys(self._written - current_dirs, now))
        self._written = (self._written & current_dirs) | (current_dirs - previous_dirs)
        for path, superseded_at in list(self._superseded_at.items()):
            if now - superseded_at >= self._retention_seconds:
                (self._root / path).delete()
                del self._superseded_at[path]
