"""Raw shop tables: a directory with one ``<name>.parquet`` per entry in ``schemas.TABLES``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schemas import TABLES
from shelfwise.sources.parquet import stream_parquet
from shelfwise.sources.topics import ParquetTopic, Topic


@dataclass(frozen=True)
class ShopTables:
    """Reads raw tables with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        return stream_parquet(self.spark, self.path(name), TABLES[name])

    def topic(self, name: str) -> Topic:
        """Expose a table of stored messages as a ``Topic``, in place of the original topic."""
        return ParquetTopic(self.spark, self.path(name))
