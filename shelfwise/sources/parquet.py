"""Parquet input with an explicit schema, and append-only Parquet output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.sources.files import HadoopPath


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a single Parquet file, or a directory recursively."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files under a directory."""
    location = HadoopPath(spark, path)
    if location.is_file():
        # The file source accepts only directories and globs, so match the file with a glob.
        parent_dir, _, file_name = str(location).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.options(**options).parquet(path)


class ParquetAppendLog:
    """A Parquet directory of named entries. Appends are atomic and idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = HadoopPath(spark, path)
        self._schema = schema

    def __contains__(self, entry_name: str) -> bool:
        return (self._folder / entry_name).exists()

    def entry(self, name: str) -> DataFrame:
        return read_parquet(self._spark, str(self._folder / name), self._schema)

    def entries(self) -> list[str]:
        return self._folder.names()

    def append(self, df: DataFrame, entry_name: str) -> DataFrame:
        """Write ``df`` unless the entry already exists, and return the entry's stored rows."""
        if entry_name not in self:
            # Readers skip names that start with an underscore.
            staging_dir = self._folder / f"_pending-{uuid.uuid4().hex}"
            df.select(*self._schema.fieldNames()).write.parquet(str(staging_dir))
            staging_dir.rename(self._folder / entry_name)
        return self.entry(entry_name)

    def read(self) -> DataFrame:
        """Read all committed entries."""
        if not self._folder.exists():
            return empty_table(self._spark, self._schema)
        return read_parquet(self._spark, str(self._folder), self._schema)
