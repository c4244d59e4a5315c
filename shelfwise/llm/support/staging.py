"""Materialize intermediate tables between the steps of a corpus job."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.scratch import materialize, create_scratch_dir, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and clean up its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], Sequence[DataFrame]]
) -> list[DataFrame]:
    """Materialize the DataFrames returned by ``build`` and delete its intermediate tables."""
    output_dir = create_scratch_dir(spark)
    with scratch_scope(spark), releasing_shuffles(spark):
        results = {f"{output_dir}/{i}": df for i, df in enumerate(build())}
        for path, df in results.items():
            df.write.parquet(path)
    return [spark.read.schema(df.schema).parquet(path) for path, df in results.items()]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each write in the block as soon as it completes.

    These files are never read again. Leaving them to the garbage collector would make peak disk
    usage the sum of all steps instead of that of the largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
