"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Materializing a DataFrame protects it from executor loss, truncates its lineage, and gives the
optimizer accurate size statistics. This module only deletes directories that it created.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.files import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[HadoopPath | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured unless in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = Path(tempfile.mkdtemp(prefix="shelfwise-")).as_uri()
        HadoopPath(spark, checkpoint_dir).delete_on_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _create_dir(spark: SparkSession) -> HadoopPath:
    parent_dir = _scope.get() or HadoopPath(spark, get_checkpoint_dir(spark))
    scratch_dir = parent_dir / f"shelfwise-{uuid.uuid4().hex}"
    scratch_dir.make_folder()
    return scratch_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory, deleted when its scope (or the application, if unscoped) exits."""
    scratch_dir = _create_dir(spark)
    if _scope.get() is None:
        scratch_dir.delete_on_exit()
    return str(scratch_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so streaming jobs do not accumulate them."""
    scope_dir = _create_dir(spark)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.delete()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back, to avoid recomputation."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
