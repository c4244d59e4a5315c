"""Distribute this package to executors so that their Python workers can import it."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from shelfwise.sources.files import HadoopPath
from shelfwise.sources.scratch import get_checkpoint_dir

_shipped_contexts: WeakSet = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package sources to all current and future executors, once per application.

    Call this before defining a Python task that uses code from this package.
    """
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts:
            return
        archive_path = (
            HadoopPath(spark, get_checkpoint_dir(spark))
            / f"shelfwise-{uuid.uuid4().hex}.zip"
        )
        archive_path.write_bytes(_zip_sources())
        archive_path.delete_on_exit()
        sc.addPyFile(str(archive_path))
        _shipped_contexts.add(sc)


def _zip_sources() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
