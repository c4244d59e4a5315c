"""Basic file operations for any file system that Spark can access."""

from __future__ import annotations

import copy
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        child = copy.copy(self)
        child._path = self._new_path(self._path, name)
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """List the directory's entries, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def sibling(self, name: str) -> HadoopPath:
        return self / f"../{name}"

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. The path must not already exist."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(content)

    def rename(self, target: HadoopPath) -> None:
        """Move to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def replace(self, target: HadoopPath) -> None:
        """Atomically move this file over ``target``, so readers see the old or new content."""
        # A plain rename overwrites on local file systems. HDFS requires FileContext with OVERWRITE.
        if not self._fs.rename(self._path, target._path):
            hadoop = self._gateway.jvm.org.apache.hadoop.fs
            options = self._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(self._path, target._path, options)

    def delete(self) -> None:
        self._fs.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
