"""File operations not provided by Spark's readers and writers, for any file system accessible to the cluster."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from citydesk.session import new_scratch_path


class Files:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI. The catalog would resolve a relative path against its warehouse directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, path: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(path))
        )

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file. Never overwrites an existing file."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content)

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    @classmethod
    @contextmanager
    def working_folder(cls, spark: SparkSession) -> Iterator[str]:
        """Yield a new temporary directory on shared storage and delete it on exit."""
        path = new_scratch_path(spark)
        fs = cls(spark, path)
        fs._system.mkdirs(fs._path(path))
        try:
            yield path
        finally:
            fs._system.delete(fs._path(path), True)
